"""Tokenize whole documents using a vocabulary file from the ``tokenizers`` library."""

import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from spendspark.llm.corpus import lengths_to_offsets
from spendspark.llm.word_cache import TOKEN_IDS_TYPE, WordCache

# Binary columns store token ids as little-endian uint32.
TOKEN_ID_DTYPE = np.dtype("<u4")

_WORDS_PER_CALL = 1024

# Fits about two million words. Encoding cache misses dominates task time.
_CACHE_BYTES = 96 << 20


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def build_word_encoder(definition: str) -> Callable[[list[str]], pa.ListArray]:
    """Build a function that maps each word in a list to its token ids, given a vocabulary file's contents."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True

    def encode_chunk(words: list[str]) -> pa.ListArray:
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths),
            pa.array(encoding.ids, TOKEN_IDS_TYPE.value_type),
        )

    def encode(words: list[str]) -> pa.ListArray:
        starts = range(0, len(words), _WORDS_PER_CALL)
        return pa.concat_arrays(
            [encode_chunk(words[start : start + _WORDS_PER_CALL]) for start in starts]
        )

    return encode


@lru_cache(maxsize=1)
def _load_cached_encoder(definition: str) -> WordCache:
    return WordCache(build_word_encoder(definition), _CACHE_BYTES)


class DocumentTokenizer:
    """Tokenizes texts on executors and appends ``end_id`` to each.

    The vocabulary is broadcast, so executors do not need the file. Special-token strings are encoded as
    ordinary text, so a document cannot inject a special token.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )
        self._end_id = end_id

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, and each text's start offset followed by the final end offset."""
        token_ids, bounds = _load_cached_encoder(self._definition.value)(texts)
        return np.insert(token_ids, bounds[1:], self._end_id).astype(
            TOKEN_ID_DTYPE
        ), bounds + np.arange(len(bounds))
