"""Byte-level BPE encoding and decoding of a corpus using a tiktoken-format rank file."""

import base64
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from tokenizers import Regex, normalizers

from spendspark.llm.bpe_transducer import MergeTransducer, Utf8StreamDecoder
from spendspark.llm.corpus import (
    Columns,
    flatten_to_bytes,
    map_batches,
    map_slices,
    select_texts,
)
from spendspark.llm.word_cache import TOKEN_IDS_TYPE, WordCache

# GPT-2 pre-tokenization pattern. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TOKENS_PER_STEP = 4096

# A code point that no version of Unicode will ever assign.
_NONCHARACTER = "\uffff"


def _ranks(rank_file: bytes) -> dict[bytes, int]:
    entries = (line.split() for line in rank_file.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def _broadcast_ranks(df: DataFrame, ranks_path: str) -> Broadcast:
    rank_file = Path(ranks_path).read_bytes()
    if not _ranks(rank_file).keys() >= {bytes([byte]) for byte in range(256)}:
        raise ValueError(f"{ranks_path} does not have a token for every byte")
    return df.sparkSession.sparkContext.broadcast(rank_file)


def _build_pretokenizer(pattern: str) -> Callable[[str], list[str]]:
    """Build a function that returns all matches of ``pattern`` in a text.

    ``regex`` may recognize letters and digits that are newer than the tokenizer libraries' Unicode tables.
    These are masked as unassigned before matching, so the ids agree with those a model sees downstream.
    """
    compiled = regex.compile(pattern)
    mask_unassigned = normalizers.Replace(Regex(r"\p{Cn}"), _NONCHARACTER)

    def split(text: str) -> list[str]:
        if text.isascii():
            return compiled.findall(text)
        return [
            text[slice(*match.span())]
            for match in compiled.finditer(mask_unassigned.normalize_str(text))
        ]

    return split


@lru_cache(maxsize=1)
def _build_encoder(rank_file: bytes, pattern: str) -> WordCache:
    encode_piece = MergeTransducer(_ranks(rank_file)).encode
    pretokenize = _build_pretokenizer(pattern)

    def encode_word(word: str) -> list[int]:
        return [
            token
            for piece in pretokenize(word)
            for token in encode_piece(piece.encode())
        ]

    return WordCache(lambda words: pa.array(map(encode_word, words), TOKEN_IDS_TYPE))


@lru_cache(maxsize=1)
def _build_decode_table(rank_file: bytes) -> pa.LargeBinaryArray:
    """Build the id-to-bytes lookup table. Unused ids, including a trailing sentinel, map to U+FFFD."""
    tokens = {rank: token for token, rank in _ranks(rank_file).items()}
    return pa.array(
        [tokens.get(rank, "\ufffd".encode()) for rank in range(max(tokens) + 2)],
        pa.large_binary(),
    )


def _encode_texts(texts: pa.Array, rank_file: bytes, pattern: str) -> pa.ListArray:
    ids, offsets = _build_encoder(rank_file, pattern)(texts)
    return pa.ListArray.from_arrays(offsets, ids)


def _decode_documents(documents: pa.ListArray, rank_file: bytes) -> list[str]:
    decode_table = _build_decode_table(rank_file)
    ids = documents.values.fill_null(-1).to_numpy()
    decoder, texts = Utf8StreamDecoder(), []
    for doc_start, end in pairwise(documents.offsets.to_pylist()):
        parts = []
        for start in range(doc_start, end, _TOKENS_PER_STEP):
            chunk = np.minimum(
                ids[start : min(start + _TOKENS_PER_STEP, end)].view(np.uint32),
                len(decode_table) - 1,
            )
            parts.append(
                decoder.feed(flatten_to_bytes(decode_table.take(chunk))[0].tobytes())
            )
        texts.append("".join(parts) + decoder.close())
    return texts


def encode(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode each document into token ``ids``.

    Each match of ``pattern``, which must have no capture groups, is encoded separately. There are no special
    tokens, and null or empty text yields no ids. Rows are encoded independently, including duplicates and
    rows with a null id. Merges of equal rank are applied leftmost first.
    """
    ranks = _broadcast_ranks(docs, ranks_path)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "ids": _encode_texts(batch["text"], ranks.value, pattern),
        }

    return map_slices(select_texts(docs), encode_batch, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's ``ids`` into ``text``, in chunks of a few thousand tokens.

    A null array decodes to an empty string. Null or unknown ids and invalid UTF-8 become U+FFFD.
    """
    ranks = _broadcast_ranks(encoded, ranks_path)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "text": _decode_documents(batch["ids"], ranks.value),
        }

    ids_df = encoded.select(
        "doc_id", coalesce(col("ids").cast("array<int>"), array()).alias("ids")
    )
    return map_batches(
        ids_df, lambda batches: map(decode_batch, batches), "doc_id long, text string"
    )


def round_trip(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode and decode in a single pass, returning each document's ``ids`` and decoded ``text``."""
    ranks = _broadcast_ranks(docs, ranks_path)

    def round_trip_batch(batch: pa.RecordBatch) -> Columns:
        ids = _encode_texts(batch["text"], ranks.value, pattern)
        return {
            "doc_id": batch["doc_id"],
            "ids": ids,
            "text": _decode_documents(ids, ranks.value),
        }

    return map_slices(
        select_texts(docs), round_trip_batch, "doc_id long, ids array<int>, text string"
    )
