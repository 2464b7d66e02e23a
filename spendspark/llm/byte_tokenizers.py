"""Tokenizers that map every token id to a known byte sequence: byte-level BPE and SentencePiece."""

import json
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from spendspark.llm.corpus import to_binary_array, flatten_to_bytes
from spendspark.llm.tokenizing import build_word_encoder
from spendspark.llm.word_cache import TOKEN_IDS_TYPE, WordCache

# Printable bytes, which byte-level vocabularies map to themselves. The rest map to code points from U+0100 up.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Appending this protobuf field to a SentencePiece model disables ``normalizer_spec.add_dummy_prefix``.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


class TokenBatch(NamedTuple):
    """Flattened token ids for a batch of texts, with each token's length in bytes.

    For each text, ``counts`` holds its token count and ``is_faithful`` whether the tokens decode to it exactly.
    """

    ids: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray
    is_faithful: np.ndarray


def _load_byte_level(definition: bytes) -> tuple[WordCache, list[bytes]]:
    remapped = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    byte_map = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
        chr(0x100 + n): byte for n, byte in enumerate(remapped)
    }
    config = json.loads(definition)
    vocab = {
        token_id: token
        for token, token_id in config["model"]["vocab"].items()
        if set(token) <= byte_map.keys()
    }
    id_to_bytes = {
        token_id: bytes(map(byte_map.get, token)) for token_id, token in vocab.items()
    }
    id_to_bytes |= {
        added["id"]: added["content"].encode() for added in config["added_tokens"]
    }
    vocab_size = max([*id_to_bytes, *config["model"]["vocab"].values()]) + 1
    return WordCache(build_word_encoder(definition.decode())), [
        id_to_bytes.get(i, b"") for i in range(vocab_size)
    ]


def _load_sentencepiece(model: bytes) -> tuple[WordCache, list[bytes]]:
    default_sp, no_prefix_sp = (
        SentencePieceProcessor(model_proto=proto)
        for proto in (model, model + _NO_DUMMY_PREFIX)
    )
    use_no_prefix = no_prefix_sp.encode(" one  two") == default_sp.encode("one  two")

    def encode(words: list[str]) -> pa.ListArray:
        processor, texts = (
            (no_prefix_sp, words)
            if use_no_prefix
            else (default_sp, [word[1:] for word in words])
        )
        return pa.array(processor.encode(texts, num_threads=1), TOKEN_IDS_TYPE)

    def get_token_bytes(token_id: int) -> bytes:
        piece = default_sp.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if default_sp.is_byte(token_id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )

    return WordCache(encode), list(
        map(get_token_bytes, range(default_sp.get_piece_size()))
    )


_LOADERS_BY_SUFFIX = {".json": _load_byte_level, ".model": _load_sentencepiece}


@lru_cache(maxsize=2)
def _load_tokenizer(
    suffix: str, content: bytes
) -> tuple[WordCache, pa.LargeBinaryArray]:
    encode, decode_table = _LOADERS_BY_SUFFIX[suffix](content)
    return encode, pa.array(decode_table, pa.large_binary())


class ByteTokenizer:
    """Encode texts on executors with a byte-level ``tokenizers`` ``.json`` file or a SentencePiece ``.model``.

    Texts must start with a space, which replaces SentencePiece's dummy prefix. The file is broadcast, so it
    need not exist on executors. No special tokens are added, and their strings are treated as ordinary text.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._suffix = Path(path).suffix
        if self._suffix not in _LOADERS_BY_SUFFIX:
            raise ValueError(f"{path} is neither of {' and '.join(_LOADERS_BY_SUFFIX)}")
        self._content = spark.sparkContext.broadcast(Path(path).read_bytes())

    def __call__(self, texts: pa.LargeBinaryArray) -> TokenBatch:
        encode, decode_table = _load_tokenizer(self._suffix, self._content.value)
        ids, text_offsets = encode(texts)
        decoded, byte_offsets = flatten_to_bytes(decode_table.take(ids))
        is_lossless = pc.equal(
            to_binary_array(decoded, byte_offsets[text_offsets]), texts
        ).to_numpy(zero_copy_only=False)
        return TokenBatch(
            ids,
            np.diff(byte_offsets).astype(np.int32),
            np.diff(text_offsets),
            is_lossless,
        )
