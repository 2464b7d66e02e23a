"""Tests that token shards return exactly the IDs produced by the tokenizer and support queries over them."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from spendspark.llm import queries
from spendspark.llm.token_shards import Shard, write_shards
from spendspark.llm.tokenizing import DocumentTokenizer, vocabulary_path
from spendspark.llm.wavelet import WaveletMatrix
from spendspark.llm.word_cache import TOKEN_IDS_TYPE, WordCache
from tests.building import table
from tests.llm.texts import documents, make_reference_encoder, generate_text

VOCABULARY = "word_bpe_49k.json"


def expected_shard_layout(rows):
    encode = make_reference_encoder(VOCABULARY)
    start = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, (row[1] or "").encode())
    ):
        ids = np.array(encode(text), "<u4")
        yield doc_id, start, ids
        start += len(ids)


@pytest.mark.parametrize(
    ("length", "largest"),
    [(0, 1), (1, 0), (511, 3), (512, 255), (5000, 256), (3000, 70_000)],
)
def test_wavelet_matrix_access_count_and_occurrences(length, largest):
    values = np.random.default_rng(length).integers(0, largest + 1, length)
    matrix = WaveletMatrix.of(values)
    assert (
        matrix.values().tolist()
        == matrix.access(np.arange(length)).tolist()
        == values.tolist()
    )
    for value in {-1, 0, 1, largest, 2 * largest + 9, *values[:10].tolist()}:
        assert (
            matrix.occurrences(value).tolist()
            == np.flatnonzero(values == value).tolist()
        )
        assert (
            matrix.count(value, length // 2) == (values[: length // 2] == value).sum()
        )


@pytest.mark.parametrize("name", [VOCABULARY, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    rng = random.Random(1)
    alphabet = "   \n\t\x1c\x85\xa0\u1680\u205f\u3000'stlZΣ..,7é\u0301\u0338=漢🙂"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(4000)]
    ids, offsets = DocumentTokenizer(spark, vocabulary_path(name), 2)(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(make_reference_encoder(name), texts)
    )


def test_word_cache_stays_correct_after_eviction():
    cache = WordCache(
        lambda words: pa.array([list(word.encode()) for word in words], TOKEN_IDS_TYPE),
        max_bytes=500,
    )
    for text in (generate_text(seed, 200) for seed in range(5)):
        assert cache(pa.array([text]))[0].tolist() == list(text.encode())


def test_rejects_overwrite_and_detects_corrupt_shard(tmp_path):
    write_args = (
        documents([(1, generate_text(1, 500))]),
        str(tmp_path),
        vocabulary_path(VOCABULARY),
        2,
    )
    write_shards(*write_args)
    with pytest.raises(FileExistsError):
        write_shards(*write_args)
    shard_file: Path = next(tmp_path.glob("shards/*.wavelet"))
    shard_file.write_bytes(
        shard_file.read_bytes()[:200] + b"damage" + shard_file.read_bytes()[206:]
    )
    with pytest.raises(zstandard.ZstdError):
        Shard.read(f"file:{shard_file}")


def test_empty_input(tmp_path):
    assert (
        write_shards(documents([]), str(tmp_path), vocabulary_path(VOCABULARY), 2)
        .documents()
        .collect()
        == []
    )
