"""Tests that the BPE transducer produces the same token IDs as tiktoken and that decoding restores the text."""

import base64
import hashlib
import random
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from spendspark.llm import byte_bpe, queries
from spendspark.llm.bpe_transducer import MergeTransducer, Utf8StreamDecoder
from spendspark.llm.tokenizing import vocabulary_path
from tests.building import table
from tests.llm.texts import documents

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(ranks, pattern=byte_bpe.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def path():
    return vocabulary_path("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks(path):
    lines = Path(path).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.mark.parametrize("seed", range(20))
def test_matches_tiktoken_for_random_ranks_with_state_eviction(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        "".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(60)
    )
    ranks = BYTE_RANKS | {token: 256 + rank for rank, token in enumerate(tokens)}
    transducer = MergeTransducer(ranks, max_moves=5 + seed**3)
    reference = make_tiktoken_encoding(ranks, ".+")
    for text in ("".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(100)):
        assert transducer.encode(text.encode()) == reference.encode_ordinary(text)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xf5"
            )
        ).map(bytes)
    )
)
def test_streaming_decode_matches_one_shot_decode(chunks):
    decoder = Utf8StreamDecoder()
    assert "".join(map(decoder.feed, chunks)) + decoder.close() == b"".join(
        chunks
    ).decode(errors="replace")


def test_empty_input(path):
    assert byte_bpe.round_trip(documents([]), path).collect() == []
