"""Tests that diagonal token alignment matches intersecting the token end offsets from the reference tokenizers."""

import hashlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spendspark.llm import diagonals, queries
from spendspark.llm.byte_tokenizers import ByteTokenizer
from spendspark.llm.tokenizing import vocabulary_path
from tests.llm.texts import documents

VOCABULARY_FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


@cache
def load_reference_tokenizers():
    byte_level = Tokenizer.from_file(vocabulary_path(VOCABULARY_FILES[0]))
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(
        model_file=vocabulary_path(VOCABULARY_FILES[1])
    )


@cache
def piece_bytes(number):
    piece = load_reference_tokenizers()[1].id_to_piece(number)
    return (
        bytes([int(piece[1:-1], 16)])
        if load_reference_tokenizers()[1].is_byte(number)
        else piece.replace("▁", " ").encode()
    )


@cache
def expected_token_groups(text):
    byte_level, sentencepiece = load_reference_tokenizers()
    a_encoding = byte_level.encode(f" {text}", add_special_tokens=False)
    b_ids = sentencepiece.encode(text or "")
    if (
        not text
        or byte_level.decode(a_encoding.ids) != f" {text}"
        or b"".join(map(piece_bytes, b_ids)) != f" {text}".encode()
    ):
        return []
    a_ids = a_encoding.ids
    token_lengths = (map(len, a_encoding.tokens), map(len, map(piece_bytes, b_ids)))
    a_index, b_index = (
        {end: index for index, end in enumerate(accumulate(lengths, initial=0))}
        for lengths in token_lengths
    )
    spans = pairwise(sorted(a_index.keys() & b_index.keys()))
    return [
        (a_ids[a_index[start] : a_index[end]], b_ids[b_index[start] : b_index[end]])
        for start, end in spans
    ]


@cache
def expected_token_links(text):
    links = Counter()
    for a_ids, b_ids in expected_token_groups(text):
        for a_id in set(a_ids):
            for b_id in set(b_ids):
                links[a_id, b_id] += a_ids.count(a_id) * b_ids.count(b_id)
    return links


def expected_link_counts(rows):
    counts = Counter(pair for _, text in rows for pair in expected_token_links(text))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return counts, {
        pair for pair, count in counts.items() if count == max_counts[pair[0]]
    }


def expected_alignment_scores(rows, corpus):
    counts, best_pairs = expected_link_counts(corpus)
    for doc_id, text in rows:
        groups, links = expected_token_groups(text), expected_token_links(text)
        sizes = (
            sum(len(a_ids) for a_ids, _ in groups),
            sum(len(b_ids) for _, b_ids in groups),
            len(groups),
        )
        count_sum = sum(counts[pair] * n_links for pair, n_links in links.items())
        yield doc_id, *sizes, links.total(), sum(
            n_links for pair, n_links in links.items() if pair in best_pairs
        ), count_sum


def serialize_token_groups(text):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group)
        for group in expected_token_groups(text)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(["a", "b", "ab", "ab"]), max_size=150), st.integers(1, 200)
)
def test_shared_ends_match_set_intersection(boundary_labels, lane_tokens):
    a_ends, b_ends = (
        np.flatnonzero([side in label for label in [*boundary_labels, "ab"]]) + 1
        for side in "ab"
    )
    expected = np.intersect1d(a_ends, b_ends, return_indices=True)[1:]
    np.testing.assert_array_equal(
        diagonals.find_shared_ends(a_ends, b_ends, lane_tokens), expected
    )


def test_long_run_needs_few_probes_and_offsetting_mismatches_are_not_skipped():
    class ProbeCountingArray(np.ndarray):
        def take(self, *args, **kwargs):
            probes.append(1)
            return np.asarray(self).take(*args, **kwargs)

    probes = []
    a_ends = np.delete(np.arange(1, 100_000), 70_000)
    b_ends = np.delete(np.arange(1, 100_000), 70_002)
    a_indices, _ = diagonals.find_shared_ends(
        a_ends.view(ProbeCountingArray), b_ends, lane_tokens=10**6
    )
    np.testing.assert_array_equal(a_ends[a_indices], np.intersect1d(a_ends, b_ends))
    assert len(probes) < 40


def test_per_word_encoding_matches_full_text_encoding(spark):
    byte_level, sentencepiece = (
        ByteTokenizer(spark, vocabulary_path(name)) for name in VOCABULARY_FILES
    )

    @settings(deadline=None, database=None, max_examples=300)
    @given(st.text(" \n\r\t.,'abest1é\xa0　;}", min_size=1) | st.text(min_size=1))
    def assert_matches_reference(text):
        prefixed_text = pa.array([f" {text}"]).cast(pa.large_binary())
        a_encoding = byte_level(prefixed_text)
        b_encoding = sentencepiece(prefixed_text)
        assert a_encoding.is_faithful[0] and b_encoding.is_faithful[0] == (
            "▁" not in text
        )
        assert (
            a_encoding.ids.tolist()
            == load_reference_tokenizers()[0]
            .encode(f" {text}", add_special_tokens=False)
            .ids
        )
        assert "▁" in text or b_encoding.ids.tolist() == load_reference_tokenizers()[
            1
        ].encode(text)

    assert_matches_reference()
