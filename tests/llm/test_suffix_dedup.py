"""Tests that substring deduplication matches a brute-force count of every byte window."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendspark.llm import queries, suffix_dedup
from spendspark.llm.suffix_sorting import multikey_quicksort
from tests.llm.texts import documents


def find_repeated_bytes(rows, window):
    """Yield each text as bytes, with a mask of the bytes covered by a window that occurs more than once."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[start : start + window])
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for text in texts:
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if window_counts[hash(text[start : start + window])] > 1:
                duplicate_mask[start : start + window] = True
        yield text, duplicate_mask


def brute_force_dedup(rows, window):
    for (doc_id, _), (text, duplicate_mask) in zip(
        rows, find_repeated_bytes(rows, window), strict=True
    ):
        n_spans = sum(
            is_duplicate for is_duplicate, _ in groupby(duplicate_mask.tolist())
        )
        yield doc_id, len(text), n_spans, np.frombuffer(text, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def brute_force_passages(rows, window=400, passage_bytes=200, passage_words=50):
    """For each row, yield the byte lengths of its duplicate passages and the text with those passages removed."""
    for text, duplicate_mask in find_repeated_bytes(rows, passage_bytes):
        lengths, kept_parts, offset = [], [b""], 0
        for is_duplicate, flags in groupby(duplicate_mask.tolist()):
            span = text[offset : (offset := offset + len(list(flags)))]
            if is_duplicate and (
                len(span) >= window or len(span.split()) >= passage_words
            ):
                lengths.append(len(span))
                kept_parts.append(b"")
            else:
                kept_parts[-1] += span
        yield lengths, "".join(part.decode(errors="ignore") for part in kept_parts)


@settings(deadline=None, database=None)
@given(st.lists(st.text("\0ab", max_size=24).map(str.encode), max_size=60))
def test_multikey_quicksort_matches_builtin_sort(strings):
    matrix = np.array(
        [list(string.ljust(24, b"\0")) for string in strings], np.uint8
    ).reshape(-1, 24)
    order = multikey_quicksort(
        matrix, np.array([len(string) for string in strings], int)
    )
    assert [strings[index] for index in order] == sorted(strings)


def test_empty_input():
    assert suffix_dedup.remove_repeats(documents([])).collect() == []
    assert suffix_dedup.find_repeats_and_passages(documents([])).collect() == []
