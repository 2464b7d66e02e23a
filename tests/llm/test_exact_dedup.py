"""Tests that the hash index groups exactly the identical texts, regardless of hash collisions or duplicate counts."""

import hashlib
from collections import defaultdict

import pytest

from spendspark.llm import exact_dedup, queries
from tests.llm.texts import documents, make_edge_case_rows

ROWS = [
    (doc_id, "hot" if doc_id % 3 == 0 else f"text {doc_id % 200}")
    for doc_id in range(600)
]
ROWS += [
    (597, "hot"),
    (700, "Hot"),
    (701, "hot "),
    (702, "\xe9"),
    (703, "e\u0301"),
    *make_edge_case_rows(),
]


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0))):
        groups[row[1] or ""].append(row)
    return groups


def test_empty_input():
    assert exact_dedup.drop_copies(documents([])).collect() == []
