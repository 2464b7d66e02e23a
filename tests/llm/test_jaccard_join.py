"""Tests that the metric-space similarity join matches a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from spendspark.llm import jaccard_join, queries
from spendspark.llm.voronoi import SetLinkGraph
from tests.llm.texts import documents


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    ) - {()}


def meets_jaccard_threshold(left, right, percent=75):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if component_ids[src] != component_ids[dst]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def brute_force_clusters(rows, width=5):
    shingled_rows = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    rows_with_id = [row for row in shingled_rows if row[0] is not None]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(rows_with_id, 2)
        if meets_jaccard_threshold(left, right)
    ]
    component_ids = connected_components(dict(rows_with_id), edges)
    return [
        (doc_id, len(shingle_set), component_ids.get(doc_id))
        for doc_id, shingle_set in shingled_rows
    ]


def make_clustered_sets(seed, n_sets, n_clusters, universe_size):
    rng = random.Random(seed)
    centres = [
        frozenset(rng.sample(range(universe_size), 14)) for _ in range(n_clusters)
    ]
    return [
        rng.choice(centres) ^ set(rng.sample(range(universe_size), rng.randrange(6)))
        for _ in range(n_sets)
    ]


@pytest.mark.parametrize("seed", range(12))
def test_region_join_matches_brute_force(seed):
    sets = make_clustered_sets(seed, 150, 1 + seed, 60)
    percent = (60, 75, 90)[seed % 3]
    expected_edges = {
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if meets_jaccard_threshold(sets[a], sets[b], percent)
    }
    full_graph, spanning_graph = (
        SetLinkGraph([np.array([*members]) for members in sets], percent, spanning_only)
        for spanning_only in (False, True)
    )
    full_graph.join(np.arange(len(sets)))
    spanning_graph.join(np.arange(len(sets)))
    assert full_graph.links == expected_edges
    assert connected_components(
        range(len(sets)), spanning_graph.links
    ) == connected_components(range(len(sets)), expected_edges)


def test_empty_input():
    assert jaccard_join.find_duplicate_components(documents([])).collect() == []
