"""Tests that ball-tree search matches brute-force search while scoring far fewer pairs."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendspark.llm import queries, vector_search
from spendspark.llm.ball_tree import NO_RESULT, BallTree, TopKSearch
from spendspark.llm.vector_search import build_index
from tests.llm.texts import make_embeddings_df


def brute_force_top_k(query_rows, items, k, skip_own_id):
    def drop_null_rows(rows):
        return [row for row in rows if None not in row and None not in row[1]]

    for query_id, query in drop_null_rows(query_rows):
        candidates = [
            item
            for item in drop_null_rows(items)
            if not skip_own_id or item[0] != query_id
        ]
        ranked = sorted(
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


def make_clustered_vectors(seed, n_points, n_clusters=20, n_dims=8):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-1000, 1000, (n_clusters, n_dims))
    return centres[rng.integers(n_clusters, size=n_points)] + rng.integers(
        -30, 30, (n_points, n_dims)
    )


def empty_search_state(n_queries):
    return np.full(n_queries, NO_RESULT), np.full(n_queries, NO_RESULT)


def make_queries_df(rows):
    return make_embeddings_df(rows).withColumnRenamed("vec_id", "query_id")


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.integers(-3, 3)] * 3), min_size=1, max_size=70),
    st.integers(1, 6),
    st.integers(1, 5),
    st.sampled_from([1, 400_000_001]),
)
def test_single_tree_handles_ties_and_scores_beyond_double_precision(
    vectors, k, leaf_size, scale
):
    points = np.array(vectors) * scale + 1
    ids = np.random.default_rng(k).permutation(len(vectors)) - 5
    tree = BallTree.from_bytes(BallTree.build(ids, points, leaf_size).to_bytes())
    query_indices, neighbour_ids, scores = TopKSearch(
        tree, points, k, empty_search_state(len(ids)), own_ids=ids
    ).run()
    items = list(zip(ids.tolist(), points.tolist(), strict=True))
    expected = [
        (query_id, *hit)
        for query_id, _, *hit in brute_force_top_k(items, items, k, skip_own_id=True)
    ]
    assert list(zip(ids[query_indices], neighbour_ids, scores, strict=True)) == expected


def test_bounds_prune_candidates_and_shared_kth_score_prunes_more():
    points = make_clustered_vectors(1, 20_000)
    tree = BallTree.build(np.arange(len(points)), points, 32)
    query_vectors = points[:200]
    baseline_search = TopKSearch(tree, query_vectors, 5, empty_search_state(200))
    baseline_search.run()
    seeded_search = TopKSearch(
        tree,
        query_vectors,
        5,
        (baseline_search.scores[:, 0] + 100_000, baseline_search.ids[:, 0]),
    )
    assert len(seeded_search.run()[0]) == 0
    assert (
        2 * seeded_search.n_scored
        < baseline_search.n_scored
        < 0.15 * len(query_vectors) * len(points)
    )


def test_duplicate_vectors_are_pruned_by_id():
    points = np.tile([3, -2, 7], (4096, 1))
    search = TopKSearch(
        BallTree.build(np.arange(4096)[::-1], points, 16),
        points[:1],
        5,
        empty_search_state(1),
    )
    assert search.run()[1].tolist() == [0, 1, 2, 3, 4] and search.n_scored == 16


def test_raises_when_scores_could_overflow():
    points = np.full((1, 2), 2**31)
    with pytest.raises(OverflowError):
        TopKSearch(
            BallTree.build(np.arange(1), points, 1), points, 1, empty_search_state(1)
        )


def count_visits(routed_df, visit_counts):
    visit_counts.append(routed_df.selectExpr("sum(size(cells))").first()[0])
    return routed_df


@pytest.mark.parametrize(
    ("items", "asked"), [([], [(1, [1])]), ([(1, [1])], []), ([(1, [])], [(1, [])])]
)
def test_empty_inputs_return_no_results(tmp_path, items, asked):
    index = vector_search.build_index(
        make_embeddings_df(items), str(tmp_path / "index")
    )
    assert index.search(make_queries_df(asked), 5, skip_own_id=True).collect() == []
