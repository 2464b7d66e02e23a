"""Per-shard ball tree for maximum inner product search (Ram and Gray, 2012).

For a query ``q``, no point in a ball with centre ``c`` and radius ``r`` scores more than ``q·c + |q| r``.
A node is pruned for a query when this upper bound cannot beat the query's current kth result.
"""

import heapq
import io
from dataclasses import dataclass

import numpy as np

from spendspark.llm.vectors import max_abs_entry

# Sentinel for the kth score and id of a query with fewer than k results so far. Every candidate outranks it.
NO_RESULT = -np.iinfo(np.int64).max

# Relative margin added to the bounds to absorb floating-point error. The scores themselves are exact.
_TOLERANCE = 1e-9


def score_upper_bounds(
    queries: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the integer score for each query (rows) and ball (columns)."""
    padded_radii = radii + _TOLERANCE * (radii + np.linalg.norm(centres, axis=1))
    return np.floor(
        queries @ centres.T
        + np.sqrt(np.einsum("ij,ij->i", queries, queries))[:, None] * padded_radii
    )


def _node_slice(node: int, n_points: int) -> slice:
    level = node.bit_length() - 1
    offset = node - (1 << level)
    return slice(offset * n_points >> level, (offset + 1) * n_points >> level)


@dataclass(frozen=True)
class BallTree:
    """An array-backed ball tree that stores points in leaf order, plus each node's centre, radius and minimum id.

    The root is node 1, and the children of node ``n`` are ``2 * n`` and ``2 * n + 1``.
    """

    ids: np.ndarray
    points: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    least_ids: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, points: np.ndarray, min_leaf_size: int
    ) -> "BallTree":
        """Build a tree from one or more points, splitting each node in half along the axis between two distant pivots.

        Splitting stops before a leaf would have fewer than ``min_leaf_size`` points.
        """
        n_leaves = 1 << max(len(ids) // min_leaf_size, 1).bit_length() - 1
        node_arrays = (
            np.zeros((2 * n_leaves, points.shape[1])),
            np.zeros(2 * n_leaves),
            np.zeros(2 * n_leaves, np.int64),
        )
        tree = cls(ids.copy(), points.copy(), *node_arrays)
        for node in range(1, 2 * n_leaves):
            span = _node_slice(node, len(ids))
            tree.centres[node] = tree.points[span].mean(axis=0)
            centred = tree.points[span] - tree.centres[node]
            squared_distances = np.einsum("ij,ij->i", centred, centred)
            tree.radii[node], tree.least_ids[node] = (
                np.sqrt(squared_distances.max()),
                tree.ids[span].min(),
            )
            if node < n_leaves:
                pivot_a = centred[squared_distances.argmax()]
                pivot_b = centred[
                    (squared_distances - 2 * (centred @ pivot_a)).argmax()
                ]
                order = np.lexsort((tree.ids[span], centred @ (pivot_a - pivot_b)))
                tree.ids[span], tree.points[span] = (
                    tree.ids[span][order],
                    tree.points[span][order],
                )
        return tree

    @classmethod
    def from_bytes(cls, data: bytes) -> "BallTree":
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @property
    def first_leaf(self) -> int:
        return len(self.radii) // 2


class TopKSearch:
    """Top-k search of one tree for a batch of queries, tracking each query's best ``scores`` and ``ids`` so far.

    Each result list is initialised with k copies of the query's kth result from other shards, so pruning starts
    immediately. A query's id in ``own_ids`` is excluded from its results. ``n_scored`` counts the inner products
    computed.
    """

    def __init__(
        self,
        tree: BallTree,
        queries: np.ndarray,
        k: int,
        kth_results: tuple[np.ndarray, np.ndarray],
        own_ids: np.ndarray | None = None,
    ):
        max_abs_score = (
            max_abs_entry(queries) * max_abs_entry(tree.points) * queries.shape[1]
        )
        if max_abs_score >= -NO_RESULT:
            raise OverflowError(
                "inner products of these vectors may not fit in 64 bits; quantise them more coarsely"
            )
        self._tree = tree
        self._own_ids = own_ids
        self._doubles = queries.astype(np.float64)
        # Matrix multiplication is much faster in float64 than in int64, and exact while every sum is below 2**53.
        self._factors = (
            self._doubles if max_abs_score < 1 << 53 else queries.astype(np.int64)
        )
        self._shared = tuple(values[:, None] for values in kth_results)
        self.scores, self.ids = (
            np.repeat(values, k, axis=1) for values in self._shared
        )
        self.n_scored = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of each result that outranks the kth result from other shards."""
        tree = self._tree
        all_rows = np.arange(len(self.scores))
        seed_leaves = np.zeros(len(all_rows), np.int64)
        self._descend(1, all_rows, seed_leaves)
        heap = [(0.0, 1, all_rows, self._bounds(slice(1, 2), all_rows)[:, 0])]
        while heap:
            _, node, rows, bounds = heapq.heappop(heap)
            rows = rows[
                _ranks_higher(
                    bounds,
                    tree.least_ids[node],
                    self.scores[rows, -1],
                    self.ids[rows, -1],
                )
            ]
            if node >= tree.first_leaf:
                self._score(node, rows[seed_leaves[rows] != node])
            elif len(rows):
                for child, bounds in enumerate(
                    self._bounds(slice(2 * node, 2 * node + 2), rows).T, 2 * node
                ):
                    heapq.heappush(heap, (-bounds.max(), child, rows, bounds))
        rows, ranks = np.nonzero(_ranks_higher(self.scores, self.ids, *self._shared))
        return rows, self.ids[rows, ranks], self.scores[rows, ranks]

    def _bounds(self, nodes: slice, rows: np.ndarray) -> np.ndarray:
        return score_upper_bounds(
            self._doubles[rows], self._tree.centres[nodes], self._tree.radii[nodes]
        )

    def _descend(self, node: int, rows: np.ndarray, seed_leaves: np.ndarray) -> None:
        """Seed each query's results by greedily following the child with the higher bound down to a leaf.

        This is done up front because the heap uses a single traversal order for the whole batch.
        """
        if node >= self._tree.first_leaf:
            seed_leaves[rows] = node
            self._score(node, rows)
        elif len(rows):
            bounds = self._bounds(slice(2 * node, 2 * node + 2), rows)
            can_improve = bounds.max(axis=1) >= self.scores[rows, -1]
            for branch in (0, 1):
                self._descend(
                    2 * node + branch,
                    rows[can_improve & (bounds.argmax(axis=1) == branch)],
                    seed_leaves,
                )

    def _score(self, leaf: int, rows: np.ndarray) -> None:
        span = _node_slice(leaf, len(self._tree.ids))
        scores = self._factors[rows] @ self._tree.points[span].T.astype(
            self._factors.dtype
        )
        self.n_scored += scores.size
        can_improve = scores.max(axis=1) >= self.scores[rows, -1]
        rows = rows[can_improve]
        scores = scores[can_improve].astype(np.int64)
        ids = np.tile(self._tree.ids[span], (len(rows), 1))
        if self._own_ids is not None:
            is_self_match = ids == self._own_ids[rows, None]
            scores[is_self_match] = ids[is_self_match] = NO_RESULT
        scores = np.hstack([self.scores[rows], scores])
        ids = np.hstack([self.ids[rows], ids])
        top_k = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.scores[rows], self.ids[rows] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(ids, top_k, 1)


def _ranks_higher(
    score: np.ndarray,
    point_id: np.ndarray,
    other_score: np.ndarray,
    other_id: np.ndarray,
) -> np.ndarray:
    return (score > other_score) | ((score == other_score) & (point_id < other_id))
