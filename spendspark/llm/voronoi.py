"""Set similarity join of one region within a task, using recursive Voronoi partitioning (Jacox and Samet, 2008).

Jaccard distance (one minus the similarity) is a metric. So if two sets are within ``radius`` of each other,
their distances to any pivot differ by at most ``radius``; and if they have different nearest pivots, each is
at most ``2 * radius`` further from the other's pivot than from its own.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from spendspark.llm.corpus import lengths_to_offsets

NUM_PIVOTS = 8

# Only partition further if at most this fraction of the candidate pairs remains.
MAX_SPLIT_RATIO = 0.7

# Widen the windows to absorb floating-point error. The final similarity check uses integer arithmetic.
_TOLERANCE = 1e-9


def similarity_to_radius(percent: int) -> float:
    """Convert a similarity threshold in percent to the maximum Jaccard distance between linked sets."""
    return 1 - percent / 100 + _TOLERANCE


def compute_cell_membership(distances: np.ndarray, radius: float) -> np.ndarray:
    """Return a boolean matrix marking which sets (rows) belong to which pivots' cells (columns).

    Each set is assigned to its nearest pivot and replicated to every earlier cell whose window contains it,
    so every similar pair is compared in the earlier of its two assigned cells.
    """
    in_window = distances - distances.min(axis=1, keepdims=True) <= 2 * radius
    return in_window & (
        np.arange(distances.shape[1]) <= distances.argmin(axis=1)[:, None]
    )


class SetLinkGraph:
    """Similarity graph over non-empty sets, identified by index, holding the links found so far.

    With ``spanning``, already connected sets are not compared again, and the links form a spanning forest.
    Sets that share a non-None label in ``known`` start in the same connected component.
    """

    def __init__(
        self,
        sets: Sequence[np.ndarray],
        percent: int,
        spanning: bool,
        known: Sequence[object] = (),
    ):
        encoded = pa.array(np.concatenate(sets)).dictionary_encode()
        self._sizes = np.array([len(elements) for elements in sets])
        self._sets = np.split(
            encoded.indices.to_numpy().astype(np.intp),
            lengths_to_offsets(self._sizes)[1:-1],
        )
        self._marks = np.zeros(len(encoded.dictionary), bool)
        self._percent = percent
        self._radius = similarity_to_radius(percent)
        self._spanning = spanning
        self.links: set[tuple[int, int]] = set()
        self.classes = np.arange(len(sets))
        first_index_by_label = {}
        for index, label in enumerate(known):
            if label is not None:
                self.classes[index] = first_index_by_label.setdefault(label, index)

    def measure(self, pivot: int, members: np.ndarray) -> np.ndarray:
        """Return each member's Jaccard distance from ``pivot``, linking those that meet the similarity threshold."""
        if not len(members):
            return np.zeros(0)
        self._marks[self._sets[pivot]] = True
        in_pivot = self._marks[
            np.concatenate([self._sets[member] for member in members])
        ]
        self._marks[self._sets[pivot]] = False
        intersection_sizes = np.add.reduceat(
            in_pivot, lengths_to_offsets(self._sizes[members])[:-1], dtype=np.int64
        )
        union_sizes = self._sizes[members] + self._sizes[pivot] - intersection_sizes
        for member in members[
            100 * intersection_sizes >= self._percent * union_sizes
        ].tolist():
            if self.classes[member] != self.classes[pivot]:
                self.links.add((min(pivot, member), max(pivot, member)))
                if self._spanning:
                    self.classes[self.classes == self.classes[member]] = self.classes[
                        pivot
                    ]
        return 1 - intersection_sizes / union_sizes

    def join(self, members: np.ndarray) -> None:
        """Find links among ``members``, recursing into cells if that prunes enough pairs and scanning otherwise."""
        pivots = members[:NUM_PIVOTS].tolist()
        remaining = members[NUM_PIVOTS:]
        distances = np.zeros((len(remaining), len(pivots)))
        for i, pivot in enumerate(pivots):
            if (self.classes[members] == self.classes[pivot]).all():
                return
            distances[:, i] = self.measure(pivot, members[i + 1 :])[
                len(pivots) - i - 1 :
            ]
        if len(remaining) < 2:
            return
        cells = compute_cell_membership(distances, self._radius)
        if (cells.sum(axis=0) ** 2).sum() <= MAX_SPLIT_RATIO * len(remaining) ** 2:
            for cell in cells.T:
                self.join(remaining[cell])
            return
        for i, member in enumerate(remaining.tolist()):
            is_near = (np.abs(distances[i + 1 :] - distances[i]) <= self._radius).all(
                axis=1
            )
            candidates = remaining[i + 1 :]
            self.measure(
                member,
                candidates[
                    is_near & (self.classes[candidates] != self.classes[member])
                ],
            )
