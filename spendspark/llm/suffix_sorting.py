"""Select, sort and compare suffixes within a task. Strings are stored as zero-padded rows of a byte matrix."""

import numpy as np

from spendspark.llm.corpus import lengths_to_offsets

WORD_BYTES = 8

# A matrix of padded strings and their unpadded lengths.
Strings = tuple[np.ndarray, np.ndarray]

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def find_window_minimizers(data: np.ndarray, window: int, kmer_size: int) -> np.ndarray:
    """Return the position of the leftmost k-mer with the smallest hash in each ``window`` of bytes.

    These are the minimizers of Roberts et al. (2004). Selection depends only on the window's content,
    so equal windows have their anchors at equal offsets. ``kmer_size`` must be a power of two.
    """
    if len(data) < window:
        return np.zeros(0, np.uint32)
    hashes, width = data.astype(np.uint32), 1
    while width < kmer_size:
        hashes = hashes[:-width] * _HASH_MULTIPLIER + hashes[width:]
        hashes ^= hashes >> np.uint32(15)
        width *= 2
    minima = (
        np.stack(
            [np.arange(len(hashes), dtype="<u4"), hashes * _HASH_MULTIPLIER], axis=1
        )
        .view("<u8")
        .ravel()
    )
    kmers_per_window = window - kmer_size + 1
    width = 1
    while width < kmers_per_window:
        step = min(width, kmers_per_window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima.astype(np.uint32)


def multikey_quicksort(strings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices that sort the strings, using multikey quicksort (Bentley and Sedgewick, 1997).

    Each range is partitioned three ways on one word of a pivot, and only the equal partition advances to
    the next word. Each iteration is vectorized over all unsorted ranges. The length is appended as the
    last word, so a string sorts before the same string extended with zero bytes.
    """
    words = np.column_stack(
        [np.ascontiguousarray(strings).view(">u8"), lengths.astype(np.uint64)]
    )
    order = np.arange(len(words))
    rng = np.random.default_rng(0)
    start = np.array([0])
    size = np.array([len(words)])
    depth = np.array([0])
    while (is_unsorted := (size > 1) & (depth < words.shape[1])).any():
        start = start[is_unsorted]
        size = size[is_unsorted]
        depth = depth[is_unsorted]
        offsets = lengths_to_offsets(size)[:-1]
        range_ids = np.repeat(np.arange(len(size)), size)
        positions = np.arange(len(range_ids)) + (start - offsets)[range_ids]
        rows = order[positions]
        word = words[rows, depth[range_ids]]
        pivot = word[offsets + rng.integers(size)][range_ids]
        next_starts, next_sizes = [], []
        for mask in (word < pivot, word == pivot, word > pivot):
            prefix_sums = lengths_to_offsets(mask)
            order[
                ((start - prefix_sums[offsets])[range_ids] + prefix_sums[:-1])[mask]
            ] = rows[mask]
            next_starts.append(start)
            next_sizes.append(prefix_sums[offsets + size] - prefix_sums[offsets])
            start = start + next_sizes[-1]
        start = np.concatenate(next_starts)
        size = np.concatenate(next_sizes)
        depth = np.concatenate([depth, depth + 1, depth])
    return order


def common_prefix_lengths(strings: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return row-wise common prefix lengths, including padding. ``others`` may be a matrix or a single string."""
    mismatches = strings != others
    return np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), strings.shape[1])


class SuffixArray:
    """A suffix array with its longest common prefix (LCP) array."""

    def __init__(self, strings: np.ndarray, lengths: np.ndarray):
        order = multikey_quicksort(strings, lengths)
        strings, lengths = strings[order], lengths[order]
        lcp = np.minimum(
            common_prefix_lengths(strings[1:], strings[:-1]),
            np.minimum(lengths[1:], lengths[:-1]),
        )
        self._shared = np.concatenate([[0], lcp, [0]])
        self._ranks = np.argsort(order)

    def longest_matches(self) -> np.ndarray:
        """Return the length of the longest prefix that each string shares with any other."""
        return np.maximum(self._shared[self._ranks], self._shared[self._ranks + 1])

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return an equivalence class id per string. Ids are equal iff the strings share a prefix of this length."""
        return np.cumsum(self._shared < prefix_length)[self._ranks]


def compute_match_extents(
    before: Strings, after: Strings, window: int, kmer_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far windows shared with another suffix extend to the left and right of each anchor.

    ``after`` holds the suffixes and ``before`` their preceding bytes, reversed. Two suffixes share the
    window starting ``s`` bytes before their anchors if they match on ``s`` bytes before and
    ``window - s`` bytes after. Both extents are 0 for a suffix with no shared window.
    """

    def build_suffix_array(strings: Strings, rows: np.ndarray) -> SuffixArray:
        return SuffixArray(*(array[rows] for array in strings))

    forward_lcp = SuffixArray(*after).longest_matches()
    candidates = np.flatnonzero(forward_lcp >= kmer_size)
    candidates = candidates[
        forward_lcp[candidates]
        + build_suffix_array(before, candidates).longest_matches()
        >= window
    ]
    backward_sa = build_suffix_array(before, candidates)
    forward_sa = build_suffix_array(after, candidates)
    left_extent, right_extent = np.zeros((2, len(forward_lcp)), np.int64)
    for n_before in range(window - kmer_size + 1 if len(candidates) else 0):
        window_ids = backward_sa.classes(n_before) * (
            len(candidates) + 1
        ) + forward_sa.classes(window - n_before)
        _, inverse, counts = np.unique(
            window_ids, return_inverse=True, return_counts=True
        )
        match_idx = candidates[counts[inverse] > 1]
        left_extent[match_idx], right_extent[match_idx] = n_before, np.maximum(
            right_extent[match_idx], window - n_before
        )
    return left_extent, right_extent
