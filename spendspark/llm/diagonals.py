"""Find the token boundaries shared by two tokenizations of the same bytes by searching along diagonals.

While tokens match one to one, end offset ``i`` on one side equals end offset ``i + shift`` on the other.
A galloping search, which doubles its probe width, follows that diagonal to the first mismatch. The misaligned
group starting there is scanned token by token until the offsets realign, which gives the next shift.

Each probe compares every position in its range. Checking only the last is not enough, because the shifts of two
misaligned groups can cancel out. To vectorize with NumPy, the offsets are split into *lanes* that advance together.
"""

import numpy as np

_LANE_TOKENS = 64


def _lane_starts(
    a_ends: np.ndarray, b_ends: np.ndarray, lane_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each lane's first token index on both sides. Lanes start after sampled boundaries that both share."""
    a_idx = np.arange(lane_tokens - 1, len(a_ends) - 1, lane_tokens)
    b_idx = np.searchsorted(b_ends, a_ends[a_idx])
    is_shared = b_ends[b_idx] == a_ends[a_idx]
    return np.append(0, a_idx[is_shared] + 1), np.append(0, b_idx[is_shared] + 1)


def _find_run_ends(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    pos: np.ndarray,
    shift: np.ndarray,
    stop: np.ndarray,
) -> np.ndarray:
    """Return each lane's first index at or after ``pos`` that mismatches at its ``shift``, capped at ``stop``."""
    pos, active, width = pos.copy(), np.arange(len(pos)), 1
    while len(active):
        probe_idx = pos[active] + np.arange(width)[:, None]
        is_match = a_ends.take(probe_idx, mode="clip") == b_ends.take(
            probe_idx + shift[active], mode="clip"
        )
        n_matched = np.logical_and.accumulate(is_match).sum(axis=0)
        pos[active] += n_matched
        active = active[(n_matched == width) & (pos[active] < stop[active])]
        width = 2 * width
    return np.minimum(pos, stop)


def _find_group_ends(
    a_ends: np.ndarray, b_ends: np.ndarray, a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each lane, return the last token indices of the misaligned group starting at indices ``a`` and ``b``."""
    a, b, active = a.copy(), b.copy(), np.arange(len(a))
    delta = a_ends[a] - b_ends[b]
    while len(active):
        a[active] += delta < 0
        b[active] += delta > 0
        delta = a_ends[a[active]] - b_ends[b[active]]
        misaligned = np.flatnonzero(delta)
        active = active[misaligned]
        delta = delta[misaligned]
    return a, b


def find_shared_ends(
    a_ends: np.ndarray, b_ends: np.ndarray, lane_tokens: int = _LANE_TOKENS
) -> tuple[np.ndarray, ...]:
    """Return the indices into ``a_ends`` and ``b_ends`` of the offsets present in both.

    Both arrays must be strictly increasing and end with the same offset.
    """
    # Difference arrays: each misaligned group adds 1 at its first token and subtracts 1 at its last.
    a_diffs = np.zeros(len(a_ends), np.int8)
    b_diffs = np.zeros(len(b_ends), np.int8)
    pos, b_starts = _lane_starts(a_ends, b_ends, lane_tokens)
    shift = b_starts - pos
    stop = np.append(pos[1:], len(a_ends))
    while len(a_ends) and len(pos):
        pos = _find_run_ends(a_ends, b_ends, pos, shift, stop)
        active = np.flatnonzero(pos < stop)
        pos = pos[active]
        shift = shift[active]
        stop = stop[active]
        a_last, b_last = _find_group_ends(a_ends, b_ends, pos, pos + shift)
        for diffs, first, last in (
            (a_diffs, pos, a_last),
            (b_diffs, pos + shift, b_last),
        ):
            diffs[first] += 1
            diffs[last] -= 1
        pos, shift = a_last + 1, b_last - a_last
    return tuple(
        np.flatnonzero(np.cumsum(diffs, dtype=np.int8) == 0)
        for diffs in (a_diffs, b_diffs)
    )
