"""Aligned token groups for a batch of documents within a task, with their links and serialization format.

A document is serialized as *codes*, little-endian 32-bit integers. Each group stores the ids of tokenizer A
followed by the bitwise complements (``~id``) of those of B, so a group ends where the sign turns non-negative.
"""

from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendspark.llm.corpus import lengths_to_offsets, to_binary_array, flatten_to_bytes
from spendspark.llm.exchange import run_start_mask

CODE_DTYPE = np.dtype("<i4")

# An id pair is packed as ``a_id << ID_BITS | b_id``. The remaining bits of a long hold the document index in a slice.
ID_BITS = 20
_DOC_BITS = 63 - 2 * ID_BITS

# In groups with more links than this, ids are deduplicated before pairing and weighted by their counts.
_MAX_EXPANDED_LINKS = 256


class TokenLinks(NamedTuple):
    """Link ``occurrences`` per id ``pair`` and ``doc``, sorted by pair and then by document."""

    pair: np.ndarray
    doc: np.ndarray
    occurrences: np.ndarray


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of values per key. Fastest when the keys form sorted runs."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(run_start_mask(keys[order]))
    return keys[order[starts]], np.add.reduceat(values[order], starts)


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


@lru_cache(maxsize=1)
def _build_id_strings(n_ids: int) -> pa.LargeBinaryArray:
    return pa.array(
        [f"{token_id}{delimiter}" for token_id in range(n_ids) for delimiter in ",|;"],
        pa.large_binary(),
    )


@dataclass(frozen=True)
class TokenGroups:
    """Flat token id arrays for A and B, with offsets to each group's first tokens and each document's first group."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_bounds: np.ndarray
    b_bounds: np.ndarray
    doc_bounds: np.ndarray

    @classmethod
    def from_codes(cls, serialized: pa.Array) -> "TokenGroups":
        data, offsets = flatten_to_bytes(serialized)
        codes = data.view(CODE_DTYPE)
        is_b = codes < 0
        run_bounds = np.append(np.flatnonzero(run_start_mask(is_b)), len(codes))
        run_lengths = np.diff(run_bounds)
        doc_bounds = np.searchsorted(run_bounds, offsets // CODE_DTYPE.itemsize) // 2
        token_ids = codes.compress(~is_b), ~codes.compress(is_b)
        return cls(
            *token_ids,
            lengths_to_offsets(run_lengths[0::2]),
            lengths_to_offsets(run_lengths[1::2]),
            doc_bounds,
        )

    def to_codes(self) -> pa.LargeBinaryArray:
        if max(self.a_ids.max(initial=0), self.b_ids.max(initial=0)) >> ID_BITS:
            raise ValueError(f"token ids must be under {1 << ID_BITS}")
        codes = np.empty(len(self.a_ids) + len(self.b_ids), CODE_DTYPE)
        codes[
            np.arange(len(self.a_ids))
            + np.repeat(self.b_bounds[:-1], np.diff(self.a_bounds))
        ] = self.a_ids
        codes[
            np.arange(len(self.b_ids))
            + np.repeat(self.a_bounds[1:], np.diff(self.b_bounds))
        ] = ~self.b_ids
        return to_binary_array(
            codes, self.a_bounds[self.doc_bounds] + self.b_bounds[self.doc_bounds]
        )

    def links(self) -> TokenLinks:
        """Count the links in each document: the cross product of the A and B tokens within each group.

        In a long run of one character, the two tokenizers may never share a token boundary. Such a group
        has a very large number of links but few distinct ones, so only the distinct links are enumerated.
        """
        a_sizes = np.diff(self.a_bounds)
        b_sizes = np.diff(self.b_bounds)
        is_large = a_sizes * b_sizes > _MAX_EXPANDED_LINKS
        doc_idx = np.repeat(
            np.arange(len(self.doc_bounds) - 1), np.diff(self.a_bounds[self.doc_bounds])
        )
        a_keys = self.a_ids.astype(np.int64) << (ID_BITS + _DOC_BITS) | doc_idx
        b_keys = self.b_ids.astype(np.int64) << _DOC_BITS
        fanout = np.repeat(np.where(is_large, 0, b_sizes), a_sizes)
        keys = (
            np.repeat(a_keys, fanout)
            | b_keys[_concat_ranges(np.repeat(self.b_bounds[:-1], a_sizes), fanout)]
        )
        partial_counts = [np.unique(keys, return_counts=True)]
        for group in np.flatnonzero(is_large):
            a_unique, a_counts = np.unique(
                a_keys[self.a_bounds[group] : self.a_bounds[group + 1]],
                return_counts=True,
            )
            b_unique, b_counts = np.unique(
                b_keys[self.b_bounds[group] : self.b_bounds[group + 1]],
                return_counts=True,
            )
            partial_counts.append(
                (
                    np.bitwise_or.outer(a_unique, b_unique).ravel(),
                    np.outer(a_counts, b_counts).ravel(),
                )
            )
        keys, occurrences = (
            sum_by_key(*map(np.concatenate, zip(*partial_counts, strict=True)))
            if partial_counts[1:]
            else partial_counts[0]
        )
        return TokenLinks(keys >> _DOC_BITS, keys & (1 << _DOC_BITS) - 1, occurrences)


def format_alignment_codes(serialized: pa.Array) -> pa.LargeBinaryArray:
    """Format each document's codes as text such as ``a1,a2|b1;a3|b2,b3``."""
    data, offsets = flatten_to_bytes(serialized)
    codes = data.view(CODE_DTYPE)
    is_b = codes < 0
    ids = codes ^ codes >> 31
    delimiter_idx = np.roll(run_start_mask(is_b), -1) * (1 + is_b.view(np.uint8))
    text, text_offsets = flatten_to_bytes(
        _build_id_strings(1 << max(int(ids.max(initial=0)).bit_length(), 16)).take(
            3 * ids + delimiter_idx
        )
    )
    return pc.binary_slice(
        to_binary_array(text, text_offsets[offsets // CODE_DTYPE.itemsize]), 0, -1
    )
