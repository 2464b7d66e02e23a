"""Convert documents to sets of hashed word shingles."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from spendspark.llm.exchange import run_start_mask, splitmix64_mix

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offset into it, with the total word count as the last offset."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.large_binary())
    encoded = words.dictionary_encode()
    unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    non_empty_indices = np.flatnonzero(pc.binary_length(words).to_numpy())
    return hashes[encoded.indices.to_numpy()[non_empty_indices]], np.searchsorted(
        non_empty_indices, word_lists.offsets.to_numpy()
    )


def _rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    n_windows = max(len(hashes) - width + 1, 0) if width else 0
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        combined = combined * _HASH_MULTIPLIER + hashes[offset : offset + n_windows]
    return splitmix64_mix(combined)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than
    ``width`` words yields a single shingle, and a text with no words yields none.
    """
    word_hashes, offsets = _hash_words(texts)
    shingles = _rolling_hashes(word_hashes, width)
    shingle_sets = []
    for start, end in pairwise(offsets.tolist()):
        if end - start < width:
            shingle_sets.append(_rolling_hashes(word_hashes[start:end], end - start))
        else:
            doc_shingles = np.sort(shingles[start : end - width + 1])
            shingle_sets.append(doc_shingles[run_start_mask(doc_shingles)])
    return shingle_sets
