"""Word-level tokenization cache, so that an expensive encoder processes each distinct word only about once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendspark.llm.corpus import to_binary_array, flatten_to_bytes

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# The second-to-last bytes of the multi-byte whitespace characters in UTF-8.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]

# Covers every kind of boundary that ``split_words`` splits on, next to characters that tokenizers tend to merge.
_PROBE_TEXT = (
    "It's one, two.three,four.\n\nFive 67 é  (x)\n y ,z...'t 8 9 漢字 of the \n"
)


def split_words(texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split texts into a flat array of words, and return it with each text's start offset and the final end offset.

    A word starts at a space or newline that follows a visible character, or at a full stop or comma
    that follows a letter from a to z.
    """
    data, text_offsets = flatten_to_bytes(texts)
    prev_bytes, next_bytes = data[:-1], data[1:]
    word_ends = np.flatnonzero(
        ((next_bytes == ord(" ")) | (next_bytes == ord("\n"))) & (prev_bytes > ord(" "))
    )
    word_ends = word_ends[
        (data[word_ends] < 0x80) | ~np.isin(data[word_ends - 1], _UNICODE_SPACE_BYTES)
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        ((next_bytes == ord(".")) | (next_bytes == ord(",")))
        & (prev_bytes >= ord("a"))
        & (prev_bytes <= ord("z"))
    )
    is_boundary[word_ends + 1] = is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )


def _as_unsplit_texts(texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    return texts.cast(pa.large_binary()), np.arange(len(texts) + 1)


def _decode_words(words: pa.LargeBinaryArray) -> list[str]:
    return [
        word.decode(errors="replace") for word in words.to_numpy(zero_copy_only=False)
    ]


class WordCache:
    """Tokenizes texts with ``encode``, caching the token ids of each word.

    Typical tokenizers never merge characters across ``split_words`` boundaries, so a text's ids are the
    concatenation of its words' ids. If a probe text shows otherwise, the encoder is given whole texts instead.
    """

    def __init__(
        self, encode: Callable[[list[str]], pa.ListArray], max_bytes: int = 48 << 20
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._words = pa.array([], pa.large_binary())
        self._codes = pa.array([], TOKEN_IDS_TYPE)
        per_word_ids = encode(
            _decode_words(split_words(pa.array([_PROBE_TEXT]))[0])
        ).flatten()
        self._cut = (
            split_words
            if per_word_ids == encode([_PROBE_TEXT]).flatten()
            else _as_unsplit_texts
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, with each text's start offset and the final end offset."""
        words, text_offsets = self._cut(texts)
        dict_encoded = words.dictionary_encode()
        token_ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[
            text_offsets
        ].astype(np.int64)

    def _look_up(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        # Frequent words are cached early, so evict the newer half when the cache is full.
        while (
            len(self._words)
            and self._words.nbytes + self._codes.nbytes > self._max_bytes
        ):
            self._words, self._codes = (
                self._words[: len(self._words) // 2],
                self._codes[: len(self._words) // 2],
            )
        query_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[query_indices[query_indices >= 0]] = np.flatnonzero(
            query_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = words.take(misses)
            self._codes = pa.concat_arrays(
                [self._codes, self._encode(_decode_words(new_words))]
            )
            self._words = pa.concat_arrays([self._words, new_words])
        return self._codes.take(cache_indices)
