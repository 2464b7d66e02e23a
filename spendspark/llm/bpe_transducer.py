"""State machines for the byte-level BPE codec: a bytes-to-tokens transducer and a streaming UTF-8 decoder."""

from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise
from os.path import commonprefix

# A candidate tokenization of the input so far: the completed token ids and the prefix of the next token.
_Run = tuple[tuple[int, ...], bytes]


class MergeTransducer:
    """Deterministic transducer that applies ranked BPE merges, reading bytes and emitting token ids.

    A token sequence is a valid BPE encoding if and only if each adjacent pair is the BPE encoding of its
    own bytes (Berglund and van der Merwe, 2023). A nondeterministic automaton can therefore guess token
    boundaries and validate each token against the previous one. Each state here is the set of that automaton's
    active runs. Tokens common to all runs are emitted immediately, so only a few tokens are buffered.

    States are built lazily, and the cache is cleared once it holds ``max_moves`` transitions.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_moves: int = 300_000):
        self._ranks, self._max_moves = ranks, max_moves
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._beginnings = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._stay_apart = lru_cache(maxsize=1 << 16)(self._survive_merging)
        self._moves: dict[int, tuple[int, tuple[int, ...]]] = {}
        self._forget()

    def encode(self, piece: bytes) -> list[int]:
        """Return the token ids for one piece of text. A piece in the vocabulary maps directly to its id."""
        if (token_id := self._ranks.get(piece)) is not None:
            return [token_id]
        transitions, state, ids = self._moves, 0, []
        for byte in piece:
            state, emitted = transitions.get(state << 8 | byte) or self._add_move(
                state, byte
            )
            ids += emitted
        ids += self._endings[state]
        return ids

    def _forget(self) -> None:
        self._moves.clear()
        self._runs: list[tuple[_Run, ...]] = [()]
        self._endings: list[tuple[int, ...]] = [()]
        self._numbers = {(): 0}

    def _add_move(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        symbol = bytes([byte])
        runs = [
            (ids, prefix + symbol)
            for ids, prefix in self._runs[state]
            if prefix + symbol in self._beginnings
        ]
        runs.append((self._endings[state], symbol))
        emitted = commonprefix([ids for ids, _ in runs])
        pending_runs = tuple((ids[len(emitted) :], prefix) for ids, prefix in runs)
        if len(self._moves) >= self._max_moves:
            self._forget()
            return self._state_of(pending_runs), emitted
        transition = self._moves[state << 8 | byte] = (
            self._state_of(pending_runs),
            emitted,
        )
        return transition

    def _state_of(self, runs: tuple[_Run, ...]) -> int:
        """Return the state id for ``runs``. For a new state, also store the output of its only accepting run."""
        if runs not in self._numbers:
            candidates = (
                (*completed, self._ranks[prefix])
                for completed, prefix in runs
                if prefix in self._ranks
            )
            self._endings.append(
                next(ids for ids in candidates if self._stay_apart(ids[-2:]))
            )
            self._numbers[runs] = len(self._runs)
            self._runs.append(runs)
        return self._numbers[runs]

    def _survive_merging(self, ids: tuple[int, ...]) -> bool:
        """Check that merging these tokens' bytes (lowest rank first, then leftmost) reproduces the same tokens."""
        tokens = [self._tokens[rank] for rank in ids]
        parts = [bytes([byte]) for token in tokens for byte in token]
        while merges := [
            (self._ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in self._ranks
        ]:
            _, i = min(merges)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == tokens


# Valid second-byte ranges for the UTF-8 lead bytes that restrict them (RFC 3629).
_SECOND_BYTES = {
    0xE0: range(0xA0, 0xC0),
    0xED: range(0x80, 0xA0),
    0xF0: range(0x90, 0xC0),
    0xF4: range(0x80, 0x90),
}
_CONTINUATION_BYTES = range(0x80, 0xC0)


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder that buffers incomplete sequences, since a token may end mid-character.

    Invalid bytes are replaced with U+FFFD, exactly as if the whole stream were decoded at once.
    """

    def __init__(self):
        self._waiting = b""

    def feed(self, data: bytes) -> str:
        """Consume ``data`` and return the characters it completes."""
        data = self._waiting + data
        # Track how many bytes are missing and which values are valid next. A character has at most four
        # bytes, so scanning the last three is enough.
        n_missing = 0
        expected = _CONTINUATION_BYTES
        char_start = 0
        for pos in range(max(len(data) - 3, 0), len(data)):
            byte = data[pos]
            if n_missing and byte in expected:
                n_missing = n_missing - 1
                expected = _CONTINUATION_BYTES
            else:
                n_missing = (
                    (byte >= 0xC2) + (byte >= 0xE0) + (byte >= 0xF0)
                    if byte <= 0xF4
                    else 0
                )
                expected = _SECOND_BYTES.get(byte, _CONTINUATION_BYTES)
                char_start = pos
        complete_end = char_start if n_missing else len(data)
        self._waiting = data[complete_end:]
        return data[:complete_end].decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer, returning U+FFFD for an incomplete character or an empty string otherwise."""
        pending, self._waiting = self._waiting, b""
        return pending.decode(errors="replace")
