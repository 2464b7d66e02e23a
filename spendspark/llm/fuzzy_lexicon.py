"""Fuzzy lexicon lookup using a Levenshtein automaton (Schulz and Mihov, 2002)."""

from collections.abc import Iterable, Sequence

# Allow one edit per this many letters of a term; fuzzy matching on shorter terms gives too many false positives.
LETTERS_PER_EDIT = 5

_MAX_TRANSITIONS = 200_000

# An automaton state: the (trie node, minimum edit count) pairs reachable from the input read so far.
_State = frozenset[tuple[int, int]]


def allowed_edits(term: str, max_edits: int) -> int:
    """Return the maximum Levenshtein distance at which a word still matches ``term``."""
    return min(len(term) // LETTERS_PER_EDIT, max_edits)


class FuzzyLexicon:
    """A fuzzy matcher that intersects a Levenshtein automaton with a trie of the terms.

    The DFA is built lazily as words are read, so matching costs one table lookup per letter regardless of
    the number of terms, and most words are rejected after a few letters.
    """

    def __init__(self, terms: Sequence[str], max_edits: int):
        self._children: list[dict[str, int]] = [{}]
        self._budgets = [max_edits]
        self._terms: dict[int, tuple[int, int]] = {}
        for term_index, term in enumerate(terms):
            self._insert(term, term_index, allowed_edits(term, max_edits))
        self._start = self._reached([(0, 0)])
        self._moves: dict[tuple[_State, str], _State] = {}
        self._states: dict[_State, _State] = {}

    def match(self, word: str) -> tuple[int, int] | None:
        """Return ``(edit distance, term index)`` for the closest match, or None. Ties go to the lowest index."""
        state = self._start
        for letter in word:
            next_state = self._moves.get((state, letter))
            state = self._add_move(state, letter) if next_state is None else next_state
            if not state:
                return None
        candidates = (
            (edits, *self._terms[node]) for node, edits in state if node in self._terms
        )
        return min(
            (
                (edits, term_index)
                for edits, term_index, edit_budget in candidates
                if edits <= edit_budget
            ),
            default=None,
        )

    def _insert(self, term: str, term_index: int, edit_budget: int) -> None:
        node = 0
        for letter in term:
            if letter not in self._children[node]:
                self._children[node][letter] = len(self._children)
                self._children.append({})
                self._budgets.append(0)
            node = self._children[node][letter]
            self._budgets[node] = max(self._budgets[node], edit_budget)
        self._terms.setdefault(node, (term_index, edit_budget))

    def _add_move(self, state: _State, letter: str) -> _State:
        if len(self._moves) >= _MAX_TRANSITIONS:
            self._moves.clear()
            self._states.clear()
        insertions = [(node, edits + 1) for node, edits in state]
        edges = [
            (label, child, edits)
            for node, edits in state
            for label, child in self._children[node].items()
        ]
        next_state = self._reached(
            insertions
            + [(child, edits + (label != letter)) for label, child, edits in edges]
        )
        self._moves[state, letter] = self._states.setdefault(next_state, next_state)
        return self._moves[state, letter]

    def _reached(self, positions: Iterable[tuple[int, int]]) -> _State:
        """Return the epsilon closure of ``positions`` under deletions from a term, within each node's edit budget."""
        min_edits, stack = {}, list(positions)
        while stack:
            node, edits = stack.pop()
            if edits < min_edits.get(node, self._budgets[node] + 1):
                min_edits[node] = edits
                if edits < self._budgets[node]:
                    stack += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        return frozenset(min_edits.items())
