"""Fuzzy matching of words against a set of terms by edit distance."""

from collections.abc import Iterable
from dataclasses import dataclass, field

_MAX_STATES = 200_000


def max_edit_distance(term: str) -> int:
    """Return the maximum edit distance for a term. Short terms must match exactly to avoid false positives."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


@dataclass(eq=False, slots=True)
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    term: str | None = None
    most_edits: int = 0
    """Maximum edit distance allowed by any term in this subtree."""


@dataclass(eq=False, slots=True)
class _State:
    edits: dict[_Node, int]
    """Levenshtein distance from the input consumed so far to each trie node that can still lead to a match."""
    match: tuple[int, str] | None
    following: dict[str, "_State"] = field(default_factory=dict)


class Lexicon:
    """Fuzzy matcher that intersects a trie of terms with their Levenshtein automata.

    The DFA is built lazily during matching, so most characters cost one dictionary lookup, and most words are
    rejected after a few characters.
    """

    def __init__(self, terms: Iterable[str]):
        self._root = _Node()
        for term in terms:
            path = [self._root]
            for char in term:
                path.append(path[-1].children.setdefault(char, _Node()))
            path[-1].term = term
            for node in path:
                node.most_edits = max(node.most_edits, max_edit_distance(term))
        self._forget_states()

    def match(self, word: str) -> tuple[int, str] | None:
        """Return ``(distance, term)`` for the closest term within its :func:`max_edit_distance`, or None.

        Ties are broken lexicographically.
        """
        if len(self._states) > _MAX_STATES:
            self._forget_states()
        state = self._start
        for char in word:
            state = state.following.get(char) or self._step(state, char)
            if not state.edits:
                return None
        return state.match

    def _forget_states(self) -> None:
        self._states: dict[frozenset, _State] = {}
        self._start = self._state([(self._root, 0)])

    def _step(self, state: _State, char: str) -> _State:
        """Compute and cache the transition on ``char``, treating it as an insertion, a match or a substitution."""
        positions = []
        for node, edits in state.edits.items():
            if edits < node.most_edits:
                positions.append((node, edits + 1))
                positions += (
                    (child, edits + (expected != char))
                    for expected, child in node.children.items()
                )
            elif char in node.children:
                positions.append((node.children[char], edits))
        state.following[char] = self._state(positions)
        return state.following[char]

    def _state(self, positions: list[tuple[_Node, int]]) -> _State:
        """Get or create the DFA state for ``positions`` and all positions reachable from them by deletions."""
        min_edits = {}
        while positions:
            node, edits = positions.pop()
            if edits < min_edits.get(node, node.most_edits + 1):
                min_edits[node] = edits
                if edits < node.most_edits:
                    positions += (
                        (child, edits + 1) for child in node.children.values()
                    )
        if (key := frozenset(min_edits.items())) not in self._states:
            terms = (
                (edits, node.term) for node, edits in min_edits.items() if node.term
            )
            matches = (
                (edits, term)
                for edits, term in terms
                if edits <= max_edit_distance(term)
            )
            self._states[key] = _State(min_edits, min(matches, default=None))
        return self._states[key]
