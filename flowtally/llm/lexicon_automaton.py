"""Words within a small edit distance of a lexicon, found by walking its trie.

The trie of the lexicon is intersected with the Levenshtein automaton of the word being read: a
state is the set of (trie node, edits spent) pairs still alive. States and their transitions are
worked out once, when first met, so a later word costs one dictionary lookup per letter and most
words die after two or three.
"""

from __future__ import annotations

from collections.abc import Iterable

_DEAD = 0
_MAX_STATES = 200_000


class LexiconAutomaton:
    """Matches words against entries of (term, is_stem, most_edits).

    A stem also matches every word that begins with it; its edits are counted over that beginning.
    """

    def __init__(self, entries: Iterable[tuple[str, bool, int]]):
        self._children: list[dict[str, int]] = [{}]
        self._ends: list[list[tuple[int, bool, int]]] = [[]]
        self._room: list[int] = [0]  # most edits any entry at or below the node allows
        for number, (term, is_stem, edits) in enumerate(entries):
            node = 0
            self._room[0] = max(self._room[0], edits)
            for letter in term:
                if letter not in self._children[node]:
                    self._children[node][letter] = len(self._children)
                    self._children.append({})
                    self._ends.append([])
                    self._room.append(0)
                node = self._children[node][letter]
                self._room[node] = max(self._room[node], edits)
            self._ends[node].append((number, is_stem, edits))
        self._reset()

    def _reset(self) -> None:
        self._numbers: dict[frozenset, int] = {frozenset(): _DEAD}
        self._states: list[dict[int, int]] = [{}]
        self._moves: list[dict[str, int]] = [{}]
        self._matches: list[tuple[int, int] | None] = [None]
        self._stems: list[tuple[int, int] | None] = [None]
        self._start = self._number(self._skip_letters({0: 0}))

    def _skip_letters(self, alive: dict[int, int]) -> dict[int, int]:
        """Adds the nodes reached when the word lacks letters of the term."""
        todo = list(alive.items())
        while todo:
            node, spent = todo.pop()
            for child in self._children[node].values():
                if spent + 1 <= self._room[child] and alive.get(child, 99) > spent + 1:
                    alive[child] = spent + 1
                    todo.append((child, spent + 1))
        return alive

    def _number(self, alive: dict[int, int]) -> int:
        key = frozenset(alive.items())
        if key not in self._numbers:
            self._numbers[key] = len(self._states)
            self._states.append(alive)
            self._moves.append({})
            found = [(spent, end) for n, spent in alive.items() for end in self._ends[n] if spent <= end[2]]
            self._matches.append(min(((spent, end[0]) for spent, end in found), default=None))
            self._stems.append(min(((spent, end[0]) for spent, end in found if end[1]), default=None))
        return self._numbers[key]

    def _move(self, state: int, letter: str) -> int:
        after: dict[int, int] = {}
        for node, spent in self._states[state].items():
            for to, cost in ((self._children[node].get(letter), 0), (node, 1), *((c, 1) for c in self._children[node].values())):
                if to is not None and spent + cost <= self._room[to] and after.get(to, 99) > spent + cost:
                    after[to] = spent + cost
        self._moves[state][letter] = found = self._number(self._skip_letters(after))
        return found

    def match(self, word: str) -> tuple[int, int] | None:
        """(edits, entry number) of the closest entry, or None."""
        if len(self._states) > _MAX_STATES:
            self._reset()
        state, stem = self._start, None
        for letter in word:
            to = self._moves[state].get(letter)
            state = self._move(state, letter) if to is None else to
            if state == _DEAD:
                return stem
            if self._stems[state] is not None and (stem is None or self._stems[state] < stem):
                stem = self._stems[state]
        whole = self._matches[state]
        return min((x for x in (whole, stem) if x is not None), default=None)
