"""Fuzzy matching of words against a lexicon within a bounded edit distance.

The Levenshtein automata of all terms share one trie, so terms with a common prefix share computation. A position is a
trie node plus the number of edits used to reach it. Sets of positions are lazily turned into the states of a
deterministic finite automaton (DFA). Matching is vectorised: all words advance through it one character at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallystar.llm.arrays import lengths_to_offsets
from tallystar.llm.words import code_points

STEM_MARKER = "*"
"""Trailing wildcard: the term matches any word that starts with the preceding prefix, with no edits allowed."""

_DEAD, _START = range(2)
_CHARACTER_BITS = 21


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for ``term``. Short terms must match exactly to avoid false positives."""
    if term.endswith(STEM_MARKER) or len(term) < 4:
        return 0
    return 1 if len(term) < 9 else 2


class _Position(NamedTuple):
    node: int
    edits: int
    owed: str = ""
    """The character that must come next to complete a transposition."""


class LexiconAutomaton:
    """Fuzzy matcher that counts an insertion, deletion, substitution or adjacent transposition as one edit."""

    def __init__(self, terms: Sequence[str]):
        self._terms = list(terms)
        self._children: list[dict[str, int]] = [{}]
        self._budget = [0]
        self._ending: dict[int, int] = {}
        self._after_stem: dict[int, int] = {}
        for term_id, term in enumerate(terms):
            self._insert(term_id, term)
        self._open_ends = set(self._after_stem.values())
        self._longest = max(
            (len(term) + allowed_edits(term) for term in terms), default=0
        )
        self._states = [frozenset(), self._closed([_Position(0, 0)])]
        self._numbers = {state: state_id for state_id, state in enumerate(self._states)}
        self._moves: dict[int, int] = {}

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term index (-1 if none matches) and edit distance. Ties go to the first term."""
        codepoints, lengths = code_points(words)
        starts = lengths_to_offsets(lengths)
        state_ids = np.full(len(lengths), _START)
        active = np.flatnonzero(lengths)
        # Beyond the longest possible match only prefix terms remain, and those accept any suffix.
        for offset in range(self._longest + 1):
            transitions = pa.array(
                state_ids[active] << _CHARACTER_BITS
                | codepoints[starts[active] + offset]
            ).dictionary_encode()
            next_state_ids = np.array(
                [self._move(key) for key in transitions.dictionary.to_pylist()],
                np.int64,
            )
            state_ids[active] = next_state_ids[transitions.indices.to_numpy()]
            active = active[
                (state_ids[active] != _DEAD) & (lengths[active] > offset + 1)
            ]
        best_matches = np.zeros((len(self._states), 2), np.int64)
        for state_id in np.flatnonzero(np.bincount(state_ids)):
            best_matches[state_id] = self._verdict(self._states[state_id])
        edits, term_ids = best_matches[state_ids].T
        return term_ids, edits

    def _new_node(self) -> int:
        self._children.append({})
        self._budget.append(0)
        return len(self._children) - 1

    def _insert(self, term_id: int, term: str) -> None:
        path = [0]
        for character in term.removesuffix(STEM_MARKER):
            children = self._children[path[-1]]
            path.append(
                children.get(character)
                or children.setdefault(character, self._new_node())
            )
        if term.endswith(STEM_MARKER):
            path.append(self._after_stem.setdefault(path[-1], self._new_node()))
        for node in path:
            self._budget[node] = max(self._budget[node], allowed_edits(term))
        self._ending.setdefault(path[-1], term_id)

    def _closed(self, positions: Iterable[_Position]) -> frozenset[_Position]:
        """Return the epsilon closure of ``positions``, pruning any that exceed their node's edit budget."""
        stack, closure = list(positions), set()
        while stack:
            node, edits, pending_char = position = stack.pop()
            if edits > self._budget[node] or position in closure:
                continue
            closure.add(position)
            if not pending_char and edits < self._budget[node]:
                stack += [
                    _Position(child, edits + 1)
                    for child in self._children[node].values()
                ]
            if node in self._after_stem:
                stack.append(_Position(self._after_stem[node], edits))
        return frozenset(closure)

    def _after(self, position: _Position, character: str) -> Iterator[_Position]:
        node, edits, pending_char = position
        if pending_char or node in self._open_ends:
            if pending_char in ("", character):
                yield _Position(node, edits)
            return
        if character in self._children[node]:
            yield _Position(self._children[node][character], edits)
        if edits < self._budget[node]:
            yield _Position(node, edits + 1)
            for skipped_char, child in self._children[node].items():
                yield _Position(child, edits + 1)
                if character in self._children[child]:
                    yield _Position(
                        self._children[child][character], edits + 1, skipped_char
                    )

    def _move(self, transition_key: int) -> int:
        if transition_key not in self._moves:
            state_id, codepoint = divmod(transition_key, 1 << _CHARACTER_BITS)
            next_state = self._closed(
                dst
                for src in self._states[state_id]
                for dst in self._after(src, chr(codepoint))
            )
            if next_state not in self._numbers:
                self._numbers[next_state] = len(self._states)
                self._states.append(next_state)
            self._moves[transition_key] = self._numbers[next_state]
        return self._moves[transition_key]

    def _verdict(self, state: frozenset[_Position]) -> tuple[int, int]:
        candidates = [
            (edits, self._ending[node])
            for node, edits, pending_char in state
            if node in self._ending and not pending_char
        ]
        matches = [
            (edits, term_id)
            for edits, term_id in candidates
            if edits <= allowed_edits(self._terms[term_id])
        ]
        return min(matches, default=(0, -1))
