"""Find tandem repeats (squares) in a word sequence using a suffix automaton and a link-cut tree of its suffix links.

Each state represents the substrings that share a set of end positions, and its colour is the latest of them.
All states on a preferred path share a colour. Appending a word accesses the path from the new state to the
root, which visits each previous colour once and then recolours the path, in amortised O(log n) time.
"""

from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence

_NONE, _ROOT = 0, 1
_NO_WORD = -1


class SuffixAutomaton:
    """Online suffix automaton over non-negative word ids. Uses about 40 bytes per word on periodic input."""

    def __init__(self) -> None:
        self._length, self._link, self._colour = (array("i", [0, 0]) for _ in range(3))
        # Most states only have the transition to the next word in the sequence, so it is stored separately.
        self._next_word = array("i", [_NO_WORD] * 2)
        self._next_state = array("i", [_NONE] * 2)
        self._other_moves: dict[int, dict[int, int]] = defaultdict(dict)
        # Each preferred path is a splay tree whose root stores the colour and the path-parent pointer.
        self._parent, self._left, self._right = (
            array("i", [_NONE] * 2) for _ in range(3)
        )
        self._whole = _ROOT

    def append(self, word: int) -> list[tuple[int, int]]:
        """Append a word and return (exclusive end, longest length) for each position where a suffix last ended."""
        transitions = self._other_moves
        length = self._length
        link = self._link
        next_word = self._next_word
        new_state = self._add_state(length[self._whole] + 1)
        next_word[self._whole], self._next_state[self._whole] = word, new_state
        state, suffix = link[self._whole], _ROOT
        while state and next_word[state] != word and word not in transitions[state]:
            transitions[state][word] = new_state
            state = link[state]
        if state:
            suffix = (
                self._next_state[state]
                if next_word[state] == word
                else transitions[state][word]
            )
        if length[suffix] > length[state] + 1:
            original = suffix
            suffix = self._clone_above(suffix, length[state] + 1)
            while transitions[state].get(word) == original:
                transitions[state][word] = suffix
                state = link[state]
        link[new_state] = self._parent[new_state] = suffix
        self._whole = new_state
        return self._access(new_state)

    def _add_state(self, length: int) -> int:
        self._length.append(length)
        self._next_word.append(_NO_WORD)
        for column in (
            self._next_state,
            self._link,
            self._colour,
            self._parent,
            self._left,
            self._right,
        ):
            column.append(_NONE)
        return len(self._length) - 1

    def _clone_above(self, state: int, length: int) -> int:
        """Clone a state for its suffixes of up to ``length`` words. The clone becomes its parent on the same path."""
        clone = self._add_state(length)
        self._other_moves[clone] = {
            self._next_word[state]: self._next_state[state],
            **self._other_moves.get(state, {}),
        }
        self._link[clone], self._link[state] = self._link[state], clone
        self._splay(state)
        ancestors = self._left[state]
        self._left[clone], self._parent[ancestors] = ancestors, clone
        self._left[state], self._parent[clone] = clone, state
        return clone

    def _access(self, leaf: int) -> list[tuple[int, int]]:
        """Merge a new leaf and its ancestors into one preferred path and return each segment's (colour, length)."""
        colour = self._colour
        right = self._right
        segments = []
        child, state = leaf, self._parent[leaf]
        while state:
            self._splay(state)
            segments.append((colour[state], self._length[state]))
            colour[right[state]] = colour[state]
            right[state] = child
            child, state = state, self._parent[state]
        colour[child] = self._length[leaf]
        return segments

    def _splay(self, state: int) -> None:
        parents = self._parent
        left = self._left
        right = self._right
        while left[parent := parents[state]] == state or right[parent] == state:
            grandparent = parents[parent]
            if left[grandparent] == parent or right[grandparent] == parent:
                self._rotate(
                    parent
                    if (left[grandparent] == parent) == (left[parent] == state)
                    else state
                )
            self._rotate(state)

    def _rotate(self, state: int) -> None:
        parents = self._parent
        left = self._left
        right = self._right
        parent = parents[state]
        grandparent = parents[parent]
        same_side, opposite_side = (
            (left, right) if left[parent] == state else (right, left)
        )
        if left[grandparent] == parent:
            left[grandparent] = state
        elif right[grandparent] == parent:
            right[grandparent] = state
        inner_child = same_side[parent] = opposite_side[state]
        opposite_side[state] = parents[inner_child] = parent
        parents[parent], parents[state] = state, grandparent
        self._colour[state] = self._colour[parent]


def maximal_runs(words: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """Yield (start, length, smallest period) for every maximal repetition spanning at least two periods.

    A suffix ends in a square if the distance to its previous occurrence is at most its length. The repeated
    unit is primitive, since otherwise there would be a more recent occurrence. When the distance equals the
    length, the square is the first in its run, and the run is found by extending it to the right.
    """
    automaton = SuffixAutomaton()
    for end, word in enumerate(words, start=1):
        for previous_end, length in automaton.append(word):
            if (period := end - previous_end) == length:
                start, stop = end - 2 * period, end
                while stop < len(words) and words[stop] == words[stop - period]:
                    stop += 1
                yield start, stop - start, period
