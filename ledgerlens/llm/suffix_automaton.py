"""A generalised suffix automaton that compactly indexes every token substring of a set of items."""

from collections.abc import Iterable, Iterator, Sequence

_ROOT, _NONE = 0, -1


class SuffixAutomaton:
    """Finds where a token stream matches ``min_length`` or more consecutive tokens of an item.

    ``items`` are ``(name, tokens, min_length)`` with ``1 <= min_length <= len(tokens)``. A state represents substrings
    with the same end positions; its suffix link points to the state of their next shorter suffix.
    """

    def __init__(self, items: Sequence[tuple[str, Sequence[int], int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._link = [_NONE]
        self._longest = [0]
        for _, tokens, _ in items:
            state = _ROOT
            for token in tokens:
                state = self._extend(state, token)

        self._windows: dict[int, dict[int, set[str]]] = {}
        for name, tokens, min_length in items:
            self._mark_windows(name, tokens, min_length)
        # Each state's nearest suffix-link ancestor with windows, itself included. The extra slot is for _NONE.
        self._marked = [_NONE] * (len(self._link) + 1)
        for state in sorted(range(len(self._link)), key=self._longest.__getitem__):
            self._marked[state] = (
                state if state in self._windows else self._marked[self._link[state]]
            )

    def matches(
        self, tokens: Iterable[int]
    ) -> Iterator[tuple[int, int, tuple[int, int]]]:
        """Yield each matching window's end position, the longest match length ending there, and ``(state, width)``."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        nearest_marked = self._marked
        state = match_length = 0
        for end, token in enumerate(tokens, 1):
            while state and token not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            state = transitions[state].get(token, _ROOT)
            match_length = match_length + 1 if state else 0
            suffix_state = nearest_marked[state]
            while suffix_state != _NONE:
                for width in self._windows[suffix_state]:
                    if width <= match_length:
                        yield end, match_length, (suffix_state, width)
                suffix_state = nearest_marked[suffix_links[suffix_state]]

    def items_with(self, window: tuple[int, int]) -> set[str]:
        """Return the names of the items that contain a window reported by ``matches``."""
        state, width = window
        return self._windows[state][width]

    def _extend(self, last: int, token: int) -> int:
        if token in self._moves[last]:
            return self._exact_successor(last, token)
        state = self._add({}, _ROOT, self._longest[last] + 1)
        while last != _NONE and token not in self._moves[last]:
            self._moves[last][token] = state
            last = self._link[last]
        if last != _NONE:
            self._link[state] = self._exact_successor(last, token)
        return state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add(
            dict(self._moves[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state != _NONE and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._link) - 1

    def _mark_windows(self, name: str, tokens: Sequence[int], width: int) -> None:
        state = _ROOT
        for end, token in enumerate(tokens, 1):
            state = self._moves[state][token]
            while self._longest[self._link[state]] >= width:
                state = self._link[state]
            if end >= width:
                self._windows.setdefault(state, {}).setdefault(width, set()).add(name)
