"""A generalised suffix automaton: a compact automaton that recognises every substring of several token sequences."""

from collections.abc import Hashable, Iterable, Iterator, Sequence

_ROOT, _NONE = 0, -1


class SuffixAutomaton:
    """Finds windows of the given items in a token stream, in time linear in the stream length.

    Each item is a ``(name, tokens, window_length)`` tuple, and every substring of that length is a
    window. The automaton has fewer than two states per token (Blumer et al., 1985).
    """

    def __init__(self, items: Sequence[tuple[Hashable, Sequence[int], int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._link = [_NONE]
        self._longest = [0]
        for _, tokens, _ in items:
            state = _ROOT
            for token in tokens:
                state = self._extend(state, token)

        # A (state, length) pair uniquely identifies a substring.
        self._windows: dict[int, dict[int, set]] = {}
        for name, tokens, length in items:
            for state, match_length in self._follow(tokens, at_most=length):
                if match_length == length:
                    self._windows.setdefault(state, {}).setdefault(length, set()).add(
                        name
                    )
        self._nearest_window = [_NONE] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            self._nearest_window[state] = (
                state
                if state in self._windows
                else self._nearest_window[self._link[state]]
            )

    def matching_lengths(self, tokens: Sequence[int]) -> list[int]:
        """Return, for each token, the length of the longest substring that ends there and occurs in any item."""
        return [match_length for _, match_length in self._follow(tokens, len(tokens))]

    def find_windows(self, tokens: Sequence[int]) -> tuple[list[tuple[int, int]], set]:
        """Return the merged ``[start, end)`` spans covered by matching windows, and the names of the matched items."""
        spans, matched_windows = [], set()
        for end, (state, match_length) in enumerate(
            self._follow(tokens, len(tokens)), 1
        ):
            start = end
            while (state := self._nearest_window[state]) != _NONE:
                for length in self._windows[state]:
                    if length <= match_length:
                        matched_windows.add((state, length))
                        start = min(start, end - length)
                state = self._link[state]
            if start < end:
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))
        return spans, set().union(
            *(self._windows[state][length] for state, length in matched_windows)
        )

    def _follow(self, tokens: Iterable[int], at_most: int) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching suffix after each token, capped at ``at_most`` tokens."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        state, match_length = _ROOT, 0
        for token in tokens:
            while state != _ROOT and token not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                match_length = match_length + 1
                if match_length > at_most:
                    match_length = at_most
                    state = (
                        suffix_links[state]
                        if max_lengths[suffix_links[state]] == at_most
                        else state
                    )
            yield state, match_length

    def _extend(self, last: int, token: int) -> int:
        """Append ``token`` to the item prefix at state ``last`` and return the state of the extended prefix."""
        if token in self._moves[last]:
            return self._exact_target(last, token)
        new_state = self._add_state({}, _ROOT, self._longest[last] + 1)
        state = last
        while state != _NONE and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state != _NONE:
            self._link[new_state] = self._exact_target(state, token)
        return new_state

    def _exact_target(self, state: int, token: int) -> int:
        """Return the transition target for ``token``, cloning it first if it also represents longer substrings."""
        target = self._moves[state][token]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._link[target], length)
        self._link[target] = clone
        while state != _NONE and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._link) - 1
