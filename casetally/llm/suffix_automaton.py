"""A generalised suffix automaton over the words of benchmark items (Blumer et al., 1985 and 1987)."""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognises every token substring of the items, and finds the items' windows in a token stream.

    A window is any ``width`` consecutive tokens of an item, or the whole item if it is shorter. Each state represents
    the substrings with the same set of end positions. Its suffix link points to the state of their longest suffix
    that has a larger set of end positions.

    Attributes:
        items_at: Maps the state of each window to the ids of the items that contain that window.
        shortest_window: The minimum window length, in tokens.
    """

    def __init__(self, items: Iterable[tuple[Hashable, Sequence[int]]], width: int):
        self._width = width
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        items = [(item_id, tokens) for item_id, tokens in items if len(tokens)]
        for _, tokens in items:
            state = 0
            for token in tokens:
                state = self._extend(state, token)

        self.shortest_window = min([width, *(len(tokens) for _, tokens in items)])
        self.items_at: dict[int, set] = defaultdict(set)
        for item_id, tokens in items:
            if len(tokens) < width:
                *_, (state, _) = self.longest_matches(tokens)
                self.items_at[state].add(item_id)

        # Precompute two lookups along each state's suffix links: the state of its ``width``-token suffix, and the
        # nearest state that is a complete item shorter than ``width``.
        self._window, self._short = [0] * len(self._link), [0] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            suffix_link = self._link[state]
            self._window[state] = (
                self._window[suffix_link]
                if self._longest[suffix_link] >= width
                else state
            )
            self._short[state] = (
                state if state in self.items_at else self._short[suffix_link]
            )
        for item_id, tokens in items:
            for state, match_length in self.longest_matches(tokens):
                if match_length >= width:
                    self.items_at[self._window[state]].add(item_id)

    def longest_matches(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """For each token, yield the state and length of the longest item substring that ends at that token."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        state = match_length = 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                match_length = match_length + 1
            yield state, match_length

    def windows_in(self, tokens: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, stop, state)`` for every occurrence of a window in ``tokens``."""
        for stop, (state, match_length) in enumerate(self.longest_matches(tokens), 1):
            if match_length >= self._width:
                yield stop - self._width, stop, self._window[state]
            # A complete item is always the longest substring of its state, because no token precedes it.
            short_state = self._short[state]
            while short_state:
                if self._longest[short_state] <= match_length:
                    yield stop - self._longest[short_state], stop, short_state
                short_state = self._short[self._link[short_state]]

    def _extend(self, last: int, token: int) -> int:
        """Return the state for the longest substring of ``last`` followed by ``token``, creating it if needed."""
        if token in self._moves[last]:
            return self._exact_target(last, token)
        new_state = self._add_state({}, 0, self._longest[last] + 1)
        while last >= 0 and token not in self._moves[last]:
            self._moves[last][token] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._exact_target(last, token)
        return new_state

    def _exact_target(self, state: int, token: int) -> int:
        """Return the target of a transition, cloning it first if it also represents longer substrings."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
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
