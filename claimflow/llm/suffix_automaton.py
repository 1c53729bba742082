"""A generalized suffix automaton over word sequences, used to find their windows (n-grams) in a stream of words."""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Accepts every contiguous word sequence that occurs in an indexed item, using at most two states per word.

    Each state represents the sequences that share the same end positions. ``_depth`` is the length of the longest,
    and ``_link`` is the suffix link to the state of the longest suffix that also ends at other positions.
    """

    def __init__(self, items: Iterable[tuple[Hashable, Sequence[Hashable], int]]):
        """Build the automaton from (item_id, words, window_size) tuples."""
        self._edges: list[dict] = [{}]
        self._link, self._depth = [-1], [0]
        items = [(item_id, words, size) for item_id, words, size in items if words]
        for _, words, _ in items:
            state = 0
            for word in words:
                state = self._extend(state, word)

        windows = defaultdict(list)
        for item_id, words, size in items:
            for state in set(self._window_states(words, size)):
                windows[state].append((size, item_id))
        self._windows = dict(windows)

        # For each state, the minimum window size at that state or along its suffix links.
        self._shortest = [math.inf] * len(self._depth)
        for state in sorted(range(1, len(self._depth)), key=self._depth.__getitem__):
            sizes = [size for size, _ in self._windows.get(state, [])]
            self._shortest[state] = min([self._shortest[self._link[state]], *sizes])

    def _new_state(self, depth: int, link: int, edges: dict) -> int:
        self._edges.append(edges)
        self._link.append(link)
        self._depth.append(depth)
        return len(self._depth) - 1

    def _exact_successor(self, state: int, word: Hashable) -> int:
        """Return the successor on ``word`` that is exactly one word deeper, cloning the target if it is too deep."""
        target = self._edges[state][word]
        if self._depth[target] == self._depth[state] + 1:
            return target
        clone = self._new_state(
            self._depth[state] + 1, self._link[target], dict(self._edges[target])
        )
        self._link[target] = clone
        while state >= 0 and self._edges[state].get(word) == target:
            self._edges[state][word] = clone
            state = self._link[state]
        return clone

    def _extend(self, state: int, word: Hashable) -> int:
        if word in self._edges[state]:
            return self._exact_successor(state, word)
        new_state = self._new_state(self._depth[state] + 1, 0, {})
        while state >= 0 and word not in self._edges[state]:
            self._edges[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, word)
        return new_state

    def _window_states(
        self, words: Sequence[Hashable], window_size: int
    ) -> Iterator[int]:
        state = 0
        for end, word in enumerate(words, 1):
            state = self._edges[state][word]
            while self._depth[self._link[state]] >= window_size:
                state = self._link[state]
            if end >= window_size:
                yield state

    def _long_matches(
        self, words: Iterable[Hashable]
    ) -> Iterator[tuple[int, int, int]]:
        """Track the longest match ending at each word, and yield (end, state, length) if it ends with a full window."""
        edges = self._edges
        link = self._link
        depth = self._depth
        min_window_size = self._shortest
        state = length = 0
        for end, word in enumerate(words, 1):
            while state and word not in edges[state]:
                state = link[state]
                length = depth[state]
            if state := edges[state].get(word, 0):
                length += 1
                if length >= min_window_size[state]:
                    yield end, state, length

    def find(self, words: Iterable[Hashable]) -> tuple[list[tuple[int, int]], set]:
        """Return the word spans that match a window, which may overlap, and the ids of the matching items."""
        spans, item_ids, max_window_size = [], set(), {}
        for end, state, length in self._long_matches(words):
            if (state, length) not in max_window_size:
                windows = list(self._windows_ending(state, length))
                item_ids.update(item_id for _, item_id in windows)
                max_window_size[state, length] = max(size for size, _ in windows)
            spans.append((end - max_window_size[state, length], end))
        return spans, item_ids

    def _windows_ending(
        self, state: int, length: int
    ) -> Iterator[tuple[int, Hashable]]:
        while self._shortest[state] <= length:
            yield from (
                window for window in self._windows.get(state, []) if window[0] <= length
            )
            state = self._link[state]
