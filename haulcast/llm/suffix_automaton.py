"""A generalised suffix automaton that recognises every word n-gram in a collection of items.

Each state represents the n-grams with the same set of end positions. Its suffix ``link`` points to
the state of their longest suffix that also ends elsewhere. There are fewer than two states per word
(Blumer et al., "Complete inverted files for efficient text retrieval and analysis", JACM 1987).
"""

from collections.abc import Hashable, Iterable, Iterator

ROOT, NO_STATE = 0, -1


class SuffixAutomaton:
    """Per-state transitions (``moves``), suffix ``link`` and ``longest`` n-gram length."""

    def __init__(self, items: Iterable[Iterable[Hashable]]) -> None:
        self.moves: list[dict[Hashable, int]] = [{}]
        self.link, self.longest = [NO_STATE], [0]
        for words in items:
            state = ROOT
            for word in words:
                state = self._extend(state, word)

    def matches(
        self, words: Iterable[Hashable], min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Stream ``words``, tracking the longest match with any item that ends at each position.

        Yields the exclusive end, length and state of matches with at least ``min_length`` words.
        """
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.longest
        state = length = ROOT
        for end, word in enumerate(words, start=1):
            while state and word not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            if state := transitions[state].get(word, ROOT):
                length += 1
                if length >= min_length:
                    yield end, length, state

    def window_states(self, item: Iterable[Hashable], size: int) -> Iterator[int]:
        """Yield the state of each window of ``size`` words. ``item`` must be an indexed item."""
        state = ROOT
        for end, word in enumerate(item, start=1):
            state = self.moves[state][word]
            while self.longest[self.link[state]] >= size:
                state = self.link[state]
            if end >= size:
                yield state

    def _extend(self, last: int, word: Hashable) -> int:
        if word in self.moves[last]:
            return self._exact_target(last, word)
        new_state = self._add({}, ROOT, self.longest[last] + 1)
        state = last
        while state != NO_STATE and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if state != NO_STATE:
            self.link[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: Hashable) -> int:
        """Find or clone the state whose longest n-gram is that of ``state`` plus ``word``."""
        target = self.moves[state][word]
        length = self.longest[state] + 1
        if self.longest[target] == length:
            return target
        clone = self._add(dict(self.moves[target]), self.link[target], length)
        self.link[target] = clone
        while state != NO_STATE and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def _add(
        self, transitions: dict[Hashable, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1
