"""A generalized suffix automaton that recognizes every substring of a set of token sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Suffix automaton in which each state represents the substrings with the same end positions.

    Attributes:
        ends: The end positions of each state, as (sequence index, exclusive end offset) pairs.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._links = [-1]
        self._longest = [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for seq_index, sequence in enumerate(sequences):
            for state, end in self.matching_statistics(sequence):
                while state != ROOT:
                    self.ends[state].append((seq_index, end))
                    state = self._links[state]

        self._whole: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for state in sorted(range(1, len(self._moves)), key=self._longest.__getitem__):
            self._whole[state] = [
                (seq_index, end)
                for seq_index, end in self.ends[state]
                if end == len(sequences[seq_index]) == self._longest[state]
            ] + self._whole[self._links[state]]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest substring match ending at each token."""
        state = length = 0
        for token in tokens:
            while state != ROOT and token not in self._moves[state]:
                state = self._links[state]
                length = self._longest[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield state, length

    def completed(self, state: int, length: int) -> list[int]:
        """Return the indices of sequences that are suffixes of the match with this state and length."""
        return [
            seq_index
            for seq_index, seq_length in self._whole[state]
            if seq_length <= length
        ]

    def _extend(self, state: int, token: int) -> int:
        if token in self._moves[state]:
            return self._split(state, token)
        new_state = self._add_state({}, ROOT, self._longest[state] + 1)
        while state >= ROOT and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state >= ROOT:
            self._links[new_state] = self._split(state, token)
        return new_state

    def _split(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` followed by ``token``."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._links[target], self._longest[state] + 1
        )
        self._links[target] = clone
        while state >= ROOT and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
