"""Generalised suffix automaton (Blumer et al., 1987): the minimal automaton for all substrings of several sequences."""

from collections.abc import Iterable, Iterator, Sequence

ROOT_STATE = 0


class SuffixAutomaton:
    """Finds the longest match ending at each token in a single pass over a token stream.

    ``places[state]`` maps a sequence index to the exclusive end positions of the state's substrings in that sequence.
    It is populated only for states of at least ``min_length`` tokens, since shorter substrings are too common.
    """

    def __init__(self, sequences: Sequence[Sequence[int]], min_length: int = 1):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for sequence in sequences:
            state = ROOT_STATE
            for token in sequence:
                state = self._extend(state, token)
        self.places: list[dict[int, list[int]]] = [{} for _ in self.moves]
        for sequence_index, sequence in enumerate(sequences):
            for end, (state, _) in enumerate(self.matching_statistics(sequence), 1):
                for suffix in self.suffixes(state, min_length):
                    self.places[suffix].setdefault(sequence_index, []).append(end)

    def _add_state(
        self, length: int, transitions: dict[int, int], suffix_link: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.length.append(length)
        return len(self.moves) - 1

    def _one_longer(self, state: int, token: int) -> int:
        """Return the state whose longest string is that of ``state`` plus ``token``, cloning the target if needed."""
        target = self.moves[state][token]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self.link[target] = self._add_state(
            self.length[state] + 1, dict(self.moves[target]), self.link[target]
        )
        while state >= ROOT_STATE and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _extend(self, state: int, token: int) -> int:
        if token in self.moves[state]:
            return self._one_longer(state, token)
        new_state = self._add_state(self.length[state] + 1, {}, ROOT_STATE)
        while state >= ROOT_STATE and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= ROOT_STATE:
            self.link[new_state] = self._one_longer(state, token)
        return new_state

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each token."""
        state = match_length = ROOT_STATE
        for token in tokens:
            while state != ROOT_STATE and token not in self.moves[state]:
                state = self.link[state]
                match_length = self.length[state]
            if token in self.moves[state]:
                state = self.moves[state][token]
                match_length = match_length + 1
            yield state, match_length

    def suffixes(self, state: int, min_length: int) -> Iterator[int]:
        """Yield ``state`` and its suffix-link ancestors, down to ``min_length``, which must be positive."""
        while self.length[state] >= min_length:
            yield state
            state = self.link[state]
