"""A generalised suffix automaton that recognises every substring of a set of token sequences."""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Each state represents substrings with the same end positions. There are at most two states per token.

    `depth` is the length of a state's longest substring. `link` is its suffix link, which points to the
    state of the longest suffix that also ends at other positions.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.depth = [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

    def walk(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the (state, length) of the longest match ending at each token."""
        transitions = self.moves
        link = self.link
        depth = self.depth
        state, length = ROOT, 0
        for token in tokens:
            while state != ROOT and token not in transitions[state]:
                state = link[state]
                length = depth[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length += 1
            yield state, length

    def windows(self, sequence: Sequence[int], width: int) -> Iterator[int]:
        """Yield the state for each window of `width` tokens. `sequence` must be one of the indexed sequences."""
        state = ROOT
        for prefix_length, token in enumerate(sequence, 1):
            state = self.moves[state][token]
            while self.depth[self.link[state]] >= width:
                state = self.link[state]
            if prefix_length >= width:
                yield state

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._exact_successor(last, token)
        new_state = self._add_state({}, ROOT, self.depth[last] + 1)
        while last >= 0 and token not in self.moves[last]:
            self.moves[last][token] = new_state
            last = self.link[last]
        if last >= 0:
            self.link[new_state] = self._exact_successor(last, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of `state` plus `token`, cloning a deeper one if needed."""
        target = self.moves[state][token]
        if self.depth[target] == self.depth[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.link[target], self.depth[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add_state(self, transitions: dict[int, int], link: int, depth: int) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.depth.append(depth)
        return len(self.depth) - 1
