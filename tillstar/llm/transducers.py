"""Deterministic weighted finite-state transducers, whose weights multiply under composition."""

from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import NamedTuple

Step = Callable[[Hashable, int], tuple[Hashable, int, float]]


class Transducer(NamedTuple):
    """``arcs[state][symbol]`` holds (next state, output symbol, weight). The start state is 0."""

    arcs: list[list[tuple[int, int, float]]]

    @classmethod
    def explore(
        cls, start_state: Hashable, step: Step, alphabet_size: int
    ) -> "Transducer":
        """Build a transducer from all states reachable from ``start_state`` via ``step``."""
        states = [start_state]
        state_ids = {start_state: 0}
        arcs = []
        for state in states:
            arcs.append([])
            for symbol in range(alphabet_size):
                next_state, output, weight = step(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1].append((state_ids[next_state], output, weight))
        return cls(arcs)

    def then(self, other: "Transducer") -> "Transducer":
        """Compose two transducers, feeding this one's output into ``other``."""

        def step(
            state_pair: tuple[int, int], symbol: int
        ) -> tuple[tuple[int, int], int, float]:
            first_state, intermediate, first_weight = self.arcs[state_pair[0]][symbol]
            second_state, output, second_weight = other.arcs[state_pair[1]][
                intermediate
            ]
            return (first_state, second_state), output, first_weight * second_weight

        return self.explore((0, 0), step, len(self.arcs[0]))

    def run(self, symbols: Iterable[int]) -> Iterator[tuple[int, float]]:
        """Yield the output symbol and weight for each input symbol."""
        state = 0
        for symbol in symbols:
            state, output, weight = self.arcs[state][symbol]
            yield output, weight
