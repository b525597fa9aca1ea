"""Weighted finite-state transducers that read and write one symbol per arc.

Arcs carry named tags instead of numeric weights. A path's weight is the sum of its tags' weights, so a
grammar is composed once and its weights can be learned afterwards.
"""

from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    target: Hashable
    output: str
    tags: tuple[str, ...] = ()


class Path(NamedTuple):
    """A weighted path through a transducer. `marked` is the position of the symbol that the path rewrote."""

    weight: float
    tags: tuple[str, ...]
    marked: int


@dataclass(frozen=True)
class Transducer:
    """A transducer stored as each state's arcs, indexed by input symbol. State 0 is the start state."""

    arcs: list[dict[str, list[Arc]]]
    finals: frozenset[int]

    @classmethod
    def explore(
        cls,
        symbols: Sequence[str],
        start: Hashable,
        transitions: Callable[[Hashable, str], Iterable[Arc]],
        is_final: Callable[[Hashable], bool] = lambda state: True,
    ) -> "Transducer":
        """Build a transducer from all states reachable from `start` through `transitions`."""
        state_ids, states, arcs = {start: 0}, [start], []

        def index_target(arc: Arc) -> Arc:
            if arc.target not in state_ids:
                state_ids[arc.target] = len(states)
                states.append(arc.target)
            return arc._replace(target=state_ids[arc.target])

        for state in states:
            arcs.append(
                {
                    symbol: list(map(index_target, transitions(state, symbol)))
                    for symbol in symbols
                }
            )
        return cls(
            arcs, frozenset(state_ids[state] for state in states if is_final(state))
        )

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output into `other` and concatenates their tags."""

        def transitions(state: tuple[int, int], symbol: str) -> Iterable[Arc]:
            for arc in self.arcs[state[0]][symbol]:
                for other_arc in other.arcs[state[1]][arc.output]:
                    yield Arc(
                        (arc.target, other_arc.target),
                        other_arc.output,
                        arc.tags + other_arc.tags,
                    )

        def is_final(state: tuple[int, int]) -> bool:
            return state[0] in self.finals and state[1] in other.finals

        return self.explore(list(self.arcs[0]), (0, 0), transitions, is_final)

    def best_path(
        self, symbols: Sequence[tuple[str, float]], weights: Mapping[str, float]
    ) -> Path | None:
        """Find the highest-weight accepting path with Viterbi. A symbol's weight is added when an arc rewrites it."""
        paths = {0: Path(0.0, (), -1)}
        for position, (symbol, symbol_weight) in enumerate(symbols):
            next_paths: dict[int, Path] = {}
            for state, path in paths.items():
                for target, output, tags in self.arcs[state][symbol]:
                    candidate = path
                    if output != symbol:
                        candidate = Path(
                            path.weight + symbol_weight, path.tags, position
                        )
                    if tags:
                        arc_weight = sum(weights[tag] for tag in tags)
                        candidate = Path(
                            candidate.weight + arc_weight,
                            path.tags + tags,
                            candidate.marked,
                        )
                    if (
                        target not in next_paths
                        or candidate.weight > next_paths[target].weight
                    ):
                        next_paths[target] = candidate
            paths = next_paths
        return max(
            (path for state, path in paths.items() if state in self.finals),
            default=None,
        )
