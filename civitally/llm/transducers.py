"""Weighted finite-state transducers that emit one output symbol per input symbol.

A path's cost is the sum of its arc costs, and its weight is ``exp(-cost)``. Weights of alternative paths are summed.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple


class Arc(NamedTuple):
    output: Hashable
    cost: float
    target: Hashable


@dataclass(frozen=True)
class Transducer:
    """A transducer whose arcs are computed lazily by ``step`` for each state and input symbol, then cached."""

    start: Hashable
    step: Callable[[Hashable, Hashable], Iterable[Arc]]
    accepts: Callable[[Hashable], bool] = lambda _: True
    _table: dict = field(default_factory=dict, repr=False)

    def arcs(self, state: Hashable, symbol: Hashable) -> list[Arc]:
        if (arcs := self._table.get((state, symbol))) is None:
            arcs = self._table[state, symbol] = list(self.step(state, symbol))
        return arcs

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that applies ``other`` to this transducer's output in a single pass."""

        def step(state: tuple, symbol: Hashable) -> Iterator[Arc]:
            for first in self.arcs(state[0], symbol):
                for second in other.arcs(state[1], first.output):
                    yield Arc(
                        second.output,
                        first.cost + second.cost,
                        (first.target, second.target),
                    )

        def accepts(state: tuple) -> bool:
            return self.accepts(state[0]) and other.accepts(state[1])

        return Transducer((self.start, other.start), step, accepts)

    def weights(
        self, symbols: Iterable[tuple[Hashable, float]]
    ) -> dict[Hashable, float]:
        """Sum the weights of accepted paths, keyed by each path's last rewritten output (None if it rewrote nothing).

        Each input symbol is paired with a weight factor for the paths that rewrite it. Paths with the same state and
        last rewrite are merged at each step, so memory usage doesn't grow with the input length.
        """
        path_weights = {(self.start, None): 1.0}
        for symbol, factor in symbols:
            prev_weights = path_weights
            path_weights = defaultdict(float)
            for (state, last_rewrite), weight in prev_weights.items():
                for output, cost, target in self.arcs(state, symbol):
                    if output == symbol:
                        path_weights[target, last_rewrite] += weight * math.exp(-cost)
                    else:
                        path_weights[target, output] += (
                            weight * math.exp(-cost) * factor
                        )
        totals = defaultdict(float)
        for (state, last_rewrite), weight in path_weights.items():
            if self.accepts(state):
                totals[last_rewrite] += weight
        return totals
