"""Find the minimum-cost edits that put a sequence of turns in a valid order, using bidirectional Dijkstra search.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs. A lattice node is
the number of turns consumed together with the *state*: the initial of the last role emitted, or ``START``.
An edge is an edit, and a path's *edit script* is the initials of its edits: Delete, Insert, Keep and Rerole.

Each turn is encoded as one character: the initial of its role, or ``o`` for any other role. A truncated turn uses the
upper-case letter, and a turn that must be deleted is ``REMOVED``.
"""

import heapq
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

START, REMOVED = "^", "-"
STATES, FINAL_STATES = f"{START}sua", f"{START}a"
NEXT_ROLE = {START: "user", "s": "user", "u": "assistant", "a": "user"}

Node = tuple[int, str]
Edge = tuple[Node, int, str]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free; ``truncated`` is added for every truncated turn that isn't deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "every edit must cost at least 1, and a truncated turn at least 0"
            )


@dataclass(frozen=True)
class EditLattice:
    """Graph of the possible edits to ``turns``, from the state ``entry`` to any state in ``exits``.

    Unless these turns end the conversation, nothing is inserted after the last one; the next segment handles that.
    """

    turns: str
    costs: EditCosts
    entry: str = START
    exits: str = FINAL_STATES
    is_end: bool = True
    _ways_in: dict = field(default_factory=dict, repr=False, compare=False)

    def cheapest(self) -> tuple[int, str] | None:
        """Return the minimum cost and its edit script, or None if there is no path.

        Ties go to the lexicographically smallest script. Both searches continue while their frontiers could still
        meet at the minimum cost, so every shortest path crosses from a node settled by one to a node settled by the
        other.
        """
        forward = _Search((0, self.entry), self._edges_from, is_reverse=False)
        reverse = _Search(self._goal, self._edges_to, is_reverse=True)
        best = min(
            [
                (math.inf, ""),
                *forward.settle_next(reverse),
                *reverse.settle_next(forward),
            ]
        )
        while (
            forward.heap
            and reverse.heap
            and forward.heap[0][0] + reverse.heap[0][0] <= best[0]
        ):
            active, other = (
                (forward, reverse)
                if len(forward.settled) <= len(reverse.settled)
                else (reverse, forward)
            )
            best = min([best, *active.settle_next(other)])
        return best if best[0] < math.inf else None

    def written(self, edit_script: str) -> Iterator[tuple[int | None, str | None]]:
        """Yield each output turn's source index (None if inserted) and new role (None if unchanged)."""
        position, state = 0, self.entry
        for edit in edit_script:
            if edit == "K":
                yield position, None
                state = self.turns[position].lower()
            elif edit != "D":
                yield position if edit == "R" else None, NEXT_ROLE[state]
                state = NEXT_ROLE[state][0]
            position += edit != "I"

    @property
    def _goal(self) -> Node:
        return len(self.turns) + 1, START

    def _edges_from(self, node: Node) -> Iterator[Edge]:
        (position, state), costs, num_turns = node, self.costs, len(self.turns)
        expected_role = NEXT_ROLE[state][0]
        if position < num_turns + self.is_end:
            yield (position, expected_role), costs.insert, "I"
        if position == num_turns and state in self.exits:
            yield self._goal, 0, ""
        if position >= num_turns:
            return
        turn = self.turns[position]
        yield (position + 1, state), costs.delete, "D"
        if turn != REMOVED:
            role = turn.lower()
            truncation_penalty = costs.truncated * turn.isupper()
            if role == expected_role or (role, state) == ("s", START):
                yield (position + 1, role), truncation_penalty, "K"
            if role != expected_role:
                yield (
                    position + 1,
                    expected_role,
                ), costs.rerole + truncation_penalty, "R"

    def _edges_to(self, node: Node) -> list[Edge]:
        """Return a node's incoming edges, cached because nodes with the same state and previous turn share them."""
        position, state = node
        cache_key = (
            self.turns[position - 1 : position],
            state,
            max(position - len(self.turns), -1),
        )
        if cache_key not in self._ways_in:
            self._ways_in[cache_key] = [
                (offset, origin, cost, edit)
                for offset in range(min(position, 1) + 1)
                for origin in STATES
                for target, cost, edit in self._edges_from((position - offset, origin))
                if target == node
            ]
        return [
            ((position - offset, origin), cost, edit)
            for offset, origin, cost, edit in self._ways_in[cache_key]
        ]


class _Search:
    """One direction of the Dijkstra search. Settles each node at its minimum cost, breaking ties by edit script.

    Zero-cost edits always consume a turn. Among equal costs the heap therefore pops nodes closer to this search's
    ``end`` first, so all shortest paths to a node are in the heap before the first of them is popped.
    """

    def __init__(
        self, end: Node, get_edges: Callable[[Node], Iterator[Edge]], is_reverse: bool
    ):
        self._edges = get_edges
        self._is_reverse = is_reverse
        self.heap: list[tuple[int, int, str, Node]] = [(0, 0, "", end)]
        self.settled: dict[Node, tuple[int, str]] = {}

    def settle_next(self, other: "_Search") -> list[tuple[int, str]]:
        """Pop one node from the heap and return the complete paths that link it to a node settled by ``other``."""
        cost, _, edit_script, node = heapq.heappop(self.heap)
        if node in self.settled:
            return []
        self.settled[node], complete_paths = (cost, edit_script), []
        for neighbour, edge_cost, edit in self._edges(node):
            extended_script = self._joined(edit_script, edit)
            if neighbour not in self.settled:
                distance = -neighbour[0] if self._is_reverse else neighbour[0]
                heapq.heappush(
                    self.heap, (cost + edge_cost, distance, extended_script, neighbour)
                )
            if neighbour in other.settled:
                other_cost, other_script = other.settled[neighbour]
                complete_paths.append(
                    (
                        cost + edge_cost + other_cost,
                        self._joined(extended_script, other_script),
                    )
                )
        return complete_paths

    def _joined(self, edit_script: str, extension: str) -> str:
        return extension + edit_script if self._is_reverse else edit_script + extension
