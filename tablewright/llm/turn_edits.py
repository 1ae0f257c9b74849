"""Edit lattice for making a sequence of chat turns match ``(system? (user assistant)+)?``.

Each turn is encoded as a two-character *turn code*: its role initial (``s``, ``u``, ``a``, or ``?``
for any other role) and its status. The lattice has one layer per turn. An edge applies zero or more
insertions and then keeps the turn, reassigns its role or deletes it, and is labelled with the
initials of those edits. A final layer adds trailing insertions. Labels leaving the same state are
prefix-free, so the path with the smallest labels has the lexicographically smallest edit script.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import product

from tablewright.llm.lattice import Edge, find_shortest_path

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)
SOUND, TRUNCATED, UNUSABLE = ".", "~", "x"

_NON_TERMINAL_STATES = range(END)
_USER_IS_DUE = ("user", AFTER_USER)
_ASSISTANT_IS_DUE = ("assistant", AFTER_ASSISTANT)
# A third consecutive insertion would only return to the state reached after the first.
_MAX_INSERTIONS = 2


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit, plus a penalty for retaining a truncated turn. Other keeps cost 0."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(f"{self} is out of range")

    def plan(
        self, turn_codes: str, source: int = START, target: int = END
    ) -> tuple[int, str, list]:
        """Return the minimum cost between two states, its edit script and the resulting turns.

        Each turn is a tuple of its edit, its input index (None if inserted) and its new role
        (None if kept).
        """
        path = self._search(turn_codes, source, target)
        turns = []
        for index, edge in enumerate(path):
            state = edge.source
            for edit in edge.label.rstrip("D"):
                role, state = _next_transition(state)
                turns.append(
                    (
                        edit,
                        None if edit == "I" else index,
                        None if edit == "K" else role,
                    )
                )
        return *_cost_and_audit(path), turns

    def passages(self, turn_codes: str, is_first: bool, is_last: bool) -> list[Edge]:
        """Collapse a conversation segment into one layer, labelling edges by edit script rank."""
        state_pairs = product(
            [START] if is_first else _NON_TERMINAL_STATES,
            [END] if is_last else _NON_TERMINAL_STATES,
        )
        paths = {states: self._search(turn_codes, *states) for states in state_pairs}
        results = {
            states: _cost_and_audit(path) for states, path in paths.items() if path
        }
        ranked = sorted(results, key=lambda states: results[states][1])
        return [
            Edge(rank, *states, results[states][0])
            for rank, states in enumerate(ranked)
        ]

    def _search(self, turn_codes: str, source: int, target: int) -> list[Edge] | None:
        layers = [
            self._layers[turn_codes[i : i + 2]] for i in range(0, len(turn_codes), 2)
        ]
        return find_shortest_path(
            [*layers, self._closing] if target == END else layers, source, target
        )

    @cached_property
    def _layers(self) -> dict[str, list[Edge]]:
        """Mapping from turn code to the lowest-cost edge for each pair of states it connects."""
        layers = {}
        for role_initial, status in product("sua?", (SOUND, TRUNCATED, UNUSABLE)):
            edges = sorted(
                self._edges(role_initial, status), key=lambda e: (e.cost, e.label)
            )
            best_edges = {(edge.source, edge.target): edge for edge in reversed(edges)}
            layers[role_initial + status] = list(best_edges.values())
        return layers

    @cached_property
    def _closing(self) -> list[Edge]:
        n_insertions = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}
        return [
            Edge("I" * n, state, END, self.insert * n)
            for state, n in n_insertions.items()
        ]

    def _edges(self, role_initial: str, status: str) -> Iterator[Edge]:
        for source in _NON_TERMINAL_STATES:
            state = source
            for n_inserted in range(_MAX_INSERTIONS + 1):
                prefix = "I" * n_inserted
                cost = self.insert * n_inserted
                role, next_state = _next_transition(state)
                yield Edge(f"{prefix}D", source, state, cost + self.delete)
                if status != UNUSABLE:
                    cost += self.truncated * (status == TRUNCATED)
                    yield Edge(f"{prefix}R", source, next_state, cost + self.rerole)
                    if role_initial == role[0]:
                        yield Edge(f"{prefix}K", source, next_state, cost)
                    elif role_initial == "s" and state == START:
                        yield Edge("K", source, AFTER_SYSTEM, cost)
                state = next_state


def _next_transition(state: int) -> tuple[str, int]:
    """Return the next expected role and the state it transitions to."""
    return _ASSISTANT_IS_DUE if state == AFTER_USER else _USER_IS_DUE


def _cost_and_audit(path: Sequence[Edge]) -> tuple[int, str]:
    return sum(edge.cost for edge in path), "".join(edge.label for edge in path)
