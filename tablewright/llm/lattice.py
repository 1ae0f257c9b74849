"""Find the shortest path through a layered lattice with bidirectional Dijkstra search."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from typing import Any, NamedTuple

# (position between layers, state)
Node = tuple[int, int]


class Edge(NamedTuple):
    """A transition across one layer. A state's outgoing edges have distinct, sortable labels."""

    label: Any
    source: int
    target: int
    cost: int


def find_shortest_path(
    layers: Sequence[Sequence[Edge]], start: int, goal: int
) -> list[Edge] | None:
    """Return the shortest path from ``start`` to ``goal``, one edge per layer, or None.

    Ties are broken lexicographically by label. Both searches continue until the sum of their heap
    minima strictly exceeds the best path cost, so they have met on every shortest path. Time and
    memory are near linear in the number of layers, however many paths tie.
    """
    forward = _SearchFrontier(layers, (0, start), 1)
    reverse = _SearchFrontier(layers, (len(layers), goal), -1)
    best_cost, meeting_edges = math.inf, []
    while (
        forward.heap
        and reverse.heap
        and forward.heap[0][0] + reverse.heap[0][0] <= best_cost
    ):
        is_forward = len(forward.settled) <= len(reverse.settled)
        frontier, opposite = (forward, reverse) if is_forward else (reverse, forward)
        for node, edge, neighbour in frontier.settle_next():
            if neighbour in opposite.settled:
                cost = frontier.settled[node] + edge.cost + opposite.settled[neighbour]
                if cost < best_cost:
                    best_cost, meeting_edges = cost, []
                if cost == best_cost:
                    meeting_edges.append(
                        (min(node, neighbour), edge, max(node, neighbour))
                    )
    if not meeting_edges:
        return None

    optimal_edges = defaultdict(list)
    for source, edge, _ in meeting_edges:
        optimal_edges[source].append(edge)
    for _, edge, source in forward.ways_back(
        {source for source, _, _ in meeting_edges}
    ):
        optimal_edges[source].append(edge)
    for source, edge, _ in reverse.ways_back(
        {target for _, _, target in meeting_edges}
    ):
        optimal_edges[source].append(edge)
    path, state = [], start
    for pos in range(len(layers)):
        path.append(min(optimal_edges[pos, state]))
        state = path[-1].target
    return path


class _SearchFrontier:
    """Search state for one direction: the heap and the ``settled`` distances from its origin."""

    def __init__(self, layers: Sequence[Sequence[Edge]], origin: Node, direction: int):
        self.layers, self.direction = layers, direction
        self.heap: list[tuple[int, Node]] = [(0, origin)]
        self.settled: dict[Node, int] = {}

    def settle_next(self) -> Iterator[tuple[Node, Edge, Node]]:
        """Pop the nearest node and, unless it is already settled, settle it and yield its edges."""
        distance, node = heappop(self.heap)
        if node in self.settled:
            return
        self.settled[node] = distance
        for edge, neighbour in self._steps(node, self.direction):
            if neighbour not in self.settled:
                heappush(self.heap, (distance + edge.cost, neighbour))
            yield node, edge, neighbour

    def ways_back(self, nodes: set[Node]) -> Iterator[tuple[Node, Edge, Node]]:
        """Backtrack from ``nodes`` to the origin, yielding every edge on a shortest path."""
        seen, stack = set(nodes), list(nodes)
        while stack:
            node = stack.pop()
            for edge, predecessor in self._steps(node, -self.direction):
                if self.settled.get(predecessor) == self.settled[node] - edge.cost:
                    yield node, edge, predecessor
                    if predecessor not in seen:
                        seen.add(predecessor)
                        stack.append(predecessor)

    def _steps(self, node: Node, direction: int) -> list[tuple[Edge, Node]]:
        pos, state = node
        if not 0 <= pos + direction <= len(self.layers):
            return []
        if direction > 0:
            return [
                (e, (pos + 1, e.target)) for e in self.layers[pos] if e.source == state
            ]
        return [
            (e, (pos - 1, e.source)) for e in self.layers[pos - 1] if e.target == state
        ]
