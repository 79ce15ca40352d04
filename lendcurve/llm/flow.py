"""Minimum-cost flow, for planning transfers between shards."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Hashable, Iterator


class FlowNetwork:
    """A directed acyclic flow network with non-negative integer capacities and costs.

    Arc ``2 * i`` is the i-th arc added, and arc ``2 * i + 1`` is its reverse.
    """

    def __init__(self, source: Hashable, sink: Hashable) -> None:
        self._numbers = {source: 0, sink: 1}
        self._leaving: dict[int, list[int]] = defaultdict(list)
        self._head: list[int] = []
        self._room: list[int] = []
        self._cost: list[int] = []

    def add(self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0) -> None:
        """Add an arc, and its nodes if they are new."""
        endpoints = [
            self._numbers.setdefault(node, len(self._numbers)) for node in (tail, head)
        ]
        for start, end, residual, arc_cost in (
            (*endpoints, capacity, cost),
            (*endpoints[::-1], 0, -cost),
        ):
            self._leaving[start].append(len(self._head))
            self._head.append(end)
            self._room.append(residual)
            self._cost.append(arc_cost)

    def cheapest_paths(self) -> Iterator[tuple[list[Hashable], int]]:
        """Compute a minimum-cost maximum flow and yield each path's nodes and flow.

        Uses the primal-dual method: compute shortest distances, saturate all shortest paths, and
        repeat. Takes about one iteration per distinct path cost. Consumes the network's capacity.
        """
        potential = [0] * len(self._numbers)
        while (distance := self._distances(potential))[1] < math.inf:
            potential = [p + min(d, distance[1]) for p, d in zip(potential, distance)]
            admissible_arcs = {
                node: [a for a in arcs if self._reduced_cost(a, potential) == 0]
                for node, arcs in self._leaving.items()
            }
            for arcs, flow in self._drain(admissible_arcs, self._room):
                for arc in arcs:
                    self._room[arc ^ 1] += flow

        labels = list(self._numbers)
        forward_arcs = {
            node: [a for a in arcs if a % 2 == 0]
            for node, arcs in self._leaving.items()
        }
        arc_flows = [self._room[arc ^ 1] for arc in range(len(self._room))]
        for arcs, flow in self._drain(forward_arcs, arc_flows):
            yield [labels[0], *(labels[self._head[arc]] for arc in arcs)], flow

    def _reduced_cost(self, arc: int, potential: list[int]) -> int:
        return (
            self._cost[arc]
            + potential[self._head[arc ^ 1]]
            - potential[self._head[arc]]
        )

    def _distances(self, potential: list[int]) -> list[float]:
        distance = [math.inf] * len(potential)
        heap = [(0, 0)]
        while heap:
            path_cost, node = heapq.heappop(heap)
            if path_cost < distance[node]:
                distance[node] = path_cost
                for arc in self._leaving[node]:
                    if self._room[arc]:
                        arc_cost = self._reduced_cost(arc, potential)
                        heapq.heappush(heap, (path_cost + arc_cost, self._head[arc]))
        return distance

    def _drain(
        self, adjacency: dict[int, list[int]], residual: list[int]
    ) -> Iterator[tuple[list[int], int]]:
        """Saturate and yield source-to-sink paths, updating ``residual`` and pruning dead ends."""
        path: list[int] = []
        visited = {0}
        while path or adjacency.get(0):
            node = self._head[path[-1]] if path else 0
            if node == 1:
                bottleneck = min(residual[arc] for arc in path)
                for arc in path:
                    residual[arc] -= bottleneck
                yield path, bottleneck
                path, visited = [], {0}
            elif not adjacency[node]:
                visited.remove(node)
                adjacency[self._head[path.pop() ^ 1]].pop()
            elif (
                residual[arc := adjacency[node][-1]] and self._head[arc] not in visited
            ):
                path.append(arc)
                visited.add(self._head[arc])
            else:
                adjacency[node].pop()
