"""Partition a graph's nodes into two classes with a minimum s-t cut, computed by maximum flow."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties go to the sink side.

    A positive terminal capacity is an edge from the source to the node, and a negative one is an edge from the
    node to the sink. An edge `(u, v, capacity)` costs its capacity if the cut separates the two nodes.

    Each node pushes its excess along shortest paths to nodes with residual capacity to the sink. If none is
    reachable, all visited nodes are permanently assigned to the source side and skipped by later searches.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    on_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            predecessors, end = _find_augmenting_path(
                start, excess, residual, on_source_side
            )
            if end is None:
                for node in predecessors:
                    on_source_side[node] = True
            else:
                _augment(start, end, predecessors, excess, residual)
    return on_source_side


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    on_source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Run a BFS and return the predecessor map and the first node with residual capacity to the sink, if any."""
    predecessors, queue = {start: start}, [start]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not on_source_side[neighbour]
            ):
                predecessors[neighbour] = node
                if excess[neighbour] < 0:
                    return predecessors, neighbour
                queue.append(neighbour)
    return predecessors, None


def _augment(
    start: int,
    end: int,
    predecessors: dict[int, int],
    excess: list[int],
    residual: list[dict[int, int]],
) -> None:
    path, node = [], end
    while node != start:
        path.append((predecessors[node], node))
        node = predecessors[node]
    flow = min(
        excess[start], -excess[end], *(residual[tail][head] for tail, head in path)
    )
    excess[start] -= flow
    excess[end] += flow
    for tail, head in path:
        residual[tail][head] -= flow
        residual[head][tail] += flow
