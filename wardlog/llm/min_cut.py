"""Minimum-cost binary labelling of a small graph, using Dinic's maximum flow algorithm."""

from collections.abc import Iterable, Sequence


def min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties resolve to the smallest source side.

    A positive terminal capacity is an edge from the source to the node, and a negative one is an edge from the
    node to the sink. Each edge ``(a, b, capacity)`` is undirected and costs ``capacity`` to cut.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity
    while True:
        sources = [node for node, amount in enumerate(excess) if amount > 0]
        level_graph = _build_level_graph(sources, excess, residual)
        if all(excess[node] >= 0 for node in level_graph):
            return [node in level_graph for node in range(len(excess))]
        for source in sources:
            _push_blocking_flow(source, excess, residual, level_graph)


def _build_level_graph(
    sources: list[int], excess: list[int], residual: list[dict[int, int]]
) -> dict[int, list[int]]:
    """Map each node reachable in the residual graph to its neighbours on the next BFS level."""
    levels = dict.fromkeys(sources, 0)
    queue = list(sources)
    level_graph = {}
    for node in queue:
        next_level, level_graph[node] = levels[node] + 1, []
        if excess[node] < 0:
            continue
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in levels:
                levels[neighbour] = next_level
                queue.append(neighbour)
            if capacity and levels[neighbour] == next_level:
                level_graph[node].append(neighbour)
    return level_graph


def _push_blocking_flow(
    source: int,
    excess: list[int],
    residual: list[dict[int, int]],
    level_graph: dict[int, list[int]],
) -> None:
    """Push the excess of ``source`` through the level graph until it is exhausted or no augmenting path remains."""
    path = [source]
    while excess[source] > 0 and level_graph[source]:
        node = path[-1]
        if excess[node] < 0:
            path_edges = list(zip(path, path[1:]))
            bottleneck = min(
                excess[source], -excess[node], *(residual[a][b] for a, b in path_edges)
            )
            for a, b in path_edges:
                residual[a][b] -= bottleneck
                residual[b][a] += bottleneck
            excess[source] -= bottleneck
            excess[node] += bottleneck
            path = [source]
        elif not level_graph[node]:
            path.pop()
            level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
