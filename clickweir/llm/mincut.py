"""Binary labelling of a graph by minimum cut (Greig, Porteous and Seheult, 1989)."""

from collections import deque
from collections.abc import Iterable, Sequence
from itertools import pairwise


def min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the nodes on the source side of a minimum cut. Ties resolve to the smallest source side.

    A positive terminal capacity is an edge from the source to the node, and a negative one is an edge from the node
    to the sink. An edge ``(a, b, capacity)`` gives the cost of separating two nodes.

    The maximum flow is computed with shortest augmenting paths, from one node with positive supply at a time. Nodes
    visited by a failed search can never reach the sink again, so later searches skip them and stay local.
    """
    supply = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity
    on_source_side = [False] * len(supply)

    def find_augmenting_path(start: int) -> list[int]:
        """Return the BFS path from the nearest unsaturated sink edge back to ``start``.

        If there is none, mark all visited nodes as source-side and return an empty list.
        """
        predecessors = {start: start}
        queue = deque([start])
        while queue:
            node = queue.popleft()
            if supply[node] < 0:
                path = [node]
                while path[-1] != start:
                    path.append(predecessors[path[-1]])
                return path
            for neighbour, capacity in residual[node].items():
                if (
                    capacity
                    and neighbour not in predecessors
                    and not on_source_side[neighbour]
                ):
                    predecessors[neighbour] = node
                    queue.append(neighbour)
        for node in predecessors:
            on_source_side[node] = True
        return []

    for start in range(len(supply)):
        while (
            supply[start] > 0
            and not on_source_side[start]
            and (path := find_augmenting_path(start))
        ):
            flow = min(
                supply[start],
                -supply[path[0]],
                *(residual[a][b] for b, a in pairwise(path)),
            )
            supply[start] -= flow
            supply[path[0]] += flow
            for b, a in pairwise(path):
                residual[a][b] -= flow
                residual[b][a] += flow
    return on_source_side
