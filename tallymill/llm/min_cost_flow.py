"""Min-cost flow allocation of membership patterns' tokens to source quotas, minimizing repetition.

The network runs from a supply node through each pattern and its sources to a sink. The capacity of
a source's arc to the sink is its quota. Taking ``f`` tokens from a pattern of ``size`` tokens costs
``f ** 2 / size``, so the marginal cost rises the more a pattern is repeated. This convex cost is
approximated by parallel arcs of increasing cost, several per repetition.

All other arcs have zero cost. Any augmenting path that starts with the cheapest usable arc is
therefore a shortest path, and successive shortest paths reduces to a graph search per arc.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence

ARCS_PER_REPEAT = 16


def solve_min_cost_flow(
    sizes: Mapping[Hashable, int],
    memberships: Mapping[Hashable, Sequence[Hashable]],
    quotas: Mapping[Hashable, int],
    max_repeats: int,
) -> dict[tuple[Hashable, Hashable], int]:
    """Return the token count per (pattern, source) pair in a minimum-cost maximum flow."""
    network = _FlowNetwork(memberships, quotas)
    for arc in range(max_repeats * ARCS_PER_REPEAT):
        for pattern, size in sizes.items():
            residual_capacity = (
                size * (arc + 1) // ARCS_PER_REPEAT - size * arc // ARCS_PER_REPEAT
            )
            while residual_capacity and (
                pushed := network.augment(pattern, residual_capacity)
            ):
                residual_capacity -= pushed
    return {
        (pattern, source): amount
        for source, inflow in network.inflows.items()
        for pattern, amount in inflow.items()
        if amount
    }


class _FlowNetwork:
    def __init__(self, memberships: Mapping, quotas: Mapping) -> None:
        self.memberships = memberships
        self.unmet = Counter(quotas)
        self.inflows: dict[Hashable, Counter] = defaultdict(Counter)
        # Sources with no path to an unmet quota. Once closed, a source never regains such a path.
        self.closed = set()

    def augment(self, start_pattern: Hashable, limit: int) -> int:
        """Push up to ``limit`` tokens from a pattern, rerouting other patterns' flow if needed."""
        # Maps each visited source to the pattern that would supply it and, when rerouting, the
        # source that the flow would be taken from.
        predecessors = {
            source: (start_pattern,) for source in self.memberships[start_pattern]
        }
        queue = deque(source for source in predecessors if source not in self.closed)
        while queue:
            source = queue.popleft()
            if self.unmet[source]:
                return self._push(source, predecessors, limit)
            for pattern in (
                pattern for pattern, amount in self.inflows[source].items() if amount
            ):
                for neighbour in self.memberships[pattern]:
                    if neighbour not in predecessors and neighbour not in self.closed:
                        predecessors[neighbour] = pattern, source
                        queue.append(neighbour)
        self.closed.update(predecessors)
        return 0

    def _push(self, end_source: Hashable, predecessors: Mapping, limit: int) -> int:
        forward_arcs, reverse_arcs, pending = [], [], [end_source]
        while pending:
            source = pending[0]
            pattern, *pending = predecessors[source]
            forward_arcs.append((source, pattern))
            reverse_arcs += [(prev_source, pattern) for prev_source in pending]
        amount = min(
            limit,
            self.unmet[end_source],
            *(self.inflows[s][p] for s, p in reverse_arcs),
        )
        self.unmet[end_source] -= amount
        for source, pattern in forward_arcs:
            self.inflows[source][pattern] += amount
        for source, pattern in reverse_arcs:
            self.inflows[source][pattern] -= amount
        return amount
