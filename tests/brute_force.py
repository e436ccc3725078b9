"""Single-machine reference implementations used to verify the distributed graph algorithms."""

from collections.abc import Hashable, Iterable, Mapping

import numpy


def find_connected_components(
    edges: Iterable[tuple[Hashable, Hashable]],
) -> set[frozenset]:
    """Return the connected components of the graph as sets of nodes."""
    components: set[frozenset] = set()
    for edge in edges:
        overlapping = {
            component for component in components if not component.isdisjoint(edge)
        }
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def solve_pagerank(
    weights: Mapping[tuple[int, int], int], damping: float = 0.85
) -> dict[int, float]:
    """Compute PageRank by solving its linear system directly."""
    nodes = sorted({node for edge in weights for node in edge})
    transitions = numpy.array(
        [[weights.get((source, target), 0) for target in nodes] for source in nodes],
        dtype=float,
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = numpy.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            numpy.linalg.solve(
                numpy.eye(len(nodes)) - damping * transitions.T, teleport
            ),
            strict=True,
        )
    )
