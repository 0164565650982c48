"""Brute-force reference implementations used to verify the Spark graph and model jobs."""

from collections import defaultdict
from collections.abc import Hashable, Iterable

import numpy as np

Graph = dict[Hashable, set]


def build_graph(edges: Iterable[tuple]) -> Graph:
    neighbours = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    return dict(neighbours)


def shortest_distances(graph: Graph, start: Hashable) -> dict:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in graph.get(node, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def nearest_origins(graph: Graph, origins: Iterable[Hashable]) -> dict:
    """Return the minimum (hops, origin) pair for each reachable node."""
    candidates = defaultdict(list)
    for origin in origins:
        for node, hops in shortest_distances(graph, origin).items():
            candidates[node].append((hops, origin))
    return {node: min(pairs) for node, pairs in candidates.items()}


def page_rank(graph: Graph) -> dict:
    node_index = {node: index for index, node in enumerate(graph)}
    matrix = np.eye(len(graph))
    for node, neighbours in graph.items():
        for neighbour in neighbours:
            matrix[node_index[node], node_index[neighbour]] -= 0.85 / len(
                graph[neighbour]
            )
    return dict(
        zip(graph, np.linalg.solve(matrix, np.full(len(graph), 0.15)), strict=True)
    )


def adjusted_ratings(
    ratings: list[tuple[str, str, float]], penalty: float
) -> dict[str, float]:
    """Fit a ridge regression on (user, business, stars); return global mean plus business bias."""
    if not ratings:
        return {}
    users, businesses, stars = zip(*ratings, strict=True)
    business_ids, business_index = np.unique(businesses, return_inverse=True)
    user_index = np.unique(users, return_inverse=True)[1]
    design = np.hstack(
        [np.eye(index.max() + 1)[index] for index in (business_index, user_index)]
    )
    normal_matrix = design.T @ design + penalty * np.eye(design.shape[1])
    biases = np.linalg.solve(normal_matrix, design.T @ (stars - np.mean(stars)))
    return dict(
        zip(
            business_ids.tolist(),
            np.mean(stars) + biases[: len(business_ids)],
            strict=True,
        )
    )
