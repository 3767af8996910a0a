"""Brute-force reference implementations for small-data checks of logic that SQL cannot express."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from itertools import combinations


def group_by_key(pairs: Iterable[tuple]) -> dict[object, set]:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def roots(edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each node in the edge list to the smallest node in its connected component."""
    root = {node: node for edge in edges for node in edge}
    while any(root[a] != root[b] for a, b in edges):
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    return root


def frequent_pairs(baskets: Iterable[set], min_baskets: int) -> dict[tuple, int]:
    counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    return {pair: count for pair, count in counts.items() if count >= min_baskets}


def frequent_sets(baskets: Iterable[set], min_baskets: int) -> dict[tuple, int]:
    counts = Counter(
        itemset
        for items in baskets
        for size in range(len(items))
        for itemset in combinations(sorted(items), size + 1)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_baskets}


def page_rank(weights: Mapping[tuple, int], steps: int) -> list[tuple]:
    """Return (node, degree, PageRank score) for each node of a weighted, undirected graph."""
    adjacency = defaultdict(dict)
    for (a, b), weight in weights.items():
        adjacency[a][b] = adjacency[b][a] = weight
    n_nodes = len(adjacency)
    scores = {node: 1 / n_nodes for node in adjacency}
    for _ in range(steps):
        contribs = {
            node: scores[node] / sum(edges.values())
            for node, edges in adjacency.items()
        }
        scores = {
            node: 0.15 / n_nodes
            + 0.85 * sum(contribs[neighbour] * w for neighbour, w in edges.items())
            for node, edges in adjacency.items()
        }
    return [(node, len(edges), scores[node]) for node, edges in adjacency.items()]
