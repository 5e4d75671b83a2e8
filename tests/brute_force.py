"""Brute-force reference implementations of graph algorithms."""

import numpy as np


def find_component_roots(edges):
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def pagerank(weights, damping=0.85):
    """Compute exact PageRank from a mapping of (source, target) to edge weight."""
    nodes = sorted({node for edge in weights for node in edge})
    n_nodes = len(nodes)
    node_index = {node: index for index, node in enumerate(nodes)}
    if not n_nodes:
        return {}
    transitions = np.zeros((n_nodes, n_nodes))
    for (source, target), weight in weights.items():
        transitions[node_index[target], node_index[source]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    transitions /= transitions.sum(axis=0)
    ranks = np.linalg.solve(
        np.eye(n_nodes) - damping * transitions,
        np.full(n_nodes, (1 - damping) / n_nodes),
    )
    return dict(zip(nodes, ranks))
