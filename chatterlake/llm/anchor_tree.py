"""Batched inner product search that uses one anchor's scores to prune candidates for the next.

By the Cauchy-Schwarz inequality, a candidate's inner products with two anchors differ by at most
the anchors' distance times the candidate's norm. The anchors are therefore visited along a minimum
spanning tree, and a candidate is scored only if its bounds overlap one of the anchor's windows.
"""

from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Edge lengths are padded by this fraction of the vector norms, well above any rounding error.
_ROUNDING_TOLERANCE = 1e-9


class Vectors(NamedTuple):
    """A batch of integer vectors with their ids and labels."""

    ids: np.ndarray
    labels: np.ndarray
    components: np.ndarray


class AnchorTree(NamedTuple):
    """Each anchor's parent index and distance to that parent, in traversal order.

    Parents come before their children. The parent -1 is the origin, where every score is 0.
    """

    parents: np.ndarray
    distances: np.ndarray


class ScoreWindow:
    """The top ``k`` candidates with a score in ``[low, high]``, as (score, id) pairs."""

    def __init__(self, low: int, high: int, k: int) -> None:
        self.low, self.high, self.k = low, high, k
        self.best: list[tuple[int, int]] = []

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidates, given in ascending id order. Increase ``low`` once ``k`` are held."""
        matches = np.flatnonzero((scores >= self.low) & (scores <= self.high))
        if len(matches) > self.k:
            matches = matches[
                scores[matches] >= np.partition(scores[matches], -self.k)[-self.k]
            ]
            matches = matches[np.argsort(-scores[matches], kind="stable")[: self.k]]
        candidates = [*self.best, *zip(scores[matches].tolist(), ids[matches].tolist())]
        self.best = sorted(candidates, key=lambda pair: (-pair[0], pair[1]))[: self.k]
        if len(self.best) == self.k:
            self.low = self.best[-1][0] + 1


def build_spanning_tree(components: np.ndarray) -> tuple[np.ndarray, AnchorTree]:
    """Return the anchors' traversal order and their minimum spanning tree in that order."""
    points = components.astype(np.float64)
    insertion_order, parents = _run_prim(points)
    order = _order_small_subtrees_first(insertion_order, parents)
    positions = np.full(len(order) + 1, -1)
    positions[order] = np.arange(len(order))
    parent_points = np.vstack([points, np.zeros(points.shape[1])])[parents]
    distances = _norms(points - parent_points) + _ROUNDING_TOLERANCE * (
        _norms(points) + _norms(parent_points)
    )
    return order, AnchorTree(positions[parents[order]], distances[order])


def _run_prim(points: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Run Prim's algorithm from the origin. Return the insertion order and each point's parent."""
    sq_norms = np.einsum("ij,ij->i", points, points)
    min_sq_dists = sq_norms.copy()
    parents = np.full(len(points), -1)
    is_unvisited = np.ones(len(points), bool)
    insertion_order = []
    for _ in points:
        node = int(np.argmin(min_sq_dists))
        insertion_order.append(node)
        is_unvisited[node], min_sq_dists[node] = False, np.inf
        sq_dists = sq_norms + sq_norms[node] - 2 * (points @ points[node])
        is_closer = is_unvisited & (sq_dists < min_sq_dists)
        min_sq_dists[is_closer], parents[is_closer] = sq_dists[is_closer], node
    return insertion_order, parents


def _order_small_subtrees_first(
    insertion_order: list[int], parents: np.ndarray
) -> np.ndarray:
    """Return a depth-first order in which only O(log n) parents have pending children at a time."""
    sizes = Counter(insertion_order)
    children = {node: [] for node in (-1, *insertion_order)}
    for node in reversed(insertion_order):
        sizes[parents[node]] += sizes[node]
        children[parents[node]].append(node)
    order, stack = [], [-1]
    while stack:
        order.append(stack.pop())
        stack.extend(sorted(children[order[-1]], key=sizes.get, reverse=True))
    return np.array(order[1:])


def search(
    anchors: Vectors,
    tree: AnchorTree,
    windows: list[list[ScoreWindow]],
    tiles: Iterable[Vectors],
    same_label: bool,
) -> int:
    """Fill each anchor's ``windows`` from id-ordered ``tiles``; return the number of scores computed.

    Candidates are the other rows with the anchor's label if ``same_label``, else with any other.
    """
    return sum(_search_tile(anchors, tree, windows, tile, same_label) for tile in tiles)


def _search_tile(
    anchors: Vectors,
    tree: AnchorTree,
    windows: list[list[ScoreWindow]],
    tile: Vectors,
    same_label: bool,
) -> int:
    norms = _norms(tile.components)
    dtype = _select_exact_dtype(norms.max() * _norms(anchors.components).max())
    rows = tile.components.astype(dtype)
    queries = anchors.components.astype(dtype)
    # Per parent with pending children: each candidate's last exact score and the path length since.
    bounds = {-1: (np.zeros(len(norms)), np.zeros(len(norms)))}
    n_pending = Counter(tree.parents.tolist())
    n_scored = 0
    for node, parent in enumerate(tree.parents.tolist()):
        n_pending[parent] -= 1
        last_scores, path_lengths = (
            bounds[parent] if n_pending[parent] else bounds.pop(parent)
        )
        path_lengths = path_lengths + tree.distances[node]
        margin = path_lengths * norms
        lower_bounds = last_scores - margin
        upper_bounds = last_scores + margin
        overlaps = np.zeros(len(norms), bool)
        active_windows = [
            window for window in windows[node] if window.low <= window.high
        ]
        for window in active_windows:
            overlaps |= (upper_bounds >= window.low) & (lower_bounds <= window.high)
        overlaps &= (tile.labels == anchors.labels[node]) == same_label
        selected = np.flatnonzero(overlaps & (tile.ids != anchors.ids[node]))
        scores = (rows.take(selected, axis=0) @ queries[node]).astype(np.int64)
        ids = tile.ids[selected]
        n_scored += len(selected)
        for window in active_windows:
            window.offer(scores, ids)
        if n_pending[node]:
            last_scores = last_scores.copy()
            last_scores[selected], path_lengths[selected] = scores, 0
            bounds[node] = last_scores, path_lengths
    return n_scored


def _norms(components: np.ndarray) -> np.ndarray:
    return np.linalg.norm(components.astype(np.float64), axis=1)


def _select_exact_dtype(max_score: float) -> type:
    """Return the fastest dtype that keeps every partial sum exact for scores up to ``max_score``."""
    if max_score < 2**23:
        return np.float32
    return np.float64 if max_score < 2**52 else np.int64
