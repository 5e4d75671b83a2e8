"""Connected components using union-find within tasks and graph contraction across tasks."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.llm.frames import store
from chatterlake.operators.components import connected_components
from chatterlake.sources.scratch import discard

LINKS_PER_TASK = 1_000_000


def union_find(links: DataFrame) -> DataFrame:
    """Map each integer ``node`` to its ``root``, the smallest node in its connected component.

    ``links`` is a two-column edge list. Edges are hashed into buckets of bounded size, and each
    bucket is reduced to star graphs in one task. If there are multiple buckets, their star graphs
    are then merged across the cluster. Roots have no row of their own in the result.
    """
    links, metrics = store(links.toDF("left", "right"), "links")
    n_buckets = math.ceil(metrics.rows / LINKS_PER_TASK) or 1
    bucketed = links.withColumn(
        "share", F.pmod(F.xxhash64("left", "right"), F.lit(n_buckets))
    )
    star_edges = bucketed.groupBy("share").applyInArrow(
        _to_star_edges, "node bigint, root bigint"
    )
    roots = (
        connected_components(star_edges)
        if n_buckets > 1
        else store(star_edges, "roots")[0]
    )
    discard(links)
    return roots


def find_roots(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes and their roots, where a root is a component's smallest node.

    Each iteration applies all unions in one vectorised step, attaching roots to smaller roots,
    and then performs full path compression.
    """
    nodes, edges = np.unique(np.stack([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parents = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = parents != np.arange(len(nodes))
    return nodes[is_child], nodes[parents[is_child]]


def _to_star_edges(links: pa.Table) -> pa.Table:
    nodes, roots = find_roots(links["left"].to_numpy(), links["right"].to_numpy())
    return pa.table({"node": nodes, "root": roots})
