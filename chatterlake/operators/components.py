"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.operators.forest import resolve_roots
from chatterlake.operators.lookup import lookup
from chatterlake.sources.scratch import discard, materialize, materialize_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two columns, the endpoints of an undirected edge. Roots have no row of their own
    in the result.

    Each iteration attaches every node to its smallest neighbour, if smaller than itself, and
    contracts the resulting trees to their roots. The number of nodes that still have an edge at
    least halves every two iterations.
    """
    edges, n_edges = _canonicalize_edges(edges)
    contractions: list[tuple[DataFrame, int]] = []
    while n_edges:
        candidates = F.array(
            F.struct(F.col("high").alias("node"), F.col("low").alias("parent")),
            F.struct(F.col("low").alias("node"), F.lit(None).alias("parent")),
        )
        forest = (
            edges.select(F.inline(candidates))
            .groupBy("node")
            .agg(F.min("parent").alias("parent"))
        )
        node_roots = resolve_roots(forest).filter("depth > 0").select("node", "root")
        contractions.append((node_roots, n_edges))
        previous = edges
        for endpoint in edges.columns:
            edges = _replace_with_roots(edges, endpoint, node_roots, n_edges)
        edges, n_edges = _canonicalize_edges(edges)
        discard(previous)

    labels = edges.toDF("node", "root")
    for node_roots, n_edges in reversed(contractions):
        resolved = _replace_with_roots(node_roots, "root", labels, n_edges)
        previous = labels
        labels = materialize(labels.unionByName(resolved), "components")
        discard(previous)
    return labels


def _canonicalize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count the distinct edges as ``low`` and ``high``, dropping self-loops."""
    endpoints = edges.columns
    ordered = edges.select(
        F.least(*endpoints).alias("low"), F.greatest(*endpoints).alias("high")
    )
    return materialize_with_count(ordered.filter("low < high").distinct(), "edges")


def _replace_with_roots(
    df: DataFrame, column: str, roots: DataFrame, row_count: int
) -> DataFrame:
    """Replace each node in ``column`` of a two-column DataFrame with its root, if it has one."""
    (other_col,) = set(df.columns) - {column}
    renamed = roots.toDF(column, "_root")
    joined = lookup(
        df, renamed, [column], "left", spread_by=other_col, max_per_key=row_count
    )
    return joined.withColumn(column, F.coalesce("_root", column)).select(*df.columns)
