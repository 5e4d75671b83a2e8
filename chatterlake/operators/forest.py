"""Compute the roots and subtree aggregates of a forest by pointer doubling.

A forest has one row per ``node``. Its ``parent`` is another node, or null for a root. Each
iteration doubles the distance a pointer spans, so a depth of ``d`` takes about ``log2(d)``
iterations, each holding at most one row per node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.operators.keyed import union_all
from chatterlake.operators.lookup import lookup
from chatterlake.sources.scratch import materialize_with_count, materialize_with_metrics

# Below this many resolved nodes, pruning them costs more than joining them again.
PRUNE_THRESHOLD = 100_000


def resolve_roots(forest: DataFrame) -> DataFrame:
    """Return every ``node`` with its ``root`` and its ``depth`` below that root."""
    is_root = F.isnull("parent")
    pointers = forest.select(
        "node",
        F.coalesce("parent", "node").alias("target"),
        (~is_root).cast("bigint").alias("depth"),
        is_root.alias("at_root"),
    )
    metrics = {
        "arrived": F.count_if("at_root"),
        "climbing": F.count_if(~F.col("at_root")),
    }
    results: list[DataFrame] = []
    candidates: list[DataFrame] = []
    n_candidates = 0
    while True:
        pointers, counts = materialize_with_metrics(pointers, "roots", **metrics)
        resolved = pointers.filter("at_root")
        unresolved = pointers.filter("NOT at_root")
        results.append(resolved)
        if not counts["climbing"]:
            return union_all(results).select(
                "node", F.col("target").alias("root"), "depth"
            )

        # Candidates are resolved nodes that a pointer may still target. Every future target is
        # already some node's target, so the rest can be pruned. This keeps the cost of an
        # iteration proportional to the number of unresolved nodes.
        candidates.append(resolved)
        n_candidates += counts["arrived"]
        if n_candidates > max(2 * counts["climbing"], PRUNE_THRESHOLD):
            targets = unresolved.selectExpr("target AS node").distinct()
            referenced = union_all(candidates).join(targets, "node", "left_semi")
            referenced, n_candidates = materialize_with_count(referenced, "landings")
            candidates = [referenced]
        pointers = _jump_pointers(
            unresolved, union_all([*candidates, unresolved]), counts["climbing"]
        )


def _jump_pointers(
    unresolved: DataFrame, pointers: DataFrame, n_unresolved: int
) -> DataFrame:
    """Advance each unresolved node's pointer to its target's target."""
    hops = pointers.toDF("target", "onward", "extra_depth", "at_root")
    joined = lookup(
        unresolved.drop("at_root"),
        hops,
        ["target"],
        spread_by="node",
        max_per_key=n_unresolved,
    )
    return joined.selectExpr(
        "node", "onward AS target", "depth + extra_depth AS depth", "at_root"
    )


def summarize_descendants(forest: DataFrame, value_col: str) -> DataFrame:
    """Aggregate each non-leaf ``node``'s descendants: count, depth and maximum ``value_col``.

    The result has ``n_direct``, ``n_descendants``, ``height`` and ``max_value``.

    When pointers span ``r`` edges, each node aggregates itself and the ``r - 1`` levels below it,
    and sends that partial aggregate to its target. The partials cover each descendant exactly once.
    """
    partials = forest.filter(F.col("parent").isNotNull()).select(
        "node",
        F.col("parent").alias("target"),
        F.lit(1).cast("bigint").alias("n_descendants"),
        F.lit(1).cast("bigint").alias("height"),
        F.col(value_col).alias("max_value"),
    )
    aggregates = [
        F.sum("n_descendants").alias("n_descendants"),
        F.max("height").alias("height"),
        F.max("max_value").alias("max_value"),
    ]
    all_partials: list[DataFrame] = []
    distance = 1
    while True:
        partials, n_partials = materialize_with_count(partials, "subtrees")
        all_partials.append(partials.withColumn("is_direct", F.lit(distance == 1)))
        if not n_partials:
            by_ancestor = union_all(all_partials).groupBy(F.col("target").alias("node"))
            return by_ancestor.agg(
                F.count_if("is_direct").alias("n_direct"), *aggregates
            )
        pointers = partials.select("node", "target")
        hops = pointers.toDF("target", "onward")
        next_pointers = lookup(
            pointers, hops, ["target"], spread_by="node", max_per_key=n_partials
        )
        current = partials.drop("target")
        incoming = partials.drop("node").withColumnRenamed("target", "node")
        combined = current.unionByName(
            incoming.withColumn("height", F.col("height") + distance)
        )
        partials = (
            next_pointers.select("node", F.col("onward").alias("target"))
            .join(combined.groupBy("node").agg(*aggregates), "node")
            .withColumn("height", F.col("height") + distance)
        )
        distance *= 2
