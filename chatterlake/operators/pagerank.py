"""Weighted PageRank with a guaranteed relative error bound."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.operators.lookup import lookup
from chatterlake.sources.scratch import discard, materialize, materialize_with_metrics

# Iterations that run as one query, reusing one edge shuffle, before ranks are materialized.
_STEPS_PER_PASS = 6


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return each ``node`` with its incoming ``weight_in`` and its ``rank``. Ranks sum to 1.

    ``edges`` has one row per ``source`` and ``target``, with a ``weight`` of at least 1. The rank
    of dangling nodes (those without outgoing edges) is redistributed across all nodes.

    Each iteration sets ``rank = base + damping * inflow``, where ``base`` is the same for every
    node. Once no rank changes by more than ``e * base`` in an iteration, each is within a factor
    of ``(1 + e) / (1 - e)`` of the solution. That factor is bounded by ``1 + tolerance``.
    """
    edges = materialize(edges, "edges")
    metric_exprs = {
        "nodes": F.count("*"),
        "total": F.sum("rank"),
        "stranded": F.sum(
            F.when(F.col("weight_out") == 0, F.col("rank")).otherwise(0.0)
        ),
        "change": F.max("change"),
        "fan_out": F.max("weight_out"),
    }
    initial = _compute_node_weights(edges).withColumns(
        {"rank": F.lit(1.0), "change": F.lit(1.0)}
    )
    ranks, metrics = materialize_with_metrics(initial, "ranks", **metric_exprs)
    links = materialize(
        _normalize_edge_weights(edges, ranks, metrics["fan_out"]), "links"
    )
    converged = not metrics["nodes"]
    while not converged:
        base = (
            (1 - damping) * metrics["total"] + damping * metrics["stranded"]
        ) / metrics["nodes"]
        updated_ranks = _run_iterations(ranks, links, metrics["fan_out"], base, damping)
        previous_ranks = ranks
        ranks, metrics = materialize_with_metrics(
            updated_ranks, "ranks", **metric_exprs
        )
        discard(previous_ranks)
        converged = metrics["change"] <= base * tolerance / (2 + tolerance)
    return ranks.select(
        "node", "weight_in", (F.col("rank") / metrics["total"]).alias("rank")
    )


def _compute_node_weights(edges: DataFrame) -> DataFrame:
    outgoing = edges.selectExpr(
        "source AS node", "weight AS weight_out", "0L AS weight_in"
    )
    incoming = edges.selectExpr(
        "target AS node", "0L AS weight_out", "weight AS weight_in"
    )
    sums = [F.sum(name).alias(name) for name in ("weight_out", "weight_in")]
    return outgoing.unionByName(incoming).groupBy("node").agg(*sums)


def _normalize_edge_weights(
    edges: DataFrame, nodes: DataFrame, fan_out: int
) -> DataFrame:
    """Compute each edge's ``share`` of its source node's total outgoing weight."""
    totals = nodes.selectExpr("node AS source", "weight_out")
    weighted = lookup(
        edges, totals, ["source"], spread_by="target", max_per_key=fan_out
    )
    return weighted.selectExpr(
        "source AS node", "target", "weight / weight_out AS share"
    )


def _run_iterations(
    ranks: DataFrame, links: DataFrame, fan_out: int, base: float, damping: float
) -> DataFrame:
    """Run several iterations and record the last one's absolute rank delta in ``change``.

    Between iterations, nodes without incoming edges have no row; their rank defaults to ``base``.
    """

    def rank_or_base(name: str) -> Column:
        return F.coalesce(name, F.lit(base))

    next_rank = (base + damping * F.sum(F.col("share") * rank_or_base("rank"))).alias(
        "rank"
    )
    previous = latest = ranks.select("node", "rank")
    for _ in range(_STEPS_PER_PASS):
        contribs = lookup(
            links, latest, ["node"], "left", spread_by="target", max_per_key=fan_out
        )
        previous = latest
        latest = contribs.groupBy("target").agg(next_rank).toDF("node", "rank")
    return (
        ranks.select("node", "weight_out", "weight_in")
        .join(previous.toDF("node", "previous"), "node", "left")
        .join(latest, "node", "left")
        .withColumn("rank", rank_or_base("rank"))
        .withColumn("change", F.abs(F.col("rank") - rank_or_base("previous")))
        .drop("previous")
    )
