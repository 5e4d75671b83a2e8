"""Merge overlapping or nearby time spans."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatterlake.functions.numbers import floor_div


def merge_spans(spans: DataFrame, key: str, max_gap: int) -> DataFrame:
    """Merge spans that share a key and are at most ``max_gap`` seconds apart.

    Spans have ``first`` and ``last`` epoch seconds and a count ``n``; an event is a zero-length
    span. Spans that start in the same ``max_gap``-second bucket always merge, so they are
    pre-aggregated and the window processes only one row per bucket, even for hot keys.
    """
    aggs = [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("n").alias("n"),
    ]
    window = Window.partitionBy(key).orderBy("first")
    max_previous_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(key, floor_div(F.col("first"), max_gap).alias("_slot"))
        .agg(*aggs)
        .withColumn("_opens", F.col("first") - max_previous_end > max_gap)
        .withColumn("_run", F.count_if("_opens").over(window))
        .groupBy(key, "_run")
        .agg(*aggs)
        .drop("_run")
    )
