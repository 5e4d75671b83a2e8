"""Time series counts with gap filling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Gaps are split into blocks of this many periods so that they can be filled in parallel.
_PERIODS_PER_BLOCK = 1024


def count_with_gap_fill(
    rows: DataFrame, period: str, unit: str, category: str, categories: Sequence[str]
) -> DataFrame:
    """Return the row ``count`` per period for each of ``categories``, filling gaps with zero.

    The ``period`` column holds the start of a row's period, which lasts one ``unit``, such as
    ``hour``. The result covers every period from the first observed to the last.
    """

    def interval(count: int) -> Column:
        return F.expr(f"INTERVAL {count} {unit}")

    start = F.col(period)
    block_start = F.col("_stretch")
    end = F.col("_until")
    next_period = F.lead(period).over(Window.partitionBy(category).orderBy(period))
    block_end = F.least(block_start + interval(_PERIODS_PER_BLOCK - 1), end)
    return (
        rows.groupBy(period)
        .agg(*[F.count_if(F.col(category) == name).alias(name) for name in categories])
        .unpivot(period, list(categories), category, "count")
        .withColumn("_until", F.coalesce(next_period - interval(1), start))
        .withColumn(
            "_stretch", F.explode(F.sequence(start, end, interval(_PERIODS_PER_BLOCK)))
        )
        .repartition(rows.sparkSession.sparkContext.defaultParallelism, "_stretch")
        .withColumn(
            "_filled", F.explode(F.sequence(block_start, block_end, interval(1)))
        )
        .select(
            F.col("_filled").alias(period),
            category,
            F.when(F.col("_filled") == start, F.col("count"))
            .otherwise(0)
            .alias("count"),
        )
    )
