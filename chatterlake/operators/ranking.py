"""Rankings and running totals that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterlake.sources.scratch import materialize

# A block holds at most 2**16 consecutive positions.
_BLOCK_BITS = 16


def top_k(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank_position``.

    Spark applies the limit to each input partition before the shuffle (``WindowGroupLimit``),
    so even the largest group shuffles only ``k`` rows per partition.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    ranked = rows.withColumn("rank_position", position).filter(
        F.col("rank_position") <= k
    )
    return ranked.withColumn("rank_position", F.col("rank_position").cast("bigint"))


def rank_all(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Assign a 1-based ``rank_position`` to all rows of each non-null group.

    A range-partitioned sort distributes each group across the cluster, and rows get increasing
    ids. The ids are materialized because recomputing the sort would sample different range bounds.
    """
    ordered = rows.orderBy(*by, *order).withColumn(
        "_id", F.monotonically_increasing_id()
    )
    ranked = running_total(materialize(ordered, "sorted"), by, "_id", F.lit(1))
    return ranked.select(*rows.columns, F.col("running_total").alias("rank_position"))


def running_total(
    rows: DataFrame, by: Sequence[str], position: str, value: Column
) -> DataFrame:
    """Add the ``running_total`` and ``group_total`` of ``value`` for each non-null group.

    ``position`` is an integer column, unique within the group. Cumulative sums are computed per
    block of positions, then offset by the total of all preceding blocks.
    """
    block_key = [*by, "_block"]
    blocked = rows.withColumns(
        {"_block": F.shiftright(position, _BLOCK_BITS), "_value": value}
    )
    window = Window.partitionBy(*by)
    block_total = F.col("_total")
    offsets = (
        blocked.groupBy(*block_key)
        .agg(F.sum("_value").alias("_total"))
        .withColumn(
            "_offset", F.sum(block_total).over(window.orderBy("_block")) - block_total
        )
        .withColumn("group_total", F.sum(block_total).over(window))
    )
    block_running_total = F.sum("_value").over(
        Window.partitionBy(*block_key).orderBy(position)
    )
    summed = blocked.withColumn("_inside", block_running_total).join(offsets, block_key)
    return summed.select(
        *rows.columns, F.expr("_offset + _inside AS running_total"), "group_total"
    )
