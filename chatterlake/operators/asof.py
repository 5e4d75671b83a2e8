"""As-of (point-in-time) join of rows to the most recent observation for their key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterlake.functions.times import utc_day
from chatterlake.operators.lookup import lookup
from chatterlake.sources.scratch import materialize, materialize_with_count


def asof_join(
    df: DataFrame,
    observations: DataFrame,
    key: str,
    *,
    row_time: str,
    observed_time: str,
    tie_break: str,
    row_id: str,
) -> DataFrame:
    """Left join each row to the latest observation for its key at or before ``row_time``.

    Observation timestamps must be whole seconds. Ties are resolved by the highest ``tie_break``.

    To avoid a range join, both inputs are aggregated into a timeline with one entry per key and
    second. Observations are then forward-filled, first within each day and then across days.
    Window partitions are thus bounded by seconds per day or number of days, regardless of skew.
    """
    value_cols = [name for name in observations.columns if name not in (key, tie_break)]

    def agg_latest_by(order_col: str) -> list[Column]:
        return [
            F.max("_asked").alias("_asked"),
            *(F.max_by(c, order_col).alias(c) for c in value_cols),
        ]

    df, n_rows = materialize_with_count(df, "asking")
    left = df.withColumn("_second", F.date_trunc("second", row_time))
    right = observations.withColumn("_second", F.col(observed_time))
    timeline = (
        left.select(key, "_second", F.lit(True).alias("_asked"))
        .unionByName(right, allowMissingColumns=True)
        .groupBy(key, "_second")
        .agg(*agg_latest_by(tie_break))
        .transform(materialize, "timeline")
        .withColumn("_day", utc_day("_second"))
    )
    last_seen = F.last(
        F.when(F.isnotnull(observed_time), F.struct(*value_cols)), ignorenulls=True
    )
    daily_window = Window.partitionBy(key).orderBy("_day")
    start_of_day_values = (
        timeline.groupBy(key, "_day")
        .agg(*agg_latest_by(observed_time))
        .withColumn(
            "_carried",
            last_seen.over(daily_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .filter("_asked")
        .select(key, "_day", "_carried")
    )
    intraday_window = Window.partitionBy(key, "_day").orderBy("_second")
    asof_values = (
        timeline.withColumn("_seen", last_seen.over(intraday_window))
        .filter("_asked")
        .join(start_of_day_values, [key, "_day"])
        .select(key, "_second", F.coalesce("_seen", "_carried").alias("_seen"))
    )
    joined = lookup(
        left,
        asof_values,
        [key, "_second"],
        "left",
        spread_by=row_id,
        max_per_key=n_rows,
    )
    return joined.select(*df.columns, "_seen.*")
