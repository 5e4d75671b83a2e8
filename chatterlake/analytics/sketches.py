"""Approximate aggregations using bounded-size sketches."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatterlake.audits.raw import union_sources
from chatterlake.functions.times import utc_day, week_start
from chatterlake.operators.lookup import lookup
from chatterlake.silver.posts import platform
from chatterlake.silver.users import standing
from chatterlake.sources.lake import Lake
from chatterlake.sources.scratch import materialize_with_count, materialize_with_metrics
from chatterlake.sources.table import Table

QUANTILES_PER_MILLE = (100, 250, 500, 750, 900, 990, 999)

# 2**16 HyperLogLog registers: at most 64 KB, for a standard error of 0.4%.
_REGISTER_BITS = 16

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# Enough counters to keep the error in an author's row count below 0.05% of the load's rows.
_MAX_TRACKED_AUTHORS = 10_000


def author_sketches_table(lake: Lake) -> Table:
    """Return the table of author sketches per platform and day, with row counts per load."""
    columns = {
        "platform": "string",
        "date": "date",
        "n_rows": "bigint",
        "loads": "array<struct<run_day: date, n_rows: bigint>>",
        "authors": "binary",
        "month": "date",
    }
    return Table(lake.root / "summaries/daily_authors", columns, ["month"])


def update_author_sketches(lake: Lake, posts: DataFrame) -> None:
    """Merge complete run days of posts into the author sketches for their creation dates.

    Late-arriving posts count toward their creation date, and reprocessing a run day is idempotent.
    Only the affected month partitions are rewritten.
    """
    table = author_sketches_table(lake)
    sketch_key = ["platform", "date"]
    new_sketches, metrics = materialize_with_metrics(
        posts.filter(F.col("author_username") != "")
        .groupBy(platform(), utc_day("created_at").alias("date"), "run_day")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("author_username", _REGISTER_BITS).alias("authors"),
        ),
        "author-sketches",
        months=F.collect_set(F.trunc("date", "month").cast("string")),
    )
    stored = table.read(f"month={month}" for month in metrics["months"])
    merged = (
        new_sketches.unionByName(
            stored.select(*sketch_key, "authors", F.inline("loads"))
        )
        .groupBy(*sketch_key, "run_day")
        .agg(
            F.max("n_rows").alias("n_rows"), F.hll_union_agg("authors").alias("authors")
        )
        .groupBy(*sketch_key)
        .agg(
            F.sort_array(F.collect_list(F.struct("run_day", "n_rows"))).alias("loads"),
            F.sum("n_rows").alias("n_rows"),
            F.hll_union_agg("authors").alias("authors"),
        )
    )
    table.replace(merged.withColumn("month", F.trunc("date", "month")))


def active_authors(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors per day, per week and overall using only the daily sketches."""
    periods = F.create_map(
        F.lit("day"),
        F.col("date"),
        F.lit("week"),
        week_start("date"),
        F.lit("all"),
        F.lit(None),
    )
    return (
        daily_sketches.select("*", F.explode(periods).alias("grain", "period"))
        .groupBy("platform", "grain", "period")
        .agg(
            F.coalesce("period", F.min("date")).alias("period_start"),
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("approx_authors"),
        )
        .drop("period")
    )


def estimate_user_quantiles(users: DataFrame) -> DataFrame:
    """Estimate karma or follower count per platform at each of :data:`QUANTILES_PER_MILLE`.

    The sketch uses doubles, so up to about a thousand large integers can round to the same value.
    A second pass counts values at or below the estimate to select the stored integer at the
    target rank.
    """
    probabilities = [per_mille / 1000 for per_mille in QUANTILES_PER_MILLE]
    metrics = users.select("platform", standing().alias("metric")).dropna()
    metric_double = F.col("metric").cast("double")
    estimates, n_platforms = materialize_with_count(
        metrics.groupBy("platform").agg(
            F.count("*").alias("n_users"),
            F.percentile_approx(metric_double, probabilities, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        ),
        "quantiles",
    )
    quantile_map = F.map_from_arrays(
        F.lit(list(QUANTILES_PER_MILLE)).cast("array<bigint>"), "quantiles"
    )
    group_key = ["platform", "per_mille", "n_users"]
    running_count = F.sum("count").over(
        Window.partitionBy(*group_key).orderBy(F.asc_nulls_first("value"))
    )
    value_at_rank = F.min(F.when(F.col("is_reached"), F.col("value")))
    dimension_bytes = 256 * n_platforms
    return (
        lookup(
            metrics,
            estimates,
            ["platform"],
            spread_by="metric",
            dimension_bytes=dimension_bytes,
        )
        .select("*", F.explode(quantile_map).alias("per_mille", "estimate"))
        .filter(metric_double <= F.col("estimate"))
        .groupBy(
            *group_key,
            F.when(metric_double == F.col("estimate"), F.col("metric")).alias("value"),
        )
        .count()
        .withColumn(
            "is_reached", 1000 * running_count >= F.col("per_mille") * F.col("n_users")
        )
        .groupBy(*group_key)
        .agg(F.coalesce(value_at_rank, F.max("value")).alias("approx_value"))
    )


def find_heavy_hitter_authors(
    items: DataFrame, x_rows: DataFrame, share: float = 0.01
) -> DataFrame:
    """Return all authors above ``share`` of a load's rows, and none below half that share."""
    threshold = 0.75 * share
    usernames = union_sources(
        items.selectExpr("run_day", "by_user AS username"),
        x_rows.selectExpr("run_day", "user_name AS username"),
    )
    top_authors = F.expr(
        f"approx_top_k(username, {math.ceil(2 / share)}, {_MAX_TRACKED_AUTHORS})"
    )
    return (
        usernames.filter(F.col("username") != "")
        .groupBy("source", "run_day")
        .agg(top_authors.alias("busiest"), F.count("*").alias("total_rows"))
        .select("*", F.inline("busiest").alias("username", "approx_rows"))
        .select("source", "run_day", "username", "approx_rows", "total_rows")
        .filter(F.col("approx_rows") >= F.col("total_rows") * threshold)
    )
