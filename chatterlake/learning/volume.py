"""Hourly volume baselines and anomaly detection for each HN post type."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterlake.model import HN_POST_TYPES
from chatterlake.operators.series import count_with_gap_fill
from chatterlake.silver.posts import distinct_posts, is_hn_post
from chatterlake.sources.scratch import materialize_with_metrics

# A regressor whose residual sum of squares is below this is collinear with the others.
_EPSILON = 1e-9

_VARIABLES = ("trend", "weekend", "count")


def compute_hourly_baseline(posts: DataFrame) -> DataFrame:
    """Return actual and expected post counts per type and hour, with an anomaly flag.

    The baseline is a least-squares fit on hour of day, a weekend flag and a linear trend. It is
    solved from one row of moments per type and hour of day, regardless of the series length.
    """
    post_hours = (
        distinct_posts(posts)
        .filter(is_hn_post())
        .select("post_type", F.date_trunc("hour", "created_at").alias("hour_start"))
    )
    seconds = F.unix_seconds("hour_start")
    counts = count_with_gap_fill(
        post_hours, "hour_start", "hour", "post_type", HN_POST_TYPES
    )
    counts, metrics = materialize_with_metrics(
        counts, "hourly-counts", start=F.min(seconds)
    )
    series = counts.withColumns(
        {
            "hour": F.hour("hour_start"),
            "trend": (seconds - (metrics["start"] or 0)) / 3600,
            "weekend": (F.weekday("hour_start") >= 5).cast("double"),
        }
    )
    expected = F.expr(
        "mean_count + trend_slope * (trend - mean_trend) + weekend_slope * (weekend - mean_weekend)"
    )
    threshold = F.greatest(3 * F.col("spread"), F.lit(0.5))
    return series.join(
        F.broadcast(_fit_least_squares(series)), ["post_type", "hour"]
    ).select(
        "post_type",
        "hour_start",
        F.col("count").alias("n_posts"),
        expected.alias("expected_posts"),
        (F.abs(F.col("count") - expected) > threshold).alias("is_anomaly"),
    )


def _fit_least_squares(series: DataFrame) -> DataFrame:
    """Compute means, slopes and residual standard deviation per observed type and hour of day.

    By the Frisch-Waugh theorem, the hour, trend and weekend effects can be projected out in
    sequence. This also handles short series in which they are collinear.
    """
    pairs = list(combinations_with_replacement(_VARIABLES, 2))
    moments = series.groupBy("post_type", "hour").agg(
        F.count("*").alias("n_hours"),
        F.sum("count").alias("n_posts"),
        *[F.avg(name).alias(f"mean_{name}") for name in _VARIABLES],
        *[(F.covar_pop(x, y) * F.count("*")).alias(f"{x}_{y}") for x, y in pairs],
    )
    sum_columns = ["n_hours", "n_posts", *(f"{x}_{y}" for x, y in pairs)]
    type_window = Window.partitionBy("post_type")
    moments = moments.withColumns(
        {name: F.sum(name).over(type_window) for name in sum_columns}
    )

    count_by_trend = _slope(F.col("trend_count"), F.col("trend_trend"))
    weekend_by_trend = _slope(F.col("trend_weekend"), F.col("trend_trend"))
    sum_products = F.col("weekend_count") - weekend_by_trend * F.col("trend_count")
    sum_squares = F.col("weekend_weekend") - weekend_by_trend * F.col("trend_weekend")
    weekend_slope = _slope(sum_products, sum_squares)
    rss = (
        F.col("count_count")
        - count_by_trend * F.col("trend_count")
        - weekend_slope * sum_products
    )
    return moments.filter("n_posts > 0").withColumns(
        {
            "trend_slope": count_by_trend - weekend_slope * weekend_by_trend,
            "weekend_slope": weekend_slope,
            "spread": F.sqrt(F.greatest(rss, F.lit(0.0)) / F.col("n_hours")),
        }
    )


def _slope(sum_products: Column, sum_squares: Column) -> Column:
    return F.when(sum_squares > _EPSILON, sum_products / sum_squares).otherwise(0.0)
