"""Author activity and retention metrics.

Posts are pre-aggregated to one row per author and day or week, so per-author window partitions
are bounded by the date range regardless of post volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatterlake.functions.numbers import floor_div
from chatterlake.functions.times import week_start
from chatterlake.model import LEADERBOARD_SIZE
from chatterlake.operators.ranking import top_k
from chatterlake.silver.posts import get_authored_posts, is_hn_post

_AUTHOR_KEY = ["platform", "author_username"]


def activity_summary(posts: DataFrame) -> DataFrame:
    """Aggregate each author's post count, active days, longest daily streak and scores."""
    daily_activity = (
        get_authored_posts(posts, "score")
        .groupBy(*_AUTHOR_KEY, "date")
        .agg(
            F.count("*").alias("n_posts"),
            F.min("created_at").alias("first_post_at"),
            F.max("created_at").alias("last_post_at"),
            F.sum("score").alias("score_sum"),
            F.max("score").alias("best_score"),
        )
    )
    # Gaps and islands: date minus row number is constant across consecutive days.
    streak_id = F.unix_date("date") - F.row_number().over(
        Window.partitionBy(*_AUTHOR_KEY).orderBy("date")
    )
    return (
        daily_activity.withColumn("streak", streak_id)
        .withColumn(
            "streak_days", F.count("*").over(Window.partitionBy(*_AUTHOR_KEY, "streak"))
        )
        .groupBy(*_AUTHOR_KEY)
        .agg(
            F.sum("n_posts").alias("n_posts"),
            F.min("first_post_at").alias("first_post_at"),
            F.max("last_post_at").alias("last_post_at"),
            F.count("*").alias("active_days"),
            F.max("streak_days").alias("longest_streak"),
            F.sum("score_sum").alias("score_sum"),
            F.max("best_score").alias("best_score"),
        )
    )


def rolling_activity(posts: DataFrame) -> DataFrame:
    """Compute exact daily, rolling 7-day and first-time author counts per platform and active date.

    Each active day is exploded into at most seven dates, stopping before the author's next active
    day. Each author therefore appears once per date, which avoids a distinct count.
    """
    author_window = Window.partitionBy(*_AUTHOR_KEY).orderBy("date")
    days_covered = F.least(
        F.datediff(F.lead("date").over(author_window), "date"), F.lit(7)
    )
    is_active = F.col("days_since") == 0
    return (
        get_authored_posts(posts)
        .select(*_AUTHOR_KEY, "date")
        .distinct()
        .withColumns(
            {
                "days_covered": days_covered,
                "ordinal": F.row_number().over(author_window),
            }
        )
        .withColumn(
            "days_since", F.explode(F.sequence(F.lit(0), F.col("days_covered") - 1))
        )
        .groupBy("platform", F.date_add("date", "days_since").alias("date"))
        .agg(
            F.count_if(is_active).alias("daily_authors"),
            F.count("*").alias("weekly_authors"),
            F.count_if(is_active & (F.col("ordinal") == 1)).alias("first_time_authors"),
        )
        .filter("daily_authors > 0")
    )


def retention_cohorts(posts: DataFrame) -> DataFrame:
    """Compute weekly author retention, with cohorts defined by the week of the first post."""
    week_offset = floor_div(F.datediff("week", "cohort_week"), 7).alias("week_offset")
    cohort_window = Window.partitionBy("platform", "cohort_week").orderBy("week_offset")
    return (
        get_authored_posts(posts)
        .select(*_AUTHOR_KEY, week_start("date").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy(*_AUTHOR_KEY)))
        .groupBy("platform", "cohort_week", week_offset)
        .agg(F.count("*").alias("active_authors"))
        .withColumn("cohort_size", F.first("active_authors").over(cohort_window))
        .withColumn("retention", F.col("active_authors") / F.col("cohort_size"))
    )


def best_posts(posts: DataFrame) -> DataFrame:
    """Return each HN author's top ten posts by score."""
    candidates = get_authored_posts(posts, "score").filter(
        is_hn_post() & F.isnotnull("score")
    )
    ranked = top_k(
        candidates, ["author_username"], [F.desc("score"), "post_id"], LEADERBOARD_SIZE
    )
    return ranked.select(
        "author_username", "rank_position", "post_id", "post_type", "score"
    )
