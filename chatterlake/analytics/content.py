"""Content metrics: post volume, score distributions, hashtags and linked hosts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterlake.functions.text import (
    ascii_lower,
    link_host,
    extract_prefixed_words,
    null_if_empty,
)
from chatterlake.functions.times import utc_day, week_start
from chatterlake.model import HN_POST_TYPES, LEADERBOARD_SIZE
from chatterlake.operators.ranking import running_total, top_k
from chatterlake.operators.series import count_with_gap_fill
from chatterlake.silver.hn import deduplicate_items_by_id
from chatterlake.silver.posts import distinct_posts, is_hn_post, is_x_post


def rollup_content_counts(posts: DataFrame) -> DataFrame:
    """Count posts and distinct authors by week, platform and type, labeling subtotals ``all``."""
    dimensions = ["week_start", "platform", "post_type"]
    author_counts = (
        distinct_posts(posts, "author_username")
        .withColumn("week_start", week_start("date").cast("string"))
        .groupBy(*dimensions, "author_username")
        .agg(F.count("*").alias("n_posts"))
        .withColumn("author", F.expr("platform || '/' || nullif(author_username, '')"))
    )
    grain = F.get(
        F.lit(["type", "platform", "week", "total"]), F.bit_count(F.grouping_id())
    )
    return (
        author_counts.rollup(*dimensions)
        .agg(
            grain.alias("grain"),
            F.sum("n_posts").alias("n_posts"),
            F.count_distinct("author").alias("n_authors"),
        )
        .fillna("all", dimensions)
        .select("grain", *dimensions, "n_posts", "n_authors")
    )


def counts_trend(posts: DataFrame) -> DataFrame:
    """Return gap-filled daily HN counts by type with daily change, 7-day mean and running total."""
    post_dates = posts.filter(is_hn_post()).select(
        "post_type", utc_day("created_at").alias("date")
    )
    type_window = Window.partitionBy("post_type").orderBy("date")
    return count_with_gap_fill(
        post_dates, "date", "day", "post_type", HN_POST_TYPES
    ).select(
        "date",
        "post_type",
        F.col("count").alias("n_posts"),
        (F.col("count") - F.lag("count").over(type_window)).alias("day_change"),
        F.avg("count").over(type_window.rowsBetween(-6, 0)).alias("mean_7d"),
        F.sum("count").over(type_window).alias("running_total"),
    )


def score_percentiles(posts: DataFrame) -> DataFrame:
    """Compute exact HN score percentiles by day and type, using a histogram to avoid a full sort."""
    histogram = (
        distinct_posts(posts, "score")
        .filter(is_hn_post() & F.isnotnull("score"))
        .groupBy("date", "post_type", "score")
        .count()
        .transform(running_total, ["date", "post_type"], "score", F.col("count"))
    )

    def percentile(percent: int) -> Column:
        meets_target_rank = (
            F.col("running_total") * 100 >= F.col("group_total") * percent
        )
        return F.min(F.when(meets_target_rank, F.col("score"))).alias(f"p{percent}")

    return histogram.groupBy("date", "post_type").agg(
        F.sum("count").alias("n_scored"),
        F.expr("sum(double(score) * count) / sum(count)").alias("mean_score"),
        *map(percentile, (50, 90, 99)),
        F.max("score").alias("max_score"),
    )


def top_hashtags(posts: DataFrame) -> DataFrame:
    """Return the daily top ten X hashtags by post count, shuffling tags instead of full text."""
    tags = F.array_distinct(
        F.transform(extract_prefixed_words(F.col("content_text"), "#"), ascii_lower)
    )
    tag_counts = (
        distinct_posts(
            posts.withColumn("hashtags", F.when(is_x_post(), tags)), "hashtags"
        )
        .select("date", F.explode("hashtags").alias("hashtag"))
        .groupBy("date", "hashtag")
        .agg(F.count("*").alias("n_posts"))
    )
    ranked = top_k(
        tag_counts, ["date"], [F.desc("n_posts"), "hashtag"], LEADERBOARD_SIZE
    )
    return ranked.select("date", "rank_position", "hashtag", "n_posts")


def link_hosts(items: DataFrame) -> DataFrame:
    """Aggregate story counts, distinct authors and scores by URL host."""
    host = F.when(F.col("type") == "story", link_host(F.col("url")))
    return (
        deduplicate_items_by_id(
            items.withColumn("host", host), "host", "by_user", "score"
        )
        .filter(F.col("host") != "")
        .groupBy("host")
        .agg(
            F.count("*").alias("n_stories"),
            F.count_distinct(null_if_empty(F.col("by_user"))).alias("n_authors"),
            F.avg("score").alias("mean_score"),
            F.max("score").alias("best_score"),
        )
    )
