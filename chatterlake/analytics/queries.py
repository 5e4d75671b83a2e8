"""Entry points for running analytics reports against a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from chatterlake.analytics import authors, content, conversations, sketches
from chatterlake.sources.snapshot import Snapshot


def author_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each author's post count, active days and scores."""
    return authors.activity_summary(Snapshot(spark, folder)["stored_posts"])


def active_authors_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily, rolling 7-day and first-time authors."""
    return authors.rolling_activity(Snapshot(spark, folder)["stored_posts"])


def author_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention for each weekly cohort of first-time authors."""
    return authors.retention_cohorts(Snapshot(spark, folder)["stored_posts"])


def top_posts_per_author(spark: SparkSession, folder: str) -> DataFrame:
    """List each HN author's top ten posts by score."""
    return authors.best_posts(Snapshot(spark, folder)["stored_posts"])


def content_counts_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count posts and authors by week, platform and type, with subtotals."""
    return content.rollup_content_counts(Snapshot(spark, folder)["stored_posts"])


def content_counts_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily HN post counts as a gap-filled time series with trend metrics."""
    return content.counts_trend(Snapshot(spark, folder)["stored_posts"])


def hn_score_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute HN score percentiles per day and post type."""
    return content.score_percentiles(Snapshot(spark, folder)["stored_posts"])


def x_daily_top_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """List each day's ten most used hashtags."""
    return content.top_hashtags(Snapshot(spark, folder)["stored_posts"])


def hn_link_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate HN story counts and scores by URL host."""
    return content.link_hosts(Snapshot(spark, folder)["hn_items"])


def hn_thread_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Find the thread root and depth of every HN item."""
    return conversations.find_thread_roots(Snapshot(spark, folder)["hn_items"])


def hn_reply_subtree_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute subtree statistics for every HN item with replies."""
    return conversations.aggregate_reply_subtrees(Snapshot(spark, folder)["hn_items"])


def hn_author_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each HN author's PageRank in the reply graph."""
    return conversations.compute_author_pagerank(Snapshot(spark, folder)["hn_items"])


def x_mention_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group X users into connected components of the mention graph."""
    return conversations.find_mention_components(Snapshot(spark, folder)["x_rows"])


def approx_active_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily author sketches, then read them back to estimate distinct authors."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake()
    sketches.update_author_sketches(lake, snapshot["stored_posts"])
    return sketches.active_authors(sketches.author_sketches_table(lake).read())


def approx_user_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of user karma and follower counts."""
    return sketches.estimate_user_quantiles(Snapshot(spark, folder)["stored_users"])


def approx_heavy_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy-hitter authors in each load."""
    snapshot = Snapshot(spark, folder)
    return sketches.find_heavy_hitter_authors(snapshot["hn_items"], snapshot["x_rows"])
