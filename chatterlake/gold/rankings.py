"""The four daily leaderboards. Each ``dq_score`` is computed over the published rows only.

Ties are broken by username or ID in ascending lexicographic order, so reruns are deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatterlake.functions.quality import dq_score, count_null_cells
from chatterlake.functions.times import utc_day
from chatterlake.model import HN_PLATFORM, LEADERBOARD_SIZE, X_PLATFORM
from chatterlake.operators.ranking import top_k


def rank_users_by_followers(users: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return the top X users by follower count in each group."""
    candidates = users.filter(
        (F.col("platform") == X_PLATFORM) & F.isnotnull("followers_count")
    )
    return top_k(
        candidates, group_by, [F.desc("followers_count"), "username"], LEADERBOARD_SIZE
    )


def rank_users_by_karma(users: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return the top and bottom HN users by karma in each group.

    ``rank_type`` labels each row as ``highest`` or ``lowest``.
    """
    candidates = users.filter(
        (F.col("platform") == HN_PLATFORM) & F.isnotnull("karma_score")
    )
    entries = candidates.withColumn(
        "rank_type", F.explode(F.lit(["highest", "lowest"]))
    )
    sort_key = F.expr("IF(rank_type = 'highest', ~karma_score, karma_score)")
    return top_k(
        entries, [*group_by, "rank_type"], [sort_key, "username"], LEADERBOARD_SIZE
    )


def top_x_users_by_followers(users: DataFrame) -> DataFrame:
    """Return the top ten X users by follower count for each ``date`` in ``users``."""
    ranked = rank_users_by_followers(users, ["date"])
    return _select_with_dq_score(ranked, "rank_position", "username", "followers_count")


def top_hn_users_by_karma(users: DataFrame) -> DataFrame:
    """Return the top and bottom ten HN users by karma per ``date``; the lists may overlap."""
    ranked = rank_users_by_karma(users, ["date"])
    return _select_with_dq_score(
        ranked, "rank_type", "rank_position", "username", "karma_score"
    )


def top_hn_posts_by_score(posts: DataFrame) -> DataFrame:
    """Return the top ten stories by score for each creation date, excluding questions."""
    return _rank_posts_by_score(posts, "story")


def top_hn_jobs_by_score(posts: DataFrame) -> DataFrame:
    """Return the top ten job posts by score for each creation date."""
    return _rank_posts_by_score(posts, "job")


def count_duplicates_per_rank(history: DataFrame) -> DataFrame:
    """Summarize appended rows per date and rank: row count, distinct posts and score range."""
    return history.groupBy("date", "rank_position").agg(
        F.count("*").alias("n_copies"),
        F.count_distinct("post_id").alias("n_post_ids"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )


def _rank_posts_by_score(posts: DataFrame, post_type: str) -> DataFrame:
    candidates = posts.filter((F.col("post_type") == post_type) & F.isnotnull("score"))
    with_date = candidates.withColumn("date", utc_day("created_at"))
    ranked = top_k(
        with_date, ["date"], [F.desc("score"), "post_id", "run_day"], LEADERBOARD_SIZE
    )
    return _select_with_dq_score(
        ranked, "rank_position", "post_id", "content_text", "score"
    )


def _select_with_dq_score(ranked: DataFrame, *columns: str) -> DataFrame:
    window = Window.partitionBy("date")
    n_cells = F.count("*").over(window) * len(columns)
    n_nulls = F.sum(count_null_cells(*columns)).over(window)
    return ranked.select("date", *columns, dq_score(n_cells, n_nulls).alias("dq_score"))
