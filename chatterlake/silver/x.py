"""Transform raw X rows into posts and users.

Rows have the string columns of :data:`~chatterlake.model.X_ROW_SCHEMA`, a ``run_day``, and their
arrival order in ``seq``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.evaluation import evaluate_once
from chatterlake.functions.ids import content_hash_id, surrogate_user_id
from chatterlake.functions.numbers import parse_count, parse_flag
from chatterlake.functions.text import null_if_empty
from chatterlake.functions.times import parse_x_time
from chatterlake.model import POST_KEY, X_PLATFORM
from chatterlake.operators.keyed import first_per_key


def post_id() -> Column:
    """Hash the raw author, date and text into a post id, since the source provides none."""
    return content_hash_id(F.col("user_name"), F.col("date"), F.col("text")).alias(
        "post_id"
    )


def post_type() -> Column:
    """Derive the post type. Only the exact string ``True`` marks a retweet."""
    return (
        F.when(F.col("is_retweet") == "True", "retweet")
        .otherwise("tweet")
        .alias("post_type")
    )


def conform(rows: DataFrame) -> DataFrame:
    """Return the parsed columns of every row, unfiltered. Malformed values become null."""
    return rows.select(
        "seq",
        post_id(),
        post_type(),
        parse_x_time(F.col("date")).alias("created_at"),
        parse_x_time(F.col("user_created")).alias("user_created_at"),
        parse_count(F.col("user_followers")).alias("followers_count"),
        parse_flag(F.col("user_verified")).alias("is_verified"),
    )


def to_posts(rows: DataFrame) -> DataFrame:
    """Map rows with a valid date to the posts schema, followed by ``seq``."""
    return rows.select(
        "run_day",
        post_id(),
        F.col("user_name").alias("author_username"),
        null_if_empty(F.col("text")).alias("content_text"),
        evaluate_once(parse_x_time(F.col("date"))).alias("created_at"),
        post_type(),
        F.lit(None).cast("bigint").alias("score"),
        "seq",
    ).dropna(subset="created_at")


def posts(rows: DataFrame) -> DataFrame:
    """Return one post per id and run day, keeping the first row with a valid date."""
    return first_per_key(to_posts(rows), POST_KEY, "seq").drop("seq")


def follower_sort_key() -> Column:
    """Return the follower count used to rank profiles within a load. Null and 0 sort as -1."""
    return F.coalesce(F.nullifzero("followers_count"), F.lit(-1))


def select_best_profiles(rows: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Select one profile for each username, overall or ``per`` run day.

    Prefer the latest run day, then the highest :func:`follower_sort_key`, then the earliest row.
    Rows with an invalid date are also considered.
    """
    profiles = rows.filter(F.col("user_name") != "").select(
        F.col("user_name").alias("username"),
        "run_day",
        "seq",
        parse_count(F.col("user_followers")).alias("followers_count"),
        "user_verified",
        "user_created",
    )
    sort_key = F.struct(
        -F.unix_date("run_day"), F.bitwise_not(follower_sort_key()), "seq"
    )
    first_day = F.min("run_day").alias("first_day")
    return first_per_key(profiles, ["username", *per], sort_key, first_day).select(
        "username",
        "first_day",
        "run_day",
        "followers_count",
        parse_flag(F.col("user_verified")).alias("is_verified"),
        parse_x_time(F.col("user_created")).alias("created_at"),
    )


def to_users(profiles: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Map profiles to the users schema, followed by any ``extra_columns``."""
    return profiles.select(
        "username",
        surrogate_user_id(F.lit(X_PLATFORM), F.col("username")).alias("user_id"),
        F.lit(X_PLATFORM).alias("platform"),
        F.lit(None).cast("bigint").alias("karma_score"),
        "is_verified",
        "created_at",
        "followers_count",
        *extra_columns,
    )


def users(rows: DataFrame) -> DataFrame:
    """Return one user per distinct username in ``rows``."""
    return to_users(select_best_profiles(rows))


def build_dated_users(rows: DataFrame) -> DataFrame:
    """Return :func:`users` with the ``first_day`` and ``last_day`` on which each was loaded."""
    return to_users(
        select_best_profiles(rows), "first_day", F.col("run_day").alias("last_day")
    )
