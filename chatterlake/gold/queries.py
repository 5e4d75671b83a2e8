"""Gold layer queries that run against a snapshot folder."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake.functions.times import is_on_days
from chatterlake.gold import rankings, tables
from chatterlake.gold.tables import GOLD_TABLES, GoldTable
from chatterlake.model import POST_KEY
from chatterlake.operators.keyed import insert_missing, union_all, filter_new_keys
from chatterlake.silver import hn
from chatterlake.silver.posts import from_raw
from chatterlake.sources.database import Database
from chatterlake.sources.lake import Lake
from chatterlake.sources.scratch import materialize
from chatterlake.sources.snapshot import SNAPSHOT_DAY, Snapshot


def _write_and_read_back(
    snapshot: Snapshot, gold_table: GoldTable, df: DataFrame
) -> DataFrame:
    table = gold_table.of(snapshot.new_lake())
    table.replace(df, regroup=False)
    return table.read()


def gold_top_x_users_by_followers(
    spark: SparkSession, folder: str, day: dt.date = SNAPSHOT_DAY
) -> DataFrame:
    """Publish the run day's top ten X users by follower count."""
    snapshot = Snapshot(spark, folder)
    users = tables.with_snapshot_date(snapshot["stored_users"], day)
    return _write_and_read_back(
        snapshot, tables.TOP_X_USERS, rankings.top_x_users_by_followers(users)
    )


def gold_top_hn_users_by_karma(
    spark: SparkSession, folder: str, day: dt.date = SNAPSHOT_DAY
) -> DataFrame:
    """Publish the run day's top ten and bottom ten HN users by karma."""
    snapshot = Snapshot(spark, folder)
    users = tables.with_snapshot_date(snapshot["stored_users"], day)
    return _write_and_read_back(
        snapshot, tables.TOP_HN_USERS, rankings.top_hn_users_by_karma(users)
    )


def gold_top_hn_posts_by_score(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each day's top ten stories by score."""
    snapshot = Snapshot(spark, folder)
    top_posts = rankings.top_hn_posts_by_score(snapshot["stored_posts"])
    return _write_and_read_back(snapshot, tables.TOP_POSTS, top_posts)


def gold_top_hn_jobs_by_score(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each day's top ten job posts by score."""
    snapshot = Snapshot(spark, folder)
    top_jobs = rankings.top_hn_jobs_by_score(snapshot["stored_posts"])
    return _write_and_read_back(snapshot, tables.TOP_JOBS, top_jobs)


def gold_build_day(
    spark: SparkSession, folder: str, day: dt.date = SNAPSHOT_DAY
) -> DataFrame:
    """Build all six gold tables for one run day and return a combined overview."""
    lake = Snapshot(spark, folder).new_lake(posts=True, users=True)
    tables.build_day(lake, day)
    return tables.build_overview(
        {gold_table: gold_table.of(lake).read() for gold_table in GOLD_TABLES}
    )


def rankings_append_audit(
    spark: SparkSession, folder: str, day: dt.date = SNAPSHOT_DAY
) -> DataFrame:
    """Count duplicates caused by re-appending the run day's story leaderboard after its load."""
    snapshot = Snapshot(spark, folder)
    history = tables.TOP_POSTS.of(snapshot.new_lake())
    stored_posts = snapshot["stored_posts"]
    history.append(rankings.top_hn_posts_by_score(stored_posts), regroup=False)
    incoming_posts = from_raw(snapshot["hn_items"], snapshot["x_rows"])
    merged = insert_missing(stored_posts, incoming_posts, POST_KEY).filter(
        is_on_days(F.col("created_at"), [day])
    )
    history.append(rankings.top_hn_posts_by_score(merged), regroup=False)
    return rankings.count_duplicates_per_rank(history.read())
