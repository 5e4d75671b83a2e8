"""Entry points that run silver layer jobs against a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake.bronze import batches
from chatterlake.model import HN_PLATFORM, HN_SOURCE, POST_SCHEMA, X_PLATFORM, X_SOURCE
from chatterlake.operators.keyed import union_all
from chatterlake.silver import hn, posts, x
from chatterlake.sources.snapshot import Snapshot
from chatterlake.sources.table import collect_run_days


def hn_conform_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the text, type and timestamp of every raw HN row."""
    return hn.conform(Snapshot(spark, folder)["hn_items"])


def x_conform_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the timestamps, counts and flags of every raw X row."""
    return x.conform(Snapshot(spark, folder)["x_rows"])


def silver_hn_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the HN posts of every run day, and read them back."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake()
    items = snapshot["hn_items"]
    posts.stage(lake, HN_SOURCE, hn.posts(items), collect_run_days(items))
    return lake.staged_posts(HN_SOURCE).read().select("run_day", *POST_SCHEMA)


def silver_x_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the X posts of every run day, and read them back."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake()
    rows = snapshot["x_rows"]
    posts.stage(lake, X_SOURCE, x.posts(rows), collect_run_days(rows))
    return lake.staged_posts(X_SOURCE).read().select("run_day", *POST_SCHEMA)


def silver_merge_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Stage both sources, merge them into the stored posts, and read the table back."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake(posts=True)
    posts.load(lake, snapshot["hn_items"], snapshot["x_rows"])
    return lake.posts.read().select("run_day", *POST_SCHEMA)


def compacted_batch_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the landed chunks, load the complete batches as posts, and read them back."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake()
    batches.compact(lake, snapshot["batch_manifests"], snapshot["landed_chunks"])
    posts.load(lake, *batches.read_compacted_by_source(lake))
    return lake.posts.read().select("run_day", *POST_SCHEMA)


def posts_replace_days(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the run days that have raw data, and return totals by partition and post type."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake(posts=True)
    lake.posts.replace(posts.from_raw(snapshot["hn_items"], snapshot["x_rows"]))
    return (
        lake.posts.read()
        .groupBy("year", "month", "day", "post_type")
        .agg(F.count("*").alias("n_posts"), F.sum("score").alias("score_sum"))
        .withColumnsRenamed(
            {"year": "run_year", "month": "run_month", "day": "run_dom"}
        )
    )


def posts_by_event_day(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the stored posts and repartition them by event day."""
    snapshot = Snapshot(spark, folder)
    return posts.repartition_by_event_day(
        snapshot.new_lake(), snapshot["stored_posts"]
    ).read()
