"""Entry points that run end-to-end pipelines against a snapshot folder."""

import datetime as dt
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from chatterlake.gold import tables
from chatterlake.model import HN_SOURCE, X_SOURCE
from chatterlake.operators.keyed import union_all
from chatterlake.plans.backfill import backfill
from chatterlake.plans.restatement import restate
from chatterlake.sources.database import Database
from chatterlake.sources.lake import Lake
from chatterlake.sources.snapshot import SNAPSHOT_DAY, Snapshot


def restate_hn_history(spark: SparkSession, folder: str) -> DataFrame:
    """Apply deletions and score updates to stored posts; return an overview of the gold tables."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake(posts=True)
    post_tables = tables.build_post_tables(snapshot["stored_posts"])
    tables.write(lake, post_tables)
    restate(lake, snapshot["hn_items"])
    return tables.build_overview(
        {table: table.of(lake).read() for table in post_tables}
    )
