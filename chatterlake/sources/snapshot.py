"""Snapshots: folders of Parquet extracts with recorded raw input and lake state from prior runs.

Every function in a ``queries`` module takes a session and a snapshot folder. Queries that write
use an isolated lake under ``spark.checkpoint.dir`` and never modify the snapshot.
"""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chatterlake.model import (
    CHUNK_DELIVERY_SCHEMA,
    HN_ITEM_SCHEMA,
    POST_SCHEMA,
    USER_SCHEMA,
    X_ROW_SCHEMA,
    Columns,
    to_ddl,
)
from chatterlake.session import configure, run_concurrently
from chatterlake.sources.lake import Lake
from chatterlake.sources.scratch import create_scratch_folder

# Default run day for single-day queries.
SNAPSHOT_DAY = dt.date(2024, 1, 15)

TABLE_SCHEMAS: dict[str, Columns] = {
    "hn_items": {
        "seq": "bigint",
        "run_day": "date",
        "fetched_at": "timestamp",
        **HN_ITEM_SCHEMA,
        "url": "string",
        "parent": "bigint",
        "deleted": "boolean",
        "dead": "boolean",
    },
    "hn_responses": {"item_id": "bigint", "http_status": "int", "body": "string"},
    "hn_profiles": {
        "username": "string",
        "karma": "bigint",
        "created": "bigint",
        "about": "string",
    },
    "x_rows": {
        "seq": "bigint",
        "run_day": "date",
        **X_ROW_SCHEMA,
        "user_location": "string",
        "source": "string",
    },
    "x_files": {"file_id": "bigint", "source_key": "string", "content": "binary"},
    "batch_manifests": {
        "batch_id": "bigint",
        "source": "string",
        "run_day": "date",
        "total_chunks": "bigint",
        "start_id": "bigint",
        "max_id": "bigint",
        "source_key": "string",
    },
    "landed_chunks": CHUNK_DELIVERY_SCHEMA,
    "stored_posts": {"run_day": "date", **POST_SCHEMA},
    "stored_users": USER_SCHEMA,
}


class Snapshot:
    """The tables of one snapshot folder, each stored as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure(spark)
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def new_lake(self, *, posts: bool = False, users: bool = False) -> Lake:
        """Create a scratch lake, optionally seeded with the snapshot's posts and users."""
        lake = Lake(self.spark, create_scratch_folder(self.spark, "lake").uri)
        restore_tasks = []
        if posts:
            restore_tasks.append(partial(lake.posts.append, self["stored_posts"]))
        if users:
            restore_tasks.append(
                partial(lake.users.append, self["stored_users"], regroup=False)
            )
        run_concurrently(self.spark, restore_tasks)
        return lake
