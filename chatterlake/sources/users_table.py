"""The users table, bucketed so that small upserts of X users stay cheap at any table size."""

import math
from collections import Counter
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.model import USER_SCHEMA, USER_KEY, X_PLATFORM
from chatterlake.operators.keyed import last_per_key
from chatterlake.sources.buckets import BUCKET, bucket_of_file, bucket_of_key
from chatterlake.sources.location import Location
from chatterlake.sources.scratch import discard, materialize_with_metrics
from chatterlake.sources.table import FileSnapshot, Table

# Adds the run days a user was first inserted and last updated. Null sorts before all run days.
DATED_USER_SCHEMA = {**USER_SCHEMA, "first_day": "date", "last_day": "date"}

# Initial bucket count and target size for X users. Rebucket when the average exceeds twice that.
INITIAL_BUCKET_COUNT = 8
BUCKET_BYTES = 128 << 20

_X_PARTITION = f"platform={X_PLATFORM}"

# Sentinel for an empty partition value, which Spark would otherwise write as null.
_EMPTY_PLATFORM = "__EMPTY__"


class UsersTable(Table):
    """Users partitioned by platform, in plain Parquet files that are up to date after each write.

    The X partition is hash-bucketed by username. An upsert rewrites only the affected buckets,
    without reading or moving the others.
    """

    def __init__(self, location: Location) -> None:
        super().__init__(location, DATED_USER_SCHEMA, ["platform"])

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current users."""
        return self.read_dated(partitions).select(*USER_SCHEMA)

    def read_dated(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current users, including ``first_day`` and ``last_day``."""
        return super().read(partitions)

    def change_x_users(
        self, updates_df: DataFrame, priority: Column | None = None
    ) -> None:
        """Upsert dated X users by username, replacing rows from the same or an earlier run day.

        Expects one row per username. For a multi-part load, pass the ``priority`` that ranks its
        rows: a row from the same run day is then replaced only by one with a higher priority.
        Unbucketed files, such as those from an import, are bucketed in the same write.
        """
        self.finish_pending_swap()
        files = self.files(_X_PARTITION)
        n_buckets = _choose_bucket_count(files)
        file_buckets = {path: bucket_of_file(path) for path in files}
        valid_buckets = {
            path: str(b)
            for path, b in file_buckets.items()
            if b and b.total == n_buckets
        }
        bucket = bucket_of_key("username", F.lit(n_buckets))
        files_to_rewrite = files.keys() - valid_buckets

        new_df = updates_df.select(*DATED_USER_SCHEMA, F.lit(False).alias("is_stored"))
        source_df = candidates_df = self._with_stored(new_df, files_to_rewrite)
        if valid_buckets:
            source_df, metrics = materialize_with_metrics(
                source_df, "users", hit=F.collect_set(bucket)
            )
            hit_buckets = set(metrics["hit"])
            hit_files = {
                path for path, name in valid_buckets.items() if name in hit_buckets
            }
            candidates_df = self._with_stored(source_df, hit_files)
            files_to_rewrite = files_to_rewrite | hit_files

        tie_break = (
            [~F.col("is_stored")] if priority is None else [priority, "is_stored"]
        )
        earliest = F.min(F.struct("first_day"))["first_day"].alias("earliest")
        latest_df = last_per_key(
            candidates_df, USER_KEY, F.struct("last_day", *tie_break), earliest
        )
        bucketed_df = latest_df.withColumns(
            {"first_day": F.col("earliest"), BUCKET: bucket}
        )
        self.rewrite(
            bucketed_df.hint("rebalance", BUCKET),
            files_to_rewrite,
            basis=FileSnapshot([_X_PARTITION], files),
        )
        discard(source_df)

    def _with_stored(self, users_df: DataFrame, paths: Collection[str]) -> DataFrame:
        if not paths:
            return users_df
        # Fail fast: another table's Parquet files would read as null rows and be overwritten.
        username = F.coalesce(
            "username", F.raise_error("the stored X users have no username")
        )
        stored_df = self.read_files(paths).withColumns(
            {"username": username, "is_stored": F.lit(True)}
        )
        return users_df.unionByName(stored_df)

    def _folder_name(self, column: str) -> Column:
        return F.when(F.col(column) == "", _EMPTY_PLATFORM).otherwise(
            super()._folder_name(column)
        )

    def _to_files(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        missing_dates = {
            name: F.lit(None)
            for name in DATED_USER_SCHEMA.keys() - USER_SCHEMA - set(rows.columns)
        }
        output_df = rows.withColumns(
            missing_dates | {"platform": self._folder_name("platform")}
        )
        return super()._to_files(output_df, *extra_cols)

    def _from_files(self, stored_df: DataFrame) -> DataFrame:
        return super()._from_files(stored_df).replace(_EMPTY_PLATFORM, "", "platform")


def _choose_bucket_count(file_sizes: Mapping[str, int]) -> int:
    """Return the bucket count covering the most bytes, or a higher one if buckets are oversized."""
    bytes_by_count = Counter()
    for path, size in file_sizes.items():
        if bucket := bucket_of_file(path):
            bytes_by_count[bucket.total] += size
    current_count = max(
        bytes_by_count, key=bytes_by_count.get, default=INITIAL_BUCKET_COUNT
    )
    target_count = math.ceil(sum(file_sizes.values()) / BUCKET_BYTES)
    return target_count if target_count > 2 * current_count else current_count
