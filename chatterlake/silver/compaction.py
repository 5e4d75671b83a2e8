"""Compact the small files produced by frequent loads."""

import math
from collections.abc import Mapping
from functools import partial
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.model import Columns
from chatterlake.session import run_concurrently
from chatterlake.sources.buckets import BUCKET, bucket_of_key
from chatterlake.sources.lake import Lake
from chatterlake.sources.table import Table, create_literal_df

TARGET_BYTES = 128 << 20

# Partitions per job and swap. This bounds the work lost if compaction is interrupted.
_PARTITIONS_PER_BATCH = 64

_REPORT_SCHEMA: Columns = {
    "table_name": "string",
    "partition": "string",
    "files_before": "bigint",
    "files_after": "bigint",
    "bytes_before": "bigint",
}


def compact_lake(lake: Lake, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Compact the posts and users tables, and report file counts and bytes per partition.

    Partitions with at most ``ceil(size / target_bytes)`` files are skipped, so compaction is
    idempotent. The rest are rewritten into that many hash buckets by id, one task per bucket, and
    swapped in without exposing duplicate or missing rows to readers. An unreadable file, or one
    with columns outside the table schema, raises an error and leaves its partition unchanged.
    """
    tables = {"posts": (lake.posts, "post_id"), "users": (lake.users, "username")}
    jobs = [
        partial(_compact_table, name, *table, target_bytes)
        for name, table in tables.items()
    ]
    reports = run_concurrently(lake.spark, jobs)
    return create_literal_df(
        lake.spark, [row for report in reports for row in report], _REPORT_SCHEMA
    )


def _compact_table(name: str, table: Table, key: str, target_bytes: int) -> list[dict]:
    table.finish_pending_swap()
    report = []
    for partitions in batched(table.partitions(), _PARTITIONS_PER_BATCH):
        files_before = {partition: table.files(partition) for partition in partitions}
        sizes = {
            partition: sum(files.values()) for partition, files in files_before.items()
        }
        limits = {
            partition: math.ceil(size / target_bytes)
            for partition, size in sizes.items()
        }
        if to_compact := {
            part: limit
            for part, limit in limits.items()
            if len(files_before[part]) > limit
        }:
            _rewrite_partitions(
                table,
                key,
                to_compact,
                [path for part in to_compact for path in files_before[part]],
            )
        for partition, files in files_before.items():
            files_after = table.files(partition) if partition in to_compact else files
            stats = (
                name,
                unquote(partition),
                len(files),
                len(files_after),
                sizes[partition],
            )
            report.append(dict(zip(_REPORT_SCHEMA, stats)))
    return report


def _rewrite_partitions(
    table: Table, key: str, limits: Mapping[str, int], paths: list[str]
) -> None:
    if unknown := table.stored_columns(paths) - table.columns.keys():
        raise ValueError(
            f"files of {table.location.uri} have unknown columns: {sorted(unknown)}"
        )
    bucket_counts = F.map_from_arrays(
        F.lit(list(map(unquote, limits))), F.lit([*limits.values()])
    )
    bucket = bucket_of_key(key, bucket_counts[table.partition_path()])
    rows = table.read_files(paths).withColumn(BUCKET, bucket)
    table.rewrite(
        rows.repartition(sum(limits.values()), *table.partition_by, BUCKET), paths
    )
