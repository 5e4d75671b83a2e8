"""Quarantine for rejected raw rows, stored in full with their rejection reason."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.audits.raw import union_sources
from chatterlake.functions.times import days_before, parse_x_time
from chatterlake.model import HN_POST_TYPES, HN_SOURCE, X_SOURCE
from chatterlake.operators.lookup import lookup
from chatterlake.session import run_concurrently
from chatterlake.silver import x
from chatterlake.sources.lake import Lake
from chatterlake.sources.scratch import materialize_with_count
from chatterlake.sources.table import DayTable, day_folder, collect_run_days


def rejected_items(items: DataFrame) -> DataFrame:
    """Return rejected HN rows with the first matching ``reason`` and ``kept_seq`` for duplicates."""
    rejection_reason = (
        F.when(F.isnull("time"), "no_time")
        .when(days_before(F.col("run_day"), F.col("time")) != 0, "other_day")
        .when(F.isnull("type") | ~F.col("type").isin(*HN_POST_TYPES), "bad_type")
        .when(F.isnull("id"), "no_id")
    )
    return _find_rejected_rows(items, rejection_reason, F.col("id"))


def rejected_x_rows(rows: DataFrame) -> DataFrame:
    """Return rejected X rows with their ``reason`` and ``kept_seq`` for duplicates."""
    return _find_rejected_rows(
        rows, F.when(parse_x_time(F.col("date")).isNull(), "bad_date"), x.post_id()
    )


def _find_rejected_rows(
    rows: DataFrame, rejection_reason: Column, record_id: Column
) -> DataFrame:
    """Return invalid and duplicate rows.

    Duplicates are detected on key columns only, then joined to the full rows on the unique ``seq``.
    """
    flagged = rows.withColumn("reason", rejection_reason)
    dedup_key = ["run_day", "identity"]
    valid_keys = flagged.filter(F.isnull("reason")).select(
        "seq", "run_day", record_id.alias("identity")
    )
    valid_keys, n_valid = materialize_with_count(valid_keys, "keys")
    duplicate_keys = (
        valid_keys.groupBy(*dedup_key)
        .agg(F.min("seq").alias("kept_seq"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = lookup(
        valid_keys, duplicate_keys, dedup_key, spread_by="seq", max_per_key=n_valid
    )
    return (
        flagged.join(
            duplicates.filter("seq > kept_seq").select("seq", "kept_seq"), "seq", "left"
        )
        .withColumn("reason", F.expr("IF(kept_seq IS NULL, reason, 'duplicate')"))
        .dropna(subset="reason")
    )


def quarantine_rejected_rows(
    lake: Lake, items: DataFrame, rows: DataFrame
) -> DataFrame:
    """Overwrite the quarantine partitions for the input run days and list all quarantined rows."""

    def write_quarantine(
        source: str, raw: DataFrame, find_rejected: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        rejected = find_rejected(raw)
        table = DayTable(lake.root / f"quarantine/{source}", dict(rejected.dtypes))
        table.replace(rejected, map(day_folder, collect_run_days(raw)))
        return table.read().select("seq", "run_day", "reason", "kept_seq")

    writes = [
        partial(write_quarantine, HN_SOURCE, items, rejected_items),
        partial(write_quarantine, X_SOURCE, rows, rejected_x_rows),
    ]
    return union_sources(*run_concurrently(lake.spark, writes))
