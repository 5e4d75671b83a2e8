"""Filters for looking up a batch's ids in the posts table, at a cost that scales with the batch.

Small batches use an IN list, which Parquet checks against its Bloom filters. HN ids increase over
time, so even millions of them fit in a few ranges, which are checked against the sorted files'
min/max statistics. X ids are uniformly distributed hashes, so a large batch of them prunes no
files. A broadcast semi-join still filters the stored ids at scan time, which avoids shuffling all
the ids of a large partition.

Every filter may return false positives, but never false negatives.
"""

import datetime as dt
import heapq
import math
from collections.abc import Collection, Iterable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.model import POST_KEY
from chatterlake.operators.keyed import union_all

# Maximum number of ids in an IN list. A longer list would match most row groups anyway.
MAX_IN_LIST_SIZE = 4096
# Maximum number of 1,000-id buckets to collect before merging them into a few ranges.
MAX_THOUSANDS = 16_384
MAX_RANGES = 32
# Maximum number of id hashes to broadcast. Each takes 8 bytes on every executor.
MAX_SIEVED = 1 << 20

_NUMERIC_ID_PATTERN = r"\A[0-9]{4,19}\z"

# Inclusive bounds of numeric ids of equal length, whose string order matches their numeric order.
IdRange = tuple[str, str]


class PostLookupFilters(NamedTuple):
    """A batch's run days, one predicate per scan, and optional id hashes for a semi-join."""

    days: Collection[dt.date]
    scans: list[Column]
    sieve: DataFrame | None = None

    def among(self, stored_df: DataFrame) -> DataFrame:
        """Return the rows whose ``post_id`` may be in the batch, possibly with duplicates."""
        candidates_df = union_all(
            stored_df.filter(condition) for condition in self.scans
        )
        if self.sieve is None:
            return candidates_df
        join_condition = F.xxhash64("post_id") == F.col("sought_hash")
        return candidates_df.join(F.broadcast(self.sieve), join_condition, "left_semi")


def sought_posts(batch_df: DataFrame) -> PostLookupFilters:
    """Build lookup filters for a batch's keys, collecting only a bounded amount of data."""
    sample_keys = batch_df.select(*POST_KEY).take(MAX_IN_LIST_SIZE + 1)
    if len(sample_keys) <= MAX_IN_LIST_SIZE:
        ids = {key.post_id for key in sample_keys}
        return PostLookupFilters(
            {key.run_day for key in sample_keys}, [_build_id_list_filter(ids)]
        )
    is_numeric = F.col("post_id").rlike(_NUMERIC_ID_PATTERN)
    aggregates = F.collect_set("run_day"), F.count("*"), F.count_if(~is_numeric)
    days, n_keys, n_non_numeric = batch_df.agg(*aggregates).first()
    predicates = (
        _build_range_filters(batch_df, is_numeric)
        if n_non_numeric <= MAX_IN_LIST_SIZE
        else [F.lit(True)]
    )
    hashes_df = batch_df.select(F.xxhash64("post_id").alias("sought_hash"))
    return PostLookupFilters(
        days, predicates, hashes_df if n_keys <= MAX_SIEVED else None
    )


def coalesce_ranges(ranges: Iterable[IdRange], limit: int) -> list[IdRange]:
    """Merge disjoint ranges across their smallest gaps until at most ``limit`` remain.

    Ranges with different id lengths are never merged, even if the result exceeds ``limit``.
    """
    sorted_ranges = sorted(ranges, key=lambda bounds: (len(bounds[0]), bounds))

    def gap_before(index: int) -> float:
        prev_high = sorted_ranges[index - 1][1]
        low = sorted_ranges[index][0]
        return (
            int(low) - int(prev_high)
            if index and len(prev_high) == len(low)
            else math.inf
        )

    n_ranges = max(limit, len({len(low) for low, _ in sorted_ranges}))
    starts = sorted(heapq.nlargest(n_ranges, range(len(sorted_ranges)), key=gap_before))
    stops = [*starts[1:], len(sorted_ranges)]
    return [
        (sorted_ranges[start][0], sorted_ranges[stop - 1][1])
        for start, stop in zip(starts, stops)
    ]


def _build_range_filters(batch_df: DataFrame, is_numeric: Column) -> list[Column]:
    """Build range and IN-list filters for separate scans, as Bloom filters cannot prune ranges."""
    id_bucket = F.when(is_numeric, F.expr("left(post_id, length(post_id) - 3)"))
    groups = batch_df.groupBy(
        id_bucket, F.when(~is_numeric, F.col("post_id")).alias("other")
    )
    aggregates = F.min("post_id").alias("low"), F.max("post_id").alias("high")
    buckets = groups.agg(*aggregates).take(MAX_THOUSANDS + 1)
    if len(buckets) > MAX_THOUSANDS:
        return [F.lit(True)]
    ranges = coalesce_ranges(
        ((row.low, row.high) for row in buckets if row.other is None), MAX_RANGES
    )
    in_range = reduce(
        or_, (F.col("post_id").between(*bounds) for bounds in ranges), F.lit(False)
    )
    return [in_range, _build_id_list_filter({row.other for row in buckets} - {None})]


def _build_id_list_filter(ids: set[str]) -> Column:
    # List numeric HN ids separately: mixing in hashes would widen their narrow min/max range.
    numeric_ids = set(filter(str.isdigit, ids))
    return _build_in_predicate(numeric_ids) | _build_in_predicate(ids - numeric_ids)


def _build_in_predicate(ids: Collection[str]) -> Column:
    """Build an IN predicate as one SQL string, since ``isin`` makes a JVM call per value.

    Ids are hex-encoded so that they need no escaping.
    """
    in_list = ", ".join(
        f"CAST(X'{post_id.encode().hex()}' AS string)" for post_id in sorted(ids)
    )
    return F.expr(f"post_id IN ({in_list})") if ids else F.lit(False)
