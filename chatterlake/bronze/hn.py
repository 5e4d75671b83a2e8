"""Ingest Hacker News items into the bronze layer and compute each run day's ID range."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.bronze.fetch_log import FetchLog
from chatterlake.bronze.publish import (
    IncompleteBatchError,
    is_published,
    publish,
    read_published,
)
from chatterlake.functions.numbers import ceil_div, floor_div
from chatterlake.functions.records import fields, json_value
from chatterlake.functions.times import SECONDS_PER_DAY, date_array, days_before
from chatterlake.model import CHUNK_SIZE, HN_POST_TYPES, HN_SOURCE
from chatterlake.operators.intervals import IntervalSet
from chatterlake.sources.hn_responses import (
    LOOK_BACK,
    Fetch,
    IdRange,
    ItemSource,
    item_field,
    item_fields,
    with_record,
)
from chatterlake.sources.lake import Lake
from chatterlake.sources.table import create_literal_df, collect_run_days


def is_in_scope(time: Column, item_type: Column, run_day: Column) -> Column:
    """Check whether an item was created on the run day and has a supported post type."""
    return (days_before(run_day, time) == 0) & item_type.isin(*HN_POST_TYPES)


def filter_in_scope_records(records: DataFrame) -> DataFrame:
    """Keep rows whose ``record`` JSON string is an item in scope for their ``run_day``."""
    time, item_type = (item_field(F.col("item"), name) for name in ("time", "type"))
    parsed = records.withColumn("item", json_value(F.col("record")))
    return parsed.filter(is_in_scope(time, item_type, F.col("run_day"))).drop("item")


def land_hn_day(lake: Lake, source: ItemSource, day: dt.date) -> int:
    """Fetch a run day's ID range, store the raw in-scope items, and return their count.

    Failed or malformed responses produce no rows; failed requests are counted per chunk in the
    lake's outages table. The day is published once every chunk has been fetched. An interrupted
    run resumes with the same ID range and fetches only the missing chunks. Rerunning a completed
    day overwrites it. Cost scales with the number of responses, however sparse their IDs are.
    """
    fetch_log = FetchLog.open(lake, day)
    if fetch_log.count_starts():
        lake.manifests(HN_SOURCE).finish_pending_swap()
        id_range = _read_manifest_id_range(lake, day)
        pending_chunks = fetch_log.arrivals().subtracted_from(
            0, id_range.total_chunks - 1
        )
    else:
        id_range = _write_manifest(lake, source.id_range(day), day)
        pending_chunks = IntervalSet.of(lake.spark, [(0, id_range.total_chunks - 1)])
    attempt = fetch_log.begin()
    n_fetched = id_range.total_chunks - pending_chunks.count()
    for index, fetch in enumerate(source.fetch_items(id_range, pending_chunks)):
        fetch_log.store(
            attempt, index, fetch.chunks, *_get_items_and_failures(fetch, id_range, day)
        )
        n_fetched += fetch.chunks.count()
    if n_fetched < id_range.total_chunks:
        raise IncompleteBatchError(
            f"only {n_fetched} of {id_range.total_chunks} chunks arrived for {day}"
        )
    fetch_log.hand_over(lake, day)
    publish(lake, HN_SOURCE, day)
    fetch_log.close()
    return fetch_log.count_items()


def resume_hn_day(lake: Lake, source: ItemSource, day: dt.date) -> None:
    """Start or resume a day's ingestion; a no-op if the day is already complete."""
    if FetchLog.open(lake, day).count_starts() or not is_published(
        lake, HN_SOURCE, day
    ):
        land_hn_day(lake, source, day)


def read_fetched_chunks(lake: Lake, day: dt.date) -> DataFrame:
    """Return the ID range, fetch attempt and item count for each chunk of a published day."""
    item_counts = read_published(lake, HN_SOURCE, day).groupBy("chunk_index").count()
    chunks = _read_manifest_id_range(lake, day).chunks(lake.spark)
    return (
        FetchLog.latest(lake, day)
        .arrivals()
        .locate(chunks, "chunk_index")
        .join(item_counts, "chunk_index", "left")
        .selectExpr(
            *chunks.columns, "start AS last_start", "coalesce(count, 0) AS n_items"
        )
    )


def _get_items_and_failures(
    fetch: Fetch, id_range: IdRange, day: dt.date
) -> tuple[DataFrame, DataFrame]:
    """Return in-scope items and failed request counts, for fully fetched chunks only."""
    chunk_key = {
        "run_day": F.lit(day),
        "chunk_index": id_range.chunk_index(F.col("item_id")),
    }
    responses = fetch.chunks.restrict(
        fetch.responses.withColumns(chunk_key), "chunk_index"
    )
    failed = responses.filter("http_status IS DISTINCT FROM 200")
    records = responses.filter("http_status = 200").withColumnRenamed("body", "record")
    return filter_in_scope_records(records), failed.groupBy(*chunk_key).agg(
        F.count("*").alias("n_failed")
    )


def _write_manifest(lake: Lake, id_range: IdRange, day: dt.date) -> IdRange:
    manifests = lake.manifests(HN_SOURCE)
    manifest = {
        "run_day": day,
        "date": day,
        "total_chunks": id_range.total_chunks,
        **asdict(id_range),
    }
    columns = {"run_day": "date", **manifests.columns}
    manifests.replace(create_literal_df(lake.spark, [manifest], columns), regroup=False)
    return id_range


def _read_manifest_id_range(lake: Lake, day: dt.date) -> IdRange:
    manifest = lake.manifests(HN_SOURCE).read_days([day]).first()
    return IdRange(manifest.start_id, manifest.max_id, manifest.method)


def read_hn_items(lake: Lake, *days: dt.date) -> DataFrame:
    """Read published items with typed fields; ``seq`` gives their order within a day."""
    return read_published(lake, HN_SOURCE, *days).select(
        "run_day",
        F.col("item_id").alias("seq"),
        "item_id",
        "chunk_index",
        *item_fields(F.col("record")),
    )


def compute_day_id_ranges(items: DataFrame) -> DataFrame:
    """Compute the ID range to fetch and its chunk count for each run day in ``items``.

    A range starts at the last item created before the day, regardless of which run fetched it.
    If there is none, it falls back to the lowest ID with a timestamp in the lookback window of
    the day's highest ID.
    """
    timestamped = items.select("id", "time").dropna()
    max_ids = items.groupBy("run_day").agg(F.max("id").alias("max_id")).dropna()
    days = max_ids.join(
        _find_last_id_before_day(timestamped, collect_run_days(items)),
        "run_day",
        "left",
    )
    fallbacks = _find_min_id_in_lookback(
        days.filter(F.isnull("last_before")), timestamped
    )
    start_id = F.coalesce("last_before", "lowest_id", "max_id")
    total_chunks = F.greatest(
        ceil_div(F.col("max_id") - start_id + 1, CHUNK_SIZE), F.lit(0)
    )
    return days.join(fallbacks, "run_day", "left").select(
        "run_day",
        start_id.alias("start_id"),
        "max_id",
        total_chunks.alias("total_chunks"),
        F.when(F.isnull("last_before"), "fallback")
        .otherwise("last_before")
        .alias("method"),
    )


def _find_last_id_before_day(items: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Find each run day's ``last_before`` ID. Only a calendar day's last item is a candidate."""
    later_days = F.filter(
        date_array(days), lambda day: days_before(day, F.col("time")) > 0
    )
    last_item = F.max(F.struct("time", "id"))
    return (
        items.groupBy(floor_div(F.col("time"), SECONDS_PER_DAY))
        .agg(last_item.alias("item"))
        .select("item.*")
        .withColumn("run_day", F.explode(later_days))
        .groupBy("run_day")
        .agg(last_item["id"].alias("last_before"))
    )


def _find_min_id_in_lookback(days: DataFrame, items: DataFrame) -> DataFrame:
    """Find the lowest ID in each day's lookback window using a binned range join.

    Bins are as wide as the window, so it spans two and only two rows per day are broadcast.
    """
    upper_bin = floor_div(F.col("max_id"), LOOK_BACK)
    day_bins = days.withColumn("cell", F.explode(F.array(upper_bin - 1, upper_bin)))
    return (
        items.select("id", floor_div(F.col("id"), LOOK_BACK).alias("cell"))
        .join(F.broadcast(day_bins), "cell")
        .filter(F.col("id").between(F.col("max_id") - LOOK_BACK, F.col("max_id")))
        .groupBy("run_day")
        .agg(F.min("id").alias("lowest_id"))
    )


def count_fetch_outcomes(responses: DataFrame) -> DataFrame:
    """Count requests per chunk by outcome: item, no item, timeout, HTTP error or malformed."""
    (min_id,) = responses.agg(F.min("item_id")).first()
    record = F.col("record")
    n_fields = F.array_size(F.map_keys(fields(F.col("record"))))
    outcome = (
        F.when(F.isnull("http_status"), "timeout")
        .when(F.col("http_status") != 200, "http_error")
        .when(F.is_variant_null(record) | (n_fields == 0), "no_item")
        .when(n_fields > 0, "item")
        .otherwise("malformed")
    )
    counts = [
        F.count_if(F.col("outcome") == name).alias(f"n_{name}")
        for name in ("item", "no_item", "timeout", "http_error", "malformed")
    ]
    return (
        with_record(responses)
        .withColumn("outcome", outcome)
        .groupBy(floor_div(F.col("item_id") - min_id, CHUNK_SIZE).alias("chunk_index"))
        .agg(
            F.min("item_id").alias("first_id"),
            F.max("item_id").alias("last_id"),
            *counts,
        )
    )
