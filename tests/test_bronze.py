"""Tests for HN item ingestion and chunk compaction. Malformed bodies are synthetic."""

import json
from dataclasses import replace

import pytest

from chatterlake.bronze import batches, hn
from chatterlake.model import HN_SOURCE
from chatterlake.sources.table import Table
from tests.support import (
    DAY,
    MIDNIGHT,
    to_multiset,
    days_ago,
    get_file_mtimes,
    item,
    table,
)


def test_id_ranges_fall_back_within_lookback_window(spark):
    early_run = {"run_day": days_ago(5)}
    items = [item(1, 29_999, **early_run), item(2, 30_000, **early_run)]
    items += [item(3, 60_000, time=None, **early_run)]
    items += [
        item(4, 900_000, time=None, run_day=days_ago(4)),
        item(5, 3, run_day=days_ago(-1)),
    ]
    assert to_multiset(
        hn.compute_day_id_ranges(table(spark, "hn_items", items))
    ) == to_multiset(
        [
            (days_ago(5), 30_000, 60_000, 31, "fallback"),
            (days_ago(4), 900_000, 900_000, 1, "fallback"),
            (days_ago(-1), 30_000, 3, 0, "last_before"),
        ]
    )


def test_compaction_writes_complete_batches_and_reports_all_statuses(spark, lake):
    batch = {"source": HN_SOURCE, "run_day": DAY}
    manifests = [batch | {"batch_id": n, "total_chunks": 2} for n in (1, 2, 3)]
    bodies = [
        (1, 70_000, '[{"by": "c"}]'),
        (1, 0, "[{"),
        (1, 0, '[{"by": "a"},\n{"by": "a", "new": 1}]'),
        (2, 0, "[{}]"),
        (3, 0, "[{}]"),
        (3, 1, "[{"),
        (4, 0, "[{}]"),
    ]
    deliveries = [
        batch
        | {"delivery_id": n, "batch_id": batch_id, "chunk_index": index, "body": body}
        for n, (batch_id, index, body) in enumerate(bodies)
    ]
    inputs = table(spark, "batch_manifests", manifests), table(
        spark, "landed_chunks", deliveries
    )
    for _ in range(2):
        report = batches.compact(lake, *inputs)
    statuses = ["compacted", "pending", "unreadable", "no_manifest"]
    assert to_multiset(report.select("batch_id", "status")) == to_multiset(
        enumerate(statuses, 1)
    )
    authors = batches.read_compacted(lake).select("record_index", "author")
    assert to_multiset(authors) == to_multiset(enumerate("aac"))
    assert lake.compacted.partitions() == [
        "source=hackernews/year=2024/month=01/day=15"
    ]


def test_compaction_preserves_raw_records_and_clears_batch_on_empty_redelivery(
    spark, lake
):
    record = (
        f'{{"time": {MIDNIGHT}.0, "ratio": 0.12345678901234567890123, "huge": 1e999}}'
    )
    batch = {"batch_id": 1, "source": HN_SOURCE, "run_day": DAY, "chunk_index": 0}
    manifests = table(spark, "batch_manifests", [batch | {"total_chunks": 1}])
    deliveries = [batch | {"delivery_id": 1, "body": f"[{record}]"}]
    batches.compact(lake, manifests, table(spark, "landed_chunks", deliveries))
    (file,) = get_file_mtimes(lake.compacted.location)
    assert record in file.read_text()
    assert to_multiset(
        batches.read_compacted_by_source(lake)[0].select("time")
    ) == to_multiset([(MIDNIGHT,)])

    deliveries.append(batch | {"delivery_id": 2, "body": "[]"})
    batches.compact(lake, manifests, table(spark, "landed_chunks", deliveries))
    assert lake.compacted.read().isEmpty()
