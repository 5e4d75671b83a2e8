"""Completeness checks and compaction for upstream batches delivered as chunk files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.records import json_record_texts, text_field
from chatterlake.functions.times import day_partition_columns
from chatterlake.model import CHUNK_KEY, HN_SOURCE, X_ROW_SCHEMA, X_SOURCE
from chatterlake.operators.gaps import integer_gaps
from chatterlake.operators.keyed import last_per_key
from chatterlake.operators.lookup import lookup
from chatterlake.operators.ranking import running_total
from chatterlake.sources.hn_responses import item_fields
from chatterlake.sources.lake import Lake
from chatterlake.sources.scratch import materialize_with_count


def _batch_status(ready_status: Column) -> Column:
    return (
        F.when(F.isnull("total_chunks"), "no_manifest")
        .when(F.col("arrived_chunks") < F.col("total_chunks"), "pending")
        .otherwise(ready_status)
        .alias("status")
    )


def check_batch_readiness(manifests: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Check whether each batch with a manifest or delivery has received enough distinct chunks.

    Out-of-range chunks count as arrived, so a ``ready`` batch can still have ``missing_chunks``.
    """
    index = F.col("chunk_index")
    chunks = deliveries.groupBy(*CHUNK_KEY).agg(
        F.min(F.struct("delivery_id", "source", "run_day")).alias("first")
    )
    batch_sizes = manifests.select("batch_id", "total_chunks")
    arrival_stats = (
        lookup(chunks, batch_sizes, ["batch_id"], "left", spread_by="chunk_index")
        .groupBy("batch_id")
        .agg(
            F.min("first").alias("first"),
            F.count("*").alias("arrived_chunks"),
            F.count_if((index >= 0) & (index < F.col("total_chunks"))).alias(
                "expected_chunks"
            ),
        )
    )
    batches = manifests.join(arrival_stats, "batch_id", "full").fillna(
        0, ["arrived_chunks", "expected_chunks"]
    )
    n_missing = F.col("total_chunks") - F.col("expected_chunks")
    return batches.select(
        "batch_id",
        F.coalesce("source", "first.source").alias("source"),
        F.coalesce("run_day", "first.run_day").alias("run_day"),
        "total_chunks",
        "arrived_chunks",
        F.when(n_missing < 0, 0).otherwise(n_missing).alias("missing_chunks"),
        _batch_status(F.lit("ready")),
    )


def find_missing_chunk_ranges(manifests: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the ranges of expected chunks that never arrived and need redelivery."""
    expected_batches = manifests.select("batch_id", "source", "run_day", "total_chunks")
    index = F.col("chunk_index")
    chunks = deliveries.select(*CHUNK_KEY).distinct()
    arrived = lookup(chunks, expected_batches, ["batch_id"], spread_by="chunk_index")
    sentinels = expected_batches.filter("total_chunks > 0").withColumn(
        "chunk_index", F.explode(F.array(F.lit(-1), "total_chunks"))
    )
    chunk_indexes = arrived.filter(
        (index >= 0) & (index < F.col("total_chunks"))
    ).unionByName(sentinels)
    return integer_gaps(
        chunk_indexes, "chunk_index", ["batch_id", "source", "run_day"]
    ).withColumnsRenamed({"gap_start": "first_chunk", "gap_end": "last_chunk"})


def compact(lake: Lake, manifests: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compact each complete batch into an ordered record sequence and report on all batches.

    Only the latest delivery of each chunk is used. A written batch has ``status`` ``compacted``;
    batches marked ``no_manifest``, ``pending`` or ``unreadable`` are skipped.
    Each source and run day partition is overwritten, so pass all deliveries for the affected days.
    """
    payloads = deliveries.select(*CHUNK_KEY, "delivery_id", "body")
    latest_payloads = last_per_key(payloads, CHUNK_KEY, "delivery_id")
    parsed = latest_payloads.select(
        *CHUNK_KEY, json_record_texts(F.col("body")).alias("records")
    )
    parsed_with_counts = parsed.withColumn("n_records", F.array_size("records"))
    chunks, n_chunks = materialize_with_count(parsed_with_counts, "chunks")

    arrival_stats = chunks.groupBy("batch_id").agg(
        F.count("*").alias("arrived_chunks"),
        F.count_if(F.isnull("n_records")).alias("unreadable_chunks"),
    )
    report = (
        manifests.select("batch_id", "source", "run_day", "total_chunks")
        .join(arrival_stats, "batch_id", "full")
        .fillna(0, ["arrived_chunks", "unreadable_chunks"])
        .select(
            "*",
            _batch_status(
                F.expr("IF(unreadable_chunks > 0, 'unreadable', 'compacted')")
            ),
        )
    )
    lake.compaction_report.replace(report)
    report = lake.compaction_report.read()
    complete_batches = report.filter("status = 'compacted'").select(
        "batch_id", "source", "run_day"
    )

    chunk_sizes = chunks.drop("records")
    running_counts = running_total(
        chunk_sizes, ["batch_id"], "chunk_index", F.col("n_records")
    )
    records = (
        lookup(
            running_counts,
            complete_batches,
            ["batch_id"],
            spread_by="chunk_index",
            max_per_key=n_chunks,
        )
        .join(chunks.drop("n_records"), CHUNK_KEY)
        .select("*", F.posexplode("records").alias("position", "record"))
        .withColumn("record_index", F.expr("running_total - n_records + position"))
    )
    lake.compacted.replace(records, _get_batch_partitions(lake, manifests))
    return report


def _get_batch_partitions(lake: Lake, batches: DataFrame) -> list[str]:
    """Return the partition paths for ``batches``, one per source and run day."""
    valid_batches = batches.dropna(subset=["source", "run_day"])
    with_partitions = valid_batches.withColumns(day_partition_columns(F.col("run_day")))
    return [
        path
        for (path,) in with_partitions.select(lake.compacted.partition_path())
        .distinct()
        .collect()
    ]


def read_compacted(lake: Lake) -> DataFrame:
    """Read compacted records from both sources, extracting the author and text."""
    record = F.col("record")
    author = F.when(F.col("source") == HN_SOURCE, text_field(record, "by"))
    return lake.compacted.read().select(
        "batch_id",
        "record_index",
        "chunk_index",
        "source",
        "run_day",
        author.otherwise(text_field(record, "user_name")).alias("author"),
        text_field(record, "text").alias("text"),
    )


def read_compacted_by_source(
    lake: Lake, batches: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read compacted HN items and X rows, limited to the partitions of ``batches`` if given."""
    partitions = None if batches is None else _get_batch_partitions(lake, batches)
    records = lake.compacted.read(partitions)
    record = F.col("record")
    metadata_columns = ["run_day", F.struct("batch_id", "record_index").alias("seq")]
    x_fields = [text_field(record, name).alias(name) for name in X_ROW_SCHEMA]
    return (
        records.filter(F.col("source") == HN_SOURCE).select(
            *metadata_columns, *item_fields(record)
        ),
        records.filter(F.col("source") == X_SOURCE).select(
            *metadata_columns, *x_fields
        ),
    )
