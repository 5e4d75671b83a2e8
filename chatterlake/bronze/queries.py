"""Bronze layer queries that run against a snapshot folder."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake.bronze import batches, hn
from chatterlake.model import HN_SOURCE
from chatterlake.sources.snapshot import SNAPSHOT_DAY, Snapshot


def bronze_compact_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the chunks of each complete batch and read back the ordered records."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.new_lake()
    batches.compact(lake, snapshot["batch_manifests"], snapshot["landed_chunks"])
    return batches.read_compacted(lake)


def batch_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each batch has received all of its expected chunks."""
    snapshot = Snapshot(spark, folder)
    return batches.check_batch_readiness(
        snapshot["batch_manifests"], snapshot["landed_chunks"]
    )


def batch_missing_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """List the ranges of missing chunks that need to be requested again."""
    snapshot = Snapshot(spark, folder)
    return batches.find_missing_chunk_ranges(
        snapshot["batch_manifests"], snapshot["landed_chunks"]
    )


def hn_day_id_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Write a manifest with each run day's ID range and read the manifests back."""
    snapshot = Snapshot(spark, folder)
    manifests = snapshot.new_lake().manifests(HN_SOURCE)
    ranges = hn.compute_day_id_ranges(snapshot["hn_items"])
    manifests.replace(ranges.withColumn("date", F.col("run_day")))
    return manifests.read().select(*ranges.columns)


def hn_fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Count HN item requests by outcome for each chunk of IDs."""
    return hn.count_fetch_outcomes(Snapshot(spark, folder)["hn_responses"])
