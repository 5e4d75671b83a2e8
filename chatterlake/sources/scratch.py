"""Materialize intermediate results to shared storage so that they survive executor loss."""

from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chatterlake.session import is_single_process
from chatterlake.sources.location import Location, TemporaryFolder

_FOLDERS: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """A new folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave that setting out; it then uses Spark's warehouse.
    """
    base_uri = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_uri:
        if not is_single_process(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_uri = spark.conf.get("spark.sql.warehouse.dir")
    return Location(spark, base_uri).temporary_folder(label)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and return a DataFrame that reads them.

    This truncates the lineage and gives the planner accurate sizes for downstream joins.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, label)
    rows.write.mode("append").parquet(folder.uri)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.pattern)
    _FOLDERS[materialized_df] = folder
    return materialized_df


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also count the rows during the write."""
    materialized_df, metrics = materialize_with_metrics(rows, label, n=F.count("*"))
    return materialized_df, metrics["n"]


def materialize_with_metrics(
    rows: DataFrame, label: str, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute ``aggregates`` during the write."""
    observation = Observation()
    metric_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        materialize(rows.observe(observation, *metric_columns), label),
        observation.get,
    )


def discard(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`.

    Those DataFrames must not be read again. Any other DataFrame is ignored.
    """
    for df in dfs:
        if folder := _FOLDERS.pop(df, None):
            folder.remove()
