"""Helpers for passing input columns through an operator and materializing intermediate tables."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.session import apply_default_settings, settings
from chatterlake.sources.location import Location
from chatterlake.sources.scratch import materialize_with_metrics

# Once a table is materialized, its upstream shuffle files can be cleaned up immediately.
_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_SMALL_PARQUET_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "32"}

# Keep Arrow batches small, since both the JVM and Python buffer several of them off-heap.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "6m"}


def store(
    rows: DataFrame, label: str, *, wide_rows: bool = False, **aggregates: Column
) -> tuple[DataFrame, SimpleNamespace]:
    """Materialize ``rows`` to shared storage so they survive executor loss.

    Returns a scan of the table and its metrics: the row count as ``rows``, plus the
    ``aggregates``. Set ``wide_rows`` if the job scans rows of many kilobytes each.
    """
    apply_default_settings(rows.sparkSession, _SMALL_ARROW_BATCH_CONF)
    with settings(
        rows.sparkSession,
        _LOW_DISK_USAGE_CONF | (_SMALL_PARQUET_BATCH_CONF if wide_rows else {}),
    ):
        table, metrics = materialize_with_metrics(
            rows, label, rows=F.count("*"), **aggregates
        )
    return table, SimpleNamespace(**metrics)


def write_bucketed(rows: DataFrame, folder: Location, key: str, n_buckets: int) -> None:
    """Append wide rows to ``folder``, using Spark's hash bucketing on ``key``."""
    (folder / "_BUCKETED").touch()
    with (
        settings(rows.sparkSession, _LOW_DISK_USAGE_CONF | _SMALL_PARQUET_BATCH_CONF),
        _temp_bucketed_table(folder, rows.schema.toDDL(), key, n_buckets) as table_name,
    ):
        rows.write.insertInto(table_name)


def read_bucketed(folder: Location, schema: str, key: str, n_buckets: int) -> DataFrame:
    """Read the output of :func:`write_bucketed`. Grouping it by ``key`` needs no shuffle."""
    with _temp_bucketed_table(folder, schema, key, n_buckets) as table_name:
        return folder.spark.table(table_name)


@contextmanager
def _temp_bucketed_table(
    folder: Location, schema: str, key: str, n_buckets: int
) -> Iterator[str]:
    """Temporarily register ``folder`` as an external table and yield its name.

    Spark only supports bucketing on catalog tables. Dropping the table leaves the files in place.
    """
    spark = folder.spark
    table_name = f"bucketed_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {table_name} ({schema}) USING parquet"
        f" CLUSTERED BY ({key}) INTO {n_buckets} BUCKETS LOCATION {{path}}",
        path=Location(spark, unquote(folder.qualified)).pattern,
    )
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def pack_row_struct(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with ``extra_columns``."""
    aliased = [column.alias(name) for name, column in extra_columns.items()]
    return rows.select(F.struct("*").alias("row"), *aliased)


def enclosed(name: str) -> Column:
    """Return a field of the ``row`` struct created by :func:`pack_row_struct`."""
    return F.col("row").getField(name)


def unpack_row_struct(rows: DataFrame, outputs: dict[str, Column]) -> DataFrame:
    """Unpack the ``row`` struct and add ``outputs``, overwriting columns with the same name."""
    columns = {name: enclosed(name) for name in rows.schema["row"].dataType.names}
    named_columns = [*columns.items(), *outputs.items()]
    return rows.select(
        *{name.lower(): column.alias(name) for name, column in named_columns}.values()
    )


def null_safe_key(value: Column) -> Column:
    """Build a null-safe join key: nulls match each other and sort last."""
    return F.struct(value.isNull().alias("is_null"), value.alias("value"))
