"""Partitioned file-based tables with declared schemas. Each expects one writer at a time."""

import datetime as dt
import json
import posixpath
import secrets
from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader, DataFrameWriter

from chatterlake.functions.times import day_partition_columns
from chatterlake.model import Columns, to_ddl
from chatterlake.operators.keyed import union_all
from chatterlake.sources.buckets import BUCKET, to_bucket_file_path
from chatterlake.sources.location import Location
from chatterlake.sources.swap import Swap, finish_pending, require_no_pending_swap

# Fail on corrupt files and files removed by a swap, regardless of the session configuration.
STRICT_READ_OPTIONS = {
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
    "mode": "FAILFAST",
}

_RECORD_PREFIX = '{"record":'


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], columns: Columns
) -> DataFrame:
    """Create a typed DataFrame from a small number of records, such as a manifest or a report."""
    records_json = F.lit(json.dumps(records, default=str))
    parsed = F.inline(F.from_json(records_json, f"array<struct<{to_ddl(columns)}>>"))
    df = spark.range(1, numPartitions=1).select(parsed)
    return df if records else df.limit(0)


class WriteResult(NamedTuple):
    """The number of rows written and the partitions they were written to."""

    rows: int
    partitions: list[str]


class FileSnapshot(NamedTuple):
    """A file listing of ``partitions`` (all if None), taken before a job reads them."""

    partitions: Collection[str] | None
    files: Collection[str]

    def changed_partitions(self, files: Iterable[str]) -> set[str]:
        """Return the tracked partitions whose data files differ in the current ``files``."""
        changed_files = map(posixpath.split, set(self.files) ^ set(files))
        changed = {
            partition for partition, name in changed_files if name[0] not in "_."
        }
        return (
            changed
            if self.partitions is None
            else changed.intersection(self.partitions)
        )


class Table:
    """A table stored as a directory of Parquet or JSON files.

    Partitions are identified by their relative path, such as ``platform=X``. Existing files are
    only replaced through a :class:`~chatterlake.sources.swap.Swap`, so if a writer fails at any
    point, a read returns the old rows, returns the new rows or raises an error.

    Writes rebalance rows by the partition columns so that tasks do not each open a file in every
    partition; a large partition is still split across tasks. Pass ``regroup=False`` to skip that
    shuffle when the rows all belong to one partition or are already clustered by partition.

    For optimistic concurrency control, a read-modify-write job calls :meth:`basis` before reading
    and passes the snapshot to its write. If another writer has committed in between, the write
    changes nothing and raises :class:`~chatterlake.sources.swap.ConflictError`.
    """

    def __init__(
        self,
        location: Location,
        columns: Columns,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        self.spark = location.spark
        self.location = location
        self.columns = columns
        self.partition_by = tuple(partition_by)
        self.file_format = file_format

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing the others.

        A missing table or partition reads as empty. Unreadable data or a pending swap raises an
        error.
        """
        return self._scan(self._existing(partitions))

    def read_files(self, paths: Iterable[str]) -> DataFrame:
        """Read a subset of the table's :meth:`files`, with all stored columns."""
        return self._scan([(self.location / path).pattern for path in paths])

    def files(self, partition: str) -> dict[str, int]:
        """Return the size of each data file in a partition, keyed by table-relative path.

        Raises ``OSError`` on a zero-byte Parquet file, which Spark would silently skip.
        """
        listing = (self.location / partition).files().items()
        sizes = {
            posixpath.join(partition, name): size
            for name, size in listing
            if name[0] not in "_."
        }
        if self.file_format == "parquet" and not all(sizes.values()):
            raise OSError(f"{(self.location / min(sizes, key=sizes.get)).uri} is empty")
        return sizes

    def stored_columns(self, paths: Iterable[str]) -> set[str]:
        """Return the column names in the files' merged schema, including undeclared ones."""
        patterns = [(self.location / path).pattern for path in paths]
        return set(self._reader().load(patterns, mergeSchema=True).columns)

    def basis(self, partitions: Collection[str] | None = None) -> FileSnapshot:
        """Finish any pending swap, then snapshot the files of the table or of ``partitions``."""
        self.finish_pending_swap()
        return FileSnapshot(partitions, self._contents(partitions))

    def append(
        self,
        rows: DataFrame,
        *,
        regroup: bool = True,
        basis: FileSnapshot | None = None,
    ) -> WriteResult:
        """Append ``rows`` as new files."""
        if basis:
            return self._append_staged(rows, regroup, basis)
        self.finish_pending_swap()
        return self._write(rows, self.location, regroup)

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[str] = (),
        *,
        regroup: bool = True,
        basis: FileSnapshot | None = None,
    ) -> WriteResult:
        """Overwrite the partitions present in ``rows``, or the whole table if unpartitioned.

        The listed ``partitions`` are overwritten even if they receive no rows. All others are left
        unchanged. If a concurrent writer modifies a listed partition, its rows are preserved and
        this call fails.
        """
        swap = Swap(self.location)
        partitions = set(partitions)
        snapshot = FileSnapshot(partitions, self._contents(partitions))
        result = self._write(rows, swap.staging, regroup)
        replaced_partitions = set()
        if self.location.exists():
            staged_partitions = (
                swap.staging.glob(self._pattern) if self.partition_by else [""]
            )
            replaced_partitions = {*partitions, *staged_partitions}
        files_to_remove = self._contents(replaced_partitions)
        if changed := snapshot.changed_partitions(files_to_remove):
            swap.give_up(f"changed {min(changed)}")
        self._require_unchanged(basis, swap)
        swap.commit([(swap.staging, "")], files_to_remove, replaced_partitions)
        return result

    def rewrite(
        self,
        rows: DataFrame,
        paths: Collection[str],
        *,
        basis: FileSnapshot | None = None,
    ) -> WriteResult:
        """Replace the given :meth:`files` with ``rows``, which must have a ``bucket`` column.

        Each task writes one file per bucket it has rows for.
        """
        swap = Swap(self.location)
        result = self._write(rows, swap.staging, False, BUCKET)
        staged_files = swap.staging.glob(f"{self._pattern}/{BUCKET}=*/part-*")
        moves = [
            (swap.staging / path, to_bucket_file_path(path)) for path in staged_files
        ]
        partitions = {
            posixpath.dirname(path) for path in [*paths, *(path for _, path in moves)]
        }
        self._require_unchanged(basis, swap)
        swap.commit(moves, paths, partitions)
        return result

    def take_over(
        self, source_dirs: Iterable[Location], partition: str, marker: str
    ) -> None:
        """Overwrite a partition by moving in the files from ``source_dirs``, without copying data.

        ``marker`` is committed with the files for idempotency: if it exists, the move is skipped.
        """
        self.finish_pending_swap()
        if not self.is_marked(partition, marker):
            swap = Swap(self.location)
            (swap.staging / marker).touch()
            moves = [
                (source_dir, partition) for source_dir in (*source_dirs, swap.staging)
            ]
            swap.commit(moves, self._contents([partition]), [partition])

    def finish_pending_swap(self) -> None:
        """Complete an interrupted swap. Writers call this before reading the table."""
        finish_pending(self.location)

    def partitions(self, marker: str | None = None) -> list[str]:
        """List the existing partitions, optionally only those with a ``marker`` file."""
        if marker is None:
            return self.location.glob(self._pattern)
        return list(
            map(posixpath.dirname, self.location.glob(f"{self._pattern}/{marker}"))
        )

    def unmarked(self, marker: str) -> list[str]:
        """List the existing partitions without a ``marker`` file."""
        return sorted(set(self.partitions()) - set(self.partitions(marker)))

    def mark(self, partitions: Iterable[str], marker: str) -> None:
        """Create a marker file in each partition. Overwriting a partition removes its markers."""
        for partition in partitions:
            (self.location / partition / marker).touch()

    def is_marked(self, partition: str, marker: str) -> bool:
        """Return whether a partition has a ``marker`` file."""
        return (self.location / partition / marker).exists()

    def partition_path(self) -> Column:
        """Return an expression for a stored row's table-relative partition path."""
        parts = [
            F.concat(F.lit(f"{name}="), self._folder_name(name))
            for name in self.partition_by
        ]
        return F.concat_ws("/", *parts)

    @property
    def _pattern(self) -> str:
        return "/".join(f"{name}=*" for name in self.partition_by)

    def _folder_name(self, column: str) -> Column:
        return F.expr(f"coalesce(string(`{column}`), '__HIVE_DEFAULT_PARTITION__')")

    def _contents(self, partitions: Iterable[str] | None) -> list[str]:
        """List the file paths in ``partitions`` (all if None), including marker files."""
        if partitions is None:
            partitions = self.partitions() if self.partition_by else [""]
        return [
            posixpath.join(p, name)
            for p in partitions
            for name in (self.location / p).files()
        ]

    def _append_staged(
        self, rows: DataFrame, regroup: bool, basis: FileSnapshot | None
    ) -> WriteResult:
        swap = Swap(self.location)
        result = self._write(rows, swap.staging, regroup)
        self._require_unchanged(basis, swap)
        swap.add()
        return result

    def _require_unchanged(self, basis: FileSnapshot | None, swap: Swap) -> None:
        if basis and (
            changed := basis.changed_partitions(self._contents(basis.partitions))
        ):
            swap.give_up(f"changed {min(changed)}")

    def _existing(self, partitions: Iterable[str] | None) -> list[str]:
        require_no_pending_swap(self.location)
        locations = (
            [self.location]
            if partitions is None
            else [self.location / p for p in partitions]
        )
        return sorted({location.pattern for location in locations if location.exists()})

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.format(self.file_format)
        return reader.options(basePath=self.location.uri, **STRICT_READ_OPTIONS)

    def _scan(self, patterns: list[str]) -> DataFrame:
        if not patterns:
            return self._from_files(
                create_literal_df(self.spark, [], self._read_columns())
            )
        return self._from_files(
            self._reader().schema(to_ddl(self._read_columns())).load(patterns)
        )

    def _read_columns(self) -> Columns:
        return self.columns

    def _to_files(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        casts = [
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.columns.items()
        ]
        return rows.selectExpr(*casts, *extra_cols)

    def _from_files(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.select(*self.columns)

    def _write(
        self, rows: DataFrame, target: Location, regroup: bool, *subpartition_cols: str
    ) -> WriteResult:
        output_df = self._to_files(rows, *subpartition_cols)
        if regroup and self.partition_by:
            output_df = output_df.hint("rebalance", *self.partition_by)
        base_metrics = {
            "rows": F.count("*"),
            "partitions": F.collect_set(self.partition_path()),
        }
        metric_cols = [
            expr.alias(name) for name, expr in (base_metrics | self._measures()).items()
        ]
        observation = Observation()
        options = {
            # With the default attempt ID, Hadoop would also commit a killed job's leftover output.
            "mapreduce.job.application.attempt.id": secrets.randbits(31),
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
        }
        writer = self._writer(output_df.observe(observation, *metric_cols)).options(
            **options
        )
        writer.partitionBy(*self.partition_by, *subpartition_cols).save(
            target.uri, mode="append"
        )
        metrics = observation.get
        result = WriteResult(metrics.pop("rows"), metrics.pop("partitions"))
        self._record(**metrics)
        return result

    def _measures(self) -> dict[str, Column]:
        """Return additional aggregate metrics to observe during a write."""
        return {}

    def _record(self, **metrics: Any) -> None:
        """Handle the observed values of :meth:`_measures` after a write."""

    def _writer(self, output_df: DataFrame) -> DataFrameWriter:
        return output_df.write.format(self.file_format)


class DayTable(Table):
    """A table that stores ``run_day`` only as zero-padded year, month and day partitions."""

    def __init__(
        self,
        location: Location,
        columns: Columns,
        partition_by: Sequence[str] = ("run_day",),
        file_format: str = "parquet",
    ) -> None:
        date_cols = {"year": "string", "month": "string", "day": "string"}
        other_cols = {
            name: dtype for name, dtype in columns.items() if name != "run_day"
        }
        day_index = partition_by.index("run_day")
        partition_cols = [
            *partition_by[:day_index],
            *date_cols,
            *partition_by[day_index + 1 :],
        ]
        super().__init__(location, other_cols | date_cols, partition_cols, file_format)

    def read_days(self, days: Iterable[dt.date]) -> DataFrame:
        """Read only the partitions for the given run days."""
        return self.read(map(day_folder, days))

    def _to_files(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        return super()._to_files(
            rows.withColumns(day_partition_columns(F.col("run_day"))), *extra_cols
        )

    def _from_files(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.select(
            F.make_date("year", "month", "day").alias("run_day"), *self.columns
        )


class RecordTable(DayTable):
    """A JSON Lines table with a schemaless ``record`` in addition to the declared columns.

    Records are written as raw JSON text, which preserves them exactly and is several times faster
    than serializing a parsed value. They are read back as ``VARIANT``.
    """

    def __init__(
        self,
        location: Location,
        columns: Columns,
        partition_by: Sequence[str] = ("run_day",),
    ) -> None:
        super().__init__(
            location, {**columns, "record": "string"}, partition_by, "json"
        )

    def read_verbatim(self, partitions: Iterable[str]) -> DataFrame:
        """Read partitions with ``record`` as raw JSON text, so it can be rewritten unchanged."""
        if not (patterns := self._existing(partitions)):
            return self._from_files(create_literal_df(self.spark, [], self.columns))
        partition_cols = {name: self.columns[name] for name in self.partition_by}
        lines_df = (
            self._reader()
            .schema(to_ddl({"line": "string", **partition_cols}))
            .load(patterns, "text")
        )
        delimiter = f',"{next(iter(self._beside))}":'
        suffix = F.concat(F.lit(delimiter), F.substring_index("line", delimiter, -1))
        record_length = F.length("line") - len(_RECORD_PREFIX) - F.length(suffix)
        metadata = F.from_json(
            F.overlay(suffix, F.lit("{"), 1), to_ddl(self._beside)
        ).alias("beside")
        record = F.substr("line", F.lit(len(_RECORD_PREFIX) + 1), record_length).alias(
            "record"
        )
        return self._from_files(
            lines_df.select(record, metadata, *partition_cols).select("*", "beside.*")
        )

    @property
    def _beside(self) -> Columns:
        excluded_cols = ("record", *self.partition_by)
        return {
            name: dtype
            for name, dtype in self.columns.items()
            if name not in excluded_cols
        }

    def _read_columns(self) -> Columns:
        return {**self.columns, "record": "variant"}

    def _writer(self, output_df: DataFrame) -> DataFrameWriter:
        # Line breaks are safe to strip because valid JSON only allows them between tokens.
        record = F.replace(F.replace("record", F.lit("\n")), F.lit("\r"))
        suffix = F.substr(F.to_json(F.struct(*self._beside)), F.lit(2))
        line = F.concat(F.lit(_RECORD_PREFIX), record, F.lit(","), suffix).alias("line")
        return output_df.select(line, *self.partition_by).write.format("text")


def day_folder(day: dt.date) -> str:
    """Return the :class:`DayTable` partition path for a run day."""
    return f"year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"


def collect_run_days(*dfs: DataFrame) -> list[dt.date]:
    """Return the distinct run days in ``dfs``, ascending. Collects only one row per day."""
    days_df = union_all(df.select("run_day") for df in dfs).distinct()
    return sorted(row.run_day for row in days_df.collect())
