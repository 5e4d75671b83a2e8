"""Shared streaming job infrastructure: checkpointing, the micro-batch log and query startup."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatterlake.operators.keyed import first_per_key
from chatterlake.session import apply_default_settings
from chatterlake.sources.lake import Lake
from chatterlake.sources.table import Table, WriteResult

# Spark local property that exposes the micro-batch ID to tasks.
EPOCH_PROPERTY = "chatterlake.epoch"

IS_NEW = "_is_new"

# No job drops late rows, so state is never evicted and belongs on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def add_new_key_markers(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows, plus a marker row for each key in the micro-batch where it first appears.

    Only the keys are kept in state. Use :func:`get_first_arrivals` to deduplicate each micro-batch.
    """
    markers_df = (
        stream_df.select(*keys).dropDuplicates().withColumn(IS_NEW, F.lit(True))
    )
    return stream_df.unionByName(markers_df, allowMissingColumns=True)


def get_first_arrivals(
    marked_df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return the row with the lowest ``order_col`` for each key first seen in this micro-batch.

    ``dropDuplicates`` on the full rows would keep an arbitrary row from the batch.
    """
    first_df = first_per_key(
        marked_df, keys, order_col, F.max(IS_NEW).alias("_has_note")
    )
    return first_df.filter("_has_note").select(*marked_df.columns).drop(IS_NEW)


@dataclass(frozen=True)
class Batch:
    """A micro-batch stored in the job's log. Each row is tagged with its arrival ``epoch``."""

    log: Table
    epoch: int
    size: int

    @property
    def partition(self) -> str:
        """This batch's partition path in a table partitioned by epoch."""
        return f"epoch={self.epoch}"

    @property
    def rows(self) -> DataFrame:
        """The rows of this batch."""
        return self.log.read([self.partition])

    def earlier(self, table: Table, min_period: int, max_period: float) -> DataFrame:
        """Read rows written by earlier batches, from ``min_period`` to ``max_period`` inclusive.

        The table must be partitioned by an integer ``period`` and then by epoch. Periods outside
        the range are pruned without listing their epochs.
        """
        table.finish_pending_swap()
        periods = {
            int(path.partition("=")[2]): path
            for path in table.location.glob("period=*")
        }
        partitions = [
            path
            for period, path in periods.items()
            if min_period <= period <= max_period
        ]
        return table.read(partitions).filter(F.col("epoch") < self.epoch)

    def write(self, table: Table, rows: DataFrame) -> WriteResult:
        """Write ``rows`` under this epoch, overwriting output from an interrupted attempt."""
        return table.replace(rows.withColumn("epoch", F.lit(self.epoch)), regroup=False)


class StreamJob(ABC):
    """Base class for jobs that update lake tables from streams and resume from a checkpoint.

    Every micro-batch is logged before it is applied, so stateful operators run once per batch and
    the apply step is a regular batch query with adaptive query execution. Spark retries
    interrupted batches, so :meth:`apply` must be idempotent.
    """

    name: ClassVar[str]

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self.folder = lake.root / f"streams/{self.name}"

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the stream of changes that :meth:`apply` consumes."""

    def settle(self, changes_df: DataFrame) -> DataFrame:
        """Reduce a micro-batch of changes to the rows to log, in a single pass."""
        return changes_df

    @abstractmethod
    def apply(self, batch: Batch) -> None:
        """Apply a non-empty batch of changes to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, *streams: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the job. Without a ``trigger``, process all available data and stop."""
        # Cap listing parallelism, or Spark would launch one task per file in a micro-batch.
        listing_settings = {
            _LISTING_TASKS: str(self.lake.spark.sparkContext.defaultParallelism)
        }
        apply_default_settings(self.lake.spark, _STATE_SETTINGS | listing_settings)
        changes_df = self.changes(*streams)

        def process_batch(rows: DataFrame, epoch: int) -> None:
            self.lake.spark.sparkContext.setLocalProperty(EPOCH_PROPERTY, str(epoch))
            batch_df = self.settle(rows).withColumn(
                "epoch", F.lit(epoch).cast("bigint")
            )
            log_table = Table(self.folder / "log", dict(batch_df.dtypes), ["epoch"])
            if row_count := log_table.replace(batch_df, regroup=False).rows:
                self.apply(Batch(log_table, epoch, row_count))

        return (
            changes_df.writeStream.outputMode("update")
            .option("checkpointLocation", (self.folder / "checkpoint").uri)
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(process_batch)
            .start()
        )
