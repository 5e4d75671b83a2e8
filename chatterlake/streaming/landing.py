"""Streaming jobs that ingest records from chunk deliveries and detect completed batches."""

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from chatterlake.bronze.hn import filter_in_scope_records
from chatterlake.functions.records import json_record_texts, json_records
from chatterlake.functions.times import day_path
from chatterlake.model import CHUNK_DELIVERY_SCHEMA, CHUNK_KEY, HN_SOURCE
from chatterlake.operators.keyed import filter_new_keys
from chatterlake.operators.lookup import lookup
from chatterlake.operators.ranking import running_total
from chatterlake.sources.hn_responses import item_fields
from chatterlake.sources.lake import Lake
from chatterlake.sources.table import RecordTable, Table
from chatterlake.streaming.job import (
    EPOCH_PROPERTY,
    IS_NEW,
    Batch,
    StreamJob,
    get_first_arrivals,
    add_new_key_markers,
)

_LANDED_SCHEMA = {
    "batch_id": "bigint",
    "chunk_index": "bigint",
    "array_index": "bigint",
    "epoch": "bigint",
}

# Per-chunk state: the current delivery and the partition that holds its records.
_CURRENT_DELIVERY_SCHEMA = "delivery_id bigint, partition string"

_SIGNAL_SCHEMA = {
    "batch_id": "bigint",
    "source": "string",
    "run_day": "date",
    "delivery_id": "bigint",
    "completed_at": "timestamp",
    "in_time": "boolean",
    "epoch": "bigint",
}


class ChunkLanding(StreamJob):
    """Ingests in-scope items from HN chunks, keeping each chunk's latest readable delivery.

    Records are partitioned by day and then by arrival epoch, so a redelivery rewrites only the
    partition that holds the superseded delivery. That partition is tracked in streaming state, so
    a micro-batch reads no other history. The state is one value per chunk, regardless of the
    number of deliveries, and does not depend on event time or processing time.
    """

    name = "chunk_landing"

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake)
        self.landed = RecordTable(
            lake.root / "bronze/hn_chunks", _LANDED_SCHEMA, ["run_day", "epoch"]
        )
        self.unreadable = Table(
            lake.root / "quarantine/hn_chunks",
            {**CHUNK_DELIVERY_SCHEMA, "epoch": "bigint"},
            ["epoch"],
        )

    def changes(self, deliveries_df: DataFrame) -> DataFrame:
        """Parse deliveries and add a row with null ``is_readable`` for each newly current one."""
        hn_df = deliveries_df.where(F.col("source") == HN_SOURCE)
        body = F.col("body")
        parsed_df = (
            hn_df.withColumn("records", json_record_texts(body))
            .withColumn("is_readable", F.isnotnull("records"))
            .withColumn("body", F.expr("IF(is_readable, NULL, body)"))
        )
        readable_df = hn_df.withColumn("records", json_records(body)).where(
            F.isnotnull("records")
        )
        return parsed_df.unionByName(
            _find_superseding_deliveries(readable_df), allowMissingColumns=True
        )

    def apply(self, batch: Batch) -> None:
        batch.write(self.unreadable, batch.rows.where("NOT is_readable"))
        superseding_df = batch.rows.where(F.isnull("is_readable"))
        # Use a sort-merge join: a broadcast would collect all the batch's chunk keys on the driver.
        current_df = superseding_df.hint("merge")
        chunks_df = (
            batch.rows.where("is_readable")
            .join(current_df, [*CHUNK_KEY, "delivery_id"], "left_semi")
            .dropDuplicates([*CHUNK_KEY, "delivery_id"])
        )
        records_df = chunks_df.select(
            "*", F.posexplode("records").alias("array_index", "record")
        )
        columns = [*_LANDED_SCHEMA, "run_day", "record"]
        (stale_partitions,) = superseding_df.agg(F.collect_set("outdated")).first()
        self.landed.finish_pending_swap()
        unchanged_df = filter_new_keys(
            self.landed.read_verbatim(stale_partitions), current_df, CHUNK_KEY
        ).select(*columns)
        self.landed.replace(
            filter_in_scope_records(records_df).select(*columns).union(unchanged_df),
            stale_partitions,
        )

    def result(self) -> DataFrame:
        landed_df = self.landed.read()
        return landed_df.select(
            *CHUNK_KEY, "array_index", "run_day", *item_fields(F.col("record"))
        )


def _find_superseding_deliveries(readable_df: DataFrame) -> DataFrame:
    """Emit each newly current delivery, with the previous delivery's partition as ``outdated``."""
    columns = [*CHUNK_KEY, "delivery_id", "outdated"]

    # Nested so that it is pickled by value and executors do not need this package installed.
    def update_chunk_state(
        chunk_key: tuple[int, int], pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest_id, day = max(
            max(zip(pdf["delivery_id"].tolist(), pdf["day"])) for pdf in pdf_iter
        )
        current_id, stale_partition = state.get if state.exists else (None, None)
        if current_id is None or latest_id > current_id:
            epoch = TaskContext.get().getLocalProperty(EPOCH_PROPERTY)
            state.update((latest_id, f"{day}/epoch={int(epoch)}"))
            yield pd.DataFrame(
                [(*chunk_key, latest_id, stale_partition)], columns=columns
            )

    projected_df = readable_df.select(
        *CHUNK_KEY, "delivery_id", day_path(F.col("run_day")).alias("day")
    )
    return projected_df.groupBy(*CHUNK_KEY).applyInPandasWithState(
        update_chunk_state,
        "batch_id bigint, chunk_index bigint, delivery_id bigint, outdated string",
        _CURRENT_DELIVERY_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )


class BatchCompletion(StreamJob):
    """Emits one signal per batch, for the delivery that completes its expected chunk count."""

    name = "batch_completion"

    def __init__(self, lake: Lake, manifests_df: DataFrame) -> None:
        super().__init__(lake)
        self.manifests = manifests_df.select(
            "batch_id", "source", "run_day", "total_chunks"
        )
        self.signals = Table(self.folder / "signals", _SIGNAL_SCHEMA, ["epoch"])

    def changes(self, deliveries_df: DataFrame) -> DataFrame:
        """Mark new chunks and emit a stateful chunk ``count`` for each of their batches."""
        chunks_df = deliveries_df.select(*CHUNK_KEY, "delivery_id", "arrived_at")
        totals_df = (
            chunks_df.dropDuplicates(list(CHUNK_KEY)).groupBy("batch_id").count()
        )
        # A total has a null chunk index, so deduplication keeps it as a separate new chunk.
        totals_df = totals_df.withColumns(
            {"delivery_id": F.lit(0), IS_NEW: F.lit(True)}
        )
        return add_new_key_markers(chunks_df, CHUNK_KEY).unionByName(
            totals_df, allowMissingColumns=True
        )

    def settle(self, changes_df: DataFrame) -> DataFrame:
        return get_first_arrivals(changes_df, CHUNK_KEY, "delivery_id")

    def apply(self, batch: Batch) -> None:
        chunks_df = batch.rows.where(F.isnull("count")).drop("count")
        numbered_df = running_total(chunks_df, ["batch_id"], "delivery_id", F.lit(1))
        progress_df = self.manifests.join(
            batch.rows.select("batch_id", "count").dropna(), "batch_id"
        )
        # The daily load gives chunks a one-hour grace period after the run day ends.
        deadline = F.col("run_day").cast("timestamp") + F.expr("INTERVAL 25 hours")
        completions_df = (
            lookup(
                numbered_df,
                progress_df,
                ["batch_id"],
                spread_by="delivery_id",
                max_per_key=batch.size,
            )
            .where("count - group_total + running_total = total_chunks")
            .withColumnRenamed("arrived_at", "completed_at")
            .withColumn("in_time", F.col("completed_at") <= deadline)
        )
        batch.write(self.signals, completions_df)

    def result(self) -> DataFrame:
        return self.signals.read().drop("epoch")
