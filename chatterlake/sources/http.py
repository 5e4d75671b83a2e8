"""HTTP lookups from executors, with bounded concurrency."""

import math
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import HTTPException
from itertools import repeat
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.model import to_ddl
from chatterlake.sources.location import Location
from chatterlake.sources.scratch import (
    discard,
    materialize_with_metrics,
    create_scratch_folder,
)
from chatterlake.sources.table import Table

_RESPONSE_SCHEMA = {"http_status": "int", "body": "string"}
_PLANNED, _ANSWERED = "_PLANNED", "_ANSWERED"

# Takes a request row and a timeout, and returns (status, body). Either is None if unavailable.
Transport = Callable[[Mapping[str, Any], float], tuple[int | None, str | None]]

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def http_get(
    request: Mapping[str, Any], timeout: float
) -> tuple[int | None, str | None]:
    """GET the request's ``url``. The status is None after a timeout or connection error."""
    try:
        with urllib.request.urlopen(request["url"], timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class HttpClient:
    """An HTTP client with at most ``tasks * threads`` requests in flight across the cluster."""

    tasks: int = 8
    threads: int = 50
    timeout: float = 5.0
    transport: Transport = http_get
    requests_per_task: int = 10_000

    def get(self, requests_df: DataFrame, journal: Location | None = None) -> DataFrame:
        """Fetch each row's ``url`` and add ``http_status`` and ``body`` columns.

        Requests are partitioned into sequential batches (waves), each of which reads only its own
        partition. A wave's responses are checkpointed before the next wave starts, so later
        actions or executor loss cannot resend requests and get different responses. A failed task
        retries only about ``requests_per_task`` requests.

        With a ``journal`` folder, checkpoints survive application restarts and the same requests
        resume after the last completed wave. Saved responses never expire, so use a separate
        folder for each run.
        """
        digest = F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20, 0)"))
        requests_df, metrics = materialize_with_metrics(
            requests_df, "requests", n=F.count("*"), digest=digest
        )
        n_waves = math.ceil(metrics["n"] / (self.tasks * self.requests_per_task))
        journal = journal or create_scratch_folder(requests_df.sparkSession, "lookups")
        folder = (
            journal
            / f"{metrics['n']}-in-{n_waves}-{int(metrics['digest'] or 0) % 2**64:016x}"
        )

        columns = {**dict(requests_df.dtypes), "wave": "bigint"}
        requests_table = Table(folder / "requests", columns, ["wave"])
        responses_table = Table(
            folder / "answers", {**columns, **_RESPONSE_SCHEMA}, ["wave"]
        )
        batched_df = requests_df.withColumn(
            "wave", F.pmod(F.xxhash64("url"), F.lit(n_waves))
        )
        if n_waves > 1 and not (folder / _PLANNED).exists():
            requests_table.replace(batched_df)
            (folder / _PLANNED).touch()
        for partition in (f"wave={wave}" for wave in range(n_waves)):
            if not responses_table.is_marked(partition, _ANSWERED):
                wave_df = (
                    requests_table.read([partition]) if n_waves > 1 else batched_df
                )
                responses_table.replace(self._ask(wave_df), [partition], regroup=False)
                responses_table.mark([partition], _ANSWERED)
        discard(requests_df)
        return responses_table.read().drop("wave")

    def _ask(self, requests_df: DataFrame) -> DataFrame:
        transport = self.transport
        threads = self.threads
        timeout = self.timeout

        def fetch_responses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(threads) as pool:
                for batch in batches:
                    responses = list(
                        pool.map(transport, batch.to_pylist(), repeat(timeout))
                    )
                    statuses = pa.array([status for status, _ in responses], pa.int32())
                    bodies = pa.array([body for _, body in responses], pa.string())
                    yield batch.append_column("http_status", statuses).append_column(
                        "body", bodies
                    )

        schema = f"{requests_df.schema.toDDL()}, {to_ddl(_RESPONSE_SCHEMA)}"
        return requests_df.repartition(self.tasks, "url").mapInArrow(
            fetch_responses, schema
        )
