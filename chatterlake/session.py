"""Spark session configuration and concurrent job execution."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Required for correctness: dates are in UTC, and duplicate JSON keys resolve to the last value.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Performance defaults; values set by the caller take precedence.
PREFERRED_SETTINGS = {
    # The default INT96 encoding has no statistics, which prevents file skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# These only take effect when the application starts.
LAUNCH_SETTINGS = {
    "spark.ui.enabled": "false",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def apply_default_settings(spark: SparkSession, values: Mapping[str, str]) -> None:
    """Apply each setting unless it is already set on the session."""
    for key, value in values.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings and performance defaults to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    apply_default_settings(spark, PREFERRED_SETTINGS)
    return spark


def build_session(extra_conf: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session; master and resources come from ``extra_conf`` or ``spark-submit``."""
    builder = SparkSession.builder.appName("chatterlake")
    return configure(
        builder.config(map={**LAUNCH_SETTINGS, **(extra_conf or {})}).getOrCreate()
    )


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    All jobs finish before the first failure is raised, so no writes are left in progress.
    """
    jobs = list(jobs)
    if len(jobs) == 1:
        return [jobs[0]()]
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
