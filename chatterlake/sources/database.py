"""Keyed upserts and deletes in a JDBC database.

Spark's JDBC writer cannot upsert, so executors load a staging table in parallel. A single
transaction then merges it into the target table, which makes the change atomic.
"""

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from functools import reduce
from itertools import pairwise
from operator import or_

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake.session import is_single_process
from chatterlake.sources.dialects import dialect_for, quote

# Spark config key for the default JDBC URL, used when a query is not given a database.
URL_SETTING = "spark.chatterlake.jdbc.url"

# Maximum number of partition bounds per scan. Larger tables get wider ranges; no rows are skipped.
MAX_RANGE_BOUNDS = 1024


class InvalidKeysError(ValueError):
    """Raised when a batch of ``n_rows`` rows contains duplicate or null keys."""

    def __init__(self, message: str, n_rows: int) -> None:
        super().__init__(message)
        self.n_rows = n_rows


class Database:
    """A PostgreSQL or Derby database. ``properties`` are JDBC settings such as ``user``."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        max_connections: int = 16,
    ) -> None:
        self._spark = spark
        self._url = url
        self._dialect = dialect_for(url)
        self._properties = {"driver": self._dialect.jdbc_class, **(properties or {})}
        self._max_connections = max_connections

    @classmethod
    def in_process(cls, spark: SparkSession) -> "Database":
        """Create an empty in-memory Derby database. Requires a single-process session."""
        if not is_single_process(spark):
            raise RuntimeError(
                f"executors cannot reach an in-process database; set {URL_SETTING}"
            )
        # Stop Derby from writing a log to the working directory; its errors are raised anyway.
        system = getattr(spark._jvm, "java.lang.System")
        system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured by :data:`URL_SETTING`, or a new in-process one."""
        url = spark.conf.get(URL_SETTING, None)
        return cls(spark, url) if url else cls.in_process(spark)

    def upsert(
        self,
        df: DataFrame,
        table: str,
        keys: Sequence[str],
        n_validated: int | None = None,
    ) -> int:
        """Upsert ``df`` into ``table`` on ``keys`` and return the number of input rows.

        The table is created if it does not exist. Rows are never deleted, and a batch with
        duplicate or null keys is rejected before any row changes. To skip validation, pass the
        result of an earlier :func:`validate_keys_and_count` call as ``n_validated``.
        """
        columns = dict(df.dtypes)
        if not self.has_table(table):
            self.execute(self._dialect.create_table(table, columns, keys, keyed=True))
        n_rows = (
            validate_keys_and_count(df, keys) if n_validated is None else n_validated
        )
        if n_rows:
            with self._staged(df, keys) as staging_table:
                self.execute(*self._dialect.merge(table, staging_table, columns, keys))
        return n_rows

    def delete(self, keys_df: DataFrame, table: str) -> None:
        """Atomically delete the rows that match a row of ``keys_df`` on all of its columns."""
        with self._staged(keys_df, keys_df.columns) as staging_table:
            self.execute(
                *self._dialect.delete(table, staging_table, dict(keys_df.dtypes))
            )

    def read(
        self, table: str, split_on: str | None = None, rows_per_task: int = 100_000
    ) -> DataFrame:
        """Read a table, in parallel key ranges if ``split_on`` names its leading string key."""
        predicates = None
        if split_on is not None:
            key = quote(split_on)
            rows_per_task = max(
                rows_per_task, math.ceil(self.count(table) / MAX_RANGE_BOUNDS)
            )
            bounds = self._select(
                f"SELECT {key} FROM (SELECT {key}, ROW_NUMBER() OVER () AS n"
                f" FROM (SELECT {key} FROM {quote(table)} ORDER BY {key}) AS sorted) AS numbered"
                f" WHERE MOD(n, {rows_per_task}) = 0 ORDER BY {key}"
            )
            bound_filters = [
                f"{key} < '{bound.replace("'", "''")}'" for bound in bounds
            ]
            predicates = [
                f"NOT ({low}) AND {high}"
                for low, high in pairwise(["1=0", *bound_filters, "1=1"])
            ]
        return self._spark.read.jdbc(
            self._url, quote(table), predicates=predicates, properties=self._properties
        )

    def count(self, table: str) -> int:
        """Return the table's row count, or 0 if it does not exist."""
        if not self.has_table(table):
            return 0
        return int(self._select(f"SELECT COUNT(*) FROM {quote(table)}")[0])

    def has_table(self, table: str) -> bool:
        """Return whether the connection's schema has a table with exactly this name."""
        with self._connection() as connection:
            tables = connection.getMetaData().getTables(
                None, connection.getSchema(), table, None
            )
            return table in _fetch_column(tables, "TABLE_NAME")

    def execute(self, *statements: str) -> None:
        """Run the statements in a single transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    connection.createStatement().execute(sql)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _select(self, sql: str) -> list[str]:
        with self._connection() as connection:
            return _fetch_column(connection.createStatement().executeQuery(sql), 1)

    @contextmanager
    def _staged(self, df: DataFrame, keys: Sequence[str]) -> Iterator[str]:
        """Load ``df`` into a new staging table, yield its name, and drop it on exit."""
        staging_table = f"stage_{uuid.uuid4().hex}"
        self.execute(
            self._dialect.create_table(
                staging_table, dict(df.dtypes), keys, keyed=False
            )
        )
        try:
            writer = df.write.options(
                numPartitions=self._max_connections, batchsize=10_000
            )
            writer.jdbc(self._url, quote(staging_table), "append", self._properties)
            yield staging_table
        finally:
            self.execute(f"DROP TABLE {quote(staging_table)}")

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        jvm = self._spark._jvm
        # Drivers loaded with --jars are not visible to JDBC until Spark registers them.
        registry = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry"
        )
        registry.register(self._dialect.jdbc_class)
        properties = getattr(jvm, "java.util.Properties")()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        driver_manager = getattr(jvm, "java.sql.DriverManager")
        with closing(driver_manager.getConnection(self._url, properties)) as connection:
            yield connection


def _fetch_column(result_set: JavaObject, column: str | int) -> list[str]:
    values = []
    while result_set.next():
        values.append(result_set.getString(column))
    return values


def validate_keys_and_count(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count, raising :class:`InvalidKeysError` on duplicate or null keys."""
    has_null = reduce(or_, map(F.isnull, keys))
    key_counts_df = df.groupBy(*keys).agg(F.count("*").alias("_copies"))
    n_rows, n_duplicate_keys, n_null_keys = key_counts_df.agg(
        F.zeroifnull(F.sum("_copies")),
        F.count_if(F.col("_copies") > 1),
        F.count_if(has_null),
    ).first()
    if n_duplicate_keys or n_null_keys:
        message = f"{n_duplicate_keys} repeated and {n_null_keys} null keys ({', '.join(keys)})"
        raise InvalidKeysError(message, n_rows)
    return n_rows
