"""Locations and schemas of the data lake's tables."""

from pyspark.sql import DataFrame, SparkSession

from chatterlake.model import HN_SOURCE, POST_SCHEMA, X_SOURCE, Columns
from chatterlake.session import configure
from chatterlake.sources.location import Location
from chatterlake.sources.posts_table import PostsTable
from chatterlake.sources.swap import finish_pending, find_pending_tables
from chatterlake.sources.table import DayTable, RecordTable, Table
from chatterlake.sources.users_table import UsersTable

RAW_HN_SCHEMA: Columns = {"item_id": "bigint", "chunk_index": "bigint"}

_RAW_X_SCHEMA: Columns = {
    "file_id": "bigint",
    "row_index": "bigint",
    "chunk_index": "bigint",
    "record": "map<string, string>",
}

_MANIFEST_SCHEMAS: dict[str, Columns] = {
    HN_SOURCE: {
        "date": "date",
        "total_chunks": "bigint",
        "start_id": "bigint",
        "max_id": "bigint",
        "method": "string",
    },
    X_SOURCE: {
        "date": "date",
        "total_chunks": "bigint",
        "source_key": "string",
        "file_id": "bigint",
    },
}

OUTAGE_SCHEMA: Columns = {"chunk_index": "bigint", "n_failed": "bigint"}

_COMPACTED_SCHEMA: Columns = {
    "batch_id": "bigint",
    "record_index": "bigint",
    "chunk_index": "bigint",
    "source": "string",
}

_COMPACTION_REPORT_SCHEMA: Columns = {
    "batch_id": "bigint",
    "source": "string",
    "run_day": "date",
    "total_chunks": "bigint",
    "arrived_chunks": "bigint",
    "unreadable_chunks": "bigint",
    "status": "string",
}


class Lake:
    """The tables under one root folder, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = configure(spark)
        self.root = Location(spark, root)
        self.compacted = RecordTable(
            self.root / "bronze/batches", _COMPACTED_SCHEMA, ["source", "run_day"]
        )
        self.compaction_report = Table(
            self.root / "bronze/compaction_report", _COMPACTION_REPORT_SCHEMA
        )
        self.outages = DayTable(self.root / "bronze/outages", OUTAGE_SCHEMA)
        silver = self.root / "silver"
        self.posts = PostsTable(
            silver / "posts", silver / "post_days", silver / "removed_posts"
        )
        self.users = UsersTable(silver / "users")

    def raw(self, source: str) -> DayTable:
        """Return the bronze table of a source's raw records."""
        location = self.root / f"bronze/{source}"
        if source == HN_SOURCE:
            return RecordTable(location, RAW_HN_SCHEMA)
        return DayTable(location, _RAW_X_SCHEMA, file_format="json")

    def manifests(self, source: str) -> DayTable:
        """Return a source's manifest table, which describes the expected data per run day."""
        location = self.root / f"bronze/manifests/{source}"
        return DayTable(location, _MANIFEST_SCHEMAS[source], file_format="json")

    def staged_posts(self, source: str) -> DayTable:
        """Return the staging table of a source's cleaned posts, which feeds :attr:`posts`."""
        return DayTable(self.root / f"silver/staging/posts/{source}", POST_SCHEMA)

    def lookups(self, run_id: str) -> Location:
        """Return a run's API checkpoint folder, which lets a restart skip completed lookups."""
        return self.root / f"bronze/lookups/{run_id}"

    def read_users(self, platform: str) -> DataFrame:
        """Read the stored users of one platform."""
        return self.users.read([f"platform={platform}"])

    def recover(self) -> list[str]:
        """Complete interrupted swaps and return the URIs of the affected tables.

        Every job does this for the tables it writes. Must not run concurrently with any writer.
        """
        pending_tables = find_pending_tables(self.root)
        for table in pending_tables:
            finish_pending(table)
        return [table.uri for table in pending_tables]
