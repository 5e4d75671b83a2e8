"""The posts table, indexed to look up HN posts by date and posts by id without a full scan."""

import datetime as dt
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from chatterlake.functions.times import utc_day
from chatterlake.model import HN_POST_TYPES, POST_SCHEMA, POST_KEY
from chatterlake.session import run_concurrently
from chatterlake.sources.location import Location
from chatterlake.sources.sought_posts import PostLookupFilters
from chatterlake.sources.table import FileSnapshot, DayTable, WriteResult

# At 32 bits per id, a maximum-size IN list gives false positives for about 4% of row groups.
_BLOOM_FILTER_OPTIONS = {
    "parquet.block.row.count.limit": 1 << 17,
    # An HN id range overlaps one page in every file of X posts, so keep pages small.
    "parquet.page.row.count.limit": 1 << 11,
    "parquet.bloom.filter.max.bytes": 1 << 19,
    "parquet.bloom.filter.enabled#post_id": True,
    "parquet.bloom.filter.fpp#post_id": 1e-5,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.candidates.number#post_id": 8,
}

_COMPLETE = "_COMPLETE"


class PostsTable(DayTable):
    """Posts partitioned by run day. Files are sorted by ``post_id`` and have Bloom filters on it.

    A separate index holds empty marker files named ``<creation date>/<run day>``. Writes update
    the index before committing their data files, so a failure can leave extra index entries but
    never missing ones. If the index does not exist, it is built on first use.

    ``removed`` stores tombstones: the keys of permanently deleted posts.
    """

    def __init__(self, location: Location, index: Location, removed: Location) -> None:
        super().__init__(location, POST_SCHEMA)
        self._index = index
        self.removed = DayTable(removed, {"post_id": "string"})

    def append(
        self, df: DataFrame, *, regroup: bool = True, basis: FileSnapshot | None = None
    ) -> WriteResult:
        """Append ``df`` as new files, which are committed after the index is updated."""
        return self._append_staged(df, regroup, basis)

    def run_days_with_hn_posts(
        self, creation_dates: Collection[dt.date]
    ) -> set[dt.date]:
        """Return the run days that may contain HN posts created on the given dates."""
        self._complete_index()
        names = (
            name
            for day in creation_dates
            for name in (self._index / str(day)).glob("[0-9]*")
        )
        return set(map(dt.date.fromisoformat, names))

    def taken_keys(
        self,
        partitions: Collection[str] | None = None,
        lookup_filters: PostLookupFilters | None = None,
    ) -> DataFrame:
        """Return the existing and tombstoned keys in ``partitions``, which loads must not insert.

        ``lookup_filters`` restricts the scan to candidate ids, letting Parquet skip row groups
        and pages based on their Bloom filters and min/max statistics.
        """
        keys_df = self.read(partitions).select(*POST_KEY)
        if self.removed.location.exists():
            keys_df = keys_df.union(self.removed.read(partitions).select(*POST_KEY))
        return keys_df if lookup_filters is None else lookup_filters.among(keys_df)

    def _measures(self) -> dict[str, Column]:
        return {"entries": F.collect_set(_index_entry())}

    def _record(self, entries: Iterable[str]) -> None:
        self._complete_index()
        self._note(entries)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partition_columns = [name for name in df.columns if name not in POST_SCHEMA]
        sorted_df = df.sortWithinPartitions(*partition_columns, "post_id")
        return super()._writer(sorted_df).options(**_BLOOM_FILTER_OPTIONS)

    def _complete_index(self) -> None:
        if not (self._index / _COMPLETE).exists():
            if self.location.exists():
                self._note(self.read().agg(F.collect_set(_index_entry())).first()[0])
            (self._index / _COMPLETE).touch()

    def _note(self, entries: Iterable[str]) -> None:
        run_concurrently(self.spark, [(self._index / name).touch for name in entries])


def _index_entry() -> Column:
    entry = F.concat(
        utc_day("created_at"), F.lit("/"), F.make_date("year", "month", "day")
    )
    return F.when(F.col("post_type").isin(*HN_POST_TYPES), entry)
