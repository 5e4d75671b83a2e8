"""Propagate late-arriving HN deletions and score updates to stored posts and gold tables."""

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.times import utc_day
from chatterlake.gold import tables
from chatterlake.model import POST_KEY, Columns
from chatterlake.silver.posts import FILES_PER_TASK, read_hn_posts_by_event_day
from chatterlake.sources.lake import Lake
from chatterlake.sources.location import Location
from chatterlake.sources.table import Table, day_folder

_CORRECTION_SCHEMA: Columns = {
    "run_day": "date",
    "post_id": "string",
    "date": "date",
    "is_removed": "boolean",
    "old_score": "bigint",
    "new_score": "bigint",
}
_DECIDED, _FINISHED = "_DECIDED", "_FINISHED"


def corrections(posts: DataFrame, items: DataFrame) -> DataFrame:
    """Return the deletions and score updates that the fetched ``items`` imply for stored posts.

    A post is removed if its latest fetch is deleted or dead. Otherwise it takes the latest
    non-null score, even if that is lower. Fetches are partially aggregated per item before the
    shuffle, and no text columns are read.
    """
    is_removed = F.coalesce(F.col("deleted") | F.col("dead"), F.lit(False))
    latest = items.groupBy(F.col("id").cast("string").alias("post_id")).agg(
        F.max_by(is_removed, "seq").alias("is_removed"),
        F.max_by("score", F.when(F.isnotnull("score"), F.col("seq"))).alias(
            "new_score"
        ),
    )
    is_rescored = F.isnotnull("new_score") & ~F.col("new_score").eqNullSafe(
        F.col("old_score")
    )
    return (
        posts.withColumns({"date": utc_day("created_at"), "old_score": F.col("score")})
        .join(latest, "post_id")
        .filter(F.col("is_removed") | is_rescored)
        .select(*_CORRECTION_SCHEMA)
    )


def restate(lake: Lake, items: DataFrame) -> int:
    """Apply :func:`corrections` to the posts and gold tables, and return the correction count.

    Only run days containing a corrected post are rewritten, and only those posts' event dates are
    rebuilt. The operation is idempotent, and later loads never reinsert a removed post. If a
    restatement is interrupted, the next call completes it first, regardless of intervening loads.
    """
    lake.posts.finish_pending_swap()
    history_dir = lake.root / "runs/restatements"
    previous_runs = history_dir.glob("[0-9]*")
    if previous_runs:
        _Restatement(lake, history_dir / previous_runs[-1]).finish()
    current_run = _Restatement(lake, history_dir / f"{len(previous_runs) + 1:08d}")
    n_corrections = current_run.decide(corrections(lake.posts.read(), items))
    current_run.finish()
    return n_corrections


@dataclass(frozen=True)
class _Restatement:
    """A restatement run whose folder retains the corrections as an audit log."""

    lake: Lake
    folder: Location

    def decide(self, changes: DataFrame) -> int:
        """Persist the corrections and return their count."""
        n_corrections = self._corrections.append(changes).rows
        if n_corrections:
            (self.folder / _DECIDED).touch()
        return n_corrections

    def finish(self) -> None:
        """Apply the persisted corrections to the current posts. This is idempotent."""
        if not (self.folder / _DECIDED).exists() or (self.folder / _FINISHED).exists():
            return
        lake, changes, (days, dates) = self.lake, self._corrections.read(), self._scope
        # Tombstone the event day too: a reload writes the post there, whatever its old partition.
        tombstone_days = F.explode(
            F.array_distinct(F.array_compact(F.array("run_day", "date")))
        )
        lake.posts.removed.append(
            changes.filter("is_removed").withColumn("run_day", tombstone_days)
        )
        basis = lake.posts.basis([day_folder(day) for day in days])
        restated = (
            lake.posts.read_days(days)
            .join(changes, POST_KEY, "left")
            .filter("is_removed IS NOT TRUE")
            .withColumn("score", F.coalesce("new_score", "score"))
        )
        repartition = len(days) > FILES_PER_TASK
        lake.posts.replace(restated, basis.partitions, regroup=repartition, basis=basis)
        tables.write(
            lake,
            tables.build_post_tables(read_hn_posts_by_event_day(lake, dates)),
            dates,
        )
        (self.folder / _FINISHED).touch()

    @cached_property
    def _scope(self) -> tuple[list[dt.date], list[dt.date]]:
        """The affected run days and event dates. Distinct dates are few enough to collect."""
        changes = self._corrections.read()
        return tuple(
            changes.agg(F.collect_set("run_day"), F.collect_set("date")).first()
        )

    @property
    def _corrections(self) -> Table:
        return Table(self.folder / "corrections", _CORRECTION_SCHEMA)
