"""Streaming jobs that sessionize HN items by author and detect quick replies."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.numbers import floor_div
from chatterlake.functions.times import SECONDS_PER_DAY
from chatterlake.operators.lookup import lookup
from chatterlake.operators.spans import merge_spans
from chatterlake.silver import hn
from chatterlake.sources.lake import Lake
from chatterlake.sources.table import Table
from chatterlake.streaming.job import (
    Batch,
    StreamJob,
    get_first_arrivals,
    add_new_key_markers,
)

_SESSION_SCHEMA = {
    "by_user": "string",
    "first": "bigint",
    "last": "bigint",
    "n": "bigint",
}
_ITEM_SCHEMA = {
    "id": "bigint",
    "time": "bigint",
    "by_user": "string",
    "parent": "bigint",
}
_PARTITION_COLUMNS = {"period": "bigint", "epoch": "bigint"}
_MATCH_SCHEMA = {
    "reply_id": "bigint",
    "parent_id": "bigint",
    "reply_author": "string",
    "parent_author": "string",
    "delay_seconds": "bigint",
}


def _add_day_partition(df: DataFrame, time_col: str) -> DataFrame:
    """Add the ``period`` partition column: ``time_col`` as days since the Unix epoch."""
    return df.withColumn("period", floor_div(F.col(time_col), SECONDS_PER_DAY))


def _read_in_time_range(
    batch: Batch, table: Table, start_col: str, end_col: str, margin: int
) -> DataFrame:
    """Read rows from earlier batches within ``margin`` seconds of this batch's time range.

    The table must be partitioned by the day of ``end_col``.
    """
    min_time, max_time = batch.rows.agg(F.min("time"), F.max("time")).first()
    low, high = min_time - margin, max_time + margin
    last_day = high // SECONDS_PER_DAY if start_col == end_col else math.inf
    history_df = batch.earlier(table, low // SECONDS_PER_DAY, last_day)
    return history_df.filter(f"{end_col} >= {low} AND {start_col} <= {high}").drop(
        "period"
    )


class AuthorSessions(StreamJob):
    """Groups each author's posts into sessions, which late-arriving posts may extend or merge.

    Sessions are stored as a changelog: ``sign`` is 1 when a session is created and -1 when it is
    retracted in favor of a larger one. Unlike ``session_window``, this needs no watermark and no
    single task has to process all of an author's posts.
    """

    name = "author_sessions"

    def __init__(self, lake: Lake, max_gap: int = 1800) -> None:
        super().__init__(lake)
        self.max_gap = max_gap
        columns = {**_SESSION_SCHEMA, "sign": "bigint", **_PARTITION_COLUMNS}
        self.revisions = Table(
            self.folder / "revisions", columns, list(_PARTITION_COLUMNS)
        )

    def changes(self, items_df: DataFrame) -> DataFrame:
        return add_new_key_markers(
            hn.filter_valid_items(items_df, "by_user", "time"), hn.ITEM_KEY
        )

    def settle(self, changes_df: DataFrame) -> DataFrame:
        posts_df = get_first_arrivals(changes_df, hn.ITEM_KEY, "seq")
        return posts_df.filter(F.col("by_user") != "").select("by_user", "time")

    def apply(self, batch: Batch) -> None:
        posts_df = batch.rows.selectExpr(
            "by_user", "time AS first", "time AS last", "1L AS n"
        )
        history_df = _read_in_time_range(
            batch, self.revisions, "first", "last", self.max_gap
        )
        authors_df = posts_df.select("by_user").distinct()
        old_df = _compute_net_changes(
            history_df.join(authors_df, "by_user", "left_semi")
        ).drop("sign")
        new_df = merge_spans(posts_df.unionByName(old_df), "by_user", self.max_gap)
        changelog_df = new_df.withColumn("sign", F.lit(1)).unionByName(
            old_df.withColumn("sign", F.lit(-1))
        )
        batch.write(
            self.revisions,
            _add_day_partition(_compute_net_changes(changelog_df), "last"),
        )

    def result(self) -> DataFrame:
        return _compute_net_changes(self.revisions.read()).selectExpr(
            "by_user AS author_username",
            "timestamp_seconds(first) AS session_start",
            "timestamp_seconds(last) AS session_end",
            "n AS n_posts",
        )


def _compute_net_changes(changelog_df: DataFrame) -> DataFrame:
    return (
        changelog_df.groupBy(*_SESSION_SCHEMA)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )


class QuickReplies(StreamJob):
    """Joins comments to their parent items when posted within ``max_delay`` seconds of them.

    Each match is written exactly once, by the batch in which its second side arrives.
    """

    name = "quick_replies"

    def __init__(self, lake: Lake, max_delay: int = 3600) -> None:
        super().__init__(lake)
        self.max_delay = max_delay
        self.items = Table(
            self.folder / "items",
            _ITEM_SCHEMA | _PARTITION_COLUMNS,
            list(_PARTITION_COLUMNS),
        )
        self.matches = Table(
            self.folder / "matches", {**_MATCH_SCHEMA, "epoch": "bigint"}, ["epoch"]
        )

    def changes(self, items_df: DataFrame) -> DataFrame:
        parent = F.expr("IF(type = 'comment' AND parent != id, parent, NULL) AS parent")
        projected_df = items_df.dropna(subset="id").select(
            "id", "seq", "time", "by_user", parent
        )
        return add_new_key_markers(projected_df, ["id"])

    def settle(self, changes_df: DataFrame) -> DataFrame:
        return (
            get_first_arrivals(changes_df, ["id"], "seq")
            .dropna(subset="time")
            .drop("seq")
        )

    def apply(self, batch: Batch) -> None:
        new_df = batch.rows
        batch.write(self.items, _add_day_partition(new_df, "time"))
        old_df = _read_in_time_range(batch, self.items, "time", "time", self.max_delay)
        new_reply_matches_df = self._match(new_df, new_df.unionByName(old_df))
        batch.write(
            self.matches, new_reply_matches_df.unionByName(self._match(old_df, new_df))
        )

    def result(self) -> DataFrame:
        return self.matches.read().drop("epoch")

    def _match(
        self, reply_items_df: DataFrame, parent_items_df: DataFrame
    ) -> DataFrame:
        replies_df = reply_items_df.dropna(subset="parent").selectExpr(
            "id AS reply_id", "parent AS parent_id", "by_user AS reply_author", "time"
        )
        parents_df = parent_items_df.selectExpr(
            "id AS parent_id", "by_user AS parent_author", "time AS parent_time"
        )
        return (
            lookup(replies_df, parents_df, ["parent_id"], spread_by="reply_id")
            .withColumn("delay_seconds", F.try_subtract("time", "parent_time"))
            .filter(F.col("delay_seconds").between(0, self.max_delay))
        )
