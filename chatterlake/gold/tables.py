"""Schemas, keys, builders and writers for the six gold tables."""

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.gold import history, metrics, rankings
from chatterlake.model import Columns
from chatterlake.operators.keyed import union_all
from chatterlake.session import run_concurrently
from chatterlake.silver.posts import read_hn_posts_by_event_day
from chatterlake.sources.lake import Lake
from chatterlake.sources.table import Table


@dataclass(frozen=True)
class GoldTable:
    """A gold table definition.

    ``amount``, ``category`` and ``subject`` name the source columns for :func:`build_overview`.
    """

    name: str
    columns: Columns = field(compare=False)
    key: tuple[str, ...]
    amount: str
    category: str | None = None
    subject: str | None = None
    partition_by: tuple[str, ...] = ("date",)

    def of(self, lake: Lake) -> Table:
        """Return the physical table for this definition in ``lake``."""
        return Table(lake.root / f"gold/{self.name}", self.columns, self.partition_by)


_POST_RANKING_COLUMNS: Columns = {
    "date": "date",
    "rank_position": "bigint",
    "post_id": "string",
    "content_text": "string",
    "score": "bigint",
    "dq_score": "double",
}

CONTENT_COUNTS = GoldTable(
    "daily_content_counts",
    {"date": "date", "post_type": "string", "count": "bigint", "dq_score": "double"},
    key=("date", "post_type"),
    amount="count",
    category="post_type",
)
USERS_METRIC = GoldTable(
    "daily_users_metric",
    {
        "platform": "string",
        "date": "date",
        "total_users": "bigint",
        "new_users": "bigint",
        "dq_score": "double",
    },
    key=("platform", "date"),
    amount="total_users",
    category="platform",
    partition_by=("platform", "date"),
)
TOP_X_USERS = GoldTable(
    "top_x_users_by_followers",
    {
        "date": "date",
        "rank_position": "bigint",
        "username": "string",
        "followers_count": "bigint",
        "dq_score": "double",
    },
    key=("date", "rank_position"),
    amount="followers_count",
    subject="username",
)
TOP_HN_USERS = GoldTable(
    "top_hn_users_by_karma",
    {
        "date": "date",
        "rank_type": "string",
        "rank_position": "bigint",
        "username": "string",
        "karma_score": "bigint",
        "dq_score": "double",
    },
    key=("date", "rank_type", "rank_position"),
    amount="karma_score",
    category="rank_type",
    subject="username",
)
TOP_POSTS = GoldTable(
    "top_hn_posts_by_score",
    _POST_RANKING_COLUMNS,
    key=("date", "rank_position"),
    amount="score",
    subject="post_id",
)
TOP_JOBS = GoldTable(
    "top_hn_jobs_by_score",
    _POST_RANKING_COLUMNS,
    key=("date", "rank_position"),
    amount="score",
    subject="post_id",
)
GOLD_TABLES = (
    CONTENT_COUNTS,
    USERS_METRIC,
    TOP_X_USERS,
    TOP_HN_USERS,
    TOP_POSTS,
    TOP_JOBS,
)

GoldFrames = dict[GoldTable, DataFrame]


def build_post_tables(posts: DataFrame) -> GoldFrames:
    """Build the three post tables for every creation date in ``posts``."""
    return {
        CONTENT_COUNTS: metrics.daily_content_counts(posts),
        TOP_POSTS: rankings.top_hn_posts_by_score(posts),
        TOP_JOBS: rankings.top_hn_jobs_by_score(posts),
    }


def build_user_tables(users: DataFrame, day: dt.date) -> GoldFrames:
    """Build the three user tables from the current users, with ``day`` as the snapshot date."""
    user_snapshot = with_snapshot_date(users, day)
    return {
        USERS_METRIC: metrics.daily_users_metric(user_snapshot),
        TOP_X_USERS: rankings.top_x_users_by_followers(user_snapshot),
        TOP_HN_USERS: rankings.top_hn_users_by_karma(user_snapshot),
    }


def build_user_tables_from_versions(
    versions: DataFrame, days: Sequence[dt.date]
) -> GoldFrames:
    """Build the three user tables from version history, as of the end of each day in ``days``."""
    return {
        USERS_METRIC: history.daily_users_metric(versions, days),
        TOP_X_USERS: history.top_x_users_by_followers(versions, days),
        TOP_HN_USERS: history.top_hn_users_by_karma(versions, days),
    }


def with_snapshot_date(users: DataFrame, day: dt.date) -> DataFrame:
    """Add a ``date`` column. ``users`` has no history, so any date reflects its current state."""
    return users.withColumn("date", F.lit(day))


def write(
    lake: Lake, contents: GoldFrames, days: Sequence[dt.date] = ()
) -> dict[str, int]:
    """Overwrite the partitions present in ``contents`` and return row counts per table.

    Existing partitions for ``days`` are cleared even if they have no new rows.
    """
    date_suffixes = tuple(f"date={day}" for day in days)

    def write_table(gold_table: GoldTable) -> tuple[str, int]:
        table = gold_table.of(lake)
        table.finish_pending_swap()
        stale = [
            partition
            for partition in table.partitions()
            if partition.endswith(date_suffixes)
        ]
        return (
            gold_table.name,
            table.replace(contents[gold_table], stale, regroup=False).rows,
        )

    return dict(
        run_concurrently(
            lake.spark, [partial(write_table, gold_table) for gold_table in contents]
        )
    )


def overwrite_tables(lake: Lake, contents: GoldFrames) -> None:
    """Fully overwrite each table in ``contents``, dropping partitions that have no new rows."""

    def overwrite_table(gold_table: GoldTable) -> None:
        table = gold_table.of(lake)
        table.finish_pending_swap()
        table.replace(contents[gold_table], table.partitions(), regroup=False)

    run_concurrently(
        lake.spark, [partial(overwrite_table, gold_table) for gold_table in contents]
    )


def build_day(lake: Lake, day: dt.date) -> dict[str, int]:
    """Write all six gold tables for one run day and return row counts per table."""
    posts = read_hn_posts_by_event_day(lake, [day])
    return write(
        lake,
        build_post_tables(posts) | build_user_tables(lake.users.read(), day),
        [day],
    )


def build_overview(contents: Mapping[GoldTable, DataFrame]) -> DataFrame:
    """Project the given gold tables onto a common overview schema and union them."""
    return union_all(
        df.selectExpr(
            f"'{gold_table.name}' AS table_name",
            "date",
            f"{gold_table.category or repr('')} AS category",
            f"{'rank_position' if gold_table.subject else '0L'} AS rank_position",
            f"CAST({gold_table.subject or 'NULL'} AS string) AS subject",
            f"`{gold_table.amount}` AS amount",
            "dq_score",
        )
        for gold_table, df in contents.items()
    )
