"""Backfill multiple run days in a single pass."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.gold import tables
from chatterlake.model import HN_PLATFORM, USER_SCHEMA, USER_KEY, X_PLATFORM
from chatterlake.operators.keyed import last_per_key, union_all
from chatterlake.session import run_concurrently
from chatterlake.silver import hn, posts, users
from chatterlake.sources.hn_api import ProfileLookup
from chatterlake.sources.lake import Lake
from chatterlake.sources.scratch import materialize
from chatterlake.sources.table import collect_run_days


def backfill(
    lake: Lake,
    hn_items: DataFrame,
    x_rows: DataFrame,
    look_up: ProfileLookup,
    first_day: dt.date = dt.date.min,
    last_day: dt.date = dt.date.max,
) -> dict[str, int]:
    """Load a range of run days as if each had run on schedule; return row counts per gold table.

    Running the days sequentially would rewrite the users table once per day. Instead, user
    versions are computed once for the whole range and each day's tables are derived from them.
    The users table is written last, so a backfill that fails before then is safe to retry.

    History is preserved: an older day never overwrites a newer profile, and a day's gold user
    tables are not rebuilt once the users table has later data. If such a day was never built, it
    counts the users known as of that day, falling back to the stored profile when that day's
    version is no longer available.
    """
    in_range = F.expr(f"run_day BETWEEN DATE '{first_day}' AND DATE '{last_day}'")
    items = hn_items.filter(in_range)
    rows = x_rows.filter(in_range)
    days = collect_run_days(items, rows)

    basis = lake.users.basis([f"platform={HN_PLATFORM}"])
    _, versions = run_concurrently(
        lake.spark,
        [
            partial(posts.load, lake, items, rows),
            partial(_build_user_versions, lake, items, rows, look_up),
        ],
    )
    post_tables = tables.build_post_tables(posts.read_hn_posts_by_event_day(lake, days))
    pending_days = _find_pending_days(lake, days)
    user_tables = tables.build_user_tables_from_versions(
        versions.drop("is_new"), pending_days
    )
    post_counts, user_counts = run_concurrently(
        lake.spark,
        [
            partial(tables.write, lake, post_tables, days),
            partial(tables.write, lake, user_tables, pending_days),
        ],
    )

    first_seen = F.min("valid_from").alias("first_day")
    latest = last_per_key(versions.filter("is_new"), USER_KEY, "valid_from", first_seen)
    latest = latest.withColumnRenamed("valid_from", "last_day")
    lake.users.append(
        latest.filter(F.col("platform") == HN_PLATFORM), regroup=False, basis=basis
    )
    lake.users.change_x_users(latest.filter(F.col("platform") == X_PLATFORM))
    return post_counts | user_counts


def _find_pending_days(lake: Lake, days: list[dt.date]) -> list[dt.date]:
    """Return the days that lack gold user tables or are on or after the latest user update."""
    (latest_day,) = lake.users.read_dated().agg(F.max("last_day")).first()
    built = {
        path.rpartition("=")[2] for path in tables.USERS_METRIC.of(lake).partitions()
    }
    return [
        day
        for day in days
        if latest_day is None or day >= latest_day or str(day) not in built
    ]


def _build_user_versions(
    lake: Lake, items: DataFrame, rows: DataFrame, look_up: ProfileLookup
) -> DataFrame:
    """Build each user's version history; ``is_new`` flags versions derived from the raw input."""
    lake.users.finish_pending_swap()
    stored = lake.users.read_dated()
    deduplicated = hn.deduplicate_valid_items(items, "by_user")
    first_seen = materialize(users.hn_debuts(deduplicated), "debuts")
    new_users = hn.new_users(
        first_seen.selectExpr("username AS by_user"), stored, look_up
    )
    hn_updates = new_users.join(first_seen, "username").withColumnRenamed(
        "debut", "valid_from"
    )

    # A stored user is valid from the day they were added, or from a newly found earlier post.
    joined = stored.join(
        first_seen.withColumn("platform", F.lit(HN_PLATFORM)), list(USER_KEY), "left"
    )
    earliest_day = F.when(F.isnotnull("first_day"), F.least("first_day", "debut"))
    valid_from = F.explode(F.array_distinct(F.array(earliest_day, "last_day"))).alias(
        "valid_from"
    )
    versions = union_all(
        [
            joined.select(*USER_SCHEMA, valid_from, F.lit(False).alias("is_new")),
            hn_updates.unionByName(users.x_updates(rows)).withColumn(
                "is_new", F.lit(True)
            ),
        ]
    )
    versions = last_per_key(
        versions.repartition(*USER_KEY), [*USER_KEY, "valid_from"], "is_new"
    )
    return materialize(users.with_valid_to(versions), "user-versions")
