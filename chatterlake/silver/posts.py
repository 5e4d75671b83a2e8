"""Maintain the posts table and provide the shared views used by reports."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.times import is_on_days, utc_day
from chatterlake.model import (
    HN_PLATFORM,
    HN_POST_TYPES,
    HN_SOURCE,
    POST_SCHEMA,
    POST_KEY,
    X_PLATFORM,
    X_POST_TYPES,
    X_SOURCE,
)
from chatterlake.operators.keyed import first_per_key, union_all, filter_new_keys
from chatterlake.session import run_concurrently
from chatterlake.silver import hn, x
from chatterlake.sources.lake import Lake
from chatterlake.sources.sought_posts import sought_posts
from chatterlake.sources.table import Table, day_folder, collect_run_days

# When staged posts share a key, the source listed first takes precedence.
_SOURCE_PRECEDENCE = (X_SOURCE, HN_SOURCE)
_MERGED = "_MERGED"

# Writing up to this many files per task (one per day) is cheaper than reshuffling the post text.
FILES_PER_TASK = 16


def from_raw(hn_items: DataFrame, x_rows: DataFrame) -> DataFrame:
    """Build and union the posts of both sources. Ids differ in length, so keys never collide."""
    return x.posts(x_rows).unionByName(hn.posts(hn_items))


def stage(lake: Lake, source: str, posts: DataFrame, days: Collection[dt.date]) -> int:
    """Overwrite a source's staging partitions for the run ``days``, and return the row count."""
    staging = lake.staged_posts(source)
    repartition = len(days) > FILES_PER_TASK
    return staging.replace(posts, map(day_folder, days), regroup=repartition).rows


def append_missing(lake: Lake, candidates: DataFrame) -> int:
    """Append the candidate with the lowest ``seq`` for each new key, and return the row count.

    Stored posts always take precedence, so the merge is append-only and idempotent, and a failure
    cannot corrupt existing rows. Only the stored ids of the candidates' run days are read,
    skipping data that cannot contain a candidate id.
    """
    scan_scope = sought_posts(candidates)
    days = [day_folder(day) for day in scan_scope.days]
    basis = lake.posts.basis(days)
    existing_keys = lake.posts.taken_keys(days, scan_scope)
    new_posts = filter_new_keys(
        first_per_key(candidates, POST_KEY, "seq"), existing_keys, POST_KEY
    )
    return lake.posts.append(
        new_posts, regroup=len(days) > FILES_PER_TASK, basis=basis
    ).rows


def merge_staged(lake: Lake) -> int:
    """Merge all pending staging partitions, and return the number of posts added.

    Posts removed by a restatement are not reinserted.
    """
    staging = [lake.staged_posts(source) for source in _SOURCE_PRECEDENCE]
    for table in (lake.posts, *staging):
        table.finish_pending_swap()
    pending = {table: table.unmarked(_MERGED) for table in staging}
    partitions = set().union(*pending.values())
    if not partitions:
        return 0
    staged = union_all(
        table.read(pending[table]).withColumn("precedence", F.lit(precedence))
        for precedence, table in enumerate(staging)
    )
    basis = lake.posts.basis(partitions)
    repartition = len(partitions) > FILES_PER_TASK
    # Resolve conflicts using only the keys, so the post text goes through a single join.
    stored = lake.posts.taken_keys(partitions).withColumn("precedence", F.lit(-1))
    priority_keys = staged.filter(F.col("precedence") < len(staging) - 1).select(
        *stored.columns
    )
    conflict_keys = stored.union(priority_keys).toDF(
        *[f"rival_{name}" for name in stored.columns]
    )
    is_superseded = [F.col(name) == F.col(f"rival_{name}") for name in POST_KEY]
    is_superseded.append(F.col("precedence") > F.col("rival_precedence"))
    new_posts = staged.join(conflict_keys, is_superseded, "left_anti")
    n_added = lake.posts.append(new_posts, regroup=repartition, basis=basis).rows
    for table, merged_partitions in pending.items():
        table.mark(merged_partitions, _MERGED)
    return n_added


def load(lake: Lake, hn_items: DataFrame, x_rows: DataFrame) -> int:
    """Stage and merge the posts of both sources, and return the number of posts added."""
    run_concurrently(
        lake.spark,
        [
            lambda: stage(
                lake, HN_SOURCE, hn.posts(hn_items), collect_run_days(hn_items)
            ),
            lambda: stage(lake, X_SOURCE, x.posts(x_rows), collect_run_days(x_rows)),
        ],
    )
    return merge_staged(lake)


def repartition_by_event_day(lake: Lake, posts: DataFrame) -> Table:
    """Write deduplicated posts partitioned by event day, with run day range and copy count."""
    audit_columns = {
        "first_run_day": "date",
        "last_run_day": "date",
        "n_copies": "bigint",
    }
    schema = {"post_id": "string", "event_day": "date", **POST_SCHEMA, **audit_columns}
    table = Table(lake.root / "silver/posts_by_event_day", schema, ["event_day"])
    deduplicated = first_per_key(
        posts,
        ["post_id"],
        "run_day",
        F.min("run_day").alias("first_run_day"),
        F.max("run_day").alias("last_run_day"),
        F.count("*").alias("n_copies"),
    )
    table.replace(
        deduplicated.withColumn("event_day", utc_day("created_at")), table.partitions()
    )
    return table


def read_hn_posts_by_event_day(lake: Lake, days: Collection[dt.date]) -> DataFrame:
    """Read the HN posts created on ``days``, scanning only the partitions that contain them.

    A post may be stored under any run day. The table's index identifies the relevant run days,
    so other partitions are pruned without being listed.
    """
    predicate = is_hn_post() & is_on_days(F.col("created_at"), days)
    return lake.posts.read_days(lake.posts.run_days_with_hn_posts(days)).filter(
        predicate
    )


def is_hn_post() -> Column:
    """Return whether a post has one of the Hacker News types."""
    return F.col("post_type").isin(*HN_POST_TYPES)


def is_x_post() -> Column:
    """Return whether a post is a tweet or a retweet."""
    return F.col("post_type").isin(*X_POST_TYPES)


def platform() -> Column:
    """Derive a post's platform from its type."""
    return F.when(is_x_post(), X_PLATFORM).otherwise(HN_PLATFORM).alias("platform")


def distinct_posts(posts: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate posts by id, keeping the row with the earliest run day.

    The result has the key, creation time, type and ``columns``, plus ``platform`` and ``date``.
    """
    projected = posts.select(*POST_KEY, "created_at", "post_type", *columns)
    deduplicated = first_per_key(projected, ["post_id"], "run_day")
    return deduplicated.select("*", platform(), utc_day("created_at").alias("date"))


def get_authored_posts(posts: DataFrame, *columns: str) -> DataFrame:
    """Return the :func:`distinct_posts` that have a non-empty author."""
    return distinct_posts(posts, "author_username", *columns).filter(
        F.col("author_username") != ""
    )
