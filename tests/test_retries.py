"""Spark task retries do not lose, duplicate or miscount rows."""

import pytest
from pyspark import TaskContext

from chatterlake.silver import posts
from chatterlake.sources.scratch import materialize_with_count
from chatterlake.sources.snapshot import Snapshot
from tests.support import assert_matches_statement, to_multiset


def fail_first_task_attempt(df):
    """Return the same rows, failing each task's first attempt after it has emitted all of them."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor is lost")

    return df.repartition(3).mapInArrow(yield_then_fail, df.schema)


@pytest.fixture
def snapshot(spark, small):
    return Snapshot(spark, small)


def test_materialize_counts_rows_once_on_task_retry(snapshot):
    users_df = snapshot["stored_users"]
    materialized_df, row_count = materialize_with_count(
        fail_first_task_attempt(users_df), "test"
    )
    assert (to_multiset(materialized_df), row_count) == (
        to_multiset(users_df),
        users_df.count(),
    )


def test_load_posts_tolerates_task_retries(snapshot, lake, small):
    append_result = lake.posts.append(
        fail_first_task_attempt(snapshot["stored_posts"]), regroup=False
    )
    n_added = posts.load(
        lake,
        fail_first_task_attempt(snapshot["hn_items"]),
        fail_first_task_attempt(snapshot["x_rows"]),
    )
    merged_df = lake.posts.read().drop("year", "month", "day")
    assert_matches_statement(merged_df, small, "silver_merge_posts")
    assert append_result.rows + n_added == merged_df.count()


def test_upsert_tolerates_task_retries(snapshot, database):
    users_df = snapshot["stored_users"]
    database.upsert(fail_first_task_attempt(users_df), "users", ["user_id"])
    assert to_multiset(database.read("users").select(*users_df.columns)) == to_multiset(
        users_df
    )
