"""Deletions and score updates propagate to the silver and gold tables, even after a failure."""

import pytest

from chatterlake.gold import tables
from chatterlake.plans.restatement import corrections, restate
from chatterlake.silver import posts
from chatterlake.sources.location import Location
from chatterlake.sources.table import DayTable, day_folder
from tests.support import (
    DAY,
    MIDNIGHT,
    timestamp_at,
    to_multiset,
    days_ago,
    get_file_mtimes,
    item,
    make_post,
    stops_at_move,
    table,
)


def written(age_days):
    return {
        "run_day": days_ago(age_days),
        "created_at": timestamp_at(-86_400 * age_days),
    }


POSTS = [
    make_post("1", score=9),
    make_post("1", score=8, run_day=days_ago(-1)),
    make_post("2", score=5),
    make_post("3", score=7, **written(1)),
    make_post("4", score=4, **written(2)),
    make_post("01", score=3, **written(2)),
]
ITEMS = [
    item(1, 1, score=50, dead=True),
    item(2, 1, score=2),
    item(3, 1, deleted=False),
    item(4, 2),
    item(5, 3, score=70),
    item(6, 3, deleted=True, type=None, time=None),
    item(7, 4, score=4),
    item(8, 5, score=99),
    item(9, None, dead=True),
]


@pytest.fixture
def items(spark, lake):
    lake.posts.append(table(spark, "stored_posts", POSTS))
    tables.write(lake, tables.build_post_tables(lake.posts.read()))
    return table(spark, "hn_items", ITEMS)


def assert_restated(lake):
    scores = [("1", 2), ("1", 2), ("2", 5), ("4", 4), ("01", 3)]
    assert to_multiset(lake.posts.read().select("post_id", "score")) == to_multiset(
        scores
    )
    top_posts_df = tables.TOP_POSTS.of(lake).read().filter("rank_position = 1")
    assert to_multiset(top_posts_df.select("date", "post_id")) == to_multiset(
        [(DAY, "2"), (days_ago(2), "4")]
    )
    counts_df = tables.CONTENT_COUNTS.of(lake).read()
    assert to_multiset(counts_df.select("date", "count")) == to_multiset(
        [(DAY, 3), (days_ago(2), 2)]
    )


def test_corrections_use_latest_deletion_status_and_latest_non_null_score(spark):
    corrections_df = corrections(
        table(spark, "stored_posts", POSTS), table(spark, "hn_items", ITEMS)
    )
    expected = [("1", False, 9, 2), ("1", False, 8, 2), ("3", True, 7, 70)]
    assert to_multiset(corrections_df.drop("run_day", "date")) == to_multiset(expected)


def test_restate_rewrites_only_changed_partitions_and_is_idempotent(lake, items):
    def get_unaffected_day_mtimes():
        gold_partition = tables.TOP_POSTS.of(lake).location / f"date={days_ago(2)}"
        return get_file_mtimes(
            lake.posts.location / day_folder(days_ago(2))
        ), get_file_mtimes(gold_partition)

    def get_all_mtimes():
        return get_file_mtimes(lake.root / "silver"), get_file_mtimes(
            lake.root / "gold"
        )

    mtimes_before = get_unaffected_day_mtimes()
    assert restate(lake, items) == 3
    assert_restated(lake)
    assert all(mtimes_before) and get_unaffected_day_mtimes() == mtimes_before
    mtimes_after = get_all_mtimes()
    assert restate(lake, items) == 0 and get_all_mtimes() == mtimes_after


@pytest.mark.parametrize(
    ("owner", "step"),
    [
        (DayTable, "append"),
        (DayTable, "replace"),
        (Location, "move_to"),
        (tables, "write"),
    ],
)
def test_failed_restatement_completes_on_retry(lake, items, monkeypatch, owner, step):
    def fail(*args, **kwargs):
        raise OSError("power cut")

    with monkeypatch.context() as patcher:
        patcher.setattr(owner, step, fail)
        with pytest.raises(OSError, match="power cut"):
            restate(lake, items)
    restate(lake, items)
    assert_restated(lake)


def test_load_after_interrupted_restatement_adds_no_duplicate_or_deleted_posts(
    spark, lake, items
):
    assert stops_at_move(5, lambda: restate(lake, items))
    fetched_items = [
        item(1, 2),
        item(2, 3, run_day=days_ago(1), time=MIDNIGHT - 1),
        item(3, 6, score=1),
    ]
    raw_dfs = table(spark, "hn_items", fetched_items), table(spark, "x_rows", [])
    assert posts.load(lake, *raw_dfs) == 1
    restate(lake, items)
    assert (
        posts.append_missing(lake, posts.from_raw(*raw_dfs).selectExpr("*", "0 AS seq"))
        == 0
    )
    scores = [("1", 2), ("1", 2), ("2", 5), ("4", 4), ("01", 3), ("6", 1)]
    assert to_multiset(lake.posts.read().select("post_id", "score")) == to_multiset(
        scores
    )
