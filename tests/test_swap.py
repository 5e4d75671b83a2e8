"""After a write is interrupted at any point, readers get the old rows, the new rows or an error."""

import shutil
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest

from chatterlake.gold.tables import build_day
from chatterlake.model import HN_SOURCE
from chatterlake.plans.restatement import restate
from chatterlake.silver import posts
from chatterlake.silver.compaction import compact_lake
from chatterlake.sources.lake import Lake
from chatterlake.sources.location import Location
from chatterlake.sources.swap import ConflictError, PendingSwapError
from chatterlake.sources.table import Table, day_folder
from tests.support import (
    DAY,
    to_multiset,
    days_ago,
    get_file_mtimes,
    item,
    read_plain_parquet,
    make_post,
    stops_at_move,
    table,
)

EMPTIED, NEW = days_ago(1), days_ago(2)
OLD_IDS = {DAY: "12", EMPTIED: "3", NEW: ""}
NEW_IDS = {DAY: "24", EMPTIED: "", NEW: "5"}


def make_posts_df(spark, ids_by_day):
    rows = [
        make_post(post_id, run_day=day)
        for day, ids in ids_by_day.items()
        for post_id in ids
    ]
    return table(spark, "stored_posts", rows).selectExpr("*", "0 AS seq")


def keys(ids_by_day):
    return to_multiset(
        (day.day, post_id) for day, ids in ids_by_day.items() for post_id in ids
    )


def replace_days(lake):
    posts_df = make_posts_df(lake.spark, NEW_IDS).repartitionByRange(3, "post_id")
    lake.posts.replace(posts_df, [day_folder(EMPTIED)], regroup=False)


@pytest.fixture
def stocked(spark, lake):
    for ids_by_day in ({DAY: "1"}, {DAY: "2", EMPTIED: "3"}):
        lake.posts.append(make_posts_df(spark, ids_by_day))
    return lake


def simulate_interrupted_writes(lake, write, interrupt=stops_at_move):
    """For each file move in ``write``, yield a copy of the lake with the write interrupted there."""
    for move_index in count():
        lake_copy = Lake(
            lake.spark, shutil.copytree(lake.root.uri, f"{lake.root.uri}-{move_index}")
        )
        if not interrupt(move_index, lambda: write(lake_copy)):
            assert move_index >= 6
            return
        yield lake_copy


def test_interrupted_swap_exposes_no_partial_partition_and_next_load_adds_no_duplicates(
    spark, stocked
):
    n_rejected_reads = 0
    for lake in simulate_interrupted_writes(stocked, replace_days):
        for day in OLD_IDS:
            try:
                actual_ids = read_plain_parquet(
                    lake.posts.location / day_folder(day), "post_id"
                )
            except duckdb.Error as error:
                assert "swap-pending" in str(error)
            else:
                assert actual_ids in (
                    to_multiset(OLD_IDS[day]),
                    to_multiset(NEW_IDS[day]),
                )
        try:
            lake.posts.read()
            expected = OLD_IDS | {DAY: "1246"}
        except PendingSwapError:
            expected, n_rejected_reads = NEW_IDS | {DAY: "246"}, n_rejected_reads + 1
            with pytest.raises(PendingSwapError):
                build_day(lake, DAY)
        posts.append_missing(lake, make_posts_df(spark, {DAY: "246"}))
        assert read_plain_parquet(lake.posts.location, "day::INT, post_id") == keys(
            expected
        )
    assert n_rejected_reads >= 8


def test_direct_spark_read_fails_until_pending_swap_is_recovered(spark, stocked):
    assert stops_at_move(5, lambda: replace_days(stocked))
    with pytest.raises(Exception, match="swap-pending"):
        spark.read.parquet(stocked.posts.location.uri).collect()
    assert stops_at_move(2, stocked.recover)
    assert [stocked.recover(), stocked.recover()] == [[stocked.posts.location.uri], []]
    assert to_multiset(
        spark.read.parquet(stocked.posts.location.uri)["day", "post_id"]
    ) == keys(NEW_IDS)


def test_scan_planned_before_swap_fails_and_old_files_are_retained(stocked):
    stale_df = stocked.posts.read()
    old_files = get_file_mtimes(stocked.posts.location)
    replace_days(stocked)
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        stale_df.collect()
    retained_files = get_file_mtimes(stocked.root / "silver/_swaps/posts")
    assert sorted(file.name for file in retained_files) == sorted(
        file.name for file in old_files
    )


def test_interrupted_compaction_completes_on_retry(stocked):
    for lake in simulate_interrupted_writes(stocked, compact_lake):
        compact_lake(lake)
        assert read_plain_parquet(lake.posts.location, "day::INT, post_id") == keys(
            OLD_IDS
        )
        assert len(list(Path(lake.posts.location.uri).rglob("*.parquet"))) == 2


def stops_inside_move(number, write):
    """Run ``write``, simulating an object store move that fails between its copy and its delete."""
    move_counter = count()
    original_move_to = Location.move_to

    def move_or_fail_after_copy(source, target):
        assert not target.exists()
        if (move_index := next(move_counter)) < number:
            return original_move_to(source, target)
        if move_index == number:
            Path(target.parent.uri).mkdir(parents=True, exist_ok=True)
            (shutil.copytree if Path(source.uri).is_dir() else shutil.copy)(
                source.uri, target.uri
            )
        raise InterruptedError("power cut")

    with patch.object(Location, "move_to", move_or_fail_after_copy):
        try:
            write()
        except InterruptedError:
            return True
    return False


def test_partial_move_is_recovered_even_after_interrupted_recovery(stocked):
    for lake in simulate_interrupted_writes(stocked, replace_days, stops_inside_move):
        with pytest.raises(PendingSwapError):
            lake.posts.read()
        assert stops_inside_move(0, lake.recover) and stops_inside_move(1, lake.recover)
        assert not stops_inside_move(1000, lake.recover)
        assert read_plain_parquet(lake.posts.location, "day::INT, post_id") == keys(
            NEW_IDS
        )


def inject_concurrent_job(concurrent_job):
    """Return a patch that runs ``concurrent_job`` right after the first write creates its files."""
    original_write = Table._write
    pending_jobs = [concurrent_job]

    def write_then_run_job(*args):
        write_result = original_write(*args)
        while pending_jobs:
            pending_jobs.pop()()
        return write_result

    return patch.object(Table, "_write", write_then_run_job)


def test_compaction_conflicting_with_replace_does_not_restore_old_rows(stocked):
    with inject_concurrent_job(lambda: replace_days(stocked)), pytest.raises(
        ConflictError
    ):
        compact_lake(stocked)
    assert read_plain_parquet(stocked.posts.location, "day::INT, post_id") == keys(
        NEW_IDS
    )


def test_replace_conflicting_with_append_preserves_appended_rows(spark, stocked):
    with inject_concurrent_job(
        lambda: stocked.posts.append(make_posts_df(spark, {EMPTIED: "7"}))
    ):
        with pytest.raises(ConflictError, match=day_folder(EMPTIED)):
            replace_days(stocked)
    expected = keys(OLD_IDS | {EMPTIED: "37"})
    assert read_plain_parquet(stocked.posts.location, "day::INT, post_id") == expected


def test_swap_marker_of_interrupted_concurrent_writer_is_not_overwritten(stocked):
    with inject_concurrent_job(lambda: stops_at_move(1, lambda: replace_days(stocked))):
        with pytest.raises(ConflictError, match="began an exchange"):
            compact_lake(stocked)
    stocked.recover()
    assert read_plain_parquet(stocked.posts.location, "day::INT, post_id") == keys(
        NEW_IDS
    )


@pytest.mark.parametrize("day", [DAY, NEW])
@pytest.mark.parametrize("is_staged", [False, True])
def test_concurrent_loads_of_same_post_insert_it_once(spark, stocked, day, is_staged):
    posts_df = make_posts_df(spark, {day: "78"})
    if is_staged:
        posts.stage(stocked, HN_SOURCE, posts_df, [day])

    def load():
        return (
            posts.merge_staged(stocked)
            if is_staged
            else posts.append_missing(stocked, posts_df)
        )

    with inject_concurrent_job(
        lambda: posts.append_missing(stocked, make_posts_df(spark, {day: "7"}))
    ):
        with pytest.raises(ConflictError, match=day_folder(day)):
            load()
    assert load() == 1
    expected = keys(OLD_IDS | {day: OLD_IDS[day] + "78"})
    assert read_plain_parquet(stocked.posts.location, "day::INT, post_id") == expected


def test_concurrent_loads_of_different_partitions_do_not_conflict(spark, stocked):
    with inject_concurrent_job(
        lambda: posts.append_missing(stocked, make_posts_df(spark, {NEW: "7"}))
    ):
        assert posts.append_missing(stocked, make_posts_df(spark, {DAY: "17"})) == 1


def test_table_level_conflict_check_detects_new_partition(spark, stocked):
    read_snapshot = stocked.posts.basis()
    posts_df = make_posts_df(spark, {NEW: "7"})
    stocked.posts.append(posts_df, basis=read_snapshot)
    with pytest.raises(ConflictError, match=day_folder(NEW)):
        stocked.posts.append(posts_df, basis=read_snapshot)


def test_load_does_not_duplicate_rows_from_pending_swap(spark, stocked):
    with inject_concurrent_job(lambda: stops_at_move(1, lambda: replace_days(stocked))):
        with pytest.raises(ConflictError, match="began an exchange"):
            posts.append_missing(stocked, make_posts_df(spark, {NEW: "5"}))
    assert posts.append_missing(stocked, make_posts_df(spark, {NEW: "5"})) == 0
    assert read_plain_parquet(stocked.posts.location, "day::INT, post_id") == keys(
        NEW_IDS
    )


def test_post_loaded_between_restatement_read_and_write_is_not_lost(spark, stocked):
    deletion_df = table(spark, "hn_items", [item(1, 1, dead=True)])
    original_replace = stocked.posts.replace

    def load_and_replace(*args, **kwargs):
        posts.append_missing(stocked, make_posts_df(spark, {DAY: "7"}))
        return original_replace(*args, **kwargs)

    with patch.object(stocked.posts, "replace", load_and_replace), pytest.raises(
        ConflictError
    ):
        restate(stocked, deletion_df)
    restate(stocked, deletion_df)
    assert read_plain_parquet(stocked.posts.location, "day::INT, post_id") == keys(
        OLD_IDS | {DAY: "27"}
    )
