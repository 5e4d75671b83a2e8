"""Key lookups for large batches find all existing posts without a full partition scan or shuffle."""

from itertools import batched

import pytest
from hypothesis import given
from hypothesis import strategies as st

from chatterlake.session import settings
from chatterlake.silver.posts import append_missing
from chatterlake.sources.lake import Lake
from chatterlake.sources.sought_posts import coalesce_ranges, sought_posts
from tests.support import DAY, table

# The stored ids go from 7 to 8 digits, so their numeric and lexicographic orders differ.
FIRST = 9_700_000
STOP = 10_002_000
N_HASHES = 50_000


def make_posts_with_ids(ids_df, post_id_expr):
    keys_df = ids_df.selectExpr(
        f"{post_id_expr} AS post_id", "0 AS seq", f"DATE '{DAY}' AS run_day"
    )
    empty_df = table(ids_df.sparkSession, "stored_posts", [])
    return empty_df.unionByName(keys_df, allowMissingColumns=True)


def make_sequential_id_posts(spark, *range_args):
    return make_posts_with_ids(spark.range(*range_args), "string(id)")


def make_hashed_id_posts(spark, *range_args):
    return make_posts_with_ids(spark.range(*range_args), "sha2(string(id), 256)")


@pytest.fixture(scope="module")
def large_day(spark, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    posts_df = make_sequential_id_posts(spark, FIRST, STOP, 1, 30).union(
        make_hashed_id_posts(spark, 0, N_HASHES, 1, 5)
    )
    lake.posts.append(posts_df, regroup=False)
    return lake.posts


def search(posts_table, batch_df):
    """Look up a batch's keys and return the ids found, the scanned row count and the physical plan."""
    with settings(posts_table.spark, {"spark.sql.adaptive.enabled": "false"}):
        existing_keys_df = posts_table.taken_keys(None, sought_posts(batch_df))
        found_ids = set(existing_keys_df.toArrow()["post_id"].to_pylist())
    plan = existing_keys_df._jdf.queryExecution().executedPlan()
    leaves = [plan.collectLeaves().apply(i) for i in range(plan.collectLeaves().size())]
    scans = [leaf for leaf in leaves if "parquet" in leaf.nodeName()]
    n_scanned = sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
    return found_ids, n_scanned, plan.toString()


def test_lookup_prunes_scan_for_sequential_ids_with_outlier_and_hashed_ids(
    spark, large_day
):
    latest_df = make_sequential_id_posts(spark, STOP - 5000, STOP + 20_000)
    outlier_df = make_sequential_id_posts(spark, FIRST, FIRST + 1)
    batch_df = latest_df.union(outlier_df).union(
        make_hashed_id_posts(spark, N_HASHES - 10, N_HASHES + 90)
    )
    found_ids, n_scanned, _ = search(large_day, batch_df)
    assert len(found_ids) == 5000 + 1 + 10
    assert len(found_ids) <= n_scanned <= 0.15 * (STOP - FIRST + N_HASHES)


def test_lookup_of_many_hashed_ids_avoids_shuffle(spark, large_day):
    found_ids, _, plan = search(
        large_day, make_hashed_id_posts(spark, N_HASHES - 300, N_HASHES + 9000)
    )
    assert len(found_ids) == 300 and "hashpartitioning" not in plan


def test_lookup_exceeding_size_limits_finds_all_ids_without_broadcast(
    spark, large_day, monkeypatch
):
    monkeypatch.setattr("chatterlake.sources.sought_posts.MAX_THOUSANDS", 100)
    monkeypatch.setattr("chatterlake.sources.sought_posts.MAX_SIEVED", 5000)
    found_ids, _, plan = search(
        large_day, make_sequential_id_posts(spark, FIRST, STOP, 50)
    )
    assert (
        found_ids >= set(map(str, range(FIRST, STOP, 50))) and "Broadcast" not in plan
    )


def test_large_batch_append_skips_only_existing_and_deleted_posts(spark, lake):
    lake.posts.append(make_sequential_id_posts(spark, 0, 12_000, 2))
    lake.posts.removed.append(make_sequential_id_posts(spark, 1, 12_000, 4))
    assert [
        append_missing(lake, make_sequential_id_posts(spark, 12_000)) for _ in range(2)
    ] == [3000, 0]


@given(st.sets(st.integers(900, 12_000)), st.integers(1, 5))
def test_coalesced_ranges_cover_every_id(ids, limit):
    id_strings = list(map(str, ids))
    merged_ranges = coalesce_ranges(zip(id_strings, id_strings), limit)
    assert len(merged_ranges) <= max(limit, 3)
    assert all(
        any(low <= post_id <= high for low, high in merged_ranges)
        for post_id in id_strings
    )


def test_coalesce_ranges_preserves_largest_gaps():
    ranges = batched("1000 1500 2000 2100 7000 7999 8000 8001 10000 10001".split(), 2)
    assert coalesce_ranges(ranges, 3) == [
        ("1000", "2100"),
        ("7000", "8001"),
        ("10000", "10001"),
    ]
