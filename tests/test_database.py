"""Tests for keyed upserts and serving table exports."""

import time

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from chatterlake.gold import tables
from chatterlake.session import settings
from chatterlake.sources.database import URL_SETTING, Database, InvalidKeysError
from tests.support import (
    DAY,
    timestamp_at,
    to_multiset,
    days_ago,
    get_file_mtimes,
    make_df,
    make_post,
    table,
)

COLUMNS = {"name": "string", "count": "bigint", "note": "string"}


@pytest.fixture
def upsert(spark, database):
    return lambda *rows: database.upsert(
        make_df(spark, rows, **COLUMNS), "things", ["name"]
    )


def things(database, **options):
    return database.read("things", **options).select(*COLUMNS)


def test_upsert_inserts_updates_and_never_deletes(database, upsert):
    long_note = "é" * 100_000
    upsert(("a", 1, "old"), ("b", 2, "old"), ("c", 3, "kept"))
    batch = [("a", None, None), ("b", 2**62, long_note)]
    batch += [("a ", 4, long_note), ("A", 5, ""), ("", 6, "")]
    assert [upsert(*batch), upsert(*batch)] == [5, 5]
    assert to_multiset(things(database)) == to_multiset([*batch, ("c", 3, "kept")])


@pytest.mark.parametrize("bad_name", ["b", None])
def test_upsert_with_duplicate_or_null_keys_leaves_table_unchanged(
    database, upsert, bad_name
):
    upsert(("a", 1, ""))
    with pytest.raises(InvalidKeysError):
        upsert(("a", 2, ""), ("b", 2, ""), (bad_name, 2, ""))
    assert to_multiset(things(database)) == to_multiset([("a", 1, "")])


def test_upsert_is_atomic(database, upsert):
    upsert(("a", 1, ""))
    database.execute('ALTER TABLE "things" ADD CONSTRAINT small CHECK ("count" < 10)')
    with pytest.raises(Exception, match="SMALL"):
        upsert(("a", 2, ""), ("b", 2, ""), ("z", 99, ""))
    assert to_multiset(things(database)) == to_multiset([("a", 1, "")])


def test_read_partitions_by_key_range(database, upsert):
    rows = [(f"o'{n // 2}" + " " * (n % 2), n, "") for n in range(50)]
    upsert(*rows)
    df = things(database, split_on="name", rows_per_task=7)
    assert df.rdd.getNumPartitions() == 8 and to_multiset(df) == to_multiset(rows)


def test_read_caps_partition_count_for_large_tables(database, upsert, monkeypatch):
    monkeypatch.setattr("chatterlake.sources.database.MAX_RANGE_BOUNDS", 3)
    rows = [(f"name {n}", n, "") for n in range(50)]
    upsert(*rows)
    df = things(database, split_on="name", rows_per_task=2)
    assert df.rdd.getNumPartitions() == 3 and to_multiset(df) == to_multiset(rows)


def test_database_url_can_be_set_in_session_config(spark, database):
    with settings(spark, {URL_SETTING: "jdbc:derby:memory:named;create=true"}):
        Database.of_session(spark).upsert(spark.range(3), "numbers", ["id"])
        assert Database.of_session(spark).count("numbers") == 3
    assert Database.of_session(spark).count("numbers") == 0


def test_rebuild_overwrites_day_partition_even_when_result_is_empty(spark, lake):
    posts = [
        make_post("1", score=5),
        make_post("2", score=6, created_at=timestamp_at(-1)),
    ]
    lake.posts.append(table(spark, "stored_posts", posts))
    for day in (days_ago(1), DAY):
        assert tables.build_day(lake, day)["top_hn_posts_by_score"] == 1
    top_posts = tables.TOP_POSTS.of(lake)
    previous_day_mtimes = get_file_mtimes(top_posts.location / f"date={days_ago(1)}")

    lake.posts.replace(
        table(spark, "stored_posts", [make_post("3", post_type="comment")])
    )
    assert tables.build_day(lake, DAY)["top_hn_posts_by_score"] == 0
    assert to_multiset(top_posts.read().select("date", "post_id")) == to_multiset(
        [(days_ago(1), "2")]
    )
    assert (
        get_file_mtimes(top_posts.location / f"date={days_ago(1)}")
        == previous_day_mtimes
    )


def test_upsert_deduplicates_rows_staged_by_retried_task(database, upsert, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda *args: [original_jdbc(*args), original_jdbc(*args)],
    )
    rows = [("a", 1, "note"), ("a ", 2, None)]
    upsert(*rows)
    assert to_multiset(things(database)) == to_multiset(rows)


def test_delete_matches_keys_exactly_and_is_atomic(spark, database):
    df = make_df(spark, [("a", 1), ("a ", 2), ("b", 3)], name="string", n="bigint")
    database.upsert(df, "names", ["name"])
    database.execute(
        'CREATE TABLE "held" ("n" BIGINT CHECK ("n" <> 3))',
        'CREATE TRIGGER "hold" AFTER DELETE ON "names" REFERENCING OLD AS gone'
        ' FOR EACH ROW INSERT INTO "held" VALUES (gone."n")',
    )
    with pytest.raises(Exception, match="constraint"):
        database.delete(df.select("name"), "names")
    database.delete(df.filter("n = 1").select("name"), "names")
    assert to_multiset(database.read("names").select("n")) == to_multiset(zip([2, 3]))
