"""Tests for the CLI, using fake API data instead of the network."""

import json

import pytest

from chatterlake import cli
from chatterlake.sources.database import Database
from chatterlake.sources.table import day_folder
from tests.support import (
    DAY,
    MIDNIGHT,
    assert_matches_statement,
    to_multiset,
    make_df,
    item,
    table,
)


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.discover_queries())


def test_unknown_query_is_rejected(small):
    with pytest.raises(SystemExit):
        cli.main(["query", "no_such_query", small])


def test_query_writes_its_result(spark, small, tmp_path):
    cli.main(["query", "hn_id_gaps", small, "--output", str(tmp_path / "gaps")])
    assert_matches_statement(
        spark.read.parquet(str(tmp_path / "gaps")), small, "hn_id_gaps"
    )


def test_chunks_loads_only_complete_batches(spark, tmp_path, capsys):
    def make_job_chunk(item_id):
        return [{"id": item_id, "type": "job", "time": MIDNIGHT, "score": 1}]

    files = {
        "meta.json": {"total_chunks": 2},
        "chunk_0000.json": make_job_chunk(1),
        "chunk_0001.json": make_job_chunk(2),
        "short/meta.json": {"total_chunks": 2},
        "short/chunk_0000.json": make_job_chunk(3),
        "unannounced/chunk_0000.json": make_job_chunk(4),
    }
    for name, content in files.items():
        path = tmp_path / "in/hackernews/year=2024/month=01/day=15" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(json.dumps(content))
    cli.main(["chunks", "--lake", str(tmp_path / "lake [1]"), str(tmp_path / "in")])
    stdout = capsys.readouterr().out
    assert all(status in stdout for status in ("compacted", "pending", "no_manifest"))
    assert "top_hn_jobs_by_score: 2 rows" in stdout

    lake_args = ["--lake", str(tmp_path / "live")]
    cli.main(["stream", *lake_args, str(tmp_path / "in")])
    cli.main(["compact", *lake_args])
    cli.main(["recover", *lake_args])
    cli.main(["prune", *lake_args, "--jdbc-url", "jdbc:derby:memory:live;create=true"])
    assert (
        spark.read.parquet(str(tmp_path / "live/gold/top_hn_jobs_by_score")).count()
        == 2
    )


def test_import_then_restate_and_list_stale_rows(spark, tmp_path, capsys):
    legacy_path, fetched_path, stale_path = (
        str(tmp_path / name) for name in ("old", "fetched", "stale")
    )
    columns = dict.fromkeys(["post_id", "post_type", "created_at"], "string")
    posts = make_df(spark, [("1", "job", f"{DAY}T00:00:00Z")], **columns)
    posts.write.parquet(f"{legacy_path}/silver/posts/{day_folder(DAY)}")
    table(spark, "hn_items", [item(1, 1, score=4)]).write.parquet(fetched_path)
    lake_args = ["--lake", str(tmp_path / "lake")]
    url = "jdbc:derby:memory:stale;create=true"
    counts_df = make_df(spark, zip(["job", "poll"]), post_type="string")
    counts_df = counts_df.selectExpr(
        "*", f"'{DAY}' AS date", "1L AS count", "90D AS dq_score"
    )
    Database(spark, url).upsert(
        counts_df, "daily_content_counts", ["date", "post_type"]
    )

    cli.main(["import", *lake_args, legacy_path])
    cli.main(["restate", *lake_args, fetched_path])
    cli.main(["stale", *lake_args, "--jdbc-url", url, "--output", stale_path])

    lines = capsys.readouterr().out.splitlines()
    assert lines == ["posts: 1 rows", "users: 0 rows", "corrected: 1 rows"]
    assert to_multiset(
        spark.read.parquet(stale_path).select("category")
    ) == to_multiset([("poll",)])
