"""Tests for importing a legacy lake with string timestamps and schema drift."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chatterlake.session import settings
from chatterlake.silver.legacy import import_lake
from chatterlake.silver.posts import read_hn_posts_by_event_day
from chatterlake.sources.lake import Lake
from chatterlake.sources.table import day_folder
from tests.support import DAY, timestamp_at, to_multiset, days_ago, make_post, table

INT_ABOVE_DOUBLE_PRECISION = 2**53 + 1
TODAY, EARLIER = (f"posts/{day_folder(day)}" for day in (DAY, days_ago(10)))

# Arrow infers each file's schema from its values, as the legacy jobs did.
LEGACY_FILES = {
    f"{TODAY}/a": {
        "post_id": ["1", "1"],
        "post_type": ["story", "story"],
        "created_at": ["2024-01-15T00:00:05Z"] * 2,
        "content_text": ["", " x "],
        "score": [INT_ABOVE_DOUBLE_PRECISION, -1],
    },
    f"{TODAY}/b": {
        "post_id": ["2", "3", None],
        "created_at": [None] * 3,
        "content_text": [None] * 3,
        "score": [7.0, 2.0**63, float("nan")],
    },
    f"{EARLIER}/a": {"post_id": ["4"], "unknown": [[1]]},
    f"{EARLIER}/b": {"post_id": ["5"], "score": [3]},
    "users/platform=X/a": {
        "username": ["ann"],
        "karma_score": [None],
        "is_verified": [True],
    },
    "users/platform=HackerNews/a": {
        "username": [""],
        "karma_score": [2.0],
        "is_verified": [None],
    },
}


@pytest.fixture
def old(tmp_path):
    for name, columns in LEGACY_FILES.items():
        path = tmp_path / f"old [1]/silver/{name}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), path)
    return str(tmp_path / "old [1]")


def read_file_contents(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def test_import_preserves_values_and_is_idempotent(spark, old, lake):
    contents_before = read_file_contents(old)
    assert import_lake(old, lake) == {"posts": 7, "users": 2}
    lake.posts.append(table(spark, "stored_posts", [make_post("later")]))
    assert import_lake(old, lake) == {"posts": 0, "users": 0}

    expected_posts = [
        (DAY, "1", timestamp_at(5), "", INT_ABOVE_DOUBLE_PRECISION),
        (DAY, "1", timestamp_at(5), " x ", -1),
        (DAY, "2", None, None, 7),
        (DAY, "3", None, None, None),
        (DAY, None, None, None, None),
        (DAY, "later", timestamp_at(0), None, None),
        (days_ago(10), "4", None, None, None),
        (days_ago(10), "5", None, None, 3),
    ]
    stored_posts = lake.posts.read().select(
        "run_day", "post_id", "created_at", "content_text", "score"
    )
    assert to_multiset(stored_posts) == to_multiset(expected_posts)
    users = lake.users.read().select(
        "platform", "username", "karma_score", "is_verified"
    )
    assert to_multiset(users) == to_multiset(
        [("X", "ann", None, True), ("HackerNews", "", 2, None)]
    )
    assert read_hn_posts_by_event_day(lake, [DAY]).count() == 3
    assert read_file_contents(old) == contents_before


def test_spark_job_count_is_independent_of_file_count(spark, tmp_path):
    def count_jobs(n_days):
        legacy_path = tmp_path / f"old-{n_days}"
        for day in range(n_days):
            folder = legacy_path / "silver/posts" / day_folder(days_ago(day))
            folder.mkdir(parents=True)
            for name, score in {"a": 1, "b": 2.0, "c": 3}.items():
                pq.write_table(
                    pa.table({"post_id": [name], "score": [score]}), folder / name
                )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", str(legacy_path))
        try:
            assert (
                import_lake(str(legacy_path), Lake(spark, f"{legacy_path}-new"))[
                    "posts"
                ]
                == 3 * n_days
            )
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(str(legacy_path))
        )

    assert count_jobs(15) == count_jobs(1) > 0


def test_import_distinguishes_empty_platform_from_null(tmp_path, lake):
    for name, folder in {
        "ann": "platform=",
        "bob": "platform=__HIVE_DEFAULT_PARTITION__",
    }.items():
        (tmp_path / "old/silver/users" / folder).mkdir(parents=True)
        pq.write_table(
            pa.table({"username": [name]}), tmp_path / f"old/silver/users/{folder}/a"
        )
    assert [import_lake(str(tmp_path / "old"), lake)["users"] for _ in range(2)] == [
        2,
        0,
    ]
    assert to_multiset(lake.users.read()["username", "platform"]) == to_multiset(
        [("ann", ""), ("bob", None)]
    )


# The corrupt files are synthetic.
@pytest.mark.parametrize("content", [b"", b"PAR1 and then cut off"])
def test_corrupt_file_aborts_import_before_any_write(spark, old, lake, content):
    Path(old, "silver/users/platform=X/broken.parquet").write_bytes(content)
    ignore_corrupt_files = settings(
        spark, {"spark.sql.files.ignoreCorruptFiles": "true"}
    )
    with ignore_corrupt_files, pytest.raises(Exception, match="broken.parquet"):
        import_lake(old, lake)
    assert not lake.root.exists()


def test_empty_lake_imports_no_rows_and_missing_lake_raises(tmp_path, lake):
    assert import_lake(str(tmp_path), lake) == {"posts": 0, "users": 0}
    with pytest.raises(FileNotFoundError):
        import_lake(str(tmp_path / "nowhere"), lake)
