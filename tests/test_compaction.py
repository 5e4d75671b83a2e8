"""Tests for small-file compaction. Corrupt files are synthetic."""

import math
from pathlib import Path

import pytest

from chatterlake.model import HN_PLATFORM, X_PLATFORM
from chatterlake.silver.compaction import compact_lake
from chatterlake.sources.table import day_folder
from tests.support import (
    DAY,
    to_multiset,
    days_ago,
    get_file_mtimes,
    make_post,
    table,
    user,
)


@pytest.fixture
def littered(spark, lake):
    posts = [make_post(str(n), content_text=[None, "", "x"][n % 3]) for n in range(60)]
    posts.append(make_post("0", run_day=days_ago(1)))
    lake.posts.append(table(spark, "stored_posts", posts).repartition(6), regroup=False)
    platforms = [X_PLATFORM, HN_PLATFORM, "", None, "a/b"]
    users = [user(f"u{n}", platform) for n in range(60) for platform in platforms]
    lake.users.append(table(spark, "stored_users", users).repartition(6), regroup=False)
    return lake


def test_compaction_preserves_rows_in_one_file_per_partition_and_is_idempotent(
    littered,
):
    def read_rows():
        return to_multiset(littered.posts.read()), to_multiset(littered.users.read())

    rows_before = read_rows()
    single_file_mtimes = get_file_mtimes(
        littered.posts.location / day_folder(days_ago(1))
    )
    report = compact_lake(littered).select("files_before", "files_after")
    assert (
        to_multiset(report) == to_multiset([(1, 1)] + [(6, 1)] * 6)
        and read_rows() == rows_before
    )
    compacted_mtimes = get_file_mtimes(littered.root)
    assert single_file_mtimes.items() <= compacted_mtimes.items()
    compact_lake(littered)
    assert get_file_mtimes(littered.root) == compacted_mtimes


@pytest.mark.parametrize("content", [b"", b"PAR1 and then cut off", None])
def test_invalid_file_raises_and_leaves_partition_unchanged(spark, littered, content):
    partition = littered.posts.location / day_folder(DAY)
    if content is None:
        spark.range(1).toDF("junk").write.parquet(partition.uri, "append")
    else:
        Path(partition.uri, "part-junk.parquet").write_bytes(content)
    mtimes_before = get_file_mtimes(partition)
    with pytest.raises(Exception, match="junk"):
        compact_lake(littered)
    assert get_file_mtimes(partition) == mtimes_before
