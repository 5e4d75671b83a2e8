"""Tests that physical query plans are suitable for large, skewed datasets."""

import re

import pytest

from chatterlake.analytics import authors, content
from chatterlake.audits import raw
from chatterlake.bronze import hn as bronze_hn
from chatterlake.gold import rankings
from chatterlake.silver import hn, x
from chatterlake.silver.posts import read_hn_posts_by_event_day
from chatterlake.sources.snapshot import Snapshot
from tests.support import DAY

# Single-table jobs whose keys may be skewed, each paired with its input table.
KEYED_JOBS = [
    (hn.posts, "hn_items"),
    (x.posts, "x_rows"),
    (x.users, "x_rows"),
    (raw.id_gaps, "hn_items"),
    (content.link_hosts, "hn_items"),
    (content.top_hashtags, "stored_posts"),
    (content.score_percentiles, "stored_posts"),
    (content.counts_trend, "stored_posts"),
    (authors.activity_summary, "stored_posts"),
    (authors.rolling_activity, "stored_posts"),
    (authors.retention_cohorts, "stored_posts"),
    (authors.best_posts, "stored_posts"),
    (rankings.top_hn_posts_by_score, "stored_posts"),
]


@pytest.fixture
def snapshot(spark, small):
    return Snapshot(spark, small)


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(("job", "name"), KEYED_JOBS)
def test_rows_are_reduced_before_first_shuffle(snapshot, plan, job, name):
    result = job(snapshot[name])
    plan_text = plan(result)
    pre_shuffle_plan = plan_text.rpartition("Exchange")[2]
    assert re.search(r"partial_|WindowGroupLimit .* Partial", pre_shuffle_plan)
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan_text)
    # Only the final adaptive plan shows that branches reuse an exchange and so share one scan.
    result.collect()
    assert plan(result).partition("Initial Plan")[0].count("FileScan") == 1


def test_daily_ranking_pushes_filters_down_to_scan(snapshot, plan):
    posts = read_hn_posts_by_event_day(snapshot.new_lake(posts=True), [DAY])
    plan_text = plan(rankings.top_hn_jobs_by_score(posts), "formatted")
    (pushed_filters,) = re.findall("PushedFilters.*", plan_text)
    filters = (
        "GreaterThanOrEqual(created_at",
        "LessThan(created_at",
        "EqualTo(post_type,job)",
    )
    for expected in filters:
        assert expected in pushed_filters


def test_reads_prune_partitions_by_platform_or_day(snapshot):
    lake = snapshot.new_lake(posts=True, users=True)
    assert {"/platform=X/" in file for file in lake.read_users("X").inputFiles()} == {
        True
    }
    assert {
        "/day=15/" in file for file in lake.posts.read_days([DAY]).inputFiles()
    } == {True}


def test_unused_text_columns_are_pruned(snapshot, plan):
    summary_plan = plan(authors.activity_summary(snapshot["stored_posts"]), "formatted")
    users_plan = plan(x.users(snapshot["x_rows"]), "formatted")
    schemas = re.findall("ReadSchema.*", summary_plan + users_plan)
    assert len(schemas) == 2 and not any("text" in schema for schema in schemas)


def test_response_body_is_parsed_once(snapshot, plan):
    plan_text = plan(bronze_hn.count_fetch_outcomes(snapshot["hn_responses"]))
    assert plan_text.count("parseJson") == 1
