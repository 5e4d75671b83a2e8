"""Sketch estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from chatterlake.analytics import queries, sketches
from tests.support import (
    DAY,
    timestamp_at,
    to_multiset,
    days_ago,
    make_post,
    run_sql,
    table,
    user,
)

AUTHORS_PER_PERIOD_SQL = """
    WITH posts AS (
        SELECT if(post_type IN ('tweet', 'retweet'), 'X', 'HackerNews') AS platform,
               created_at::DATE AS day, date_trunc('week', day)::DATE AS week,
               min(day) OVER (PARTITION BY platform) AS "all", author_username
        FROM ${utc_posts} WHERE author_username <> ''
    )
    SELECT platform, grain, start, count(*), count(DISTINCT author_username)
    FROM (UNPIVOT posts ON day, week, "all" INTO NAME grain VALUE start) GROUP BY ALL
"""
SORTED_METRICS_SQL = """
    SELECT platform, list(metric ORDER BY metric)
    FROM (SELECT *, if(platform = 'X', followers_count, karma_score) AS metric FROM stored_users)
    WHERE metric IS NOT NULL GROUP BY platform
"""
ROWS_WITH_USERNAME_SQL = """
    SELECT 'hackernews', run_day, by_user FROM hn_items WHERE by_user <> ''
    UNION ALL SELECT 'twitter', run_day, user_name FROM x_rows WHERE user_name <> ''
"""


def test_active_authors_per_period(spark, folder):
    exact_counts = {
        row[:4]: row[4] for row in run_sql(folder, AUTHORS_PER_PERIOD_SQL).fetchall()
    }
    estimates = {
        row[:4]: row[4]
        for row in queries.approx_active_authors(spark, folder).collect()
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark, lake):
    posts_df = spark.range(600_000).selectExpr(
        "'tweet' AS post_type",
        "DATE '2024-01-15' AS run_day",
        "timestamp_seconds(id) AS created_at",
        "IF(id % 3 = 0, 'busy', 'u' || id) AS author_username",
    )
    sketches.update_author_sketches(lake, posts_df)
    sketches_df = sketches.author_sketches_table(lake).read()
    assert sketches_df.filter("length(authors) > 70000").isEmpty()
    overall = sketches.active_authors(sketches_df).filter("grain = 'all'").first()
    assert overall.approx_authors == pytest.approx(400_001, rel=0.02)


def test_updating_daily_sketch_preserves_other_days(spark, lake):
    for seconds, names in ((-1, "ab"), (0, "b"), (0, "bcd")):
        posts = [
            make_post(name, author_username=name, created_at=timestamp_at(seconds))
            for name in names
        ]
        sketches.update_author_sketches(lake, table(spark, "stored_posts", posts))
    estimates_df = sketches.active_authors(sketches.author_sketches_table(lake).read())
    assert to_multiset(
        estimates_df.filter("grain != 'week'").drop("platform")
    ) == to_multiset(
        [("day", days_ago(1), 2, 2), ("day", DAY, 3, 3), ("all", days_ago(1), 5, 4)]
    )


def test_user_quantiles_are_within_rank_error_bound(spark, folder):
    metrics = dict(run_sql(folder, SORTED_METRICS_SQL).fetchall())
    result = queries.approx_user_quantiles(spark, folder).collect()
    assert len(result) == len(metrics) * len(sketches.QUANTILES_PER_MILLE)
    for platform, per_mille, n_users, value in result:
        values = metrics[platform]
        quantile = per_mille / 1000
        assert n_users == len(values) and value in values
        assert bisect_left(values, value) <= (quantile + 0.0005) * n_users + 1
        assert bisect_right(values, value) >= (quantile - 0.0005) * n_users - 1


def test_all_heavy_hitters_are_reported(spark, folder):
    counts = Counter(run_sql(folder, ROWS_WITH_USERNAME_SQL).fetchall())
    totals = Counter(key[:2] for key in counts.elements())
    reported = {
        row[:3]: row[3:]
        for row in queries.approx_heavy_authors(spark, folder).collect()
    }
    assert {
        key for key, count in counts.items() if count > 0.01 * totals[key[:2]]
    } <= set(reported)
    for key, (estimate, total) in reported.items():
        assert total == totals[key[:2]]
        assert counts[key] >= 0.005 * total >= abs(estimate - counts[key])


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    username_expr = "CASE WHEN id % 3 = 0 THEN 'flood' WHEN id % 99 = 1 THEN 'edge' ELSE 'u' || id END"
    items_df = spark.range(297_000).selectExpr(
        "DATE '2024-01-15' AS run_day", f"{username_expr} AS by_user"
    )
    heavy_hitters = sketches.find_heavy_hitter_authors(
        items_df, table(spark, "x_rows", [])
    ).collect()
    expected = {"flood": 99_000, "edge": 3000}
    assert {row.username: row.approx_rows for row in heavy_hitters} == pytest.approx(
        expected, abs=297
    )


def test_late_arriving_post_is_counted_once_on_its_event_date(spark, lake):
    on_time_posts = [make_post(str(n), author_username=f"u{n}") for n in range(50)]
    late_posts = [make_post("late", author_username="new", run_day=days_ago(-3))]
    for batch in (on_time_posts, late_posts, late_posts):
        sketches.update_author_sketches(lake, table(spark, "stored_posts", batch))
    estimates_df = sketches.active_authors(sketches.author_sketches_table(lake).read())
    assert to_multiset(estimates_df.select("n_rows", "approx_authors")) == to_multiset(
        [(51, 51)] * 3
    )


def test_quantiles_preserve_integers_beyond_double_precision(spark):
    rows = [user(str(n), "X", followers_count=2**62 + n) for n in range(1, 1001)]
    rows.append(user("sole", "HackerNews", karma_score=2**53 + 1))
    expected = [
        ("X", per_mille, 1000, 2**62 + per_mille)
        for per_mille in sketches.QUANTILES_PER_MILLE
    ]
    expected += [
        ("HackerNews", per_mille, 1, 2**53 + 1)
        for per_mille in sketches.QUANTILES_PER_MILLE
    ]
    assert to_multiset(
        sketches.estimate_user_quantiles(table(spark, "stored_users", rows))
    ) == to_multiset(expected)
