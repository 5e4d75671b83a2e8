"""Test reports on a small synthetic dataset against hand-computed results."""

import pytest

from chatterlake.cli import discover_queries
from tests.support import (
    timestamp_at,
    days_ago,
    item,
    make_post,
    user,
    write_snapshot,
    make_x_row,
)

HN, X = "HackerNews", "X"
SECONDS_PER_HOUR = 3600
SUNDAY = days_ago(1)
FRIDAY = days_ago(3)
LAST_WEEK = days_ago(7)


def written(post_id, author, offset_hours, **fields):
    return make_post(
        post_id,
        author_username=author,
        created_at=timestamp_at(offset_hours * SECONDS_PER_HOUR),
        **fields
    )


INPUT_TABLES = {
    "stored_posts": [
        written("8", "ann", -72, score=1, run_day=FRIDAY),
        written("8", "ann", -72, score=99),
        written("9", "ann", -1, score=4),
        written("10", "ann", 0, score=4),
        written("11", "bob", 1, score=-2),
        written("12", "", 2, post_type="comment"),
        written("a", "ann", 10, post_type="tweet", content_text="#Go #go x#no #b_1!"),
        written("b", "ann", 9, post_type="retweet", content_text="##go"),
    ],
    "stored_users": [
        user("ann", HN, karma_score=7, created_at=timestamp_at(-25 * SECONDS_PER_HOUR)),
        user("Zed", HN, karma_score=7),
        user(" ANN", X, followers_count=50, is_verified=True),
        user("ann", X),
    ],
    "x_rows": [
        make_x_row(1, "ann", user_followers="20", run_day=SUNDAY),
        make_x_row(2, "ann", user_followers="0"),
        make_x_row(3, "ann", user_followers="60", date="2024-01-15 10:00:01"),
    ],
    "hn_items": [
        item(1, 1, url="HTTPS://WWW.A.example:80/x", by_user="ann", score=3, time=10),
        item(2, 2, parent=1, type="comment", time=50),
        item(3, 3, parent=2, type="comment", time=30),
        item(4, 4, parent=1, type="comment", time=None, url="http://b.example"),
        item(5, 4, parent=3),
        item(6, 5, parent=6, url="http://a.example?x", by_user="ann", score=6),
        item(7, 6, parent=5, url="ftp://a.example", time=None),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    snapshot = write_snapshot(tmp_path_factory.mktemp("worked"), **INPUT_TABLES)
    return lambda query_name: discover_queries()[query_name](spark, snapshot)


def test_trend_fills_missing_dates_and_counts_duplicate_posts(run):
    trend = sorted(run("content_counts_trend").collect())
    assert len(trend) == 4 * 5
    stories = [row[2:] for row in trend if row.post_type == "story"]
    assert stories == [
        (2, None, 2.0, 2),
        (0, -2, 1.0, 2),
        (1, 1, 1.0, 3),
        (2, 1, 1.25, 5),
    ]
