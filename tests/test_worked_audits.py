"""Test audits and raw-data reports on a small dataset against hand-computed results.

All rows, including the malformed payloads, are synthetic.
"""

import hashlib
import uuid

import pytest

from chatterlake.cli import discover_queries
from tests.support import (
    DAY,
    MIDNIGHT,
    timestamp_at,
    to_multiset,
    days_ago,
    item,
    make_post,
    user,
    write_snapshot,
    make_x_row,
)

HN, X, EVE = "hackernews", "twitter", days_ago(1)


def tweet_id(username):
    return hashlib.sha256(f"{username}|2024-01-15 10:00:00|".encode()).hexdigest()


def rows_to_dicts(column_names, *rows):
    return [dict(zip(column_names.split(), row)) for row in rows]


INPUT_TABLES = {
    "hn_items": [
        item(1, 10, run_day=EVE, time=MIDNIGHT - 1, by_user="cy"),
        item(2, 11, by_user="ann", title="A", score=5),
        item(3, 11, by_user="ann", title="A", score=2),
        item(4, 14, by_user="bob", type="comment", text=""),
        item(5, 15, by_user="cy", score=7),
        item(6, 16, time=None, type="pollopt"),
        item(7, 18, time=MIDNIGHT - 86_401),
        item(8, None, type="Story"),
        item(9, None),
    ],
    "x_rows": [
        make_x_row(1, "dee", run_day=EVE, user_followers="5"),
        make_x_row(2, "dee", user_followers="0"),
        make_x_row(3, "dee", user_followers=""),
        make_x_row(4, "eve", user_followers="1e2", user_verified="True", date="soon"),
    ],
    "hn_profiles": [{"username": "ann"}, {"username": "bob"}],
    "stored_users": [
        user("ann", "HackerNews"),
        user("dee", "X", followers_count=9, is_verified=True),
    ],
    "stored_posts": [
        make_post("11", author_username="ann", content_text="A", score=5),
        make_post("15", author_username="dee", content_text=""),
        make_post("20", author_username="bob", created_at=timestamp_at(60)),
        make_post("20", author_username="bob", run_day=days_ago(5)),
    ],
    "hn_responses": rows_to_dicts(
        "item_id http_status body",
        (5, None, "{}"),
        (6, 503, '{"id": 6}'),
        (7, 200, "null"),
        (8, 200, "{ }"),
        (1004, 200, '{"other": 1}'),
        (1005, 200, '{"id": '),
        (3005, 200, None),
    ),
    "batch_manifests": rows_to_dicts(
        "batch_id source run_day total_chunks",
        (1, HN, DAY, 2),
        (2, X, DAY, 3),
        (3, X, DAY, 0),
    ),
    "landed_chunks": rows_to_dicts(
        "delivery_id batch_id chunk_index source run_day body",
        (1, 1, 0, HN, DAY, '[{"old": 1}]'),
        (
            2,
            1,
            0,
            HN,
            DAY,
            '[{"id": 1, "by": null}, {"id": "2"}, {"id": 3, "in": {"deep": 1}}]',
        ),
        (3, 1, 7, HN, DAY, '[{"id": '),
        (4, 4, 0, HN, EVE, '[{"id": 4}]'),
    ),
}

EXPECTED = {
    "batch_readiness": [
        (1, HN, DAY, 2, 2, 1, "ready"),
        (2, X, DAY, 3, 0, 3, "pending"),
        (3, X, DAY, 0, 0, 0, "ready"),
        (4, HN, EVE, None, 1, None, "no_manifest"),
    ],
    "batch_missing_chunks": [(1, HN, DAY, 1, 1), (2, X, DAY, 0, 2)],
    "hn_fetch_outcomes": [
        (0, 5, 1004, 1, 2, 1, 1, 0),
        (1, 1005, 1005, 0, 0, 0, 0, 1),
        (3, 3005, 3005, 0, 0, 0, 0, 1),
    ],
    "raw_row_quarantine": [
        (HN, 3, DAY, "duplicate", 2),
        (HN, 6, DAY, "no_time", None),
        (HN, 7, DAY, "other_day", None),
        (HN, 8, DAY, "bad_type", None),
        (HN, 9, DAY, "no_id", None),
        (X, 3, DAY, "duplicate", 2),
        (X, 4, DAY, "bad_date", None),
    ],
    "late_arrival_report": [
        (HN, EVE, "on_day", 1, 0, 0.0),
        (HN, DAY, "on_day", 6, 0, 0.0),
        (HN, DAY, "late", 1, 2, 2.0),
        (HN, DAY, "undated", 1, None, None),
        (X, EVE, "early", 1, -1, -1.0),
        (X, DAY, "on_day", 2, 0, 0.0),
        (X, DAY, "undated", 1, None, None),
    ],
    "hn_id_gaps": [(12, 13, 2), (17, 17, 1)],
    "bronze_schema_drift": [
        (HN, EVE, "id", "number", 1, EVE),
        (HN, DAY, "id", "number", 2, EVE),
        (HN, DAY, "id", "string", 1, DAY),
        (HN, DAY, "by", "null", 1, DAY),
        (HN, DAY, "in", "object", 1, DAY),
    ],
    "run_stage_counts": [
        (HN, EVE, 1, 1, 1, 1, 1),
        (HN, DAY, 8, 4, 3, 1, 3),
        (X, EVE, 1, 1, 1, 1, 1),
        (X, DAY, 3, 2, 1, 1, 1),
    ],
    "posts_dq_by_partition": [
        (DAY, "story", 3, 0, 1, 2, 83.33),
        (days_ago(5), "story", 1, 0, 1, 1, 66.67),
    ],
    "raw_stored_reconciliation": [
        (EVE, "10", "only_raw", None),
        (DAY, "14", "only_raw", None),
        (DAY, "15", "different", "author_username,content_text,score"),
        (DAY, "20", "only_stored", None),
        (EVE, tweet_id("dee"), "only_raw", None),
        (DAY, tweet_id("dee"), "only_raw", None),
    ],
    "hn_score_drift": [
        ("11", 5, 2, -3, timestamp_at(90_000)),
        ("15", None, 7, None, timestamp_at(90_000)),
    ],
    "orphan_authors": [
        ("HackerNews", "dee", 1, timestamp_at(0), False),
        ("HackerNews", "bob", 1, timestamp_at(0), True),
    ],
    "hn_profile_lookups": [
        (EVE, "cy", False, 1),
        (DAY, "cy", False, 2),
        (DAY, "bob", True, 1),
    ],
    "x_user_changes": [
        ("dee", "update", 9, 0, True, None, None, None, True),
        ("eve", "insert", None, 100, None, True, None, None, False),
    ],
    "x_profile_history": [
        ("dee", EVE, DAY, 5, None),
        ("dee", DAY, None, 0, None),
        ("eve", DAY, None, 100, True),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    snapshot = write_snapshot(tmp_path_factory.mktemp("worked"), **INPUT_TABLES)
    return lambda query_name: discover_queries()[query_name](spark, snapshot)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_expected_result(run, name):
    assert to_multiset(run(name)) == to_multiset(EXPECTED[name])


def test_column_completeness_distinguishes_null_from_empty(run):
    completeness = {
        row[:3]: row[3:] for row in run("raw_column_completeness").collect()
    }
    assert len(completeness) == 2 * 2 * 7
    assert completeness[HN, DAY, "id"] == (8, 2, 0, 75.0)
    assert completeness[HN, DAY, "text"] == (8, 7, 1, 12.5)
    assert completeness[X, DAY, "user_followers"] == (3, 0, 1, 100.0)
    assert completeness[X, DAY, "user_verified"] == (3, 2, 0, 33.33)


def test_every_known_user_gets_unique_surrogate_id(run):
    ids_df = run("user_surrogate_ids")
    expected = [("HackerNews", "ann", "HackerNews-ann"), ("HackerNews", "bob", None)]
    expected += [("X", "dee", "X-dee"), ("X", "eve", None)]
    assert to_multiset(ids_df.drop("user_id")) == to_multiset(expected)
    assert len({uuid.UUID(row.user_id) for row in ids_df.collect()}) == 4
