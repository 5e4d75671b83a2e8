"""Tests comparing the graph reports with brute-force reference implementations."""

import re
from collections import Counter

import pytest

from chatterlake.analytics.queries import hn_author_influence, x_mention_groups
from tests import brute_force
from tests.support import to_multiset, read_snapshot_records, run_sql

REPLIES_SQL = """
    SELECT r.by_user, p.by_user FROM ${distinct_hn_items} r JOIN ${distinct_hn_items} p
    ON r.parent = p.id AND r.by_user <> p.by_user AND r.by_user <> '' AND p.by_user <> ''
"""


def test_author_influence_matches_pagerank(spark, folder):
    replies = run_sql(folder, REPLIES_SQL).fetchall()
    result = hn_author_influence(spark, folder).collect()
    expected = brute_force.pagerank(Counter(replies))
    assert {row.username: row.influence for row in result} == pytest.approx(
        expected, rel=0.001
    )
    replies_received = Counter(target for _, target in replies)
    assert all(row.replies_received == replies_received[row.username] for row in result)


def test_mention_groups_match_connected_components(spark, folder):
    rows = [row for row in read_snapshot_records(folder, "x_rows") if row["user_name"]]
    names = {row["user_name"] for row in rows}
    edges = {(name, name) for name in names} | {
        (row["user_name"], mention)
        for row in rows
        for mention in re.findall(r"\B@(\w+)", row["text"] or "", re.ASCII)
        if mention in names
    }
    groups = brute_force.find_component_roots(edges)
    sizes = Counter(groups.values())
    expected = [(name, group, sizes[group]) for name, group in groups.items()]
    assert to_multiset(x_mention_groups(spark, folder)) == to_multiset(expected)
