"""Test that lines are removed if and only if they exceed their site's frequency threshold."""

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from chatterlake.functions.text import link_host
from chatterlake.llm.boilerplate import remove_boilerplate
from chatterlake.llm.queries import documents_without_boilerplate
from chatterlake.llm.statements import DOCUMENTS_WITHOUT_BOILERPLATE_SQL
from tests.llm.corpus import make_sourced_df
from tests.support import to_multiset, make_df


def run_boilerplate_removal(pages_df, **options):
    result_df = remove_boilerplate(pages_df, F.col("source"), **options)
    return to_multiset(result_df.select("doc_id", "text", "n_lines_removed"))


def test_query_matches_reference_sql(spark, typical):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{typical}/documents.parquet'")
    expected = connection.execute(DOCUMENTS_WITHOUT_BOILERPLATE_SQL).fetchall()
    assert to_multiset(documents_without_boilerplate(spark, typical)) == to_multiset(
        expected
    )
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_line_frequency_is_computed_per_site(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr("chatterlake.operators.lookup.BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr("chatterlake.operators.lookup.ROWS_PER_SALT", 2)
    above_threshold = [
        (n, f"menu\nown {n}" if n < 3 else "plain " * n, "small") for n in range(5)
    ]
    at_threshold = [
        (n, f"menu\nown {n}" if n < 13 else "plain " * n, "large")
        for n in range(10, 16)
    ]
    expected = [(n, f"own {n}", 1) for n in range(3)]
    expected += [(n, text, 0) for n, text, _ in above_threshold[3:] + at_threshold]
    assert run_boilerplate_removal(
        make_sourced_df(spark, above_threshold + at_threshold), max_ratio=0.5
    ) == to_multiset(expected)


def test_same_threshold_applies_to_all_site_sizes(spark):
    rng, rows = random.Random(1), []
    for site, n_pages in {"tiny": 4, "small": 30, "large": 700}.items():
        for n in range(n_pages):
            shared_lines = [
                f"on {ratio}"
                for ratio in (0.02, 0.04, 0.07, 0.3, 1)
                if rng.random() < ratio
            ]
            rows.append((n, "\n".join([f"own {n}", *shared_lines]), site))
    rows += [(1000 + n, "an article\nin five copies", "small") for n in range(5)]

    pages_by_site = {
        site: {row[1] for row in rows if row[2] == site} for *_, site in rows
    }
    expected = []
    for doc_id, text, site in rows:
        counts = {
            x: sum(x in page.split("\n") for page in pages_by_site[site])
            for x in text.split("\n")
        }
        content_lines = [
            line
            for line, n in counts.items()
            if n == 1 or n / len(pages_by_site[site]) <= 0.05
        ]
        expected.append(
            (doc_id, "\n".join(content_lines), len(counts) - len(content_lines))
        )
    assert run_boilerplate_removal(make_sourced_df(spark, rows)) == to_multiset(
        expected
    )
    assert expected[-1][2] == 0 and not any("on 1" in text for _, text, _ in expected)


def test_counts_each_line_once_per_page(spark):
    rows = [(1, "echo\necho\necho", "a"), (2, "other", "a")]
    assert run_boilerplate_removal(make_sourced_df(spark, rows)) == to_multiset(
        [(1, rows[0][1], 0), (2, "other", 0)]
    )


def test_handles_nulls_blanks_whitespace_and_duplicate_rows(spark):
    rows = [
        (1, " ad\r\n\nbody\nad", None),
        (None, "\nad\t", None),
        (3, None, None),
        (4, "", None),
        *[(5, "twin", "b")] * 2,
    ]
    expected = [
        (1, "\nbody", 2),
        (None, "", 1),
        (3, None, 0),
        (4, "", 0),
        *[(5, "twin", 0)] * 2,
    ]
    assert run_boilerplate_removal(make_sourced_df(spark, rows)) == to_multiset(
        expected
    )


def test_long_pages_that_are_nearly_all_boilerplate(spark):
    boilerplate = "\n".join(f"line {n}" for n in range(100_000))
    rows = [(n, f"{boilerplate}\nend {n}", "a") for n in range(2)]
    expected = [(n, f"end {n}", 100_000) for n in range(2)]
    assert run_boilerplate_removal(make_sourced_df(spark, rows)) == to_multiset(
        expected
    )


def test_groups_by_url_host_with_conflicting_columns(spark):
    rows = [(f"https://WWW.a.example/{n}", f"<nav>\n<p>{n}", 7, 8, 9) for n in range(5)]
    schema = {
        "url": "string",
        "html": "string",
        "row": "int",
        "a.b": "int",
        "N_LINES": "int",
    }
    result_df = remove_boilerplate(
        make_df(spark, rows, **schema), link_host(F.col("url")), text="html"
    )
    assert result_df.columns == [
        "url",
        "html",
        "row",
        "a.b",
        "n_lines",
        "n_lines_removed",
    ]
    assert to_multiset(result_df) == to_multiset(
        (row[0], f"<p>{n}", 7, 8, 2, 1) for n, row in enumerate(rows)
    )


def test_empty_table(spark):
    assert not run_boilerplate_removal(make_sourced_df(spark, []))
