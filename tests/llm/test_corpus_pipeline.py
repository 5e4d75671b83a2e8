"""Test that each pipeline stage processes the full output of the previous stage."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chatterlake.llm.frames import store
from chatterlake.llm.queries import read_table
from tests.llm.corpus import prose, make_sourced_df
from tests.llm.test_near_duplicates import brute_force_groups
from tests.llm.test_packing import count_sequences, expected_pieces
from tests.support import to_multiset, read_snapshot_records


def run_stages_separately(spark, docs, folder):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        input_df, (docs, _) = docs, store(stage(spark, docs, folder), name)
        assert docs.dtypes == input_df.dtypes or name == corpus_pipeline.STAGES[-1][0]
        results.append(docs.collect())
    return results


def ids(rows):
    return {row.doc_id for row in rows}


def test_each_stage_produces_expected_output(spark, typical):
    docs = read_table(spark, typical, "documents")
    filtered, cleaned, deduplicated, mixed, packed = run_stages_separately(
        spark, docs, typical
    )

    labels = read_snapshot_records(typical, "labels")
    assert sum(
        (row["doc_id"] in ids(filtered)) == row["quality"] for row in labels
    ) > 0.98 * len(labels)

    assert len(cleaned) > 0.98 * len(filtered) and all(
        row.n_chars == len(row.text) for row in cleaned
    )
    assert sum(row.n_chars for row in cleaned) < sum(row.n_chars for row in filtered)

    groups = brute_force_groups([(row.doc_id, row.text) for row in cleaned], 5)
    assert (
        ids(deduplicated)
        == {doc_id for doc_id, *_, is_canonical in groups if is_canonical}
        != ids(cleaned)
    )

    n_input_words, n_sampled_words = (
        sum(len(row.text.split()) for row in rows) for rows in (deduplicated, mixed)
    )
    assert set(mixed) <= set(deduplicated) and n_sampled_words == pytest.approx(
        1.5 * n_input_words, rel=0.05
    )

    expected = expected_pieces([(row.doc_id, row.text) for row in mixed], 2048)
    assert to_multiset((*row[:4], row.ids) for row in packed) == to_multiset(expected)
    assert (
        count_sequences(packed, 2048)
        < 1.01 * sum(row.length for row in packed) / 2048 + 1
    )
    assert to_multiset(corpus_pipeline.run(spark, typical)) == to_multiset(packed)


def test_all_stages_handle_edge_cases_and_conflicting_columns(spark, small):
    first, second, third = (
        row["text"] for row in read_snapshot_records(small, "documents")[:3]
    )
    long_text = prose(random.Random(1), 100_000)
    rows = [
        (1, None, "a"),
        (2, "", None),
        (None, first, None),
        (4, long_text, "a"),
        (5, third, "b"),
    ]
    conflicting_columns = [
        "score",
        "predicted",
        "size",
        "copies",
        "row",
        "n_lines",
        "ids",
    ]
    docs = make_sourced_df(spark, [*rows, *[(6, second, "a")] * 2])
    docs = docs.withColumns(dict.fromkeys(conflicting_columns, F.lit("mine")))
    docs = docs.withColumn("doc_id", F.col("doc_id") + 10**6)
    filtered, cleaned, deduplicated, mixed, packed = run_stages_separately(
        spark, docs, small
    )
    assert to_multiset(filtered) == to_multiset(cleaned) == to_multiset(docs)
    assert to_multiset(deduplicated) == to_multiset(docs.distinct()) and set(
        mixed
    ) <= set(deduplicated)
    assert ids(packed) == ids(mixed) >= {None, 10**6 + 4}


def test_empty_table(spark, small):
    assert run_stages_separately(spark, make_sourced_df(spark, []), small) == [[]] * 5
