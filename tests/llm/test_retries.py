"""Test that results are unchanged when Spark tasks fail partway through and are retried."""

import random

import pytest
from pyspark.sql import functions as F

from chatterlake.llm import multi_index, warc
from chatterlake.llm.boilerplate import remove_boilerplate
from chatterlake.llm.fingerprints import aggregate_fingerprints, fingerprint_documents
from chatterlake.llm.hard_negatives import mine_hard_negatives, quantize
from chatterlake.llm.near_duplicates import near_duplicate_groups
from chatterlake.llm.page_templates import extract_main_text
from chatterlake.llm.prefix_trie import (
    number_turns,
    build_prefix_trie,
    with_end_digests,
)
from chatterlake.llm.queries import (
    build_token_pieces,
    with_copies,
    assign_sequence_positions,
    add_quality_scores,
)
from chatterlake.llm.repeats import remove_repeats
from chatterlake.llm.tool_calls import format_conversations
from tests.llm.corpus import prose, replace_words, make_sourced_df
from tests.llm.test_tool_calls import SCHEMA, TOOLS, answers, tool_call_turn, call
from tests.support import to_multiset
from tests.test_retries import fail_first_task_attempt


def packed(documents):
    return assign_sequence_positions(build_token_pieces(documents))


def without_footers(documents):
    pages_df = documents.withColumn("text", F.concat_ws("\n", "text", "source"))
    return remove_boilerplate(pages_df, F.col("source"))


def scored(documents):
    return add_quality_scores(
        documents, documents.selectExpr("doc_id", "doc_id % 2 AS quality")
    )


def fingerprinted(documents):
    return aggregate_fingerprints(
        fingerprint_documents(documents), ["source"]
    ).selectExpr("string(struct(*))")


def without_repeats(documents):
    return remove_repeats(documents, n_batches=2).drop("removed")


def articles(documents):
    pages_df = documents.withColumn(
        "html", F.concat(F.lit("<nav>Home</nav><main><p>"), "text")
    )
    return extract_main_text(pages_df, F.col("source"))


def trie(documents):
    turns_df = documents.selectExpr(
        "doc_id DIV 4 conv_id", "doc_id % 4 turn", "source role", "text"
    )
    return with_end_digests(build_prefix_trie(number_turns(turns_df)))


def embeddings(documents):
    embedding_expr = "transform(sequence(1, 6), n -> sin(doc_id * n + n)) AS embedding"
    return documents.selectExpr(
        "doc_id AS vec_id", embedding_expr, "int(doc_id % 3) AS label"
    )


def neighbours(documents):
    vectors_df = multi_index.select_valid_vectors(embeddings(documents))
    return multi_index.find_nearest_neighbours(vectors_df, F.col("id") % 10 == 0, 5)


def negatives(documents):
    return mine_hard_negatives(quantize(embeddings(documents)), F.col("id") % 10 == 0)


JOBS = [
    near_duplicate_groups,
    with_copies,
    packed,
    without_footers,
    scored,
    fingerprinted,
]
JOBS += [without_repeats, articles, trie, neighbours, negatives]


@pytest.fixture
def documents(spark):
    rng = random.Random(12)
    originals = [prose(rng, 150) for _ in range(20)]
    rows = [
        (n, replace_words(rng, originals[n % 20], n % 3), "ab"[n % 2])
        for n in range(90)
    ]
    return make_sourced_df(spark, rows)


@pytest.mark.parametrize("job", JOBS)
def test_results_are_unchanged_after_retry(documents, job):
    expected = to_multiset(job(documents))
    assert expected and to_multiset(job(fail_first_task_attempt(documents))) == expected


def test_tool_calls_stay_linked_after_retry(spark):
    # The tool calls and results are synthetic.
    rows = [tool_call_turn(n, 0, call("b", "a"), call("a")) for n in range(20)]
    rows += [answers(n, 1, call_id) for n in range(20) for call_id in "ab"]
    turns_df = spark.createDataFrame(rows, SCHEMA)
    retried_df, baseline_df = (
        format_conversations(df, TOOLS)
        for df in (fail_first_task_attempt(turns_df), turns_df)
    )
    assert sorted(retried_df.collect()) == sorted(baseline_df.collect())


def test_archives_contain_each_page_exactly_once_after_retry(
    spark, documents, tmp_path
):
    pages_df = documents.toDF("page_id", "html", "url")
    warc.write_archives(
        fail_first_task_attempt(pages_df), str(tmp_path), file_bytes=5000
    )
    records_df = warc.read_archives(
        fail_first_task_attempt(warc.find_archives(spark, str(tmp_path)))
    )
    assert to_multiset(
        records_df.selectExpr("bigint(fields['page-id'])")
    ) == to_multiset(pages_df.select("page_id"))
