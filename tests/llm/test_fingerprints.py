"""Test that fingerprints depend only on the multiset of paragraphs and update additively."""

import hashlib
import struct

import pytest
from pyspark.sql import functions as F

from chatterlake.llm import fingerprints
from chatterlake.llm.fingerprints import (
    LANES,
    as_hex,
    aggregate_fingerprints,
    fingerprint,
    fingerprint_documents,
)
from tests.llm.corpus import documents, make_sourced_df
from tests.support import to_multiset, make_df


def reference_fingerprint(text):
    lanes = [0] * LANES
    for paragraph in filter(None, (text or "").split("\n")):
        digest = hashlib.shake_128(paragraph.encode()).digest(2 * LANES)
        vector = struct.unpack(f"<{LANES}h", digest)
        lanes = [(lane + component) % 2**32 for lane, component in zip(lanes, vector)]
    return "".join(f"{lane:08x}" for lane in lanes)


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_handles_edge_case_and_long_texts_with_conflicting_column(spark):
    texts = [None, "", "\n\n", "a", "a", "a\na", "a\nb", "b\n\na\n", "é😀"]
    texts.append(make_paragraphs(range(9000)))
    docs = documents(spark, [(None, text) for text in texts]).withColumn(
        "fingerprint", F.lit(1)
    )
    actual = (
        fingerprint_documents(docs)
        .select("text", as_hex(F.col("fingerprint")))
        .collect()
    )
    assert to_multiset(actual) == to_multiset(
        (text, reference_fingerprint(text)) for text in texts
    )
    assert reference_fingerprint("a\nb") == reference_fingerprint(
        "b\n\na\n"
    ) and reference_fingerprint("a") != reference_fingerprint("a\na")


def test_incremental_updates_match_full_rehash_despite_lane_overflow(spark):
    repeated_text = "same\n" * 400_000
    rows = [("a\nb\nc", "b", "x\ny", "y\na\nc\nx"), ("a", "a", "", "")]
    rows.append((repeated_text, None, repeated_text, repeated_text * 2))
    edits_df = make_df(
        spark, rows, old="string", gone="string", added="string", new="string"
    )
    after_delete = fingerprints.delete(fingerprint(F.col("old")), F.col("gone"))
    after_insert = fingerprints.insert(after_delete, F.col("added"))
    assert to_multiset(
        edits_df.select(after_insert == fingerprint(F.col("new")))
    ) == to_multiset([(True,)] * 3)


def test_tanimoto_similarity_estimates_paragraph_overlap(spark):
    base_text = make_paragraphs(range(100))
    rows = [
        (base_text, make_paragraphs(range(n, n + 100)), (100 - n) / (100 + n))
        for n in (0, 10, 50, 100)
    ]
    pairs_df = make_df(
        spark, [*rows, (None, "", 1), ("a", "", 0)], a="string", b="string"
    )
    similarity_df = pairs_df.select(
        fingerprints.tanimoto_similarity(
            fingerprint(F.col("a")), fingerprint(F.col("b"))
        )
    )
    similarities = [value for (value,) in similarity_df.collect()]
    assert similarities[1:4] == pytest.approx([row[2] for row in rows[1:]], abs=0.12)
    assert (similarities[0], similarities[4], similarities[5]) == (1, 1, 0)


def test_group_aggregate_matches_fingerprint_of_combined_paragraphs(spark):
    rows = [(1, "a\nb", "x"), (1, "a\nb", "x"), (2, None, "x"), (3, "c", None)]
    aggregated_df = aggregate_fingerprints(
        fingerprint_documents(make_sourced_df(spark, rows).repartition(3)), ["source"]
    )
    expected = [
        ("x", reference_fingerprint("a\na\nb\nb")),
        (None, reference_fingerprint("c")),
    ]
    assert to_multiset(
        aggregated_df.select("source", as_hex(F.col("fingerprint")))
    ) == to_multiset(expected)


def test_empty_table(spark):
    aggregated_df = aggregate_fingerprints(fingerprint_documents(documents(spark, [])))
    assert to_multiset(
        aggregated_df.select(as_hex(F.col("fingerprint")))
    ) == to_multiset([(reference_fingerprint(""),)])
