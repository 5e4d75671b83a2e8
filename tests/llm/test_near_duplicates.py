"""Test near-duplicate groups against all-pairs comparison, and verify SuperMinHash signatures."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chatterlake.llm import arrays, near_duplicates, superminhash, union_find
from chatterlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from chatterlake.llm.queries import near_duplicate_documents
from tests.llm.corpus import documents, prose, replace_words
from tests.support import to_multiset, make_df, read_snapshot_records


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_groups(rows, width):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        if left and groups[a] is not groups[b] and 0.7 < len(right) / len(left) < 1.3:
            intersection_size = len(left & right)
            if 100 * intersection_size >= 80 * (
                len(left) + len(right) - intersection_size
            ):
                merged = groups[a] | groups[b]
                groups |= dict.fromkeys(merged, merged)
    return to_multiset(
        (n, len(shingle_sets[n]), min(group), n == min(group))
        for n, group in groups.items()
    )


def test_query_matches_brute_force(spark, typical):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_snapshot_records(typical, "documents")
    ]
    expected = brute_force_groups(rows, 2)
    assert to_multiset(near_duplicate_documents(spark, typical)) == expected
    assert not all(is_canonical for *_, is_canonical in expected)


def test_splitting_large_groups_into_blocks_preserves_matches(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 12)
    rng = random.Random(5)
    dense_base = prose(rng, 200)
    sparse_base = prose(rng, 200)
    edit_chain = [prose(rng, 200)]
    for _ in range(25):
        edit_chain.append(replace_words(rng, edit_chain[-1], 3))
    texts = [*edit_chain, *[dense_base] * 100, *(prose(rng, 50) for _ in range(30))]
    texts += [replace_words(rng, dense_base, 1) for _ in range(200)]
    texts += [replace_words(rng, sparse_base, rng.randint(2, 6)) for _ in range(80)]
    rng.shuffle(texts)
    rows = list(enumerate([replace_words(rng, dense_base, 7), *texts]))
    assert to_multiset(
        near_duplicate_groups(documents(spark, rows))
    ) == brute_force_groups(rows, 5)


def test_templated_pages_avoid_pair_explosion_and_preserve_matches(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 12)
    row_counts = []
    original_block_pairs = near_duplicates._block_pairs

    def block_pairs_spy(df):
        row_counts.append(original_block_pairs(df).count())
        return original_block_pairs(df)

    monkeypatch.setattr(near_duplicates, "_block_pairs", block_pairs_spy)
    rng = random.Random(6)
    template = prose(rng, 164)
    texts = [f"{template} {prose(rng, rng.randint(22, 45))}" for _ in range(500)]
    # Two pages with 20 page-specific words each are exactly at the similarity threshold.
    texts += [f"{template} {prose(rng, n_words)}" for n_words in (20, 20, 19, 21)]
    texts += [replace_words(rng, text, 2) for text in texts[:10]]
    rows = list(enumerate(texts))
    assert to_multiset(
        near_duplicate_groups(documents(spark, rows))
    ) == brute_force_groups(rows, 5)
    assert row_counts[0] < 4 * len(rows)


def test_handles_threshold_ties_casing_and_edge_cases(spark):
    rows = [
        (1, "a b c d e"),
        (2, "A\tb\x0bc  d e F\n"),
        (3, "a b c d"),
        (4, "É"),
        (5, "é"),
        (6, " é "),
        *[
            (7, None),
            (8, ""),
            (9, " "),
            (None, "é"),
            (10, "x y"),
            (10, "x y"),
            (11, "x\xa0y"),
        ],
    ]
    conflicting_df = documents(spark, rows).withColumn("node", F.lit(0))
    expected = [
        (1, 4, 1),
        (2, 5, 1),
        (3, 3, 3),
        (4, 1, 4),
        (5, 1, 5),
        (6, 1, 5),
        (7, 0, 7),
    ]
    expected += [
        (8, 0, 8),
        (9, 0, 9),
        (None, 1, None),
        (10, 1, 10),
        (10, 1, 10),
        (11, 1, 11),
    ]
    groups_df = near_duplicate_groups(conflicting_df, SimilarityConfig(shingle_words=2))
    assert to_multiset(groups_df) == to_multiset(
        (*row, row[0] == row[2]) for row in expected
    )


def test_deduplication_compares_full_texts_and_preserves_columns(spark):
    rng = random.Random(6)
    long_text = prose(rng, 100_000)
    rows = [
        (3, long_text),
        (3, long_text),
        (4, replace_words(rng, long_text, 500)),
        (5, long_text + prose(rng, 50_000)),
    ]
    conflicting_df = documents(spark, [*rows, (None, long_text)]).withColumn(
        "node", F.lit("mine")
    )
    deduplicated_df = drop_near_duplicates(conflicting_df)
    assert deduplicated_df.columns == conflicting_df.columns
    assert to_multiset(deduplicated_df.drop("text")) == to_multiset(
        [(3, "mine"), (5, "mine"), (None, "mine")]
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingle_counts(width):
    texts = [None, "", "a", "a b", "a a a a a a a", "b a b a b a c d e", "a b c d"]
    _, offsets = superminhash.shingle_sets(pa.array(texts), width)
    assert np.diff(offsets).tolist() == [len(shingles(text, width)) for text in texts]


@pytest.mark.parametrize("n_elements", [1, 4, 500])
def test_early_stopping_preserves_signatures(n_elements):
    elements = np.arange(n_elements, dtype=np.uint64)
    size = 31
    states = arrays.splitmix64(elements)
    permutation_params = [
        ((s >> 32) * size >> 32, (s % 2**32 * (size - 1) >> 32) + 1)
        for s in states.tolist()
    ]
    min_hashes = [2**64] * size
    for rank in range(size):
        states = arrays.splitmix64(states)
        for (start, stride), state in zip(permutation_params, states.tolist()):
            slot = (start + rank * stride) % size
            min_hashes[slot] = min(min_hashes[slot], rank << 48 | state >> 16)
    assert superminhash.signatures(
        elements, np.array([0, n_elements]), size
    ).tolist() == [min_hashes]


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    element_sets = np.random.default_rng(0).integers(
        2**63, size=(3000, 50), dtype=np.uint64
    )
    offsets = np.arange(len(element_sets) + 1) * 45
    left = superminhash.signatures(element_sets[:, :45].ravel(), offsets, 288)
    right = superminhash.signatures(element_sets[:, 5:].ravel(), offsets, 288)
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.002)
    assert estimates.var() < 0.65 * 0.8 * 0.2 / 288
    shared_bands = superminhash.compute_band_keys(
        left, 48
    ) == superminhash.compute_band_keys(right, 48)
    assert shared_bands.any(axis=1).all()


@pytest.mark.parametrize("links_per_task", [10**6, 40])
def test_union_find_resolves_long_paths(spark, monkeypatch, links_per_task):
    monkeypatch.setattr(union_find, "LINKS_PER_TASK", links_per_task)
    path = random.Random(7).sample(range(200), 200)
    edges_df = make_df(
        spark, [*zip(path, path[1:]), (300, 300), (501, 500)], a="bigint", b="bigint"
    )
    expected = [(node, 0) for node in range(1, 200)] + [(501, 500)]
    assert to_multiset(union_find.union_find(edges_df)) == to_multiset(expected)
