"""Test hard negative mining against brute-force scoring of all anchor-candidate pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatterlake.llm.anchor_tree import (
    Vectors,
    ScoreWindow,
    search,
    build_spanning_tree,
)
from chatterlake.llm.hard_negatives import mine_hard_negatives, quantize
from tests.support import to_multiset

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force(rows):
    valid_vectors = {
        vec_id: (label, [math.floor(256 * x) for x in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) and abs(x) < 1e7 for x in vector)
    }
    for anchor_id, (anchor_label, anchor) in valid_vectors.items():
        ranked = sorted(
            (-sum(x * y for x, y in zip(anchor, vector)), vec_id, label == anchor_label)
            for vec_id, (label, vector) in valid_vectors.items()
            if anchor_id % 5 == 0 and vec_id != anchor_id and len(vector) == len(anchor)
        )
        for positive_sort_key, positive_id, _ in [row for row in ranked if row[2]][:5]:
            negatives_in_window = [
                r
                for r in ranked
                if not r[2]
                and -50 * positive_sort_key <= -100 * r[0] <= -95 * positive_sort_key
            ]
            for rank, (negative_sort_key, negative_id, _) in enumerate(
                negatives_in_window[:3], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, -positive_sort_key, -negative_sort_key


def edge_case_embeddings():
    rng = random.Random(5)
    rows = [
        (n, [rng.gauss() / 3 for _ in "uvwxyz"], rng.choice([0, 0, 1, 2]))
        for n in range(200)
    ]
    tied = [
        (n, [rng.choice([-0.5, 0.0, 0.5, 1.0]) for _ in "xy"], n % 3)
        for n in range(200, 280)
    ]
    large_norm = [
        (n, [rng.uniform(1e5, 4e6) for _ in "xyz"], n % 2) for n in range(280, 310)
    ]
    empty = [(n, [], n % 2) for n in range(310, 316)]
    invalid_vectors = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1e300, 1.0],
    ]
    invalid = [(400 + 5 * n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    unmatched = [(500, [1.0, 1.0], None), (None, [1.0, 1.0], 1), (505, [1.0, 1.0], 77)]
    return rows + rows[:7] + tied + large_norm + empty + invalid + unmatched


@pytest.mark.parametrize(
    "sizes", [{}, {"anchors_per_band": 25, "components_per_shard": 800}]
)
def test_triplets_match_brute_force_regardless_of_sharding(spark, sizes):
    rows = edge_case_embeddings()
    conflicting_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"id": F.lit(1), "vector": F.lit(2)}
    )
    triplets_df = mine_hard_negatives(
        quantize(conflicting_df), F.col("id") % 5 == 0, **sizes
    )
    expected = to_multiset(brute_force(rows))
    assert len(expected) > 500 and to_multiset(triplets_df) == expected


def test_empty_table_returns_no_triplets(spark):
    assert mine_hard_negatives(
        quantize(spark.createDataFrame([], SCHEMA)), F.lit(True)
    ).isEmpty()


def test_pruning_is_exact_and_skips_most_candidates_on_clustered_vectors():
    rng = np.random.default_rng(2)
    centroids = rng.normal(0, 100, (8, 16))
    points = (
        centroids[rng.integers(0, 8, 4000)] + rng.normal(0, 3, (4000, 16))
    ).astype(np.int64)
    candidates = Vectors(np.arange(4000), rng.integers(0, 4, 4000), points)
    order, tree = build_spanning_tree(points[:300])
    anchors = Vectors(*(column[order] for column in candidates))
    windows = [[ScoreWindow(0, 10**9, 3)] for _ in order]
    tiles = [
        Vectors(*(column[start : start + 200] for column in candidates))
        for start in range(0, 4000, 200)
    ]

    n_scored = search(anchors, tree, windows, tiles, same_label=False)

    is_candidate = anchors.labels[:, None] != candidates.labels
    scores = np.where(is_candidate, anchors.components @ points.T, -1)
    expected_ids = np.argsort(-scores, axis=1, kind="stable")[:, :3]
    assert [
        [row_id for _, row_id in window.best] for (window,) in windows
    ] == expected_ids.tolist()
    assert n_scored < 0.25 * is_candidate.sum()


def test_builds_minimum_spanning_tree_in_topological_order():
    order, tree = build_spanning_tree(np.array([[10], [1], [12], [-3], [4]]))
    assert all(parent < index for index, parent in enumerate(tree.parents))
    assert dict(zip(order, tree.distances.round(3))) == {1: 1, 4: 3, 0: 6, 2: 2, 3: 3}
