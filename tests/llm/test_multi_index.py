"""Test multi-index search recall, scores and ranking against brute force."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chatterlake.llm import multi_index
from chatterlake.llm.multi_index import (
    build_index,
    calibrate_search_budget,
    search,
    select_valid_vectors,
)
from chatterlake.llm.queries import nearest_embeddings
from tests.support import to_multiset, read_snapshot_records


def vectors(spark, rows):
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "id": pa.int8()}
    )
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return select_valid_vectors(
        spark.createDataFrame(pa.Table.from_pylist(records, schema))
    )


def compute_recall(result_df, points, k):
    """Validate ranks, scores and ordering, then return recall@k. IDs index into ``points``."""
    neighbours_by_query = defaultdict(list)
    for row in sorted(result_df.collect()):
        assert row.score == pytest.approx(
            points[row.query_id] @ points[row.vec_id], abs=1e-12
        )
        neighbours_by_query[row.query_id].append((-row.score, row.vec_id))
        assert row.rank == len(neighbours_by_query[row.query_id])
    assert list(neighbours_by_query) == list(range(0, len(points), 20))
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        assert neighbours == sorted(set(neighbours)) and len(neighbours) == k
        scores = (points * points[query_id]).sum(axis=1)
        scores[query_id] = -math.inf
        hits += len(
            set(np.argsort(-scores, kind="stable")[:k])
            & {vec_id for _, vec_id in neighbours}
        )
    return hits / (k * len(neighbours_by_query))


def test_query_recall(spark, typical):
    rows = sorted(
        read_snapshot_records(typical, "embeddings"), key=lambda row: row["vec_id"]
    )
    points = np.array([row["embedding"] for row in rows])
    assert compute_recall(nearest_embeddings(spark, typical), points, 20) >= 0.95


def test_recall_with_varying_norms_and_skew_across_shards(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "ENTRIES_PER_SHARD", 300)
    monkeypatch.setattr(multi_index, "QUERIES_PER_BLOCK", 100)
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(30, 15))
    points = centroids[rng.integers(30, size=6000)] + rng.normal(size=(6000, 15)) / 3
    points *= rng.uniform(0.5, 2, size=(6000, 1))
    points[::3] = 2 * points[0]
    index = build_index(vectors(spark, enumerate(points.tolist())), sample_size=1500)
    queries_df = index.entries.filter("id % 20 = 0")
    budget = calibrate_search_budget(
        index, index.entries.filter("id % 20 = 1"), 10, sample_size=100
    )
    assert index.cell_sizes.sum() == 6000 and budget < 3000
    assert compute_recall(search(index, queries_df, 10, budget), points, 10) >= 0.9
    assert compute_recall(search(index, queries_df, 10, 6000), points, 10) == 1


def test_handles_invalid_vectors_ties_duplicates_and_mixed_dimensions(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1]]
    rows = [
        (0, [1, 0]),
        (2, [3, 1]),
        (1, [3, 5]),
        (1, [3, 5]),
        (3, [-1, 0]),
        (None, [9, 9]),
    ]
    rows += [(20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)]
    valid_df = vectors(spark, [*rows, (200, [1, 1, 1]), (7, [1, 2, 3]), (220, [5])])
    neighbours_df = multi_index.find_nearest_neighbours(
        valid_df, F.col("id") % 20 == 0, 20
    )
    assert to_multiset(neighbours_df) == to_multiset(
        [(0, 1, 1, 3.0), (0, 2, 2, 3.0), (0, 3, 3, -1.0), (200, 1, 7, 6.0)]
    )
    with pytest.raises(ValueError, match="one length"):
        build_index(valid_df)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_empty_without_queries_or_candidates(spark, rows):
    assert (
        multi_index.find_nearest_neighbours(
            vectors(spark, rows), F.col("id") == 0, 20
        ).count()
        == 0
    )


def test_heap_traversal_visits_all_cells_in_summed_distance_order():
    rng = np.random.default_rng(2)
    first_distances = rng.normal(size=9)
    second_distances = rng.normal(size=5)
    expected = np.argsort(
        np.add.outer(first_distances, second_distances).ravel()
    ).tolist()
    assert list(multi_index.walk_cells(first_distances, second_distances)) == expected
