"""Approximate maximum inner product search with an inverted multi-index.

Based on Babenko and Lempitsky (2012): the two halves of a vector are quantised separately, and a
pair of centroids defines a *cell*. A query probes cells in order of the summed distance to their
two centroids until it reaches its candidate budget. The candidates are then reranked using the
original vectors. The distance to a centroid is the negated inner product.

Entries are sharded by cell, and each query is routed only to the shards that hold its cells. A
cell larger than a shard, such as one full of duplicates, is split across several shards. A hot
shard is replicated so that each replica serves one block of queries.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.llm import arrays
from chatterlake.llm.frames import store
from chatterlake.operators.keyed import union_all
from chatterlake.operators.lookup import lookup
from chatterlake.operators.ranking import top_k
from chatterlake.sources.scratch import discard

# Approximate number of entries and queries per reranking task.
ENTRIES_PER_SHARD = 4096
QUERIES_PER_BLOCK = 16_384

# The target cell size sets the number of centroids per half. The cap bounds the broadcast size.
_ENTRIES_PER_CELL, _MAX_CENTROIDS = 12, 1024

# A generous upper bound on an inner product's rounding error, relative to the vector norms.
_ROUNDING_TOLERANCE = 1e-10

_QUERIES_PER_BATCH = 512
_LLOYD_ITERATIONS = 12
_SCORED_SCHEMA = "query_id bigint, vec_id bigint, score double"

Codebooks = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class MultiIndex:
    """A codebook per half, the cell sizes, and the entries (``id``, ``vector``, ``cell``)."""

    codebooks: Codebooks
    cell_sizes: np.ndarray
    entries: DataFrame

    @property
    def dimension(self) -> int:
        """The dimension of the indexed vectors."""
        return sum(centroids.shape[1] for centroids in self.codebooks)


def select_valid_vectors(
    rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Return the integer ``id`` and double-precision ``vector`` of each valid row.

    Drops all other columns, rows with a null id, and vectors that are null, empty, all zero or
    contain a null or non-finite component. Deduplicates by id, keeping the vector that sorts first.
    """
    vectors = rows.select(
        F.col(vec_id).cast("bigint").alias("id"),
        F.col(vector).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    valid = vectors.filter(
        F.isnotnull("id") & is_finite & F.exists("vector", lambda x: x != 0)
    )
    return valid.groupBy("id").agg(F.min("vector").alias("vector"))


def find_nearest_neighbours(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """Build an index, calibrate the budget and run :func:`search` for rows matching ``is_query``.

    ``vectors`` is the output of :func:`select_valid_vectors`. Each dimension is searched
    separately, as the inner product is undefined for vectors of different dimensions. A query
    with no candidates produces no rows, and empty input gives an empty result.
    """
    stored, stats = store(
        vectors, "vectors", lengths=F.collect_set(F.when(is_query, F.size("vector")))
    )

    def search_dimension(length: int) -> DataFrame:
        index = build_index(stored.filter(F.size("vector") == length))
        queries = index.entries.filter(is_query)
        return search(index, queries, k, calibrate_search_budget(index, queries, k))

    neighbours = union_all(map(search_dimension, stats.lengths or [0]))
    discard(stored)
    return neighbours


def build_index(vectors: DataFrame, *, sample_size: int = 32_768) -> MultiIndex:
    """Index the output of :func:`select_valid_vectors`. All vectors must have the same dimension.

    The centroids are fitted on at most ``sample_size`` vectors, sampled by a hash of their id.
    """
    dimension_counts = vectors.groupBy(F.size("vector")).count().take(2)
    if len(dimension_counts) > 1:
        raise ValueError("an index holds vectors of one length")
    dimension, n_vectors = dimension_counts[0] if dimension_counts else (0, 0)
    sample = _to_matrix(
        _sample_vectors(vectors, n_vectors, sample_size)["vector"], dimension
    )
    n_centroids = min(math.isqrt(n_vectors // _ENTRIES_PER_CELL) + 1, _MAX_CENTROIDS)
    left_codebook, right_codebook = (
        _k_means(half, n_centroids) for half in _split_halves(sample)
    )

    @F.arrow_udf("bigint")
    def assign_cell(batch: pa.Array) -> pa.Array:
        left, right = _split_halves(_to_matrix(batch, dimension))
        return pa.array(
            _quantise(left, left_codebook) * len(right_codebook)
            + _quantise(right, right_codebook)
        )

    entries, _ = store(vectors.withColumn("cell", assign_cell("vector")), "multi-index")
    counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(len(left_codebook) * len(right_codebook), np.int64)
    cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    return MultiIndex((left_codebook, right_codebook), cell_sizes, entries)


def calibrate_search_budget(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.97,
    sample_size: int = 200,
) -> int:
    """Estimate the candidate budget per query that :func:`search` needs to reach ``recall``.

    Recall is measured on at most ``sample_size`` queries, using a brute-force search of all
    entries as ground truth.
    """
    queries = queries.filter(F.size("vector") == index.dimension)
    sample = _sample_vectors(queries, queries.count(), sample_size)
    ids = sample["id"].to_pylist()
    vectors = _to_matrix(sample["vector"], index.dimension)

    def search_brute_force(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probes = (
                (query_id, vector, slice(None))
                for query_id, vector in zip(ids, vectors)
            )
            yield from _rerank(pa.table(batch), probes, k).to_batches()

    scored = index.entries.mapInArrow(
        search_brute_force, f"{_SCORED_SCHEMA}, cell bigint"
    )
    ground_truth = (
        _select_top_k(scored, k)
        .groupBy("query_id")
        .agg(F.collect_list("cell"))
        .collect()
    )
    required_budgets = [0]
    for query_id, cells in ground_truth:
        distances = np.add.outer(
            *_centroid_distances(vectors[ids.index(query_id)], index.codebooks)
        ).ravel()
        for cell in cells:
            n_candidates = index.cell_sizes[distances <= distances[cell]].sum()
            required_budgets.append(n_candidates - index.cell_sizes[cell] + 1)
    return int(np.quantile(required_budgets, recall, method="higher"))


def search(index: MultiIndex, queries: DataFrame, k: int, budget: int) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` comes from :func:`select_valid_vectors`; a query whose dimension differs from the
    index's produces no rows. Each query probes whole cells until it has at least ``budget``
    candidates and more than ``k``. The score is the exact inner product, with ties broken by the
    lower id. An entry with the same id as the query is excluded.
    """
    queries, stats = store(
        queries.filter(F.size("vector") == index.dimension), "queries"
    )
    n_blocks = math.ceil(stats.rows / QUERIES_PER_BLOCK) or 1
    layout = (
        index.codebooks,
        index.cell_sizes,
        np.cumsum(index.cell_sizes) - index.cell_sizes,
    )
    sc = queries.sparkSession.sparkContext
    broadcast_layout = sc.broadcast(layout)

    @F.arrow_udf("bigint")
    def assign_shard(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        _, sizes, starts = broadcast_layout.value
        positions = (
            starts[cells.to_numpy()] + hashes.to_numpy() % sizes[cells.to_numpy()]
        )
        return pa.array(positions // ENTRIES_PER_SHARD)

    # Cell traversal is CPU-heavy on little data, so partition the queries by row count, not size.
    probes = queries.repartition(max(sc.defaultParallelism, n_blocks), "id").mapInArrow(
        partial(_generate_probes, layout=broadcast_layout, budget=max(budget, k + 1)),
        "shard bigint, query_id bigint, query array<double>, cells array<int>",
    )
    entries = index.entries.withColumn("shard", assign_shard("cell", F.xxhash64("id")))
    group_keys = ["shard"]
    if n_blocks > 1:
        (entries, probes), group_keys = _split_probes_into_blocks(entries, probes), [
            "shard",
            "block",
        ]
    cogrouped = entries.groupBy(*group_keys).cogroup(probes.groupBy(*group_keys))
    return _select_top_k(
        cogrouped.applyInArrow(
            lambda left, right: _search_shard(left, right, k), _SCORED_SCHEMA
        ),
        k,
    )


def walk_cells(first: np.ndarray, second: np.ndarray) -> Iterator[int]:
    """Yield all cells by ascending sum of centroid distances, using the multi-sequence algorithm.

    The heap holds one pair for each first-half centroid reached so far.
    """
    rows = np.argsort(first).tolist()
    columns = np.argsort(second).tolist()
    row_dists = first[rows].tolist()
    column_dists = second[columns].tolist()
    heap = [(row_dists[0] + column_dists[0], 0, 0)]
    while heap:
        _, row, column = heapq.heappop(heap)
        yield rows[row] * len(columns) + columns[column]
        if column + 1 < len(columns):
            heapq.heappush(
                heap, (row_dists[row] + column_dists[column + 1], row, column + 1)
            )
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))


def _split_probes_into_blocks(
    entries: DataFrame, probes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split each shard's probes into blocks and replicate its entries once per block."""
    probes, _ = store(probes, "probes", wide_rows=True)
    n_blocks = F.ceil(F.count("*") / QUERIES_PER_BLOCK).alias("n_blocks")
    block_counts, stats = store(probes.groupBy("shard").agg(n_blocks), "visited-shards")

    def with_block(rows: DataFrame, key: str, block: Column) -> DataFrame:
        joined = lookup(
            rows,
            block_counts,
            ["shard"],
            spread_by=key,
            dimension_bytes=16 * stats.rows,
        )
        return joined.withColumn("block", block).drop("n_blocks")

    return (
        with_block(
            entries, "id", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
        ),
        with_block(probes, "query_id", F.pmod(F.hash("query_id"), "n_blocks")),
    )


def _sample_vectors(vectors: DataFrame, n_vectors: int, size: int) -> pa.Table:
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "id"), 11) / 2.0**53
    oversampled = vectors.filter(uniform_hash < 2 * size / max(n_vectors, 1))
    return (
        oversampled.orderBy(uniform_hash, "id")
        .limit(size)
        .select("id", "vector")
        .toArrow()
    )


def _select_top_k(scored: DataFrame, k: int) -> DataFrame:
    ranked = top_k(scored, ["query_id"], [F.desc("score"), "vec_id"], k)
    rank = F.col("rank_position").cast("int").alias("rank")
    return ranked.select("query_id", rank, *scored.columns[1:])


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int = -1) -> np.ndarray:
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().reshape(len(combined), dimension)


def _split_halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _centroid_distances(query: np.ndarray, codebooks: Codebooks) -> list[np.ndarray]:
    return [
        -(centroids @ half) for centroids, half in zip(codebooks, _split_halves(query))
    ]


def _quantise(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid."""
    half_sq_norms = (centroids * centroids).sum(axis=1) / 2
    chunks = np.array_split(points, len(points) // 2048 + 1)
    return np.concatenate(
        [(chunk @ centroids.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
    )


def _k_means(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm on the distinct points so that duplicates do not bias the centroids."""
    if not points.size:
        return np.zeros((1, points.shape[1]))
    points = np.random.default_rng(0).permutation(np.unique(points, axis=0))
    centroids = points[:n_centroids].copy()
    for _ in range(_LLOYD_ITERATIONS):
        labels = _quantise(points, centroids)
        counts = np.bincount(labels, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(labels, axis, len(centroids)) for axis in points.T], axis=1
        )
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _generate_probes(
    batches: Iterable[pa.RecordBatch], layout: Broadcast, budget: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per (query, shard) pair, listing the cells to probe in that shard."""
    codebooks, sizes, starts = layout.value
    size_by_cell = sizes.tolist()
    for batch in filter(len, batches):
        for row, query in enumerate(_to_matrix(batch["vector"])):
            probed_cells, n_candidates = [], 0
            for cell in walk_cells(*_centroid_distances(query, codebooks)):
                if size_by_cell[cell]:
                    probed_cells.append(cell)
                    n_candidates += size_by_cell[cell]
                    if n_candidates >= budget:
                        break
            cells = np.sort(probed_cells)
            first_shards = starts[cells] // ENTRIES_PER_SHARD
            n_shards = (
                (starts[cells] + sizes[cells] - 1) // ENTRIES_PER_SHARD
                - first_shards
                + 1
            )
            shards = arrays.expand_ranges(first_shards, n_shards)
            cells = np.repeat(cells, n_shards)
            offsets = np.flatnonzero(arrays.changes(shards))
            query_rows = np.full(len(offsets), row)
            cell_lists = pa.ListArray.from_arrays(
                np.append(offsets, len(cells)), cells.astype(np.int32)
            )
            yield pa.record_batch(
                [
                    shards[offsets],
                    batch["id"].take(query_rows),
                    batch["vector"].take(query_rows),
                    cell_lists,
                ],
                ["shard", "query_id", "query", "cells"],
            )


def _search_shard(entries: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    entries = entries.sort_by("cell")
    return _rerank(
        entries, _shortlist_candidates(entries, probes, k + 1), k
    ).drop_columns("cell")


def _shortlist_candidates(
    entries: pa.Table, probes: pa.Table, length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each query's top ``length`` rows in its cells, plus any within rounding tolerance.

    Each cell is scored against all the queries that probe it in a single matrix multiplication.
    """
    cells = entries["cell"].to_numpy()
    vectors = _to_matrix(entries["vector"])
    kth = -min(length, len(cells))
    max_norm = np.linalg.norm(vectors, axis=1).max()
    for batch in probes.to_batches(_QUERIES_PER_BATCH):
        queries = _to_matrix(batch["query"], vectors.shape[1])
        probed_cells = batch["cells"].flatten()
        order = np.argsort(probed_cells.to_numpy())
        parent_rows = pc.list_parent_indices(batch["cells"]).to_numpy()[order]
        starts, ends = np.searchsorted(
            probed_cells.to_numpy()[order], [cells, cells + 1]
        )
        scores = np.full((len(queries), len(cells)), -np.inf)
        for cell_rows in arrays.iter_equal_runs(cells):
            query_rows = parent_rows[starts[cell_rows.start] : ends[cell_rows.start]]
            scores[query_rows, cell_rows] = queries[query_rows] @ vectors[cell_rows].T
        for query_id, query, row in zip(batch["query_id"].to_pylist(), queries, scores):
            cutoff = np.partition(row, kth)[
                kth
            ] - _ROUNDING_TOLERANCE * max_norm * np.linalg.norm(query)
            yield query_id, query, np.flatnonzero((row >= cutoff) & (row > -np.inf))


def _rerank(
    entries: pa.Table,
    probes: Iterable[tuple[int, np.ndarray, np.ndarray | slice]],
    k: int,
) -> pa.Table:
    """Return the top ``k`` candidates for each probe (query id, vector, rows of ``entries``)."""
    query_ids = [np.empty(0, np.int64)]
    rows = [np.empty(0, np.int64)]
    scores = [np.empty(0)]
    if len(entries):
        ids = entries["id"].to_numpy()
        vectors = _to_matrix(entries["vector"])
        all_rows = np.arange(len(ids))
        for query_id, query, selection in probes:
            candidates = all_rows[selection][ids[selection] != query_id]
            # Unlike matmul, einsum rounds identically for equal vectors, regardless of position.
            products = np.einsum("ij,j->i", vectors[candidates], query)
            cutoff = np.partition(products, -k)[-k] if len(products) > k else -np.inf
            shortlist = np.flatnonzero(products >= cutoff)
            best = shortlist[
                np.lexsort((ids[candidates[shortlist]], -products[shortlist]))[:k]
            ]
            query_ids.append(np.full(len(best), query_id))
            rows.append(candidates[best])
            scores.append(products[best])
    matches = entries.select(["id", "cell"]).take(np.concatenate(rows))
    columns = [
        np.concatenate(query_ids),
        matches["id"],
        np.concatenate(scores),
        matches["cell"],
    ]
    return pa.table(columns, ["query_id", "vec_id", "score", "cell"])
