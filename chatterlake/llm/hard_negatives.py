"""Mine hard negatives: rows that score nearly as high as a positive but have a different label.

The search is exact. Similar anchors are grouped into bands, each with one spanning tree. Candidate
rows are sharded by id, regardless of label. Each task searches one shard for one band, first for
positives and then for negatives, so task size is bounded regardless of data volume or skew.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chatterlake.llm.anchor_tree import (
    AnchorTree,
    Vectors,
    ScoreWindow,
    search,
    build_spanning_tree,
)
from chatterlake.llm.frames import store
from chatterlake.operators.keyed import first_per_key
from chatterlake.operators.lookup import lookup
from chatterlake.operators.ranking import rank_all, top_k

ANCHORS_PER_BAND = 4096
COMPONENTS_PER_SHARD = 4 << 20

_ROWS_PER_TILE = 4096
# Just below the int64 maximum, leaving headroom for rounding error in a sum of squares.
_MAX_SCORE = 9_200_000_000_000_000_000
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(["anchor_id", "window", "id", "score"], pa.int64())
)


@dataclass(frozen=True)
class MiningConfig:
    """Settings for positives per anchor, negatives per positive and the negative score range.

    A negative must score from ``min_percent`` to ``max_percent`` of its positive's score. Rows
    scoring lower provide no training signal, and rows scoring higher are likely mislabelled.
    """

    n_positives: int = 5
    n_negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95


def quantize(
    embeddings: DataFrame,
    *,
    scale: int = 256,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Quantize components to ``floor(scale * x)`` and return ``id``, ``label`` and ``vector``.

    Drops rows with a null id, label or vector, a null or non-finite component, or a squared norm
    that would overflow 64 bits. Deduplicates by id, keeping the first row ordered by label and
    vector. Other columns are ignored.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    rows = embeddings.select(
        F.col(key).cast("bigint"), F.col(label).cast("bigint"), scaled
    )
    sq_norm_bound = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    valid_rows = (
        rows.toDF("id", "label", "vector").dropna().where(sq_norm_bound < _MAX_SCORE)
    )
    quantized = valid_rows.withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x))
    )
    return first_per_key(quantized, ["id"], F.struct("label", "vector"))


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    *,
    anchors_per_band: int = ANCHORS_PER_BAND,
    components_per_shard: int = COMPONENTS_PER_SHARD,
) -> DataFrame:
    """Build training triplets for the rows from :func:`quantize` that satisfy ``is_anchor``.

    Rows are scored by inner product with the anchor and ranked by descending score, then ascending
    id. An anchor's positives are the top rows with the same label, excluding itself. A positive's
    negatives are the top rows with a different label in the score window set by ``config``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score``
    and ``negative_score``. Positives without negatives are omitted, and empty input produces empty
    output. Vectors of different lengths are never compared. ``anchors_per_band`` and
    ``components_per_shard`` do not affect the result.
    """
    annotated = vectors.select("id", "label", "vector", F.size("vector"), is_anchor)
    rows, metrics = store(
        annotated.toDF("id", "label", "vector", "length", "is_anchor"),
        "quantized",
        anchors=F.count_if("is_anchor"),
    )
    grid = _SearchGrid(rows, anchors_per_band, components_per_shard)
    anchors = _with_anchor_trees(
        rows.where("is_anchor"), metrics.anchors, anchors_per_band
    )

    full_range = F.array(_score_window(F.lit(-_MAX_SCORE), F.lit(_MAX_SCORE)))
    top_matches = grid.search(
        anchors.withColumn("windows", full_range), config.n_positives, True
    )
    positives, _ = store(
        top_matches.selectExpr(
            "anchor_id",
            "rank - 1 AS window",
            "id AS positive_id",
            "score AS positive_score",
        ),
        "positives",
    )
    anchors_with_windows = anchors.join(
        _build_negative_windows(positives, config), "id", "left"
    )
    negatives = grid.search(anchors_with_windows, config.n_negatives, False)
    return negatives.join(positives, ["anchor_id", "window"]).selectExpr(
        "anchor_id",
        "positive_id",
        "int(rank) AS rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _score_window(low: Column, high: Column) -> Column:
    return F.struct(low.cast("bigint").alias("low"), high.cast("bigint").alias("high"))


def _build_negative_windows(positives: DataFrame, config: MiningConfig) -> DataFrame:
    """Return each anchor's ``id`` and integer score ``windows``, ordered by positive rank."""

    def build_window(score: Column) -> Column:
        one_percent = score.cast("decimal(19, 0)") / 100
        return _score_window(
            F.ceil(one_percent * config.min_percent),
            F.floor(one_percent * config.max_percent),
        )

    scores = F.sort_array(F.collect_list("positive_score"), asc=False)
    return (
        positives.groupBy("anchor_id")
        .agg(F.transform(scores, build_window))
        .toDF("id", "windows")
    )


def _with_anchor_trees(
    anchors: DataFrame, n_anchors: int, anchors_per_band: int
) -> DataFrame:
    """Add each anchor's ``band`` and its ``place``, ``parent`` and ``distance`` in the band's tree.

    Anchors with the same label and component signs are similar, so they are banded together.
    """
    band = F.lit(0)
    if n_anchors > anchors_per_band:
        signs = F.transform("vector", lambda x: x >= 0)
        anchors = rank_all(anchors, ["length"], ["label", signs, "id"])
        band = F.floor((F.col("rank_position") - 1) / anchors_per_band)
    banded = anchors.select(
        "id", "label", "vector", "length", band.cast("bigint").alias("band")
    )

    def build_band_tree(members: pa.Table) -> pa.Table:
        members = members.sort_by("id")
        order, tree = build_spanning_tree(_to_vectors(members).components)
        tree_columns = {
            "place": np.arange(len(order)),
            "parent": tree.parents,
            "distance": tree.distances,
        }
        return pa.table(
            dict(zip(members.column_names, members.take(order).columns)) | tree_columns
        )

    schema = f"{banded.schema.toDDL()}, place bigint, parent bigint, distance double"
    return store(
        banded.groupBy("length", "band").applyInArrow(build_band_tree, schema),
        "anchor-trees",
    )[0]


class _SearchGrid:
    """Partitions a search into cells, one per vector length, anchor band and candidate shard."""

    def __init__(
        self, rows: DataFrame, anchors_per_band: int, components_per_shard: int
    ) -> None:
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_rows = F.count("*")
        shards_for_size = F.ceil(F.sum(F.col("length") + 1) / components_per_shard)
        shards_for_parallelism = F.least(
            F.lit(n_cores), F.ceil(n_rows / _ROWS_PER_TILE)
        )
        grid_dims = rows.groupBy("length").agg(
            F.ceil(F.count_if("is_anchor") / anchors_per_band).alias("n_bands"),
            F.greatest(shards_for_size, shards_for_parallelism).alias("n_shards"),
        )
        self._rows = rows.drop("is_anchor")
        self._sides, self._size = store(
            grid_dims.where("n_bands > 0"),
            "grid",
            cells=F.sum(F.col("n_bands") * F.col("n_shards")),
        )

    def search(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` rows in each of the anchors' ``windows``, with their ``rank``."""
        shard = F.pmod(F.xxhash64("id"), "n_shards")
        candidates = self._cells(
            self._rows, band=_explode_range("n_bands"), shard=shard
        )
        queries = self._cells(anchors, shard=_explode_range("n_shards"))

        def search_cell(band: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_cell(band, shard, k, same_label)

        matches = queries.cogroup(candidates).applyInArrow(
            search_cell, from_arrow_schema(_MATCH_SCHEMA)
        )
        top_matches = top_k(
            matches, ["anchor_id", "window"], [F.desc("score"), "id"], k
        )
        return top_matches.withColumnRenamed("rank_position", "rank")

    def _cells(self, rows: DataFrame, **cell_columns: Column) -> GroupedData:
        cell_keys = ["length", "band", "shard"]
        n_bytes = 32 * self._size.rows
        with_dims = lookup(
            rows, self._sides, ["length"], spread_by="id", dimension_bytes=n_bytes
        )
        with_cells = with_dims.withColumns(cell_columns).drop("n_bands", "n_shards")
        # Cells are compute-heavy relative to their byte size, so partitions must not be coalesced.
        n_tasks = min(4 * (self._size.cells or 1), 1 << 17)
        return with_cells.repartition(n_tasks, *cell_keys).groupBy(*cell_keys)


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _search_cell(band: pa.Table, shard: pa.Table, k: int, same_label: bool) -> pa.Table:
    band, shard = band.sort_by("place"), shard.sort_by("id")
    tree = AnchorTree(band["parent"].to_numpy(), band["distance"].to_numpy())
    windows = [
        [ScoreWindow(**bounds, k=k) for bounds in anchor_windows or ()]
        for anchor_windows in band["windows"].to_pylist()
    ]
    offsets = range(0, len(shard), _ROWS_PER_TILE)
    tiles = (_to_vectors(shard.slice(offset, _ROWS_PER_TILE)) for offset in offsets)
    search(_to_vectors(band), tree, windows, tiles, same_label)
    matches = [
        (anchor_id, window_index, row_id, score)
        for anchor_id, anchor_windows in zip(band["id"].to_pylist(), windows)
        for window_index, window in enumerate(anchor_windows)
        for score, row_id in window.best
    ]
    return (
        pa.table(list(zip(*matches)), schema=_MATCH_SCHEMA)
        if matches
        else _MATCH_SCHEMA.empty_table()
    )


def _to_vectors(rows: pa.Table) -> Vectors:
    components = rows["vector"].combine_chunks().flatten().to_numpy()
    shape = len(rows), len(components) // len(rows)
    return Vectors(
        rows["id"].to_numpy(), rows["label"].to_numpy(), components.reshape(shape)
    )
