"""Near-duplicate document clustering with SuperMinHash, LSH banding, verification and union-find.

A bucket's candidate pairs are never materialised. Each bucket is identified by its lowest member
id, the *pivot*. All buckets with the same pivot form a *neighbourhood*, so every candidate pair
falls within one. Neighbourhoods are partitioned into *cells* of bounded size. A task compares the
full shingle sets in a cell and emits only a spanning forest of the matching pairs.

Cheap passes, which assign each document to a single cell, merge most of each component. A final
pass compares all documents that share a neighbourhood but are not yet connected, so no candidate
is missed. If many remain unconnected, as with pages that share a template, an exact prefix filter
prunes them first.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.llm import arrays, superminhash
from chatterlake.llm.frames import unpack_row_struct, pack_row_struct, enclosed, store
from chatterlake.llm.prefix_filter import possible_partners
from chatterlake.llm.union_find import find_roots, union_find
from chatterlake.operators.lookup import lookup
from chatterlake.operators.ranking import top_k
from chatterlake.sources.scratch import discard

# Approximate block capacity in shingles and in documents. A cell consists of one or two blocks.
BLOCK_SHINGLES = 1 << 20
BLOCK_DOCUMENTS = 512

# A neighbourhood of up to this many blocks is cheap enough to defer to the final pass.
_SMALL_NEIGHBOURHOOD_BLOCKS = 8

# Up to this many non-core blocks, pairwise comparison is cheaper than the prefix filter.
_NON_CORE_BLOCK_THRESHOLD = 6

# Maximum number of incidence matrix entries that a task multiplies at once.
_MATRIX_ENTRIES = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard threshold and LSH banding parameters for near-duplicate detection.

    A pair with Jaccard similarity ``j`` shares no bucket with a probability of about
    ``(1 - j ** band_rows) ** bands``: under one in a million at the default threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 48
    band_rows: int = 6


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every row.

    Two documents match if the Jaccard similarity of their shingle sets is at or above the
    threshold. Each connected component is identified by its lowest id, and that document is kept.

    Ids are integers. Null, empty or blank text has no shingles and matches nothing. Rows with the
    same id are all returned, in a single component that includes the matches of any of them. A
    row with a null id matches nothing, has no component and is kept. Other columns are dropped,
    and empty input gives an empty result.
    """
    texts = documents.select(
        F.col(doc_id).cast("bigint").alias("node"), F.col(text).alias("text")
    )
    signatures, _ = store(
        texts.mapInArrow(
            partial(_compute_signatures, similarity=similarity),
            "node bigint, n_shingles bigint, digest binary, buckets array<bigint>",
        ),
        "signatures",
    )
    roots = _find_duplicate_components(
        texts, signatures.filter("node IS NOT NULL AND n_shingles > 0"), similarity
    )
    return signatures.join(roots, "node", "left").select(
        F.col("node").alias("doc_id"),
        "n_shingles",
        F.coalesce("root", "node").alias("component_id"),
        F.isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` marks as kept, with all their columns.

    Rows that share a kept id are deduplicated, keeping the one whose text sorts first.
    """
    groups = near_duplicate_groups(documents, similarity, doc_id=doc_id, text=text)
    duplicate_ids = groups.filter("NOT kept").select(F.col("doc_id").alias("node"))
    rows = pack_row_struct(documents, node=F.col(doc_id).cast("bigint"))
    unique_by_id = top_k(
        rows.filter("node IS NOT NULL"), ["node"], [enclosed(text).asc_nulls_last()], 1
    )
    deduplicated = unpack_row_struct(
        unique_by_id.join(duplicate_ids, "node", "left_anti"), {}
    )
    return deduplicated.union(documents.filter(F.isnull(doc_id)))


def _find_duplicate_components(
    texts: DataFrame, signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``root`` of every ``node`` except the lowest in each connected component."""
    distinct_sets, _ = store(
        signatures.groupBy("digest").agg(
            F.min("node").alias("node"),
            F.count("*").alias("n_copies"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("buckets").alias("buckets"),
        ),
        "distinct-sets",
    )
    canonical_ids = distinct_sets.filter("n_copies > 1").selectExpr(
        "digest", "node AS root"
    )
    exact_duplicates = lookup(
        signatures.select("digest", "node"), canonical_ids, ["digest"], spread_by="node"
    )

    members = _build_neighbourhoods(distinct_sets)
    candidates = texts.join(members.select("node").distinct(), "node", "left_semi")
    shingle = partial(_compute_shingles, width=similarity.shingle_words)
    shingle_sets = candidates.mapInArrow(
        shingle, "node bigint, shingles binary"
    ).distinct()
    shingle_sets, _ = store(shingle_sets, "shingle-sets")
    threshold = Fraction(similarity.threshold).limit_denominator()

    def merge_components(prev_roots: DataFrame, cells: DataFrame) -> DataFrame:
        cell_sets = (
            shingle_sets.join(cells, "node")
            .repartition("cell")
            .sortWithinPartitions("cell")
        )
        verify = partial(_verify_candidates, threshold=threshold)
        merged = union_find(
            prev_roots.union(cell_sets.mapInArrow(verify, "node bigint, root bigint"))
        )
        discard(prev_roots)
        return merged

    # Compare each document within its lowest-pivot neighbourhood. If that spans many blocks, repeat
    # with one representative per component for as long as each pass halves the block count.
    roots = exact_duplicates.select("node", "root")
    probes = members.groupBy("node").agg(
        F.min("pivot").alias("pivot"), F.max("load").alias("load")
    )
    prev_max_blocks = float("inf")
    while True:
        cells, max_blocks = _assign_probe_blocks(probes)
        roots = merge_components(roots, cells)
        if not _SMALL_NEIGHBOURHOOD_BLOCKS < max_blocks <= prev_max_blocks / 2:
            break
        probes, _ = store(
            _select_component_representatives(
                _with_component_roots(probes, roots)
            ).drop("total"),
            "probes",
        )
        prev_max_blocks = max_blocks

    roots = merge_components(
        roots,
        _block_pairs(
            _prune_unresolved_members(members, roots, shingle_sets, threshold)
        ),
    )
    discard(distinct_sets, members, shingle_sets)
    return roots


def _build_neighbourhoods(distinct_sets: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``pivot`` of every bucket it shares, with its ``load`` in blocks."""
    load = F.greatest(F.col("n_shingles") / BLOCK_SHINGLES, F.lit(1 / BLOCK_DOCUMENTS))
    banded = distinct_sets.select("node", F.explode("buckets").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n")
    )
    shared_buckets, stats = store(
        buckets.filter("n > 1"), "buckets", largest=F.max("n")
    )
    node_pivots = lookup(
        banded,
        shared_buckets,
        ["bucket"],
        spread_by="node",
        max_per_key=stats.largest or 0,
    )
    loads = distinct_sets.select("node", load.alias("load"))
    members, _ = store(
        node_pivots.select("node", "pivot").distinct().join(loads, "node"), "members"
    )
    discard(shared_buckets)
    return members


def _with_component_roots(members: DataFrame, roots: DataFrame) -> DataFrame:
    return members.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _select_component_representatives(labelled: DataFrame) -> DataFrame:
    """Select one member per neighbourhood and component, with that group's ``total`` load."""
    return labelled.groupBy("pivot", F.col("root").alias("component")).agg(
        F.min("node").alias("node"),
        F.min_by("load", "node").alias("load"),
        F.sum("load").alias("total"),
    )


def _block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node", n_blocks), n_blocks)


def _assign_probe_blocks(probes: DataFrame) -> tuple[DataFrame, int]:
    """Assign each probe to one block of its neighbourhood. Also return the maximum block count."""
    block_counts = probes.groupBy("pivot").agg(F.ceil(F.sum("load")).alias("n_blocks"))
    oversized, stats = store(
        block_counts.filter("n_blocks > 1"), "blocks", most=F.max("n_blocks")
    )
    joined = lookup(
        probes,
        oversized,
        ["pivot"],
        "left",
        spread_by="node",
        dimension_bytes=16 * stats.rows,
    )
    cell = F.xxhash64("pivot", _block(F.col("n_blocks")))
    return joined.select("node", cell.alias("cell")), stats.most or 1


def _prune_unresolved_members(
    members: DataFrame, roots: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the members from :func:`_find_unresolved_members` that still need comparing.

    In neighbourhoods with many non-core blocks, the prefix filter drops members that cannot match.
    """
    unresolved, max_non_core_blocks = _find_unresolved_members(
        _with_component_roots(members, roots)
    )
    if max_non_core_blocks <= _NON_CORE_BLOCK_THRESHOLD:
        return unresolved
    is_oversized = F.col("stray_blocks") > _NON_CORE_BLOCK_THRESHOLD
    oversized = unresolved.filter(is_oversized)
    candidates = possible_partners(
        shingle_sets.join(oversized["node", "root"].distinct(), "node"), threshold
    )
    pruned = unresolved.filter(~is_oversized).unionByName(
        oversized.join(candidates, "node", "left_semi")
    )
    return _find_unresolved_members(pruned.select(*members.columns, "root"))[0]


def _find_unresolved_members(labelled: DataFrame) -> tuple[DataFrame, int]:
    """Return the members of multi-component neighbourhoods and the maximum non-core block count.

    A neighbourhood's ``core`` is its largest component. ``stray_blocks`` is the number of blocks
    needed for its non-core members.
    """
    largest_component = F.max(F.struct("total", "component"))
    unresolved, stats = store(
        _select_component_representatives(labelled)
        .groupBy("pivot")
        .agg(
            F.count("*").alias("n"),
            F.sum("total").alias("total"),
            largest_component.alias("core"),
        )
        .filter("n > 1")
        .selectExpr(
            "pivot",
            "core.component AS core",
            "ceil(core.total) AS core_blocks",
            "ceil(total - core.total) AS stray_blocks",
        ),
        "unsettled",
        most=F.max("stray_blocks"),
    )
    members = lookup(
        labelled,
        unresolved,
        ["pivot"],
        spread_by="node",
        dimension_bytes=32 * stats.rows,
    )
    return members, stats.most or 0


def _block_pairs(rows: DataFrame) -> DataFrame:
    """Assign unresolved members to cells covering all but the core-core pairs of a neighbourhood.

    The cost is the number of non-core members times the size of the neighbourhood.
    """
    is_core = F.col("root") == F.col("core")
    non_core_blocks = F.col("stray_blocks")
    core_blocks = F.col("core_blocks")
    block = F.when(is_core, non_core_blocks + _block(core_blocks)).otherwise(
        _block(non_core_blocks)
    )
    n_paired_blocks = F.when(is_core, non_core_blocks).otherwise(
        non_core_blocks + core_blocks
    )
    paired_block = F.explode(F.sequence(F.lit(0), n_paired_blocks - 1))
    pairs = rows.select(
        "node", "pivot", block.alias("own"), paired_block.alias("partner")
    )
    cell = F.xxhash64("pivot", F.least("own", "partner"), F.greatest("own", "partner"))
    return pairs.filter("own != partner").select("node", cell.alias("cell"))


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    bands = similarity.bands
    for chunk in arrays.chunks(batches, "text"):
        shingles, offsets = superminhash.shingle_sets(
            chunk["text"], similarity.shingle_words
        )
        signatures = superminhash.signatures(
            shingles, offsets, bands * similarity.band_rows
        )
        band_keys = superminhash.compute_band_keys(signatures, bands).ravel()
        digests = map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
        yield pa.record_batch(
            {
                "node": chunk["node"],
                "n_shingles": np.diff(offsets),
                "digest": pa.array(digests, pa.binary()),
                "buckets": pa.ListArray.from_arrays(
                    np.arange(len(chunk) + 1) * bands, band_keys
                ),
            }
        )


def _compute_shingles(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunks(batches, "text"):
        shingle_sets = arrays.to_binary_array(
            *superminhash.shingle_sets(chunk["text"], width)
        )
        yield pa.record_batch({"node": chunk["node"], "shingles": shingle_sets})


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the pairs in each cell that meet the Jaccard threshold."""
    for batch in arrays.rebatch_by_group(arrays.chunks(batches, "shingles"), "cell"):
        data, offsets = arrays.utf8_bytes(batch["shingles"])
        shingles = data.view(np.uint64)
        offsets = offsets // 8
        nodes = batch["node"].to_numpy()
        all_sizes = np.diff(offsets)
        forests = [(nodes[:0], nodes[:0])]
        for cell in arrays.iter_equal_runs(batch["cell"].to_numpy()):
            sizes = all_sizes[cell]
            if len(sizes) > 1:
                intersection = _count_shared_shingles(
                    shingles[offsets[cell.start] : offsets[cell.stop]], sizes
                )
                union = sizes[:, None] + sizes - intersection
                is_match = (
                    intersection * threshold.denominator >= union * threshold.numerator
                )
                left, right = np.nonzero(np.triu(is_match, 1))
                forests.append(find_roots(nodes[cell][left], nodes[cell][right]))
        yield pa.record_batch(
            [np.concatenate(endpoints) for endpoints in zip(*forests)], ["node", "root"]
        )


def _count_shared_shingles(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each pair of different sets from their incidence matrix."""
    order = np.argsort(shingles)
    is_first = arrays.changes(shingles[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    chunk_width = _MATRIX_ENTRIES // len(sizes)
    intersection = np.zeros((len(sizes), len(sizes)), np.int64)
    for chunk in arrays.iter_equal_runs(columns // chunk_width):
        chunk_columns = columns[chunk] % chunk_width
        incidence = np.zeros((len(sizes), chunk_columns[-1] + 1), np.float32)
        incidence[rows[chunk], chunk_columns] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    return intersection
