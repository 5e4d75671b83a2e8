"""An LSM-style index of distributed suffix arrays for finding long matches incrementally.

The arrays are sparse. In every window of ``min_length`` bytes, only the minimizer is indexed: the
suffix whose fixed-length prefix, its *head*, has the lowest hash. That choice depends only on the
window's content, so equal windows always select the same head and no long match is missed, while
only about one suffix in forty is stored. The windows that select a suffix make up its *span*.

All arrays are hash-partitioned by head into the same shards and stored as tables bucketed by
shard. Each shard is sorted by head, span hash and position. A new batch is shuffled once, into its
own array. Scanning it in merged order with the existing levels, and merging levels, needs no
further shuffle. Levels with the same batch count are merged, so ``n`` batches produce about
``log2(n)`` levels and each suffix is rewritten about ``log2(n)`` times.

A suffix is pruned once it is known to be a match and other suffixes can represent it. Pruning
starts before the shuffle, which limits skew: even a head shared by a third of the corpus sends
only two suffixes per sorted run to its shard.
"""

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from chatterlake.llm import arrays
from chatterlake.llm.frames import read_bucketed, store, write_bucketed
from chatterlake.operators.keyed import union_all
from chatterlake.sources.location import Location, TemporaryFolder
from chatterlake.sources.scratch import discard, create_scratch_folder

# Prefix length for sorting suffixes. Longer heads match less often by chance, but more are needed.
HEAD_BYTES = 24

# Approximate amount of text indexed per shard. A task holds one shard in memory at a time.
SHARD_BYTES = 4 << 20
SUFFIXES_PER_BLOCK = 2048

# Number of windows a task processes at a time, regardless of text length.
WINDOWS_PER_STEP = 1 << 17

# Approximate amount of text whose suffixes are sorted into one run before the shuffle.
_RUN_BYTES = 16 << 20

# Multiple shards per bucket balance task sizes. The maximum is Spark's bucket limit per table.
_SHARDS_PER_BUCKET, _MAX_BUCKETS = 8, 100_000

# Sentinel shard ids for pruned suffixes: exact duplicates and unverified candidate matches.
_COPY, _UNSURE = -1, -2

_BLOCK_SCHEMA = "shard bigint, suffixes binary"
_MATCH_SCHEMA = (
    "head binary, doc bigint, variant int, start int, length int, anchor int"
)
_MANIFEST_FILE = "index.json"

# Flipping the sign bit makes big-endian signed integers sort correctly as raw bytes.
_DOC_SIGN = np.int64(-(2**63))
_VARIANT_SIGN = np.int32(-(2**31))


class Level(NamedTuple):
    """A suffix array, its batch count, and its temporary folder if this application created it."""

    blocks: DataFrame
    n_batches: int
    folder: TemporaryFolder | None = None

    def discard(self) -> None:
        """Delete the level's temporary files. No-op for a level loaded from a saved index."""
        if self.folder:
            self.folder.remove()


def estimate_shard_count(spark: SparkSession, n_bytes: int) -> int:
    """Return a shard count for ``n_bytes`` of text that uses all cores and keeps shards small."""
    min_shards = _SHARDS_PER_BUCKET * spark.sparkContext.defaultParallelism
    return max(min_shards, math.ceil(n_bytes / SHARD_BYTES))


class SuffixIndex:
    """The suffix arrays of all batches added so far, stored as tables in the shared folder.

    ``n_shards`` is fixed for the lifetime of the index; call :func:`estimate_shard_count` with the
    expected final corpus size to choose it. It does not affect which bytes are detected as repeats.
    """

    def __init__(
        self, spark: SparkSession, n_shards: int, min_length: int = 100
    ) -> None:
        self.spark = spark
        self.n_shards = n_shards
        self.min_length = min_length
        self.levels: list[Level] = []
        self._n_buckets = min(math.ceil(n_shards / _SHARDS_PER_BUCKET), _MAX_BUCKETS)
        self._layout = np.dtype(
            [
                ("head", "u1", (min(HEAD_BYTES, (min_length + 1) // 2),)),
                ("span", ">u8"),
                ("doc", ">i8"),
                ("variant", ">i4"),
                ("start", ">i4"),
                ("length", ">i4"),
                ("anchor", ">i4"),
                ("is_echo", "?"),
            ]
        )

    def add(self, texts: DataFrame) -> DataFrame:
        """Index a batch with ``doc``, ``variant`` and ``text`` columns and return the new matches.

        Batches may be added in any order, but each text must appear in only one. A match is a span
        in this batch or an earlier one, identified by ``doc``, ``variant``, ``start`` and
        ``length``. If ``head`` is null, the whole span also occurs at an earlier position.
        Otherwise it is a candidate: it shares its head, at byte offset ``anchor``, with different
        spans, and the extent of the match must be verified against the texts. An empty batch
        returns no matches.
        """
        self.compact()
        layout = self._layout
        build_runs = partial(
            _build_sorted_runs,
            layout=layout,
            min_length=self.min_length,
            n_shards=self.n_shards,
        )
        runs, _ = store(texts.mapInArrow(build_runs, _BLOCK_SCHEMA), "suffix-runs")
        level = self._merge(
            1, new=[runs.filter("shard >= 0").repartition(self._n_buckets, "shard")]
        )
        shards = _group_by_shard([level.blocks], [old.blocks for old in self.levels])
        scanned = shards.applyInArrow(
            lambda blocks: _scan(*_merge_blocks(blocks, layout)), _MATCH_SCHEMA
        )
        pruned = runs.filter("shard < 0").mapInArrow(
            partial(_decode_known_matches, layout=layout), _MATCH_SCHEMA
        )
        matches, _ = store(scanned.union(pruned), "matches", wide_rows=True)
        discard(runs)
        self.levels.append(level)
        return matches

    def compact(self) -> None:
        """Merge levels of equal size. Deferred until the next batch, the first to benefit."""
        while (
            len(self.levels) > 1
            and self.levels[-1].n_batches == self.levels[-2].n_batches
        ):
            older, newer = self.levels[-2:]
            self.levels[-2:] = [
                self._merge(2 * older.n_batches, old=[older.blocks, newer.blocks])
            ]
            older.discard()
            newer.discard()

    def save(self, folder: str) -> None:
        """Write the index, even if empty, to a new folder so a later application can extend it."""
        root = Location(self.spark, folder)
        if root.exists():
            raise FileExistsError(folder)
        self.compact()
        for level in self.levels:
            write_bucketed(
                level.blocks, root / str(level.n_batches), "shard", self._n_buckets
            )
        sizes = [level.n_batches for level in self.levels]
        manifest = {
            "n_shards": self.n_shards,
            "min_length": self.min_length,
            "levels": sizes,
        }
        (root / _MANIFEST_FILE).create(json.dumps(manifest))

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, min_length: int = 100
    ) -> "SuffixIndex":
        """Load an index saved with the same ``min_length``. The folder is never modified."""
        root = Location(spark, folder)
        manifest = json.loads((root / _MANIFEST_FILE).read_text())
        if manifest["min_length"] != min_length:
            raise ValueError(
                f"the index in {folder} is not for matches of {min_length} bytes"
            )
        index = cls(spark, manifest["n_shards"], min_length)
        index.levels = [
            Level(index._read(root / str(size)), size) for size in manifest["levels"]
        ]
        return index

    def _merge(
        self,
        n_batches: int,
        new: Sequence[DataFrame] = (),
        old: Sequence[DataFrame] = (),
    ) -> Level:
        """Merge tables of sorted blocks into one level. ``old`` tables are already scanned."""
        layout = self._layout
        folder = create_scratch_folder(self.spark, "suffix-array")
        blocks = _group_by_shard(new, old).applyInArrow(
            lambda shard: _merge_shard(shard, layout), _BLOCK_SCHEMA
        )
        write_bucketed(blocks, folder, "shard", self._n_buckets)
        return Level(self._read(folder), n_batches, folder)

    def _read(self, folder: Location) -> DataFrame:
        return read_bucketed(folder, _BLOCK_SCHEMA, "shard", self._n_buckets)


def _group_by_shard(new: Sequence[DataFrame], old: Sequence[DataFrame]) -> GroupedData:
    """Group all blocks by shard. A union of identically bucketed tables preserves bucketing."""
    # The alias drops the table qualifier, which would stop Spark from seeing that buckets match.
    return union_all(
        table.select(
            F.col("shard").alias("shard"), "suffixes", F.lit(is_new).alias("is_new")
        )
        for is_new, tables in ((True, new), (False, old))
        for table in tables
    ).groupBy("shard")


def _to_sort_keys(suffixes: np.ndarray) -> np.ndarray:
    return suffixes.view(f"S{suffixes.itemsize}")


def _split_into_blocks(suffixes: np.ndarray, shards: np.ndarray) -> pa.Table:
    """Split sorted suffixes into sorted blocks that each belong to a single shard."""
    order = np.argsort(shards, kind="stable")
    is_block_start = arrays.changes(shards[order])
    is_block_start[::SUFFIXES_PER_BLOCK] = True
    starts = np.flatnonzero(is_block_start)
    blocks = arrays.to_binary_array(
        _to_sort_keys(suffixes)[order], np.append(starts, len(order))
    )
    return pa.table({"shard": shards[order[starts]], "suffixes": blocks})


def _merge_blocks(blocks: pa.Table, layout: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's sorted suffixes and a mask of the new ones.

    The blocks are already sorted, so the stable sort only has to merge them.
    """
    data, offsets = arrays.utf8_bytes(blocks["suffixes"].combine_chunks())
    keys = _to_sort_keys(data.view(layout))
    is_new = np.repeat(blocks["is_new"].to_numpy(), np.diff(offsets) // layout.itemsize)
    order = np.argsort(keys, kind="stable")
    return keys[order].view(layout), is_new[order]


def _merge_shard(blocks: pa.Table, layout: np.dtype) -> pa.Table:
    """Merge a shard's blocks, pruning redundant suffixes that a scan has already reported."""
    suffixes, is_new = _merge_blocks(blocks, layout)
    retained = suffixes[is_new | (_classify_suffixes(suffixes) == 0)]
    return _split_into_blocks(
        retained, np.full(len(retained), blocks["shard"][0].as_py())
    )


def _flag_group_starts(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks marking the first sorted suffix of each head group and each span group."""
    heads = np.ascontiguousarray(suffixes["head"])
    is_head_start = arrays.changes(heads.view(f"S{heads.shape[1]}").ravel())
    return is_head_start, is_head_start | arrays.changes(suffixes["span"])


def _classify_suffixes(suffixes: np.ndarray) -> np.ndarray:
    """Label each sorted suffix 0 if it must stay in the index, otherwise with its match type.

    The first of several equal spans represents the rest. Two distinct spans per head are enough to
    flag any later span with that head as a candidate match.
    """
    is_head_start, is_span_start = _flag_group_starts(suffixes)
    span_ranks = np.cumsum(is_span_start)
    span_ranks -= np.maximum.accumulate(span_ranks * is_head_start)
    return np.select([~is_span_start, span_ranks >= 2], [_COPY, _UNSURE])


def _scan(suffixes: np.ndarray, is_new: np.ndarray) -> pa.Table:
    """Find matches between the new suffixes and their neighbours in sort order."""
    is_head_start, is_span_start = _flag_group_starts(suffixes)
    head_ids = np.cumsum(is_head_start) - 1
    is_candidate = (np.bincount(head_ids, is_span_start) > 1) & (
        np.bincount(head_ids, is_new) > 0
    )
    is_match = np.where(
        is_span_start, is_candidate[head_ids], is_new | np.roll(is_new, 1)
    )
    return pa.table(_to_match_batch(suffixes[is_match], ~is_span_start[is_match]))


def _decode_known_matches(
    batches: Iterable[pa.RecordBatch], layout: np.dtype
) -> Iterator[pa.RecordBatch]:
    for blocks in arrays.chunks(batches, "suffixes"):
        data, offsets = arrays.utf8_bytes(blocks["suffixes"])
        labels = np.repeat(
            blocks["shard"].to_numpy(), np.diff(offsets) // layout.itemsize
        )
        yield _to_match_batch(data.view(layout), labels == _COPY)


def _to_match_batch(suffixes: np.ndarray, is_duplicate: np.ndarray) -> pa.RecordBatch:
    indices = np.arange(len(suffixes) + 1)
    heads = arrays.to_binary_array(
        suffixes["head"].ravel(), indices * suffixes.dtype["head"].itemsize
    )
    return pa.record_batch(
        {
            "head": heads.take(pa.array(indices[:-1], mask=is_duplicate)),
            "doc": suffixes["doc"] ^ _DOC_SIGN,
            "variant": suffixes["variant"] ^ _VARIANT_SIGN,
            **{
                name: suffixes[name].astype(np.int32)
                for name in ("start", "length", "anchor")
            },
        }
    )


def _build_sorted_runs(
    batches: Iterable[pa.RecordBatch], layout: np.dtype, min_length: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    for texts in arrays.chunks(batches, "text", _RUN_BYTES):
        data, offsets = arrays.utf8_bytes(texts["text"])
        keys = [_to_sort_keys(np.empty(0, layout))]
        for start in range(0, len(data) - min_length + 1, WINDOWS_PER_STEP):
            chunk = data[start : start + WINDOWS_PER_STEP + min_length - 1]
            keys.append(
                _to_sort_keys(
                    _select_suffixes(texts, chunk, offsets - start, layout, min_length)
                )
            )
        suffixes = np.sort(np.concatenate(keys)).view(layout)
        labels = np.full(len(suffixes), _COPY)
        is_nonperiodic = ~suffixes["is_echo"]
        labels[is_nonperiodic] = _classify_suffixes(suffixes[is_nonperiodic])
        shards = np.where(labels, labels, _assign_shards(suffixes["head"], n_shards))
        yield from _split_into_blocks(suffixes, shards).to_batches()


def _assign_shards(heads: np.ndarray, n_shards: int) -> np.ndarray:
    hashes = np.zeros(len(heads), np.uint64)
    for column in np.ascontiguousarray(heads.T):
        hashes = hashes * np.uint64(257) + column
    return (arrays.splitmix64(hashes) % n_shards).astype(np.int64)


def _select_suffixes(
    texts: pa.RecordBatch,
    data: np.ndarray,
    offsets: np.ndarray,
    layout: np.dtype,
    min_length: int,
) -> np.ndarray:
    """Return the minimizer suffixes of ``data``, where ``offsets`` marks the text boundaries."""
    head_bytes = layout["head"].itemsize
    minimizers = _find_minimizers(data, head_bytes, min_length)
    is_span_start = arrays.changes(minimizers)
    is_span_start[offsets[(offsets >= 0) & (offsets < len(minimizers))]] = True
    starts = np.flatnonzero(is_span_start)
    rows = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(minimizers)) + min_length - 1, offsets[rows + 1]
    )
    has_full_window = ends - starts >= min_length
    rows, starts, ends = (
        rows[has_full_window],
        starts[has_full_window],
        ends[has_full_window],
    )
    content = data.tobytes()
    span_hashes = arrays.hash_values(
        [content[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
    )

    # Periodic text produces consecutive identical spans. Collapse the repeats into one long entry.
    is_periodic = ~(arrays.changes(span_hashes) | arrays.changes(rows))
    run_starts = np.flatnonzero(~is_periodic | arrays.changes(is_periodic))
    rows, starts, ends = (
        rows[run_starts],
        starts[run_starts],
        np.maximum.reduceat(ends, run_starts),
    )
    suffixes = np.empty(len(run_starts), layout)
    suffixes["head"] = sliding_window_view(data, head_bytes)[minimizers[starts]]
    suffixes["span"], suffixes["is_echo"] = (
        span_hashes[run_starts],
        is_periodic[run_starts],
    )
    suffixes["doc"] = texts["doc"].to_numpy()[rows] ^ _DOC_SIGN
    suffixes["variant"] = texts["variant"].to_numpy()[rows] ^ _VARIANT_SIGN
    suffixes["start"], suffixes["length"] = starts - offsets[rows], ends - starts
    suffixes["anchor"] = minimizers[starts] - starts
    return suffixes


def _find_minimizers(data: np.ndarray, head_bytes: int, min_length: int) -> np.ndarray:
    """Return the start of the lowest-hash head in each window, choosing the leftmost on ties.

    Both the hashes and the minima are computed by doubling, in a logarithmic number of passes.
    """
    hashes = data.astype(np.uint32)
    for step in _doubling_steps(head_bytes):
        hashes = hashes[:-step] * np.uint32(0x9E3779B1) + hashes[step:]
        hashes ^= hashes >> 15
    minima = hashes.astype(np.float64) * len(data) + np.arange(len(hashes))
    for step in _doubling_steps(min_length - head_bytes + 1):
        minima = np.minimum(minima[:-step], minima[step:])
    return minima.astype(np.int64) % len(data)


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate to ``width`` elements by doubling."""
    covered = 1
    while covered < width:
        yield min(covered, width - covered)
        covered *= 2
