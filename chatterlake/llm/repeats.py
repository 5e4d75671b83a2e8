"""Substring deduplication: remove long passages that already occur earlier in the corpus."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.text import decode_utf8
from chatterlake.llm import arrays
from chatterlake.llm.frames import unpack_row_struct, pack_row_struct, enclosed, store
from chatterlake.llm.suffix_index import SuffixIndex, estimate_shard_count
from chatterlake.operators.keyed import union_all
from chatterlake.operators.lookup import lookup
from chatterlake.sources.scratch import discard

# Maximum spans per head to compare in one task. Skewed heads above this are compared per window.
SPANS_PER_HEAD = 50_000

_KEY = ["doc", "variant"]
_REPEAT_SCHEMA = "doc bigint, variant int, start int, length int"
_MAX_DOC_ID = 2**63 - 1


def remove_repeats(
    documents: DataFrame,
    *,
    min_length: int = 100,
    n_batches: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs earlier.

    "Earlier" means in a document with a lower integer id, or at a lower offset in the same one.
    Substrings may overlap, never cross documents, and are matched against the original input.
    Documents are added to a :class:`SuffixIndex` in ``n_batches`` id ranges; the batch count does
    not affect the result. Whole spans with the same head are compared by a 64-bit hash. If they
    differ, matches between adjacent suffixes are extended byte by byte in both directions.

    Returns every input row with ``removed`` (the maximal removed byte ranges), ``kept_bytes`` (the
    remaining bytes) and ``text`` (those bytes decoded, dropping any partially removed character).
    Existing columns with these names are overwritten.

    A null text is treated as empty and stays null. Null ids sort last. Rows that share an id are
    ordered by a hash of their text. Rows with the same id and text count as one document, but each
    row is still returned. Long texts are indexed in chunks without truncation, and an empty input
    returns no rows.
    """
    doc = F.coalesce(F.col(doc_id).cast("bigint"), F.lit(_MAX_DOC_ID))
    id_stats = documents.groupBy(doc.alias("doc")).agg(
        F.count("*").alias("rows"), F.sum(F.octet_length(text)).alias("bytes")
    )
    quantiles = [batch / n_batches for batch in range(1, n_batches + 1)]
    aggregates = [F.max("rows"), F.sum("bytes"), F.percentile_approx("doc", quantiles)]
    max_rows_per_id, n_bytes, bounds = id_stats.agg(*aggregates).first()
    has_unique_ids = (max_rows_per_id or 1) == 1

    # When ids are unique, a constant variant keeps the index small.
    rows = pack_row_struct(
        documents, doc=doc, variant=F.lit(0) if has_unique_ids else F.hash(text)
    )
    texts = rows.select(*_KEY, enclosed(text).alias("text"))
    texts = texts if has_unique_ids else texts.distinct()
    spark = documents.sparkSession
    index = SuffixIndex(spark, estimate_shard_count(spark, n_bytes or 0), min_length)
    matches = [
        index.add(texts.filter(id_filter))
        for id_filter in _build_id_range_filters((bounds or [])[:-1])
    ]
    for level in index.levels:
        level.discard()
    repeats = find_repeated_spans(texts, union_all(matches), min_length)
    discard(*matches)

    content = F.coalesce(enclosed(text), F.lit("")).cast("binary")
    remove_udf = F.arrow_udf(
        _remove_spans,
        "struct<kept: binary, removed: array<struct<start: int, end: int>>>",
    )
    has_repeats = F.isnotnull("spans")
    rows = rows.join(repeats, _KEY, "left")
    rows = rows.withColumn("cut", remove_udf(F.when(has_repeats, content), "spans"))
    return unpack_row_struct(
        rows,
        {
            text: F.when(has_repeats, decode_utf8(F.col("cut.kept"))).otherwise(
                enclosed(text)
            ),
            "kept_bytes": F.when(has_repeats, F.col("cut.kept")).otherwise(content),
            "removed": F.col("cut.removed"),
        },
    )


def find_repeated_spans(
    texts: DataFrame, matches: DataFrame, min_length: int = 100
) -> DataFrame:
    """Resolve the matches from a :class:`SuffixIndex` against the indexed ``texts``.

    Returns one row per ``doc`` and ``variant`` that contains repeats, listed in ``spans``.
    """
    seed = F.struct(F.xxhash64("head").alias("head"), "start", "length", "anchor")
    candidates = matches.filter("head IS NOT NULL")
    seeds_by_doc = candidates.groupBy(*_KEY).agg(F.collect_set(seed).alias("seeds"))
    schema = (
        "head bigint, doc bigint, variant int, start int, anchor int, content binary"
    )
    spans, _ = store(
        texts.join(seeds_by_doc, _KEY).mapInArrow(_read_spans, schema), "spans"
    )
    head_counts = spans.groupBy("head").count().filter(F.col("count") > SPANS_PER_HEAD)
    hot_heads, size = store(head_counts, "crowded-heads")

    results = [matches.filter("head IS NULL").drop("head", "anchor")]
    unskewed_spans = spans
    if size.rows:
        flagged = lookup(
            spans,
            hot_heads,
            ["head"],
            "left",
            spread_by="content",
            dimension_bytes=16 * size.rows,
        )
        unskewed_spans = flagged.filter(F.isnull("count")).drop("count")
        results.append(
            _find_duplicate_windows(flagged.filter(F.isnotnull("count")), min_length)
        )
    grouped = unskewed_spans.repartition("head").sortWithinPartitions(
        "head", *_KEY, "start"
    )
    results.append(
        grouped.mapInArrow(
            partial(_extend_neighbour_matches, min_length=min_length), _REPEAT_SCHEMA
        )
    )

    span_list = F.collect_list(F.struct("start", "length")).alias("spans")
    repeats, _ = store(union_all(results).groupBy(*_KEY).agg(span_list), "repeats")
    discard(spans, hot_heads)
    return repeats


def _build_id_range_filters(bounds: list[int]) -> list[Column]:
    """Return predicates that partition all ids into ranges at the inclusive upper ``bounds``."""
    upper_filters = [F.col("doc") <= bound for bound in sorted(set(bounds))]
    return [
        ~prev & curr
        for prev, curr in pairwise([F.lit(False), *upper_filters, F.lit(True)])
    ]


def _read_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunks(batches, "text"):
        data, offsets = arrays.utf8_bytes(chunk["text"])
        seeds = pa.RecordBatch.from_struct_array(chunk["seeds"].flatten())
        rows = pc.list_parent_indices(chunk["seeds"]).to_numpy()
        starts = offsets[rows] + seeds["start"].to_numpy()
        bounds = zip(starts.tolist(), (starts + seeds["length"].to_numpy()).tolist())
        content = data.tobytes()
        yield pa.record_batch(
            {
                "head": seeds["head"],
                **{name: chunk[name].take(rows) for name in _KEY},
                "start": seeds["start"],
                "anchor": seeds["anchor"],
                "content": pa.array(
                    [content[start:end] for start, end in bounds], pa.binary()
                ),
            }
        )


class _SortedStrings:
    """Sort ranks and longest common prefix (LCP) array for a collection of byte strings."""

    def __init__(self, strings: np.ndarray) -> None:
        n_strings, width = strings.shape
        order = np.argsort(np.ascontiguousarray(strings).view(f"S{width}").ravel())
        is_mismatch = np.ones((n_strings, width + 1), bool)
        is_mismatch[1:, :-1] = strings[order[1:]] != strings[order[:-1]]
        self._places = np.argsort(order)
        self._n_shared = is_mismatch.argmax(axis=1)

    def classes(self, depth: int) -> np.ndarray:
        """Return a class id per string, shared by strings with the same ``depth``-byte prefix."""
        return np.cumsum(self._n_shared < depth)[self._places]


def _extend_neighbour_matches(
    batches: Iterable[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that also occur in an earlier span with the same head.

    Equal windows have their head at the same ``head_offset``. Both the suffixes starting at the
    heads and the reversed bytes preceding them are sorted. Two windows are equal if all adjacent
    entries between them match for ``head_offset`` bytes backward and the remaining bytes forward.
    """
    for batch in arrays.rebatch_by_group(batches, "head"):
        data, offsets = arrays.utf8_bytes(batch["content"])
        anchors = batch["anchor"].to_numpy()
        head_starts = offsets[:-1] + anchors
        suffix_lens = np.diff(offsets) - anchors
        windows = sliding_window_view(np.pad(data, min_length), min_length)
        backward = _SortedStrings(windows[head_starts, ::-1])
        forward = _SortedStrings(windows[head_starts + min_length])

        max_offset = int(anchors.max())
        is_duplicate = np.zeros((len(batch), max_offset + 1), bool)
        for head_offset in range(max_offset + 1):
            rows = np.flatnonzero(
                (head_offset <= anchors) & (min_length - head_offset <= suffix_lens)
            )
            keys = backward.classes(head_offset) << 32 | forward.classes(
                min_length - head_offset
            )
            first_indices = np.unique(keys[rows], return_index=True)[1]
            is_duplicate[np.delete(rows, first_indices), max_offset - head_offset] = (
                True
            )

        rows, edges = np.nonzero(np.diff(is_duplicate, prepend=False, append=False))
        rows, run_starts, run_ends = rows[::2], edges[::2], edges[1::2]
        starts = (batch["start"].to_numpy() + anchors)[rows] - max_offset + run_starts
        yield pa.record_batch(
            {
                **{name: batch[name].take(rows) for name in _KEY},
                "start": starts.astype(np.int32),
                "length": (run_ends - run_starts + min_length - 1).astype(np.int32),
            }
        )


def _find_duplicate_windows(spans: DataFrame, min_length: int) -> DataFrame:
    """Find repeated windows for skewed heads, aggregating to exclude each first occurrence."""
    shift = F.explode(F.sequence(F.lit(0), F.length("content") - min_length))
    window = F.substring("content", F.col("shift") + 1, F.lit(min_length))
    windows = spans.select("*", shift.alias("shift")).select(
        *_KEY,
        (F.col("start") + F.col("shift")).alias("start"),
        F.struct("head", F.xxhash64(window)).alias("window"),
    )
    first_seen = windows.groupBy("window").agg(
        F.min(F.struct(*_KEY, "start")).alias("place")
    )
    duplicates = windows.join(
        first_seen.select("place.*"), [*_KEY, "start"], "left_anti"
    )
    return duplicates.select(*_KEY, "start", F.lit(min_length).alias("length"))


def _remove_spans(contents: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's overlapping or adjacent spans and remove them from the text."""
    data, offsets = arrays.utf8_bytes(contents)
    rows, flat_spans = pc.list_parent_indices(spans).to_numpy(), spans.flatten()
    starts = offsets[rows] + flat_spans.field("start").to_numpy()
    order = np.argsort(starts)
    max_ends = np.maximum.accumulate(
        (starts + flat_spans.field("length").to_numpy())[order]
    )
    starts = starts[order]
    breaks = np.flatnonzero(arrays.changes(rows) | (starts > np.roll(max_ends, 1)))
    rows, starts, ends = (
        rows[breaks],
        starts[breaks],
        np.maximum.reduceat(max_ends, breaks),
    )

    kept_ranges = zip([0, *ends.tolist()], [*starts.tolist(), len(data)])
    kept_bytes = np.concatenate([data[start:end] for start, end in kept_ranges])
    range_offsets = np.searchsorted(rows, np.arange(len(contents) + 1))
    kept_offsets = offsets - np.append(0, np.cumsum(ends - starts))[range_offsets]
    bounds = [(bound - offsets[rows]).astype(np.int32) for bound in (starts, ends)]
    removed = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return pa.StructArray.from_arrays(
        [
            arrays.to_binary_array(kept_bytes, kept_offsets),
            pa.ListArray.from_arrays(range_offsets, removed),
        ],
        ["kept", "removed"],
    )
