"""Sequence packing with bulk-synchronous best-fit decreasing.

Pieces are range-sorted by descending length and packed in a few supersteps, one per length band.
Each superstep also range-sorts the gaps (the remaining capacity of each sequence). Every task then
sweeps its range of pieces against the gaps of the whole table, matching each piece to its
successor: the smallest gap it fits in. When several pieces have the same successor, rank breaks
the tie. The updated gaps are re-sorted for the next superstep. The result is identical to
sequential best-fit decreasing, regardless of the number of pieces or their partitioning.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.llm.best_fit import Matching, Runs, sweep
from chatterlake.llm.frames import unpack_row_struct, pack_row_struct, enclosed, store
from chatterlake.operators.keyed import union_all
from chatterlake.operators.lookup import lookup

# Band boundaries are capacity // divisor. Two pieces above the first never share a sequence.
_BAND_DIVISORS = (2, 4, 16)

_GAP_SCHEMA = "sequence_id bigint, gap bigint"


def pack_best_fit(
    pieces: DataFrame,
    capacity: int,
    *,
    length: str = "length",
    ties: Sequence[str] = (),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, overwriting any columns of those names.

    The pieces in a sequence are contiguous from offset 0 and total at most ``capacity`` tokens.
    Each row is packed exactly once, and duplicate rows are packed separately. The columns in
    ``ties`` break ties between pieces of equal length; the result is deterministic if they
    uniquely identify the rows. A piece whose length is null, below 1 or above the capacity cannot
    be packed and gets nulls in both columns. Empty input gives an empty result.
    """
    rows = pack_row_struct(
        pieces, key=F.monotonically_increasing_id(), size=F.col(length).cast("bigint")
    )
    rows, _ = store(rows, "pieces")
    tiebreaker = F.xxhash64(F.lit(0), *map(enclosed, ties)).alias("tie")
    valid_pieces = rows.filter(F.col("size").between(1, capacity)).select(
        "key", "size", tiebreaker
    )
    assignments = _run_supersteps(
        *_rank_by_size(valid_pieces, "size", "tie", "key"), capacity
    )
    return unpack_row_struct(
        rows.join(assignments.hint("shuffle_hash"), "key", "left"),
        {"sequence_id": F.col("sequence_id"), "offset": F.col("offset")},
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids`` and start offsets.

    Pieces that could not be packed are dropped.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def _run_supersteps(pieces: DataFrame, runs: Runs, capacity: int) -> DataFrame:
    """Pack one length band at a time. New sequences are numbered from their band's first rank."""
    boundaries = [*[capacity // divisor for divisor in _BAND_DIVISORS], 0]
    long_pieces = pieces.filter(F.col("size") > boundaries[0])
    assignments = [long_pieces.selectExpr("key", "rank AS sequence_id", "0L AS offset")]
    remaining_gaps = long_pieces.selectExpr(
        "rank AS sequence_id", f"{capacity} - size AS gap"
    )
    for high, low in pairwise(boundaries):
        if not (band := [run for run in runs if low < run[0] <= high]):
            continue
        gaps, gap_runs = _rank_by_size(
            remaining_gaps.filter("gap > 0"), "gap", "sequence_id"
        )
        gaps = gaps.selectExpr("rank AS gap_rank", "sequence_id")
        first_rank = sum(n for size, n in runs if size > high)
        n_gaps = sum(n for _, n in gap_runs)
        run_sweep = partial(sweep, band, gap_runs, capacity)

        band_pieces = pieces.filter(F.col("size").between(low + 1, high))
        matched = band_pieces.withColumn("rank", F.col("rank") - first_rank).mapInArrow(
            partial(_match, swept=run_sweep),
            "key bigint, gap_rank bigint, width bigint",
        )
        band_assignments = lookup(
            matched,
            gaps,
            ["gap_rank"],
            "left",
            spread_by="key",
            **_gap_join_bounds(n_gaps, capacity),
        ).selectExpr(
            "key",
            f"coalesce(sequence_id, gap_rank - {n_gaps} + {first_rank}) AS sequence_id",
            f"{capacity} - width AS offset",
            "gap_rank",
        )
        band_assignments, _ = store(band_assignments, "superstep")
        assignments.append(band_assignments.drop("gap_rank"))
        all_gaps = gaps.union(
            band_assignments.filter("offset = 0").select(*gaps.columns)
        )
        remaining_gaps = all_gaps.mapInArrow(
            partial(_shrink_gaps, swept=run_sweep), _GAP_SCHEMA
        )
    return union_all(assignments)


def _gap_join_bounds(n_gaps: int, capacity: int) -> dict[str, int]:
    """Return size and skew bounds for the gap join. A gap holds at most one piece per token."""
    return {"dimension_bytes": 32 * n_gaps, "max_per_key": capacity}


def _rank_by_size(rows: DataFrame, size_col: str, *ties: str) -> tuple[DataFrame, Runs]:
    """Range-sort the rows by descending ``size_col`` and add a zero-based global ``rank``.

    Only the runs of equal sizes are collected to the driver, at most one per partition and size.
    They determine each partition's starting rank.
    """
    position_cols = {
        "range": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    ordered, _ = store(
        rows.orderBy(F.desc(size_col), *ties).withColumns(position_cols), "ranked"
    )
    partition_runs = (
        ordered.groupBy("range", size_col).agg(F.min("place"), F.count("*")).collect()
    )
    offsets, runs, n_rows = {}, Counter(), 0
    for partition_id, size, first_row_id, count in sorted(
        partition_runs, key=lambda run: run[2]
    ):
        offsets[partition_id] = {"range": partition_id, "shift": n_rows - first_row_id}
        runs[size] += count
        n_rows += count
    schema = pa.schema({"range": pa.int32(), "shift": pa.int64()})
    offsets_df = rows.sparkSession.createDataFrame(
        pa.Table.from_pylist([*offsets.values()], schema)
    )
    rank = (F.col("place") + F.col("shift")).alias("rank")
    return ordered.join(F.broadcast(offsets_df), "range").select(*rows.columns, rank), [
        *runs.items()
    ]


def _match(
    batches: Iterable[pa.RecordBatch], swept: Callable[[], Matching]
) -> Iterator[pa.RecordBatch]:
    matching = swept()
    for batch in batches:
        assignments = matching.places(
            batch["rank"].to_numpy(), batch["size"].to_numpy()
        )
        yield pa.record_batch(
            [batch["key"], *assignments], ["key", "gap_rank", "width"]
        )


def _shrink_gaps(
    batches: Iterable[pa.RecordBatch], swept: Callable[[], Matching]
) -> Iterator[pa.RecordBatch]:
    matching = swept()
    for batch in batches:
        widths = matching.widths(batch["gap_rank"].to_numpy())
        yield pa.record_batch([batch["sequence_id"], widths], ["sequence_id", "gap"])
