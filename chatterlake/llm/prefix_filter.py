"""Exact prefix filtering to prune shingle sets that cannot be similar to any other set.

See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", WWW 2008. When every
set is sorted by ascending shingle frequency, two similar sets must share a shingle in their
prefixes. Pages that have only a site's template in common do not.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatterlake.functions.numbers import floor_div
from chatterlake.llm import arrays
from chatterlake.llm.frames import store
from chatterlake.operators.lookup import lookup
from chatterlake.sources.scratch import discard


def possible_partners(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each ``node`` whose ``shingles`` may meet the threshold with a set of another ``root``.

    The overlap of two similar sets is at least a fixed fraction of their combined size. All of it
    lies at or after their first common shingle, so the number of shingles remaining from that
    position bounds the size of a matching set.
    """
    prefixes, (numerator, denominator) = (
        _select_prefix_shingles(shingle_sets, threshold),
        threshold.as_integer_ratio(),
    )
    size, limit = F.col("size"), F.col("limit")
    max_match_size = (
        floor_div((size - F.col("place")) * (numerator + denominator), numerator) - size
    )
    with_limit = prefixes.withColumn("limit", max_match_size)
    can_be_smaller_set = limit >= size
    shingle_bounds = with_limit.groupBy("shingle").agg(
        F.min(F.when(can_be_smaller_set, size)).alias("smallest"),
        F.max(F.when(can_be_smaller_set, limit)).alias("largest"),
        (F.min("root") < F.max("root")).alias("is_mixed"),
    )
    with_bounds = lookup(
        with_limit,
        shingle_bounds.dropna().filter("is_mixed"),
        ["shingle"],
        spread_by="node",
    )
    within_bounds = with_bounds.filter(
        "size BETWEEN smallest AND largest AND `limit` >= smallest"
    )
    candidates, _ = store(within_bounds.select("node").distinct(), "possible-partners")
    discard(prefixes)
    return candidates


def _select_prefix_shingles(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix shingles that occur in another set, with their index (``place``)."""
    schema = "node bigint, root bigint, digest bigint, size bigint, shingle bigint"
    exploded, _ = store(shingle_sets.mapInArrow(_explode_shingles, schema), "shingles")
    shared_counts, stats = store(
        exploded.groupBy("shingle").count().filter("count > 1"),
        "counts",
        largest=F.max("count"),
    )
    size_hints = {"max_per_key": stats.largest or 0, "dimension_bytes": 16 * stats.rows}
    with_counts = lookup(
        exploded, shared_counts, ["shingle"], spread_by="node", **size_hints
    )
    frequency_window = Window.partitionBy("node", "digest").orderBy(
        F.desc("count"), "shingle"
    )
    ranked = with_counts.withColumn(
        "place", F.col("size") - F.row_number().over(frequency_window)
    )
    n_remaining = F.col("size") - F.col("place")
    is_in_prefix = (
        n_remaining * threshold.denominator >= F.col("size") * threshold.numerator
    )
    prefixes, _ = store(ranked.filter(is_in_prefix).drop("digest", "count"), "prefixes")
    discard(exploded, shared_counts)
    return prefixes


def _explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunks(batches, "shingles"):
        data, offsets = arrays.utf8_bytes(chunk["shingles"])
        sizes = np.diff(offsets) // 8
        set_columns = {
            "node": chunk["node"].to_numpy(),
            "root": chunk["root"].to_numpy(),
            "digest": arrays.hash_values(chunk["shingles"].to_pylist()).view(np.int64),
            "size": sizes,
        }
        repeated_columns = {
            name: np.repeat(values, sizes) for name, values in set_columns.items()
        }
        yield pa.record_batch(repeated_columns | {"shingle": data.view(np.int64)})
