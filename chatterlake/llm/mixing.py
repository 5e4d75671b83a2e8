"""Mix sources to target weights by upsampling and downsampling their documents.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.llm.frames import (
    unpack_row_struct,
    pack_row_struct,
    enclosed,
    null_safe_key,
    store,
)
from chatterlake.operators.lookup import lookup
from chatterlake.operators.ranking import rank_all

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def named_weights(
    weights: Mapping[str | None, float], default: float = 0
) -> WeightFunction:
    """Assign weights by source name, using ``default`` for unlisted sources."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        source = F.col("source")
        cases = [
            F.when(source.eqNullSafe(name), weight) for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(default)))

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        single_group = sources.withColumn("all", F.lit(0))
        ranked = rank_all(single_group, ["all"], [F.asc_nulls_last("source")])
        weight_index = ((F.col("rank_position") - 1) % len(weights)).cast("int")
        weight = F.lit([float(weight) for weight in weights])[weight_index]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def plan_mix(
    documents: DataFrame,
    weight_fn: WeightFunction,
    *,
    total_ratio: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
    size_fn: Callable[[Column], Column] = word_count,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    A budget of ``total_ratio`` times the corpus size is allocated to sources by weight. Each
    source's target is capped at ``max_rate`` times its size, and the excess is redistributed by
    weight. A source's sampling rate is its target divided by its size. Each document gets
    ``floor(rate)`` copies, plus one if a hash of ``seed``, id and text falls below the fractional
    part of the rate.

    Returns every row, adding or overwriting ``size``, ``source_size``, ``target`` and ``copies``.
    A null text has size 0, and null is treated as its own source. A source with no size or weight
    has target 0 and no copies. Duplicate rows all count and get the same number of copies. The
    result does not depend on how the rows are partitioned.
    """
    df = pack_row_struct(
        documents, key=null_safe_key(F.col(source)), size=size_fn(F.col(text))
    )
    source_sizes, _ = store(
        df.groupBy(F.col("key.value").alias("source")).agg(
            F.sum("size").alias("source_size")
        ),
        "source-sizes",
    )
    name_bytes = F.coalesce(F.octet_length(F.col("source").cast("string")), F.lit(0))
    sources, metrics = store(
        weight_fn(source_sizes),
        "sources",
        size=F.sum("source_size"),
        bytes=F.sum(64 + name_bytes),
    )
    target = _allocate_budget(sources, total_ratio * (metrics.size or 0), max_rate)
    targets = sources.select(
        null_safe_key(F.col("source")).alias("key"),
        "source_size",
        target.alias("target"),
    )

    sample_hash = F.xxhash64(F.lit(seed), enclosed(doc_id), enclosed(text))
    df = df.withColumn("draw", F.shiftrightunsigned(sample_hash, 11) / 2.0**53)
    df = lookup(
        df, targets, ["key"], spread_by="draw", dimension_bytes=metrics.bytes or 0
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    copies = F.floor(rate) + (F.col("draw") < rate - F.floor(rate)).cast("bigint")
    output_columns = {name: F.col(name) for name in ("size", "source_size", "target")}
    return unpack_row_struct(df, output_columns | {"copies": copies})


def emit_copies(plan: DataFrame, *, list_untaken: bool = False) -> DataFrame:
    """Explode each row from :func:`plan_mix` into ``copies`` rows, numbered from 1 in ``copy``.

    With ``list_untaken``, a row with zero copies appears once with a null ``copy``. An existing
    ``copy`` column is overwritten, and an empty plan produces empty output.
    """
    explode = F.explode_outer if list_untaken else F.explode
    copy_numbers = F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies"))
    return plan.withColumn("copy", explode(copy_numbers))


def _allocate_budget(sources: DataFrame, budget: float, max_rate: float) -> Column:
    """Compute each source's share of ``budget`` by weighted water-filling.

    Each iteration runs one aggregation over the sources. Sources that have reached their cap are
    held at it, and the remaining budget is redistributed among the others by weight.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * float(max_rate)).otherwise(0.0)
    budget_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * budget_per_weight
        n_capped, capped_total, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return F.least(cap, weight * budget_per_weight)
        budget_per_weight = (budget - (capped_total or 0)) / uncapped_weight
        prev_n_capped = n_capped
