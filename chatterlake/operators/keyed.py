"""Deduplicate and merge DataFrames by key."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, *aggregates: Column
) -> DataFrame:
    """Return the row with the lowest ``order_by`` for each key, plus any per-key ``aggregates``.

    Rows with the same key that tie on ``order_by`` must be identical. This uses an aggregation
    rather than a window, so even hot keys are reduced before the shuffle. All columns pass
    through the aggregation, so select only the required ones first.
    """
    return _deduplicate_by_key(
        df, keys, lambda row: F.min_by(row, order_by), aggregates
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, *aggregates: Column
) -> DataFrame:
    """Like :func:`first_per_key`, but return the row with the highest ``order_by``."""
    return _deduplicate_by_key(
        df, keys, lambda row: F.max_by(row, order_by), aggregates
    )


def filter_new_keys(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing``."""
    return incoming.join(existing.select(*keys), list(keys), "left_anti")


def insert_missing(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all existing rows plus the incoming rows with new keys."""
    return existing.unionByName(filter_new_keys(incoming, existing, keys))


def upsert_by_key(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all incoming rows plus the existing rows whose key is not in ``incoming``."""
    return incoming.unionByName(filter_new_keys(existing, incoming, keys))


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    select_row: Callable[[Column], Column],
    aggregates: Sequence[Column],
) -> DataFrame:
    row = F.struct(*[name for name in df.columns if name not in keys])
    grouped = df.groupBy(*keys).agg(select_row(row).alias("_row"), *aggregates)
    return grouped.select(
        *["_row.*" if name == "_row" else name for name in grouped.columns]
    )
