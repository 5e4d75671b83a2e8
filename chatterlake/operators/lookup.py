"""A many-to-one join that salts hot keys to mitigate data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Target number of rows in each of a key's salt buckets.
ROWS_PER_SALT = 50_000

# Dimensions known to be at most this size are broadcast.
BROADCAST_BYTES = 8 << 20

# Only the most frequent keys are salted, which bounds the broadcast size. Each remaining key
# accounts for less than 0.01% of the rows and is joined without salting.
_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 65_536


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Column | str,
    max_per_key: int | None = None,
    dimension_bytes: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``dimension`` with few rows per key. Supports ``inner`` and ``left``.

    Key frequencies are computed first, from the key columns alone. Rows with a hot key, including
    the null key, are distributed across salt buckets, and only those keys' dimension rows are
    replicated. Salts are hashes of ``spread_by``, a column that distinguishes rows with the same
    key, so they are deterministic across task retries.

    Salting is skipped if ``dimension_bytes``, the dimension's size, allows a broadcast join, or if
    ``max_per_key``, an upper bound on the rows per key, rules out hot keys.
    """
    if dimension_bytes is not None and dimension_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(dimension), list(keys), how)
    if max_per_key is not None and max_per_key <= ROWS_PER_SALT:
        return rows.join(dimension, list(keys), how)

    # Equal values of different types hash differently, so cast keys to the left side's types.
    dtypes = dict(rows.dtypes)
    key_hash = F.xxhash64(*[F.col(key).try_cast(dtypes[key]) for key in keys]).alias(
        "_key"
    )
    hot_keys = (
        rows.groupBy(key_hash)
        .agg(F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"), "_key")
        .limit(_MAX_HOT_KEYS)
    )
    n_salts = F.least(F.coalesce("_salts", F.lit(1)), F.lit(_MAX_SALTS))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        flagged = df.select("*", key_hash).join(F.broadcast(hot_keys), "_key", "left")
        return flagged.select(*df.columns, salt.alias("_salt"))

    salted_rows = add_salt(rows, F.pmod(F.xxhash64(spread_by), n_salts))
    replicated_dimension = add_salt(
        dimension, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_rows.join(replicated_dimension, [*keys, "_salt"], how).drop("_salt")
