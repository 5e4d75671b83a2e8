"""A salted inner join that handles key skew on either or both sides."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Approximate number of rows that each cell of a key's grid receives from each side.
ROWS_PER_CELL = 2048

# Only the keys with the most cells are salted, which bounds the broadcast size. The remaining
# keys are joined without salting.
_MAX_HOT_KEYS = 10_000


def grid_join(
    left: DataFrame, right: DataFrame, key: str, *, spread_by: tuple[str, str]
) -> DataFrame:
    """Inner join on ``key``, distributing each hot key over a two-dimensional grid of salts.

    Each left record is hashed to a grid row and replicated across all columns. Each right record
    is hashed to a column and replicated across all rows, so every pair matches in exactly one
    cell. ``spread_by`` names the column to hash on each side, which should distinguish records
    with the same key. Null keys never match.
    """
    tagged_keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    is_left = F.col("is_left")
    n_cells = F.col("_rows") * F.col("_columns")
    grid_sizes = (
        tagged_keys.groupBy(key)
        .agg(
            F.ceil(F.count_if(is_left) / ROWS_PER_CELL).alias("_rows"),
            F.ceil(F.count_if(~is_left) / ROWS_PER_CELL).alias("_columns"),
        )
        .filter(n_cells > 1)
        .orderBy(n_cells.desc(), key)
        .limit(_MAX_HOT_KEYS)
    )

    def add_salts(
        df: DataFrame, hash_col: str, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        with_grid = df.join(F.broadcast(grid_sizes), key, "left").fillna(
            1, [salt_axis, replica_axis]
        )
        with_grid = with_grid.withColumn(
            salt_axis, F.pmod(F.xxhash64(hash_col), salt_axis)
        )
        return with_grid.withColumn(
            replica_axis, F.explode(F.sequence(F.lit(0), F.col(replica_axis) - 1))
        )

    salted_left = add_salts(left, spread_by[0], "_rows", "_columns")
    salted_right = add_salts(right, spread_by[1], "_columns", "_rows")
    return salted_left.join(salted_right, [key, "_rows", "_columns"]).drop(
        "_rows", "_columns"
    )
