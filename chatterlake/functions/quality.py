"""The data quality (completeness) score included in every published table."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_null_cells(*columns: str) -> Column:
    """Count the nulls in each row across ``columns``. A column listed twice is counted twice."""
    return reduce(add, (F.isnull(column).cast("bigint") for column in columns))


def dq_score(n_cells: Column, n_nulls: Column) -> Column:
    """Return the percentage of non-null cells, or 100 if there are no cells.

    The result is rounded half to even at two decimal places.
    """
    basis_points = F.rint(F.try_divide((n_cells - n_nulls) * 10_000.0, n_cells))
    return F.coalesce(basis_points / 100, F.lit(100.0))
