"""Helpers to avoid re-evaluating expensive column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator so it is evaluated only once per row.

    Select the result as a top-level column. Predicate pushdown inlines a regular column's
    expression into every filter that references it, but never pushes a filter below the
    generator it depends on.
    """
    return F.explode(F.array(expr))
