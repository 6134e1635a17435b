"""Helpers for row-level column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    explode,
    get,
    shiftright,
    sort_array,
)


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expression once per row, however often it is referenced downstream.

    Spark inlines a column's expression into every filter on it, but never inlines a generator. Use
    this for expensive expressions, at most once per ``select`` or ``withColumn``.
    """
    return explode(array(expr))


def sorted_non_null(*cols: Column | str) -> Column:
    """Return the non-null values as an array sorted in ascending order."""
    return sort_array(array_compact(array(*cols)))


def median_of_sorted(array_col: str) -> Column:
    """Return the median of an array sorted in ascending order, or null if it is empty."""
    size = F.size(array_col)
    return (
        get(array_col, shiftright(size - 1, 1)) + get(array_col, shiftright(size, 1))
    ) / 2
