"""Window functions and consecutive-day runs (gaps and islands) for daily time series.

These expect at most one row per key and day, as in Silver. That limits each key's window partition
to about 37,000 rows per century, regardless of table size.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_get,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    expr,
    inline,
    lead,
    lit,
    row_number,
    shiftleft,
    shiftright,
    transform,
    trunc,
    unix_date,
    when,
)


def daily_window(*key: str | Column, day: str = "date") -> WindowSpec:
    """Return a per-key window ordered by date. ``rangeBetween`` on it counts calendar days, not rows."""
    return Window.partitionBy(*key).orderBy(unix_date(day))


def on_adjacent_day(value: Column, offset: int, *key: str) -> Column:
    """Return a key's value on the previous (``offset`` = -1) or next (1) calendar day, or null if missing."""
    window = daily_window(*key)
    is_adjacent = datediff(lead("date", offset).over(window), "date") == offset
    return when(is_adjacent, lead(value, offset).over(window))


def equals_previous_day(columns: Sequence[str], *key: str) -> Column:
    """Return whether all columns are non-null and unchanged from the key's previous calendar day."""
    matches = [on_adjacent_day(col(name), -1, *key) == col(name) for name in columns]
    return coalesce(reduce(and_, matches), lit(False))


def mean_between(
    value: Column, start_window: WindowSpec, end_window: WindowSpec, min_count: int = 1
) -> Column:
    """Return the mean over the rows in ``end_window`` but not in ``start_window``, both cumulative windows.

    Spark recomputes a sliding frame for every row, whereas subtracting running totals costs the same
    for any frame size. The result is null if there are fewer than ``min_count`` values.
    """
    count = F.count(value).over(end_window) - F.count(value).over(start_window)
    total = F.sum(value).over(end_window) - coalesce(
        F.sum(value).over(start_window), lit(0)
    )
    return when(count >= min_count, total / count)


def run_id(key: Sequence[str], day: str = "date") -> Column:
    """Return an identifier for each run of consecutive days within a key."""
    return date_sub(day, row_number().over(daily_window(*key, day=day)))


def consecutive_runs(
    rows: DataFrame, key: Sequence[str], day: str = "date", **measures: Column
) -> DataFrame:
    """Return one row per key and maximal run of consecutive days, with the named aggregates."""
    return (
        rows.withColumn("_run", run_id(key, day))
        .groupBy(*key, "_run")
        .agg(
            F.min(day).alias("start_date"),
            F.max(day).alias("end_date"),
            F.count("*").cast("int").alias("day_count"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
        .drop("_run")
    )


def spans_within_months(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``first_date`` and ``last_date`` of each key's runs of days, split at month boundaries.

    Each month's days are aggregated into a bitmask, so only one row per key and month is shuffled.
    """

    def mask_to_dates(mask: Column) -> Column:
        set_bits = F.filter(lit(list(range(31))), lambda bit: bit_get(mask, bit) == 1)
        return transform(set_bits, lambda bit: date_add("month", bit))

    day_mask = col("present")
    first_dates, last_dates = (
        mask_to_dates(day_mask.bitwiseAND(bitwise_not(shift(day_mask, 1))))
        for shift in (shiftleft, shiftright)
    )
    return (
        rows.groupBy(*key, trunc("date", "month").alias("month"))
        .agg(bit_or(expr("shiftleft(1L, day(date) - 1)")).alias("present"))
        .select(
            *key,
            inline(
                arrays_zip(
                    first_dates.alias("first_date"), last_dates.alias("last_date")
                )
            ),
        )
    )
