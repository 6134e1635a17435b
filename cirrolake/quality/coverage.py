"""Gap detection and completeness metrics for every registered location's Silver data."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    explode,
    floor,
    isnotnull,
    lag,
    last_day,
    lit,
    months_between,
    sequence,
    trunc,
    when,
)

from cirrolake.functions.dates import year_month
from cirrolake.operators.periods import aggregate_by_month
from cirrolake.operators.runs import spans_within_months
from cirrolake.schemas import METRICS, MONTH_KEY


def missing_ranges(
    locations: DataFrame, daily: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each location's maximal ranges of missing dates from ``start_date`` to ``end_date``.

    ``kind`` is ``all``, ``leading``, ``trailing`` or ``inner``, depending on which boundaries the
    gap touches. Gaps are derived from adjacent ranges of existing dates, without a date spine.
    """
    covered_ranges = spans_within_months(
        daily.where(col("date").between(start_date, end_date)), ["location"]
    )
    sentinel_date = date_add(lit(end_date), 1)
    previous_end = lag("last_date").over(
        Window.partitionBy("location").orderBy("first_date")
    )
    candidate_gaps = covered_ranges.union(
        locations.select("location", sentinel_date, sentinel_date)
    ).select(
        "location",
        coalesce(date_add(previous_end, 1), lit(start_date)).alias("start_date"),
        date_sub("first_date", 1).alias("end_date"),
    )
    is_leading = col("start_date") == start_date
    is_trailing = col("end_date") == end_date
    kind = (
        when(is_leading & is_trailing, "all")
        .when(is_leading, "leading")
        .when(is_trailing, "trailing")
    )
    return (
        candidate_gaps.withColumn("day_count", datediff("end_date", "start_date") + 1)
        .where(col("day_count") > 0)
        .join(locations.select("location"), "location")
        .withColumn("kind", kind.otherwise("inner"))
    )


def monthly_completeness(
    locations: DataFrame, daily: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute completeness per location and month, extending the date range to whole calendar months."""
    period_start = trunc(lit(start_date), "month")
    period_end = last_day(lit(end_date))
    non_null_count = sum(isnotnull(name).cast("int") for name in METRICS)
    counts = aggregate_by_month(
        daily.where(col("date").between(period_start, period_end)),
        ["location"],
        days_present=count("*"),
        days_complete=count_if(non_null_count == len(METRICS)),
        days_empty=count_if(non_null_count == 0),
    )
    month_offsets = sequence(
        lit(0), floor(months_between(period_end, period_start)).cast("int")
    )
    month = add_months(period_start, col("number"))
    expected = locations.select(
        "location", explode(month_offsets).alias("number")
    ).select(
        "location",
        year_month(month).alias("year_month"),
        dayofmonth(last_day(month)).alias("days_expected"),
    )
    monthly_counts = expected.join(counts, MONTH_KEY, "left").fillna(0)
    return monthly_counts.withColumn(
        "completeness", col("days_complete") / col("days_expected")
    )
