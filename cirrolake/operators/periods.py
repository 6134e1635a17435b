"""Aggregations by calendar period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trunc

from cirrolake.functions.dates import year_month


def aggregate_by_month(
    rows: DataFrame, key: Sequence[str], day: str = "date", **measures: Column
) -> DataFrame:
    """Return ``year_month``, the key and the named aggregates for each month and key that has rows.

    Rows are grouped by the first day of the month, so the label is formatted only once per group.
    """
    grouped = rows.groupBy(trunc(day, "month").alias("year_month"), *key)
    summary = grouped.agg(*[measure.alias(name) for name, measure in measures.items()])
    return summary.withColumn("year_month", year_month(col("year_month")))
