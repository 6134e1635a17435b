"""Gold layer: the monthly climate summary for each location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc,
    broadcast,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    trunc,
)

from cirrolake.functions.dates import month_start, year_month
from cirrolake.functions.exact import rounded_mean, rounded_sum
from cirrolake.lake import LayerReport
from cirrolake.operators.diff import find_changed_groups
from cirrolake.operators.lookup import fits_broadcast
from cirrolake.operators.periods import aggregate_by_month
from cirrolake.schemas import METRICS, MONTH_KEY, PRECIPITATION, TEMP_MAX, TEMP_MIN
from cirrolake.sources.scratch import materialize
from cirrolake.sources.tables import Progress, Table

MEASURES = [
    "avg_temp_max_c",
    "avg_temp_min_c",
    "max_temp_max_c",
    "min_temp_min_c",
    "total_precipitation_mm",
    "avg_precipitation_mm",
    "days_with_precipitation",
    "days_observed",
]

# Progress key under which each Gold commit records the Silver version it was built from.
_SILVER_VERSION = "silver_version"


def monthly_summary(daily: DataFrame) -> DataFrame:
    """Aggregate by location and month. Null metrics are ignored, but their days still count as observed."""
    return aggregate_by_month(
        daily,
        ["location"],
        avg_temp_max_c=rounded_mean(TEMP_MAX),
        avg_temp_min_c=rounded_mean(TEMP_MIN),
        max_temp_max_c=F.round(F.max(TEMP_MAX), 2),
        min_temp_min_c=F.round(F.min(TEMP_MIN), 2),
        total_precipitation_mm=rounded_sum(PRECIPITATION),
        avg_precipitation_mm=rounded_mean(PRECIPITATION),
        days_with_precipitation=count_if(col(PRECIPITATION) > 0),
        days_observed=count("*"),
    )


def rebuild_gold(silver: Table, gold: Table) -> LayerReport:
    """Fully recompute Gold from Silver and overwrite it in a single commit."""
    version_number = silver.version().number
    gold.replace(
        monthly_summary(silver.read(version_number)),
        Progress(_SILVER_VERSION, version_number),
    )
    return LayerReport.of(gold)


def distinct_location_months(daily: DataFrame) -> DataFrame:
    """Return the distinct ``location`` and ``year_month`` pairs in the daily rows."""
    month_starts = daily.select(
        "location", trunc("date", "month").alias("date")
    ).distinct()
    return month_starts.select("location", year_month(col("date")).alias("year_month"))


def refresh_months(
    silver: Table, gold: Table, months: DataFrame, progress: Progress
) -> None:
    """Recompute the given location-months and merge them into Gold, deleting any with no rows left.

    Only the Silver partitions containing these months are read. Cache or materialize ``months`` first.
    """
    month_starts = months.select(
        "location", month_start(col("year_month")).alias("month")
    )
    daily = silver.read_partitions_of(month_starts.withColumnRenamed("month", "date"))
    if fits_broadcast(months):
        daily_with_month = daily.withColumn("month", trunc("date", "month"))
        summary = monthly_summary(
            daily_with_month.join(
                broadcast(month_starts), ["location", "month"], "left_semi"
            )
        )
    else:
        # Aggregate first: map-side aggregation is cheaper than shuffling daily rows for the semi join.
        summary = monthly_summary(daily).join(
            months, ["year_month", "location"], "left_semi"
        )
    gold.merge(summary, MONTH_KEY, replacing=months, progress=progress)


def refresh_gold(silver: Table, gold: Table) -> DataFrame:
    """Incrementally refresh Gold from Silver and return the recomputed location-months.

    Changes are detected by diffing the Silver partitions rewritten since the last processed version,
    so none are lost if the run is interrupted between an upsert and this job. Falls back to a full
    rebuild if that version is unknown or has expired.
    """
    last_processed = (
        gold.version().progress.get(_SILVER_VERSION) if gold.exists() else None
    )
    if last_processed not in silver.version_numbers():
        rebuild_gold(silver, gold)
        return gold.read().select(*MONTH_KEY)
    previous = silver.version(last_processed)
    current = silver.version()
    before = silver.scan(
        previous.schema, sorted(set(previous.folders) - set(current.folders))
    )
    after = silver.scan(
        current.schema, sorted(set(current.folders) - set(previous.folders))
    )
    month = trunc("date", "month").alias("month")
    changed = find_changed_groups(
        before, after, [col("location"), month], ["date", *METRICS]
    )
    months = materialize(
        changed.select("location", year_month(col("month")).alias("year_month"))
    )
    refresh_months(silver, gold, months, Progress(_SILVER_VERSION, current.number))
    return months


def preview(gold: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top Gold rows with their ``position``, ordered by month descending, then by location."""
    order = [desc("year_month"), asc("location")]
    position = row_number().over(Window.orderBy(*order))
    return gold.orderBy(*order).limit(limit).select(position.alias("position"), "*")


def find_restatements(published: DataFrame, revised: DataFrame) -> DataFrame:
    """Return the old and new value of each published monthly ``measure`` that differs in ``revised``."""
    old, new = (
        summary.select(*MONTH_KEY, array(*MEASURES).alias(name))
        for summary, name in ((published, "old_value"), (revised, "new_value"))
    )
    measure_values = arrays_zip(
        lit(MEASURES).alias("measure"), "old_value", "new_value"
    )
    is_changed = ~col("old_value").eqNullSafe(col("new_value"))
    changed_months = old.join(new, ["year_month", "location"]).where(is_changed)
    return changed_months.select(
        "year_month", "location", inline(measure_values)
    ).where(is_changed)
