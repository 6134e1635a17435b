"""Point-in-time queries and revision history for readings, based on Bronze rows and table versions."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from cirrolake.functions.dates import timestamp_literal
from cirrolake.operators.latest import descending, latest_per_key
from cirrolake.operators.lookup import lookup_join
from cirrolake.plans.ingestion import loads_with_status
from cirrolake.plans.silver import dated_rows
from cirrolake.schemas import DAY_KEY, LOAD_ID, METRICS, ROW_ID, TEMP_MAX
from cirrolake.sources.tables import Table


def readings_as_of(
    bronze: DataFrame, load_runs: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the latest readings from the loads completed at or before ``as_of``.

    ``revised_since`` is true if the reading's metrics differ in its most recent completed load.
    """
    completed_loads = loads_with_status(load_runs, "loaded").where(
        isnotnull("finished_at")
    )
    loads = completed_loads.select(
        LOAD_ID, (col("finished_at") <= timestamp_literal(as_of)).alias("known")
    )
    reading = struct(LOAD_ID, ROW_ID, struct(*METRICS).alias("metrics"))
    return (
        lookup_join(dated_rows(bronze), loads, [LOAD_ID])
        .groupBy(*DAY_KEY)
        .agg(
            F.max(when(col("known"), reading)).alias("then"),
            F.max(reading).alias("now"),
        )
        .where(isnotnull("then"))
        .select(
            "date",
            "location",
            "then.metrics.*",
            col("then")[LOAD_ID].alias("ingestion_load_id"),
            (col("then.metrics") != col("now.metrics")).alias("revised_since"),
        )
    )


def reading_versions(bronze: DataFrame) -> DataFrame:
    """Return every version of each daily reading with the load range it was valid for (SCD Type 2).

    Rows are first deduplicated per key and load, so each window partition has at most one row per
    load, regardless of the number of duplicates.
    """
    rows_with_load_id = dated_rows(bronze).where(isnotnull(LOAD_ID))
    per_load = latest_per_key(
        rows_with_load_id, [*DAY_KEY, LOAD_ID], descending(ROW_ID, *METRICS)
    )
    load_window = Window.partitionBy(*DAY_KEY).orderBy(LOAD_ID)
    unbounded_window = load_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    metrics = struct(*METRICS)
    version_starts = per_load.withColumns(
        {
            "unchanged": metrics.eqNullSafe(lag(metrics).over(load_window)),
            "loads_before": row_number().over(load_window) - 1,
            "loads": count("*").over(unbounded_window),
        }
    ).where(~col("unchanged"))
    loads_before_next = coalesce(lead("loads_before").over(load_window), "loads")
    return version_starts.select(
        "date",
        "location",
        row_number().over(load_window).alias("version"),
        *METRICS,
        col(LOAD_ID).alias("from_load_id"),
        lead(LOAD_ID).over(load_window).alias("to_load_id"),
        (loads_before_next - col("loads_before")).alias("load_count"),
    )


def revisions_by_age(
    versions: DataFrame,
    load_runs: DataFrame,
    lookbacks: Sequence[int] = (7, 14, 30, 90, 365),
) -> DataFrame:
    """Aggregate changes between :func:`reading_versions` by the shortest lookback that would capture them.

    ``within_days`` is an upper bound on the reading's age when the revising load started, and is null
    beyond the largest of ``lookbacks``. Revisions from loads missing from the run log have no age and
    are grouped separately, with ``load_logged`` false. A revision fills a null, clears a value or
    changes it; only changed values contribute to ``mean_change`` and ``max_change``.
    """
    version_window = Window.partitionBy(*DAY_KEY).orderBy("from_load_id")
    value_pairs = [
        struct(lag(name).over(version_window).alias("old"), col(name).alias("new"))
        for name in METRICS
    ]
    revisions = versions.withColumns(dict(zip(METRICS, value_pairs))).where(
        col("version") > 1
    )
    load_start_times = load_runs.select(
        col("load_id").alias("from_load_id"), "started_at"
    )
    age_days = datediff(col("started_at").cast("date"), "date")
    old, new = col("step.old"), col("step.new")
    return (
        lookup_join(revisions, load_start_times, ["from_load_id"], "left")
        .withColumn("load_logged", isnotnull("started_at"))
        .withColumn(
            "within_days",
            coalesce(*[when(age_days <= days, days) for days in sorted(lookbacks)]),
        )
        .unpivot(["load_logged", "within_days"], list(METRICS), "metric", "step")
        .where(~old.eqNullSafe(new))
        .groupBy("metric", "load_logged", "within_days")
        .agg(
            count_if(old.isNull()).alias("filled_values"),
            count_if(new.isNull()).alias("cleared_values"),
            count(new - old).alias("changed_values"),
            avg(F.abs(new - old)).alias("mean_change"),
            F.max(F.abs(new - old)).alias("max_change"),
        )
    )


def summarise_versions(silver: Table) -> DataFrame:
    """Summarise each readable version of a Silver table by location, to help choose a rollback target."""
    snapshots = [
        silver.read(version_number).withColumn("version", lit(version_number))
        for version_number in silver.version_numbers()
    ]
    return (
        reduce(
            DataFrame.union,
            [df.select("version", *DAY_KEY, TEMP_MAX) for df in snapshots],
        )
        .groupBy("version", "location")
        .agg(
            count("*").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.max(TEMP_MAX).alias("max_temp_max_c"),
        )
    )
