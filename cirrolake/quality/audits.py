"""Ingestion audits: API reliability, load statistics, duplicate keys and late-arriving data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    grouping,
    min_by,
    struct,
    when,
)

from cirrolake.functions.dates import parse_date
from cirrolake.operators.lookup import lookup_join
from cirrolake.plans.silver import dated_rows
from cirrolake.schemas import DAY_KEY, LOAD_ID, METRICS
from cirrolake.sources.responses import HTTP_OK

HTTP_THROTTLED = 429
ON_TIME_DAYS = 1
LATE_DAYS = 7


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """Return duplicate (location, date) keys in Bronze, with distinct load and reading counts.

    Grouping sets count each row once by load and once by reading. This distributes a skewed key
    across many tasks and shuffles a third fewer rows than two ``count_distinct`` aggregations.
    """
    by_load = [*DAY_KEY, LOAD_ID]
    by_reading = [*DAY_KEY, *METRICS]
    is_load = col("is_load")
    return (
        dated_rows(raw)
        .groupingSets([by_load, by_reading], *by_load, *METRICS)
        .agg(count("*").alias("rows"), (grouping(LOAD_ID) == 0).alias("is_load"))
        .groupBy("date", "location")
        .agg(
            F.sum(when(is_load, col("rows"))).alias("row_count"),
            count(LOAD_ID).alias("load_count"),
            count_if(~is_load).alias("reading_count"),
        )
        .where(col("row_count") > 1)
    )


def load_audit(raw: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Summarise each load in the run log or Bronze, including how many keys it is the latest load for."""
    records = raw.select(
        col(LOAD_ID).alias("load_id"), "location", parse_date("date").alias("date")
    )
    load_stats = records.groupBy("load_id").agg(
        count("*").alias("row_count"),
        count_distinct("location").alias("location_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    latest_record_counts = (
        records.dropna(subset=DAY_KEY)
        .groupBy(*DAY_KEY)
        .agg(F.max("load_id").alias("load_id"))
        .groupBy("load_id")
        .agg(count("*").alias("winning_rows"))
    )
    # Union and aggregate instead of joining so that rows with a null load ID are also combined.
    combined = (
        load_runs.select("load_id", "status")
        .unionByName(load_stats, allowMissingColumns=True)
        .unionByName(latest_record_counts, allowMissingColumns=True)
    )
    summary = combined.groupBy("load_id").agg(
        *[F.max(name).alias(name) for name in combined.columns[1:]]
    )
    return summary.fillna({"status": "unlogged"}).fillna(0)


def late_arrivals(raw: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Summarise first-arrival lag and out-of-order dates per location.

    ``behind_cursor_days`` counts dates that arrived after a later date, which a latest-date cursor
    would never request.
    """
    load_start_times = load_runs.select(col("load_id").alias(LOAD_ID), "started_at")
    arrivals = (
        lookup_join(
            dated_rows(raw).select(*DAY_KEY, LOAD_ID), load_start_times, [LOAD_ID]
        )
        .groupBy(*DAY_KEY)
        .agg(F.min("started_at").alias("arrived_at"))
    )
    date_desc_window = Window.partitionBy("location").orderBy(desc("date"))
    later_dates_window = date_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    is_out_of_order = col("arrived_at") > F.min("arrived_at").over(later_dates_window)
    lag_days = datediff(col("arrived_at").cast("date"), "date")
    return (
        arrivals.withColumn("overtaken", is_out_of_order)
        .groupBy("location")
        .agg(
            count("*").alias("day_count"),
            count_if(lag_days <= ON_TIME_DAYS).alias("on_time_days"),
            count_if(lag_days.between(ON_TIME_DAYS + 1, LATE_DAYS)).alias("late_days"),
            count_if(lag_days > LATE_DAYS).alias("very_late_days"),
            F.max(lag_days).alias("max_lag_days"),
            count_if("overtaken").alias("behind_cursor_days"),
        )
    )


def fetch_reliability(responses: DataFrame) -> DataFrame:
    """Count requests per day that succeeded on the first attempt, succeeded on retry or failed.

    A request groups all attempts made on one day for the same location and date range.
    """
    status = col("http_status")
    succeeded = status.eqNullSafe(HTTP_OK)
    fetch_date = col("fetched_at").cast("date").alias("fetch_date")
    requests = responses.groupBy(fetch_date, "location", "start_date", "end_date").agg(
        count("*").alias("attempts"),
        min_by(succeeded, struct("fetched_at", "response_id")).alias("at_once"),
        bool_or(succeeded).alias("ever"),
        count_if(status == HTTP_THROTTLED).alias("throttled"),
        count_if(status.isNull()).alias("timed_out"),
    )
    return requests.groupBy("fetch_date").agg(
        F.sum("attempts").alias("attempt_count"),
        count("*").alias("request_count"),
        count_if("at_once").alias("first_try_requests"),
        count_if(col("ever") & ~col("at_once")).alias("recovered_requests"),
        count_if(~col("ever")).alias("failed_requests"),
        F.sum("throttled").alias("throttled_attempts"),
        F.sum("timed_out").alias("timed_out_attempts"),
    )
