"""Load timeliness and data freshness reports, including which pipeline stage causes a delay."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    sequence,
    when,
)

from cirrolake.functions.dates import parse_date
from cirrolake.schemas import INITIAL_CURSOR, LOAD_ID
from cirrolake.sources.responses import parse_daily_records

# A load is late if it runs for longer than this.
LOAD_DEADLINE = timedelta(minutes=20)


def daily_load_health(
    load_runs_df: DataFrame,
    raw_df: DataFrame,
    today: date,
    deadline: timedelta = LOAD_DEADLINE,
) -> DataFrame:
    """Return run counts, loaded rows and a ``verdict`` for each day from the first run to ``today``.

    The verdict is ``missed`` if there were no runs, ``failed`` if none completed, ``late`` if none met
    the deadline, ``empty`` if the completed runs have no rows in Bronze, and ``ok`` otherwise.
    """
    rows_per_load_df = raw_df.groupBy(col(LOAD_ID).alias("load_id")).count()
    is_loaded = col("status") == "loaded"
    is_on_time = col("finished_at") <= col("started_at") + deadline
    run_date = col("started_at").cast("date").alias("run_date")
    daily_stats_df = (
        load_runs_df.join(rows_per_load_df, "load_id", "left")
        .groupBy(run_date)
        .agg(
            count("*").alias("run_count"),
            count_if(col("attempt") > 1).alias("retried_runs"),
            count_if(is_loaded).alias("completed_runs"),
            count_if(is_loaded & is_on_time).alias("timely_runs"),
            F.sum(when(is_loaded, col("count"))).alias("loaded_rows"),
        )
    )
    start_date = F.min("started_at").cast("date")
    date_range_df = load_runs_df.agg(
        when(start_date <= today, sequence(start_date, lit(today))).alias("days")
    )
    verdict = (
        when(col("run_count") == 0, "missed")
        .when(col("completed_runs") == 0, "failed")
        .when(col("timely_runs") == 0, "late")
        .when(col("loaded_rows") == 0, "empty")
        .otherwise("ok")
    )
    date_spine_df = date_range_df.select(explode("days").alias("run_date"))
    return (
        date_spine_df.join(daily_stats_df, "run_date", "left")
        .fillna(0)
        .withColumn("verdict", verdict)
    )


def location_freshness(
    locations_df: DataFrame,
    responses_df: DataFrame,
    raw_df: DataFrame,
    daily_df: DataFrame,
    today: date,
) -> DataFrame:
    """Return each registered location's latest date before ``today`` in API responses, Bronze and Silver.

    ``days_behind`` is the lag from the latest Silver date to yesterday. When it is positive,
    ``held_up_at`` identifies the blocking stage: ``merge`` if Bronze has a later date,
    ``ingestion`` if only an API response does, and ``service`` otherwise.
    """

    def get_latest_dates(df: DataFrame, output_column: str) -> DataFrame:
        past_date = when(col("date") < today, col("date"))
        return df.groupBy("location").agg(F.max(past_date).alias(output_column))

    location_names_df = locations_df.select("location")
    silver_watermark = coalesce("last_silver_date", lit(INITIAL_CURSOR))
    days_behind = datediff(lit(today), silver_watermark) - 1
    blocking_stage = (
        when(col("last_bronze_date") > silver_watermark, "merge")
        .when(col("last_offered_date") > silver_watermark, "ingestion")
        .otherwise("service")
    )
    return (
        location_names_df.join(
            get_latest_dates(
                parse_daily_records(responses_df, location_names_df, metrics=()),
                "last_offered_date",
            ),
            "location",
            "left",
        )
        .join(
            get_latest_dates(
                raw_df.withColumn("date", parse_date("date")), "last_bronze_date"
            ),
            "location",
            "left",
        )
        .join(get_latest_dates(daily_df, "last_silver_date"), "location", "left")
        .withColumns(
            {
                "days_behind": days_behind,
                "held_up_at": when(days_behind > 0, blocking_stage),
            }
        )
    )
