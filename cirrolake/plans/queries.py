"""Batch job entry points that run on an exported dataset and write their tables to a temporary lake."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get_json_object, lit

from cirrolake.lake import Lake
from cirrolake.operators.spread import spread
from cirrolake.plans import (
    bronze,
    corrections,
    evolving,
    gold,
    history,
    ingestion,
    lineage,
    medallion,
    parity,
    runs,
    silver,
    sql_path,
)
from cirrolake.schemas import LOAD_ID, METRICS, MONTH_KEY, RAW_COLUMNS, RAW_SCHEMA
from cirrolake.session import run_concurrently
from cirrolake.sources import landing, responses
from cirrolake.sources.datasets import EXPORT_TIME, read_table, read_tables, table_path
from cirrolake.sources.scratch import materialize


def _lake_with_landing(spark: SparkSession, data_dir: str) -> Lake:
    lines = read_table(spark, data_dir, "landing_lines")
    lake = Lake.scratch(lines)
    landing.write_lines(lines, lake.landing)
    return lake


def flatten_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each successful API response into one row per day."""
    daily_records = responses.flatten(
        spread(read_table(spark, data_dir, "api_responses"), "response_id")
    )
    return daily_records.select("response_id", "position", "date", "location", *METRICS)


def fetch_windows(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the next date range to request for each location."""
    locations, raw, load_runs = read_tables(
        spark, data_dir, "locations", "weather_raw", "load_runs"
    )
    return ingestion.plan_fetches(
        locations, ingestion.recover_cursors(raw, load_runs), now.date()
    )


def ingest_to_landing(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Write records dated after each location's cursor to the landing folder and read them back."""
    api_responses, locations, daily = read_tables(
        spark, data_dir, "api_responses", "locations", "weather_daily"
    )
    landing_dir = Lake.scratch(api_responses).landing
    ingestion.ingest(api_responses, locations, landing_dir, now, history=daily)
    return landing.parse_raw_rows(landing.read_lines(spark, landing_dir)).select(
        *RAW_COLUMNS
    )


def bronze_load(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Load Bronze from the landing folder, quarantining invalid rows, and return the table."""
    lake = _lake_with_landing(spark, data_dir)
    locations = read_table(spark, data_dir, "locations")
    bronze.load_bronze(
        lake.landing, locations, lake.bronze, lake.bronze_quarantine, now, strict=False
    )
    return lake.bronze.read()


def latest_readings(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the latest Bronze reading per location and date, cleaned and typed but not validated."""
    return silver.to_silver_schema(
        silver.get_latest_readings(read_table(spark, data_dir, "weather_raw")), now
    )


def silver_merge(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Merge Bronze into Silver, quarantining invalid rows, and return the Silver table."""
    lake = Lake.scratch_with_history(spark, data_dir)
    raw = read_table(spark, data_dir, "weather_raw")
    silver.merge_silver(raw, lake.silver, lake.silver_quarantine, now, strict=False)
    return lake.silver.read()


def gold_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the Gold table from Silver and return it."""
    lake = Lake.scratch_with_history(spark, data_dir)
    gold.rebuild_gold(lake.silver, lake.gold)
    return lake.gold.read()


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Return Gold after a Silver upsert, with recomputed months flagged as ``refreshed``."""
    lake = Lake.scratch_with_history(spark, data_dir)
    gold.rebuild_gold(lake.silver, lake.gold)
    raw = read_table(spark, data_dir, "weather_raw")
    silver.merge_silver(raw, lake.silver, lake.silver_quarantine, now, strict=False)
    refreshed_months = gold.refresh_gold(lake.silver, lake.gold).withColumn(
        "refreshed", lit(True)
    )
    gold_df = lake.gold.read()
    flagged = gold_df.join(refreshed_months, MONTH_KEY, "left").fillna(
        {"refreshed": False}
    )
    return flagged.select(*gold_df.columns, "refreshed")


def gold_restatements(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the published monthly aggregates that merging Bronze into Silver would change."""
    raw, daily = read_tables(spark, data_dir, "weather_raw", "weather_daily")
    merged = silver.preview_merge(raw, daily, now)
    return gold.find_restatements(
        gold.monthly_summary(daily), gold.monthly_summary(merged)
    )


def gold_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the monthly summary, newest month first."""
    return gold.preview(
        gold.monthly_summary(read_table(spark, data_dir, "weather_daily"))
    )


def medallion_run(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Run all three layers from the landing folder and return the Gold table."""
    lake = _lake_with_landing(spark, data_dir)
    medallion.run_medallion(
        lake, read_table(spark, data_dir, "locations"), now, strict=False
    )
    return lake.gold.read()


def daily_run_report(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Run the full daily pipeline and return each location's row count in every layer."""
    lake = Lake.scratch_with_history(spark, data_dir)
    api_responses, locations = read_tables(
        spark, data_dir, "api_responses", "locations"
    )
    return medallion.run_and_count_day(
        lake, api_responses, locations, now, strict=False
    )


def sql_path_silver(
    spark: SparkSession,
    data_dir: str,
    now: datetime = EXPORT_TIME,
    later_loads: str = "1788220800",
) -> DataFrame:
    """Build the SQL path's Silver table from loads before ``later_loads``, then upsert all loads."""
    raw = read_table(spark, data_dir, "weather_raw")
    table = Lake.scratch(raw).sql_silver
    sql_path.merge_silver(raw.where(col(LOAD_ID) < later_loads), table, now)
    sql_path.merge_silver(raw, table, now)
    return table.read()


def sql_path_gold(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Build the SQL path's Gold table from Bronze and return it."""
    raw = read_table(spark, data_dir, "weather_raw")
    lake = Lake.scratch(raw)
    sql_path.run_models(raw, lake, now)
    return lake.sql_gold.read()


def sql_path_tests(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Run the SQL path and return the result of each data test on its tables."""
    raw, locations = read_tables(spark, data_dir, "weather_raw", "locations")
    lake = Lake.scratch(raw)
    sql_path.run_sql_path(raw, locations, lake, now)
    return lake.sql_test_results.read()


def path_parity(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Reconcile the DataFrame and SQL paths per layer and location, using the same Bronze input."""
    raw, daily = read_tables(spark, data_dir, "weather_raw", "weather_daily")
    main_silver, sql_silver = run_concurrently(
        spark,
        lambda: materialize(silver.preview_merge(raw, daily, now)),
        lambda: materialize(sql_path.silver_model(raw, now)),
    )
    return parity.compare_paths(
        main_silver,
        gold.monthly_summary(main_silver),
        sql_silver,
        sql_path.gold_model(sql_silver),
    )


def append_with_new_columns(
    spark: SparkSession, data_dir: str, later_loads: str = "1795392000"
) -> DataFrame:
    """Append two batches, split at ``later_loads``, with schema evolution and return the known columns."""
    lines = read_table(spark, data_dir, "landing_lines")
    lake = Lake.scratch(lines)
    table = lake.table("bronze/all_fields")
    quarantine = lake.table("bronze/retyped")
    is_earlier_load = coalesce(
        get_json_object("line_text", f"$.{LOAD_ID}") < later_loads, lit(False)
    )
    for batch in (lines.where(is_earlier_load), lines.where(~is_earlier_load)):
        evolving.append_evolving(batch, table, quarantine, strict=False)
    return evolving.with_announced(table.read()).select(
        *RAW_COLUMNS, *evolving.ANNOUNCED_TYPES
    )


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that merging Bronze into Silver would insert or update."""
    return silver.change_feed(
        *read_tables(spark, data_dir, "weather_raw", "weather_daily")
    )


def silver_as_of(
    spark: SparkSession, data_dir: str, time: datetime = datetime(2026, 9, 1)
) -> DataFrame:
    """Return a point-in-time snapshot of the readings as of ``time``."""
    return history.readings_as_of(
        *read_tables(spark, data_dir, "weather_raw", "load_runs"), time
    )


def reading_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each daily reading."""
    return history.reading_versions(read_table(spark, data_dir, "weather_raw"))


def revision_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how long after the reading date each metric is revised, and by how much."""
    raw, load_runs = read_tables(spark, data_dir, "weather_raw", "load_runs")
    return history.revisions_by_age(history.reading_versions(raw), load_runs)


def failed_load_rollback(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Seed Silver from deduplicated Bronze, roll back failed loads and return the restores and deletes."""
    raw, load_runs = read_tables(spark, data_dir, "weather_raw", "load_runs")
    lake = Lake.scratch(raw)
    lake.bronze.adopt(table_path(data_dir, "weather_raw"), RAW_SCHEMA)
    lake.silver.replace(silver.to_silver_schema(silver.get_latest_readings(raw), now))
    return corrections.roll_back_failed_loads(lake, load_runs, now)


def gap_backfill(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Backfill missing dates in Silver from stored API responses and return the inserted rows."""
    table = Lake.scratch_with_history(spark, data_dir).silver
    return corrections.backfill_gaps(
        table, read_table(spark, data_dir, "api_responses"), now
    )


def lookback_corrections(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Apply late-arriving API corrections to recent Silver rows and return the affected rows."""
    lake = Lake.scratch_with_history(spark, data_dir)
    return corrections.apply_late_corrections(
        lake, read_table(spark, data_dir, "api_responses"), now
    )


def repair_run(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Roll back failed loads, land corrections, run the next merge and return the Silver table."""
    lake = Lake.scratch_with_history(spark, data_dir)
    lake.bronze.adopt(table_path(data_dir, "weather_raw"), RAW_SCHEMA)
    load_runs, api_responses = read_tables(
        spark, data_dir, "load_runs", "api_responses"
    )
    corrections.run_repairs(lake, load_runs, api_responses, now, strict=False)
    medallion.merge_bronze(lake, now, strict=False)
    return lake.silver.read().drop("updated_at")


def ingest_outage_runs(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Return failed requests, row count, cursor and release date per daily ingestion run and location."""
    api_responses = read_table(spark, data_dir, "api_responses")
    lake = Lake.scratch(api_responses)
    last_fetched_at = api_responses.agg(F.max("fetched_at")).first()[0] or now
    runs.run_ingestion(lake, api_responses, last_fetched_at.date(), strict=False)
    return runs.run_history(lake)


def gold_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each Gold month to its source landing files and the days each file contributes."""
    return lineage.gold_lineage(
        *read_tables(spark, data_dir, "landing_lines", "locations")
    )
