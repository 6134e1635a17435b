"""Entry points for running data quality checks, audits and profiles on an exported dataset."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cirrolake.lake import Lake
from cirrolake.operators.checks import filter_invalid_rows
from cirrolake.plans import silver
from cirrolake.quality import audits, coverage, drift, profiles, quarantine, timeliness
from cirrolake.quality.suites import SILVER_SUITE, landing_suite
from cirrolake.schemas import FIRST_DAY, METRICS, RAW_COLUMNS
from cirrolake.sources.datasets import EXPORT_TIME, read_table, read_tables


def landing_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the result of each landing check across all raw rows."""
    raw_df, locations_df = read_tables(spark, data_dir, "weather_raw", "locations")
    return landing_suite(locations_df).tuned_for(raw_df).report(raw_df)


def silver_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the result of each Silver check before (``typed``) and after (``latest``) deduplication."""
    typed_df = silver.typed_rows(read_table(spark, data_dir, "weather_raw"))
    typed_report_df = SILVER_SUITE.report(typed_df).select(
        lit("typed").alias("stage"), "*"
    )
    latest_report_df = SILVER_SUITE.report(
        silver.deduplicate_by_latest_load(typed_df)
    ).select(lit("latest"), "*")
    return typed_report_df.union(latest_report_df).drop("suite_passed")


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw rows and return them with all their failure reasons."""
    raw_df, locations_df = read_tables(spark, data_dir, "weather_raw", "locations")
    lake = Lake.scratch(raw_df)
    quarantine.quarantine_invalid_rows(
        raw_df, locations_df, lake.bronze, lake.bronze_quarantine
    )
    return lake.bronze_quarantine.read()


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rows that failed the landing checks and report whether each was released to Bronze."""
    raw_df, locations_df = read_tables(spark, data_dir, "weather_raw", "locations")
    lake = Lake.scratch(raw_df)
    checked_df = landing_suite(locations_df).tuned_for(raw_df).mark(raw_df)
    lake.bronze_quarantine.replace(filter_invalid_rows(checked_df).hint("rebalance"))
    outcomes_df = quarantine.release_repaired(
        lake.bronze_quarantine, lake.bronze, lake.repairs, locations_df
    )
    original_location = col("original.location").alias("original_location")
    return outcomes_df.select(*RAW_COLUMNS, original_location, "released")


def unknown_location_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unknown location names in Bronze with their suggested registered matches."""
    return quarantine.match_unknown_locations(
        *read_tables(spark, data_dir, "weather_raw", "locations")
    )


def load_gate_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each load passed the all-or-nothing quality gate and was published to Bronze."""
    raw_df, locations_df = read_tables(spark, data_dir, "weather_raw", "locations")
    lake = Lake.scratch(raw_df)
    return quarantine.publish_clean_loads(
        raw_df, locations_df, lake.bronze, lake.held_loads
    )


def schema_contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types in the landing files, flagging schema drift."""
    return drift.detect_schema_drift(read_table(spark, data_dir, "landing_lines"))


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line-level quality counts for each landing file."""
    return drift.audit_files(read_table(spark, data_dir, "landing_lines"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate (location, date) keys in Bronze."""
    return audits.duplicate_keys(read_table(spark, data_dir, "weather_raw"))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the run log with Bronze."""
    return audits.load_audit(*read_tables(spark, data_dir, "weather_raw", "load_runs"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving data for each location."""
    return audits.late_arrivals(
        *read_tables(spark, data_dir, "weather_raw", "load_runs")
    )


def fetch_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily reliability metrics for weather API requests."""
    return audits.fetch_reliability(read_table(spark, data_dir, "api_responses"))


def daily_load_health(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Report whether the loader ran, completed, met its deadline and loaded rows each day."""
    return timeliness.daily_load_health(
        *read_tables(spark, data_dir, "load_runs", "weather_raw"), now.date()
    )


def location_freshness(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Report each location's lag in Silver and the pipeline stage causing it."""
    tables = read_tables(
        spark, data_dir, "locations", "api_responses", "weather_raw", "weather_daily"
    )
    return timeliness.location_freshness(*tables, now.date())


def missing_day_ranges(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the date ranges missing from Silver for each location, through yesterday."""
    tables = read_tables(spark, data_dir, "locations", "weather_daily")
    return coverage.missing_ranges(*tables, FIRST_DAY, now.date() - timedelta(days=1))


def monthly_completeness(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Report completeness per location and month, through the month containing yesterday."""
    tables = read_tables(spark, data_dir, "locations", "weather_daily")
    return coverage.monthly_completeness(
        *tables, FIRST_DAY, now.date() - timedelta(days=1)
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of every Bronze column."""
    return profiles.profile_columns(read_table(spark, data_dir, "weather_raw"), METRICS)


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct keys, locations and loads in Bronze."""
    return profiles.estimate_distinct_keys(read_table(spark, data_dir, "weather_raw"))


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each metric's monthly quantiles across all locations."""
    return profiles.estimate_metric_quantiles(
        read_table(spark, data_dir, "weather_daily")
    )


def approx_heavy_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter locations in Bronze by share of rows."""
    return profiles.find_heavy_hitters(
        read_table(spark, data_dir, "weather_raw"), "location"
    )
