"""Entry points for scheduled lake jobs. Each job is safe to rerun after an interruption.

The CLI exposes every public function here as a command of the same name, with its parameters as options.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cirrolake.functions.dates import to_naive_utc
from cirrolake.lake import Lake, LayerReport, exclude_loads
from cirrolake.maintenance import expiry, upkeep
from cirrolake.maintenance.policy import RetentionPolicy
from cirrolake.plans import corrections, ingestion, runs
from cirrolake.plans.gold import rebuild_gold, refresh_gold
from cirrolake.plans.medallion import (
    DailyReport,
    MedallionReport,
    merge_bronze,
    rebuild_bronze,
    run_day,
    run_medallion,
)
from cirrolake.plans.parity import ParityReport, compare_paths
from cirrolake.plans.sql_path import SqlPathReport, run_sql_path
from cirrolake.quality.quarantine import publish_clean_loads, release_repaired
from cirrolake.schemas import RAW_SCHEMA, RESPONSE_SCHEMA
from cirrolake.sources import landing
from cirrolake.sources.replay import stream_parquet
from cirrolake.sources.responses import request_failure_reason
from cirrolake.sources.scratch import pinned
from cirrolake.sources.service import Service, fetch_responses
from cirrolake.sources.tables import Table, VersionUnavailable
from cirrolake.streaming import layers, monitors
from cirrolake.streaming.runner import StreamRunner

FILES_PER_BATCH = 10_000


def fetch(
    lake: Lake, locations: DataFrame, url: str, output: str, run_time: datetime
) -> runs.RunReport:
    """Fetch the days after each cursor and store every API call; fail if any request never succeeds."""
    saved_cursors = ingestion.Loader(lake.spark, lake.landing).cursors()
    cursors = ingestion.resolve_starting_cursors(
        locations, saved_cursors, lake.history()
    )
    windows = ingestion.plan_fetches(locations, cursors, to_naive_utc(run_time).date())
    with pinned(fetch_responses(windows, Service(url))) as responses:
        responses.write.mode("append").parquet(output)
        return runs.RunReport.of(responses, request_failure_reason().isNull())


def ingest(
    lake: Lake,
    responses: DataFrame,
    locations: DataFrame,
    run_time: datetime,
    lookback_days: int = 0,
) -> ingestion.LoadReport:
    """Incrementally load the days after each location's cursor into the landing zone."""
    return ingestion.ingest(
        responses, locations, lake.landing, run_time, lake.history(), lookback_days
    )


def ingest_run(
    lake: Lake, responses: DataFrame, run_time: datetime, strict: bool = True
) -> runs.RunReport:
    """Ingest one day's API calls; fail without publishing to Bronze if any request never succeeded."""
    return runs.run_ingestion(lake, responses, to_naive_utc(run_time).date(), strict)


def bronze(
    lake: Lake, locations: DataFrame, run_time: datetime, strict: bool = True
) -> LayerReport:
    """Validate the data in the landing zone and overwrite Bronze with it."""
    return rebuild_bronze(lake, locations, run_time, strict)


def silver(lake: Lake, run_time: datetime, strict: bool = True) -> LayerReport:
    """Validate the latest Bronze reading for each day and upsert it into Silver."""
    return merge_bronze(lake, run_time, strict)


def gold(lake: Lake, incremental: bool = False) -> LayerReport:
    """Recompute the monthly summary from Silver."""
    if not incremental:
        return rebuild_gold(lake.silver, lake.gold)
    refresh_gold(lake.silver, lake.gold)
    return LayerReport.of(lake.gold)


def medallion(
    lake: Lake, locations: DataFrame, run_time: datetime, strict: bool = True
) -> MedallionReport:
    """Run Bronze, Silver and Gold in order."""
    return run_medallion(lake, locations, run_time, strict)


def sql_path(lake: Lake, locations: DataFrame, run_time: datetime) -> SqlPathReport:
    """Build the SQL path's Silver and Gold tables from Bronze, then run their data tests."""
    return run_sql_path(lake.standing_rows(), locations, lake, run_time)


def parity(lake: Lake) -> ParityReport:
    """Check that the stored Silver and Gold tables of the DataFrame and SQL paths match row for row."""
    tables = (lake.silver, lake.gold, lake.sql_silver, lake.sql_gold)
    return ParityReport.of(compare_paths(*[table.read() for table in tables]))


def sql(lake: Lake, statement: str, rows: int = 20) -> None:
    """Run a SQL statement against the lake's tables and show the result."""
    lake.create_views()
    lake.spark.sql(statement).show(rows, truncate=False)


def daily(
    lake: Lake,
    responses: DataFrame,
    locations: DataFrame,
    run_time: datetime,
    strict: bool = True,
) -> DailyReport:
    """Run the full daily pipeline: ingestion, Bronze, and both paths to Gold."""
    return run_day(lake, responses, locations, run_time, strict)


def maintain(
    lake: Lake,
    run_time: datetime,
    keep_days: int = RetentionPolicy.max_age.days,
    keep_last: int = RetentionPolicy.keep_last,
) -> list[upkeep.MaintenanceReport]:
    """Compact every table in the lake and expire its old versions."""
    retention = RetentionPolicy(timedelta(days=keep_days), keep_last)
    return upkeep.maintain(lake.existing_tables().values(), run_time, retention)


def lay_out(lake: Lake) -> list[LayerReport]:
    """Repartition the tables for the configured expected size. Use when the lake outgrows its layout."""
    tables = lake.existing_tables().values()
    return [
        LayerReport.of(table)
        for table in tables
        if table.version().number < table.lay_out().number
    ]


def expire(
    path: Table,
    run_time: datetime,
    keep_days: int = RetentionPolicy.max_age.days,
    keep_last: int = RetentionPolicy.keep_last,
) -> expiry.ExpiryReport:
    """Expire a table's old versions and record the newly unreferenced files in its ledger."""
    return expiry.expire(
        path, run_time, RetentionPolicy(timedelta(days=keep_days), keep_last)
    )


def reclaimable(path: Table, output: str) -> None:
    """Write the paths of a table's files that are pending deletion, one per line."""
    pending_df = (
        expiry.get_ledger_table(path).read().where(col("status") == expiry.PENDING)
    )
    pending_df.select("path").write.text(output)


def restore(lake: Lake, table: str, version: int) -> LayerReport:
    """Restore a table to an earlier version."""
    tables = lake.existing_tables()
    if table not in tables:
        raise VersionUnavailable(
            f"there is no table {table!r}; the lake has {list(tables)}"
        )
    tables[table].restore(version)
    return LayerReport.of(tables[table])


def gate_loads(lake: Lake, raw: DataFrame, locations: DataFrame) -> LayerReport:
    """Append fully valid loads to Bronze and quarantine every other load in its entirety."""
    publish_clean_loads(raw, locations, lake.bronze, lake.held_loads)
    return LayerReport.of(lake.bronze, lake.held_loads)


def repair(lake: Lake, locations: DataFrame) -> LayerReport:
    """Repair Bronze's quarantined rows and release those that then pass validation."""
    release_repaired(lake.bronze_quarantine, lake.bronze, lake.repairs, locations)
    return LayerReport.of(lake.bronze, lake.bronze_quarantine)


def roll_back(lake: Lake, load_runs: DataFrame, run_time: datetime) -> LayerReport:
    """Roll back failed loads from Bronze and Silver and exclude them from future runs."""
    corrections.roll_back_failed_loads(lake, load_runs, run_time)
    return LayerReport.of(lake.silver)


def backfill(lake: Lake, responses: DataFrame, run_time: datetime) -> LayerReport:
    """Backfill gaps in Silver from stored responses."""
    corrections.backfill_gaps(lake.silver, responses, run_time)
    return LayerReport.of(lake.silver)


def correct(
    lake: Lake,
    responses: DataFrame,
    run_time: datetime,
    lookback_days: int = corrections.LOOKBACK_DAYS,
) -> LayerReport:
    """Ingest the API's late-arriving corrections to recent days as a new load and apply them to Silver."""
    corrections.apply_late_corrections(lake, responses, run_time, lookback_days)
    return LayerReport.of(lake.silver)


def repair_run(
    lake: Lake,
    load_runs: DataFrame,
    responses: DataFrame,
    run_time: datetime,
    lookback_days: int = corrections.LOOKBACK_DAYS,
    strict: bool = True,
) -> corrections.RepairReport:
    """Roll back failed loads and ingest corrections, then refresh Silver and Gold."""
    return corrections.run_repairs(
        lake, load_runs, responses, run_time, lookback_days, strict
    )


def stream_bronze(
    lake: Lake, locations: DataFrame, interval: str | None = None
) -> LayerReport:
    """Append new files from the landing zone to Bronze."""
    lines = landing.stream_lines(lake.spark, lake.landing, FILES_PER_BATCH)
    runner = StreamRunner(lake.checkpoint("bronze"), interval)
    layers.append_bronze(lines, locations, lake.bronze, lake.bronze_quarantine, runner)
    return LayerReport.of(lake.bronze, lake.bronze_quarantine)


def stream_distinct(
    lake: Lake, arrivals: str | None = None, interval: str | None = None
) -> LayerReport:
    """Append new raw rows to Bronze without validation, deduplicating redelivered rows."""
    runner = StreamRunner(lake.checkpoint("distinct"), interval)
    layers.drop_redelivered(_read_raw_stream(lake, arrivals), lake.bronze, runner)
    return LayerReport.of(lake.bronze)


def stream_silver(
    lake: Lake, arrivals: str | None = None, interval: str | None = None
) -> LayerReport:
    """Upsert a stream of new raw rows into Silver."""
    runner = StreamRunner(lake.checkpoint("silver"), interval)
    layers.upsert_silver(
        _read_raw_stream(lake, arrivals), lake.silver, lake.silver_quarantine, runner
    )
    return LayerReport.of(lake.silver)


def stream_gold(
    lake: Lake,
    locations: DataFrame,
    arrivals: str | None = None,
    interval: str | None = None,
) -> LayerReport:
    """Incrementally update Silver and Gold from a stream of new raw rows."""
    raw_stream = _read_raw_stream(lake, arrivals)
    runner = StreamRunner(lake.checkpoint("gold"), interval)
    layers.refresh_gold(
        raw_stream, locations, lake.silver, lake.gold, lake.silver_quarantine, runner
    )
    return LayerReport.of(lake.gold)


def stream_checks(
    lake: Lake,
    load_runs: DataFrame,
    locations: DataFrame,
    arrivals: str | None = None,
    interval: str | None = None,
) -> LayerReport:
    """Count the new raw rows that fail the landing checks, per load date."""
    raw_stream = _read_raw_stream(lake, arrivals)
    runner = StreamRunner(lake.checkpoint("checks"), interval)
    monitors.monitor_checks(raw_stream, load_runs, locations, lake.check_counts, runner)
    return LayerReport.of(lake.check_counts)


def stream_cursors(
    lake: Lake, arrivals: str, interval: str | None = None
) -> LayerReport:
    """Track each location's cursor and first gap from incoming responses."""
    runner = StreamRunner(lake.checkpoint("cursors"), interval)
    monitors.track_cursors(_read_response_stream(lake, arrivals), lake.cursors, runner)
    return LayerReport.of(lake.cursors)


def stream_sessions(
    lake: Lake, arrivals: str, interval: str | None = None
) -> LayerReport:
    """Sessionize each location's incoming API calls and retries."""
    runner = StreamRunner(lake.checkpoint("sessions"), interval)
    monitors.track_sessions(
        _read_response_stream(lake, arrivals), lake.sessions, runner
    )
    return LayerReport.of(lake.sessions)


def _read_raw_stream(lake: Lake, arrivals: str | None) -> DataFrame:
    """Stream raw rows from the Parquet files in ``arrivals`` if given, otherwise from the landing zone."""
    if arrivals:
        raw_stream = stream_parquet(lake.spark, arrivals, RAW_SCHEMA, FILES_PER_BATCH)
    else:
        raw_stream = landing.parse_raw_rows(
            landing.stream_lines(lake.spark, lake.landing, FILES_PER_BATCH)
        )
    return exclude_loads(raw_stream.select(*RAW_SCHEMA.names), lake.withdrawn())


def _read_response_stream(lake: Lake, arrivals: str) -> DataFrame:
    return stream_parquet(lake.spark, arrivals, RESPONSE_SCHEMA, FILES_PER_BATCH)
