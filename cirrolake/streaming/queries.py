"""Run the streaming jobs by replaying an exported dataset in micro-batches into a temporary lake."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cirrolake.lake import Lake
from cirrolake.schemas import METRICS, RAW_COLUMNS, SOURCE_FILE
from cirrolake.session import estimate_task_count
from cirrolake.sources.datasets import EXPORT_TIME, read_table, read_tables
from cirrolake.sources.replay import replay_landing, replay_table
from cirrolake.streaming import layers, monitors
from cirrolake.streaming.runner import StreamRunner


def stream_bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing files and return the Bronze and quarantined rows, labelled by ``sink``."""
    lines, locations = read_tables(spark, data_dir, "landing_lines", "locations")
    lake = Lake.scratch(lines)
    stream_df = replay_landing(lines, lake.landing)
    runner = StreamRunner(lake.checkpoint("bronze"))
    layers.append_bronze(
        stream_df, locations, lake.bronze, lake.bronze_quarantine, runner
    )
    valid_df, quarantined_df = (
        table.read().select(lit(sink).alias("sink"), *RAW_COLUMNS, SOURCE_FILE)
        for sink, table in (
            ("bronze", lake.bronze),
            ("quarantine", lake.bronze_quarantine),
        )
    )
    return valid_df.union(quarantined_df)


def stream_drop_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with duplicate deliveries removed."""
    raw, lake, runner = _setup_replay(spark, data_dir, "weather_raw")
    layers.drop_redelivered(raw, lake.bronze, runner)
    return lake.bronze.read()


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw rows into Silver and return the resulting table."""
    raw = replay_table(spark, data_dir, "weather_raw")
    lake = Lake.scratch_with_history(spark, data_dir)
    layers.upsert_silver(
        raw,
        lake.silver,
        lake.silver_quarantine,
        StreamRunner(lake.checkpoint("silver")),
    )
    return lake.silver.read().select("date", "location", *METRICS, "ingestion_load_id")


def stream_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw rows through Silver and return the resulting Gold table."""
    raw, lake, runner = _setup_replay(spark, data_dir, "weather_raw")
    locations = read_table(spark, data_dir, "locations")
    layers.refresh_gold(
        raw, locations, lake.silver, lake.gold, lake.silver_quarantine, runner
    )
    return lake.gold.read()


def stream_check_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed row counts and alert flag for each load date."""
    raw, lake, runner = _setup_replay(spark, data_dir, "weather_raw")
    load_runs, locations = read_tables(spark, data_dir, "load_runs", "locations")
    monitors.monitor_checks(raw, load_runs, locations, lake.check_counts, runner)
    return lake.check_counts.read()


def stream_ingest_cursors(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Return each location's cursor and first missing date, considering dates up to yesterday."""
    responses, lake, runner = _setup_replay(spark, data_dir, "api_responses")
    monitors.track_cursors(
        responses, lake.cursors, runner, now.date() - timedelta(days=1)
    )
    return lake.cursors.read()


def stream_fetch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's API calls and retries, grouped into sessions."""
    responses, lake, runner = _setup_replay(spark, data_dir, "api_responses")
    monitors.track_sessions(responses, lake.sessions, runner)
    return lake.sessions.read().drop("last_response_id")


def _setup_replay(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[DataFrame, Lake, StreamRunner]:
    """Return a stream that replays a table, plus an empty lake and a runner sized for it."""
    source_df = read_table(spark, data_dir, name)
    lake = Lake.scratch(source_df)
    runner = StreamRunner(
        lake.checkpoint(name), state_partitions=estimate_task_count(source_df)
    )
    return replay_table(spark, data_dir, name), lake, runner
