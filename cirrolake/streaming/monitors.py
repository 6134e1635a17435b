"""Streaming ingestion monitors for data quality failures, cursors and API call sessions."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    floor,
    lit,
    max_by,
    sequence,
    size,
    struct,
    when,
)

from cirrolake.functions.dates import timestamp_literal, parse_iso_date, yesterday
from cirrolake.operators.checks import any_fails
from cirrolake.operators.lookup import lookup_join
from cirrolake.quality.suites import (
    METRIC_RANGE_CHECKS,
    RAW_KEY_NOT_NULL_CHECKS,
    location_known,
)
from cirrolake.schemas import FIRST_DAY, INITIAL_CURSOR, LOAD_ID
from cirrolake.sources.responses import HTTP_OK, flatten
from cirrolake.sources.scratch import cached
from cirrolake.sources.tables import Progress, Table, empty_frame
from cirrolake.streaming.runner import StreamRunner

SESSION_GAP = timedelta(minutes=10)


def check_counts(
    raw: DataFrame, load_runs: DataFrame, locations: DataFrame
) -> DataFrame:
    """Count the rows that fail each group of landing checks, per ``load_date``.

    Rows whose load ID is null or missing from the run log are counted under a null date.
    """
    location_check = location_known(locations)
    check_groups = {
        "null_key_rows": RAW_KEY_NOT_NULL_CHECKS,
        "unknown_location_rows": [location_check],
        "out_of_range_rows": METRIC_RANGE_CHECKS,
        "failed_rows": [*RAW_KEY_NOT_NULL_CHECKS, location_check, *METRIC_RANGE_CHECKS],
    }
    load_dates_df = load_runs.select(
        col("load_id").alias(LOAD_ID), col("started_at").cast("date").alias("load_date")
    )
    return (
        lookup_join(location_check.prepare(raw), load_dates_df, [LOAD_ID], "left")
        .groupBy("load_date")
        .agg(
            count("*").alias("row_count"),
            *[
                count_if(any_fails(checks)).alias(name)
                for name, checks in check_groups.items()
            ],
        )
    )


def monitor_checks(
    raw: DataFrame,
    load_runs: DataFrame,
    locations: DataFrame,
    table: Table,
    runner: StreamRunner,
) -> None:
    """Accumulate each batch's :func:`check_counts` in a table, setting ``alert`` on dates with failures."""

    def aggregate_counts(counts_df: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name) for name in counts_df.columns if name != "load_date"
        ]
        return (
            counts_df.groupBy("load_date")
            .agg(*sums)
            .withColumn("alert", col("failed_rows") > 0)
        )

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        if not table.has_seen(progress):
            combined_df = (
                table.read()
                .drop("alert")
                .unionByName(check_counts(batch_df, load_runs, locations))
            )
            table.replace(aggregate_counts(combined_df), progress)

    empty_df = empty_frame(raw.sparkSession, raw.schema)
    table.create(aggregate_counts(check_counts(empty_df, load_runs, locations)).schema)
    runner.run(raw, process_batch)


def cursor_states(responses: DataFrame, last_day: date | None = None) -> DataFrame:
    """Compute each location's days received up to ``last_day``, cursor and first gap before the cursor.

    Supports streaming and batch input. The state per location is its set of distinct dates, so the
    date range bounds its size regardless of duplicates. ``last_day`` defaults to yesterday,
    evaluated per batch, so a future date never advances a cursor.
    """
    last_day = last_day or yesterday()
    parsed_date = parse_iso_date("date")
    received_df = (
        flatten(responses, metrics=(), keep_dayless=True)
        .withColumn("date", parsed_date)
        .withColumn("date", when(col("date").between(FIRST_DAY, last_day), col("date")))
        .groupBy("location")
        .agg(
            count_if(coalesce("position", lit(0)) == 0).alias("response_count"),
            collect_set("date").alias("days"),
        )
        .withColumns({"first_date": array_min("days"), "last_date": array_max("days")})
    )
    missing_dates = array_except(sequence("first_date", "last_date"), "days")
    return received_df.select(
        "location",
        "response_count",
        size("days").cast("long").alias("days_received"),
        "first_date",
        coalesce("last_date", lit(INITIAL_CURSOR)).alias("cursor_date"),
        array_min(missing_dates).alias("first_hole_date"),
    )


def track_cursors(
    responses: DataFrame,
    table: Table,
    runner: StreamRunner,
    last_day: date | None = None,
) -> None:
    """Upsert the :func:`cursor_states` of the locations in each batch."""
    states_df = cursor_states(responses, last_day)

    def upsert_cursors(updates_df: DataFrame, progress: Progress) -> None:
        with cached(updates_df):
            table.merge(updates_df, ["location"], progress=progress)

    table.create(states_df.schema)
    runner.run_stateful(states_df, table, upsert_cursors, "update")


def _session_aggregates() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("call_count").alias("call_count"),
        F.sum("failed_calls").alias("failed_calls"),
        max_by("ended_ok", struct("ended_at", "last_response_id")).alias("ended_ok"),
        F.max(struct("ended_at", "last_response_id"))["last_response_id"].alias(
            "last_response_id"
        ),
    ]


def _preaggregate_calls(calls_df: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate calls by location and tumbling window of length ``gap``; each group shares a session.

    This plain aggregation reduces even a heavily skewed location to one row per window.
    """
    succeeded = col("http_status").eqNullSafe(HTTP_OK)
    seconds = (
        (col("fetched_at") - timestamp_literal(datetime.min))
        .cast("interval second")
        .cast("long")
    )
    bucketed_df = calls_df.select(
        "location",
        floor(seconds / int(gap.total_seconds())).alias("slot"),
        col("fetched_at").alias("started_at"),
        col("fetched_at").alias("ended_at"),
        lit(1).alias("call_count"),
        (~succeeded).cast("int").alias("failed_calls"),
        succeeded.alias("ended_ok"),
        col("response_id").alias("last_response_id"),
    )
    return (
        bucketed_df.groupBy("location", "slot").agg(*_session_aggregates()).drop("slot")
    )


def track_sessions(
    responses: DataFrame,
    table: Table,
    runner: StreamRunner,
    gap: timedelta = SESSION_GAP,
) -> None:
    """Sessionize each location's API calls into a table, using ``gap`` as the inactivity timeout.

    Spark's session windows must either drop calls behind a watermark or re-emit every session.
    Instead, each batch is merged with the existing sessions it could overlap, and only those it
    extends or combines are rewritten.
    """

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        min_fetched_at = batch_df.agg(F.min("fetched_at")).scalar()
        candidate_sessions_df = (
            table.read()
            .where(col("ended_at") >= min_fetched_at - gap)
            .join(batch_df.select("location").distinct(), "location", "left_semi")
        )
        intervals_df = (
            _preaggregate_calls(batch_df, gap)
            .withColumn("is_new", lit(True))
            .unionByName(candidate_sessions_df.withColumn("is_new", lit(False)))
        )
        location_window = Window.partitionBy("location").orderBy("started_at", "is_new")
        max_previous_end = F.max("ended_at").over(
            location_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        affected_df = (
            intervals_df.withColumn("opens", col("started_at") > max_previous_end + gap)
            .withColumn("session", count_if("opens").over(location_window))
            .withColumn(
                "touched",
                bool_or("is_new").over(Window.partitionBy("location", "session")),
            )
            .where("touched")
        )
        with cached(affected_df):
            sessions_df = (
                affected_df.groupBy("location", "session")
                .agg(*_session_aggregates())
                .drop("session")
            )
            table.merge(
                sessions_df,
                ["location", "started_at"],
                replacing=affected_df,
                progress=progress,
            )

    table.create(_preaggregate_calls(responses, gap).schema)
    runner.run(responses.drop("body"), process_batch)
