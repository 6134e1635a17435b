"""Daily ingestion runs that fail during an API outage and catch up after it.

A request with no valid response fails its run and leaves its location's cursor unchanged. Rows for
other locations are staged, but nothing is published to the landing folder (and therefore Bronze)
until a run passes.

A cursor is the running maximum of the dates fetched successfully, so pending runs can be processed
in one batch with the same result as running them sequentially. The API calls, staged rows and run
log are committed in that order. Each is derived from the previous one and checkpoints its latest
run, so restarting after an interruption neither loses nor duplicates data.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnull,
    lit,
    min_by,
    when,
)

from cirrolake.functions.dates import parse_iso_date
from cirrolake.functions.values import evaluate_once
from cirrolake.lake import Lake
from cirrolake.operators.latest import top_per_key
from cirrolake.operators.lookup import lookup_join
from cirrolake.operators.spread import spread
from cirrolake.plans.ingestion import Loader, load_id_at, resolve_starting_cursors
from cirrolake.schemas import INITIAL_CURSOR, METRICS
from cirrolake.sources.responses import (
    REQUEST_KEY,
    request_failure_reason,
    flatten,
    get_latest_daily_records,
)
from cirrolake.sources.scratch import materialize, delete_materialized
from cirrolake.sources.tables import Draft, Progress, Table

MAX_ATTEMPTS = 3
MAX_REPORTED_FAILURES = 100

_RUN_LOCATION_KEY = ["run_date", "location"]
_CALL_ORDER = ["fetched_at", "response_id"]

# Writer names under which table commits checkpoint the last stored run and the last published run.
_STORED, _RELEASED = "run", "released_run"


@dataclass(frozen=True)
class RunReport:
    """Outcome of a run, which passes only if every request succeeded.

    ``failures`` is capped at ``MAX_REPORTED_FAILURES``; the calls table has the full record.
    """

    passed: bool
    requests: int
    failed_requests: int
    failures: list[str]

    @classmethod
    def of(cls, calls: DataFrame, succeeded: Column) -> RunReport:
        requests = calls.groupBy(*REQUEST_KEY).agg(
            (~bool_or(succeeded)).alias("failed")
        )
        request_count, failed_count = requests.agg(
            count("*"), count_if("failed")
        ).first()
        failed_sample = (
            requests.where("failed").orderBy(*REQUEST_KEY).take(MAX_REPORTED_FAILURES)
            if failed_count
            else []
        )
        failures = [
            f"{row.location} from {row.start_date} to {row.end_date}"
            for row in failed_sample
        ]
        return cls(not failed_count, request_count, failed_count, failures)


def run_ingestion(
    lake: Lake, responses: DataFrame, run_date: date, strict: bool = True
) -> RunReport:
    """Process all pending runs through ``run_date`` and return the report for that date.

    A run consists of the API calls fetched on its date. In strict mode, a failed run stages no rows
    and advances no cursors. Each date is processed once, so calls added to it later are ignored.
    """
    _append_runs(
        lake.calls,
        _classify_calls(
            _filter_unrecorded_runs(lake.calls, _with_run_date(responses), run_date)
        ),
        run_date,
    )
    calls = _filter_unrecorded_runs(lake.run_log, lake.calls.read(), run_date)
    request_stats = materialize(_summarise_requests(calls))
    eligible_locations = request_stats.where(
        "run_passed" if strict else "failed_requests = 0"
    )
    daily_records = materialize(
        _extract_response_days(
            lookup_join(
                calls,
                eligible_locations.select(*_RUN_LOCATION_KEY),
                _RUN_LOCATION_KEY,
                "left_semi",
            )
        )
    )
    run_log = materialize(
        _with_cursors(
            request_stats,
            daily_records,
            _load_cursors(lake, request_stats.select("location").distinct()),
        )
    )
    new_records = daily_records.join(run_log, _RUN_LOCATION_KEY).where(
        col("date") > col("cursor_before")
    )
    _append_runs(
        lake.run_rows,
        new_records.select("date", "location", *METRICS, "run_date", "cursor_date"),
        run_date,
    )
    _append_runs(lake.run_log, run_log.drop("cursor_before"), run_date)
    delete_materialized(request_stats, daily_records, run_log)
    _publish_passed_runs(lake)
    return RunReport.of(
        lake.calls.read().where(col("run_date") == run_date), col("outcome") == "answer"
    )


def run_history(lake: Lake) -> DataFrame:
    """Return request counts, staged row count, cursor and ``released_on`` date per run and location."""
    run_log = lake.run_log.read()
    row_counts = (
        lake.run_rows.read()
        .groupBy(*_RUN_LOCATION_KEY)
        .agg(count("*").alias("landed_rows"))
    )
    # An unpartitioned window is safe here because there is only one row per day.
    next_passed_date = F.min(when(col("run_passed"), col("run_date"))).over(
        Window.orderBy(desc("run_date"))
    )
    runs = run_log.select("run_date", "run_passed").distinct()
    release_dates = runs.select("run_date", next_passed_date.alias("released_on"))
    return lookup_join(
        run_log.join(row_counts, _RUN_LOCATION_KEY, "left"),
        materialize(release_dates),
        ["run_date"],
    ).select(
        *_RUN_LOCATION_KEY,
        "request_count",
        "failed_requests",
        coalesce("landed_rows", lit(0)).alias("landed_rows"),
        "cursor_date",
        "run_passed",
        "released_on",
    )


def _with_run_date(responses: DataFrame) -> DataFrame:
    return responses.withColumn("run_date", col("fetched_at").cast("date"))


def _filter_unrecorded_runs(
    table: Table, df: DataFrame, end_date: date, writer: str = _STORED
) -> DataFrame:
    """Filter to runs after the table's checkpoint for ``writer``, up to and including ``end_date``."""
    start_date = date.fromordinal(table.position_of(writer) + 1)
    return df.where(
        col("run_date").between(lit(start_date.isoformat()).cast("date"), end_date)
    )


def _append_runs(table: Table, df: DataFrame, end_date: date) -> None:
    table.append(
        _filter_unrecorded_runs(table, df, end_date),
        Progress(_STORED, end_date.toordinal()),
    )


def _classify_calls(calls: DataFrame) -> DataFrame:
    """Add each call's ``outcome``: ``answer`` if accepted, its failure reason, or otherwise ``surplus``.

    The accepted call is the first successful one within a request's first ``MAX_ATTEMPTS`` attempts.
    """
    run_request_key = ["run_date", *REQUEST_KEY]
    flagged = materialize(
        spread(calls, "response_id").withColumn("fault", request_failure_reason())
    )
    attempts = top_per_key(
        flagged.drop("body"), run_request_key, _CALL_ORDER, MAX_ATTEMPTS, "attempt"
    )
    first_successes = (
        attempts.where(isnull("fault"))
        .groupBy(*run_request_key)
        .agg(min_by("response_id", "attempt"))
    )
    accepted = (
        first_successes.drop(*run_request_key)
        .toDF("response_id")
        .withColumn("outcome", lit("answer"))
    )
    outcome = coalesce("outcome", "fault", lit("surplus")).alias("outcome")
    return flagged.join(accepted, "response_id", "left").select(*calls.columns, outcome)


def _summarise_requests(calls: DataFrame) -> DataFrame:
    """Count total and failed requests per run and location, and add the run-level ``run_passed`` flag."""
    request_failed = bool_and(col("outcome") != "answer")
    requests = calls.groupBy("run_date", *REQUEST_KEY).agg(
        request_failed.alias("failed")
    )
    request_stats = requests.groupBy(*_RUN_LOCATION_KEY).agg(
        count("*").alias("request_count"), count_if("failed").alias("failed_requests")
    )
    runs = requests.groupBy("run_date").agg((~bool_or("failed")).alias("run_passed"))
    return lookup_join(request_stats, materialize(runs), ["run_date"])


def _extract_response_days(calls: DataFrame) -> DataFrame:
    """Flatten accepted responses to one record per run, location and valid date before the run date."""
    daily_records = flatten(calls.where(col("outcome") == "answer")).withColumn(
        "date", evaluate_once(parse_iso_date("date"))
    )
    past_records = daily_records.where(col("date") < col("run_date"))
    return get_latest_daily_records(past_records, "run_date").select(
        *_RUN_LOCATION_KEY, "date", *METRICS
    )


def _load_cursors(lake: Lake, locations: DataFrame) -> DataFrame:
    """Load each location's latest cursor from the run log or loader, defaulting to the end of its history."""
    cursors = Loader(lake.spark, lake.landing).cursors()
    if lake.run_log.exists():
        cursors = cursors.union(lake.run_log.read().select(*cursors.columns))
    latest_cursors = cursors.groupBy("location").agg(
        F.max("cursor_date").alias("cursor_date")
    )
    return resolve_starting_cursors(locations, latest_cursors, lake.history())


def _with_cursors(
    request_stats: DataFrame, daily_records: DataFrame, starting_cursors: DataFrame
) -> DataFrame:
    """Add each location's cursor before (``cursor_before``) and after (``cursor_date``) each run."""
    prior_runs_window = (
        Window.partitionBy("location")
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        request_stats.join(
            daily_records.groupBy(*_RUN_LOCATION_KEY).agg(
                F.max("date").alias("last_day")
            ),
            _RUN_LOCATION_KEY,
            "left",
        )
        .join(starting_cursors, "location")
        .withColumn(
            "cursor_before",
            greatest("cursor_date", F.max("last_day").over(prior_runs_window)),
        )
        .withColumn("cursor_date", greatest("cursor_before", "last_day"))
        .drop("last_day")
    )


def _publish_passed_runs(lake: Lake) -> None:
    """Land staged rows through the last passed run as one load. The loader's cursors prevent duplicates."""
    last_passed_date = (
        lake.run_log.read().where("run_passed").agg(F.max("run_date")).first()[0]
    )
    if not last_passed_date or lake.run_rows.has_seen(
        checkpoint := Progress(_RELEASED, last_passed_date.toordinal())
    ):
        return
    loader = Loader(lake.spark, lake.landing)
    loader.deliver()
    staged = lake.run_rows.read()
    pending = _filter_unrecorded_runs(
        lake.run_rows, staged, last_passed_date, _RELEASED
    ).select("date", "location", *METRICS)
    is_after_cursor = col("date") > coalesce("cursor_date", lit(INITIAL_CURSOR))
    new_records = (
        lookup_join(pending, loader.cursors(), ["location"], "left")
        .where(is_after_cursor)
        .select(*pending.columns)
    )
    loader.land(new_records, load_id_at(datetime.combine(last_passed_date, time())))
    lake.run_rows.append(Draft(staged.schema, []), checkpoint)
