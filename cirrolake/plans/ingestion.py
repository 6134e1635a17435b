"""Incremental ingestion: land the readings after each location's cursor exactly once."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    greatest,
    lit,
    when,
)
from pyspark.sql.types import StructType

from cirrolake.functions.dates import to_naive_utc, parse_date
from cirrolake.operators.evolution import evolve_schema
from cirrolake.operators.lookup import lookup_join
from cirrolake.schemas import INITIAL_CURSOR, LOAD_ID, METRICS
from cirrolake.sources import landing
from cirrolake.sources.responses import get_latest_daily_records, parse_daily_records
from cirrolake.sources.scratch import pinned
from cirrolake.sources.tables import Progress, Table, empty_frame

log = logging.getLogger(__name__)

_CURSOR_SCHEMA = StructType().add("location", "string").add("cursor_date", "date")


@dataclass(frozen=True)
class LoadReport:
    """The number of rows and files that one load wrote to the landing folder."""

    load_id: str
    rows: int
    files: int


class Loader:
    """Appends loads to a landing folder and stores the cursors in its ``_loader`` subfolder.

    A load is first committed to an outbox, which determines its rows and file names. Its files are
    then written, and a final commit saves the new cursors and marks the load complete. After an
    interruption, :meth:`deliver` rewrites the same files, so no row is lost or duplicated.
    """

    def __init__(self, spark: SparkSession, landing_path: str):
        self._spark = spark
        self._landing_path = landing_path
        self._outbox = Table(spark, f"{landing_path}/_loader/outbox")
        self._cursors = Table(spark, f"{landing_path}/_loader/cursors")
        self._cursors.create(_CURSOR_SCHEMA)

    def cursors(self) -> DataFrame:
        """Return the latest landed date for each location as ``cursor_date``."""
        return self._cursors.read()

    def land(self, df: DataFrame, load_id: str) -> LoadReport:
        """Land rows that are unique by ``location`` and ``date``. An empty load leaves no files.

        New columns are allowed. If an existing column changes type, nothing is landed.
        """
        batch = landing.add_load_metadata(df, load_id)
        if previous_load := self._outbox.current():
            schema_template = empty_frame(
                self._spark, evolve_schema(previous_load.schema, batch.schema)
            )
            batch = schema_template.unionByName(batch, allowMissingColumns=True)
        self.deliver()
        observation = Observation()
        staged_load = self._outbox.draft(
            batch.observe(observation, count("*").alias("rows"))
        )
        if row_count := observation.get["rows"]:
            self._outbox.replace(staged_load)
        file_count = self.deliver()
        # After delivery only the commit metadata is needed, since it records the landed schema.
        self._outbox.discard(staged_load)
        return LoadReport(load_id, row_count, file_count)

    def deliver(self) -> int:
        """Complete the pending load in the outbox, if any, and return the number of files written."""
        load = self._outbox.current()
        if load is None or self._cursors.has_seen(
            progress := Progress("outbox", load.number)
        ):
            return 0
        batch = self._outbox.read()
        lines = landing.serialize_load(batch, ["*"], lit(f"{load.number:06d}"))
        file_count = landing.write_lines(lines, self._landing_path)
        cursor_candidates = batch.select(
            "location", col("date").alias("cursor_date")
        ).union(self.cursors())
        updated_cursors = cursor_candidates.groupBy("location").agg(
            F.max("cursor_date").alias("cursor_date")
        )
        self._cursors.replace(updated_cursors, progress)
        return file_count


def load_id_at(run_time: datetime) -> str:
    """Return the load ID for a run: its start time in epoch seconds."""
    return str(to_naive_utc(run_time).replace(tzinfo=UTC).timestamp())


def last_stored_days(daily: DataFrame) -> DataFrame:
    """Return the latest date for each location as ``last_date``."""
    return daily.groupBy("location").agg(F.max("date").alias("last_date"))


def resolve_starting_cursors(
    locations: DataFrame, saved_cursors: DataFrame, history: DataFrame | None
) -> DataFrame:
    """Return each location's saved cursor, falling back to its last history date, then ``INITIAL_CURSOR``."""
    cursors = locations.select("location").join(saved_cursors, "location", "left")
    candidates = [col("cursor_date"), lit(INITIAL_CURSOR)]
    if history is not None:
        cursors = cursors.join(last_stored_days(history), "location", "left")
        candidates.insert(1, col("last_date"))
    return cursors.select("location", coalesce(*candidates).alias("cursor_date"))


def extract_new_readings(
    responses: DataFrame,
    cursors: DataFrame,
    run_date: date,
    lookback_days: int = 0,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Return the latest reading for each date after a location's cursor and before ``run_date``.

    The run date is excluded because it is still incomplete. ``lookback_days`` also re-extracts that
    many days up to and including the cursor.
    """
    in_range = (col("date") > date_sub("cursor_date", lookback_days)) & (
        col("date") < run_date
    )
    return get_latest_daily_records(
        parse_daily_records(responses, cursors, metrics).where(in_range)
    ).select("date", "location", *metrics)


def ingest(
    responses: DataFrame,
    locations: DataFrame,
    landing_path: str,
    run_time: datetime,
    history: DataFrame | None = None,
    lookback_days: int = 0,
    metrics: Sequence[str] = METRICS,
) -> LoadReport:
    """Complete any interrupted load, then ingest new readings. If there are none, no new files are landed.

    ``history`` is an existing Silver table, used to initialise the cursors of locations that are new
    to this landing folder.
    """
    loader = Loader(responses.sparkSession, landing_path)
    loader.deliver()
    with pinned(
        resolve_starting_cursors(locations, loader.cursors(), history)
    ) as cursors:
        new_readings = extract_new_readings(
            responses, cursors, to_naive_utc(run_time).date(), lookback_days, metrics
        )
        report = loader.land(new_readings, load_id_at(run_time))
    log.info("%s", report)
    return report


def loads_with_status(load_runs: DataFrame, status: str) -> DataFrame:
    """Filter the run log by status and rename ``load_id`` to match the join key of the raw rows."""
    return load_runs.where(col("status") == status).withColumnRenamed(
        "load_id", LOAD_ID
    )


def recover_cursors(raw: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Recover each location's ``cursor_date`` from Bronze. Only completed loads advance a cursor."""
    completed_loads = loads_with_status(load_runs, "loaded").select(LOAD_ID)
    return (
        lookup_join(
            raw.select("location", "date", LOAD_ID),
            completed_loads,
            [LOAD_ID],
            "left_semi",
        )
        .groupBy("location")
        .agg(F.max(parse_date("date")).alias("cursor_date"))
    )


def plan_fetches(locations: DataFrame, cursors: DataFrame, run_date: date) -> DataFrame:
    """Return the next date range to fetch for each location: after its cursor and before ``run_date``.

    A location with no dates left to fetch is marked ``up_to_date`` and has a null range.
    """
    cursor = greatest("cursor_date", lit(INITIAL_CURSOR))
    end_date = lit(run_date - timedelta(days=1))
    needs_fetch = cursor < end_date
    return locations.join(cursors, "location", "left").select(
        "location",
        "latitude",
        "longitude",
        cursor.alias("cursor_date"),
        when(needs_fetch, date_add(cursor, 1)).alias("start_date"),
        when(needs_fetch, end_date).alias("end_date"),
        when(needs_fetch, datediff(end_date, cursor))
        .otherwise(0)
        .alias("days_to_fetch"),
        (~needs_fetch).alias("up_to_date"),
    )
