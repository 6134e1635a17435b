"""Repair jobs that run separately from the daily run and must not be reverted by it.

The daily run rebuilds Bronze from the landing folder and merges all of it into Silver, so repairs
start upstream: failed loads are added to an exclusion list that every later run applies, and
corrections are landed as a separate load. Each job derives its changes from the current table state,
which makes it idempotent.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, format_string, lit, struct

from cirrolake.lake import Lake, LayerReport
from cirrolake.operators.checks import any_fails
from cirrolake.operators.lookup import fits_broadcast, lookup_join
from cirrolake.plans.bronze import bronze_rows
from cirrolake.plans.gold import refresh_gold
from cirrolake.plans.ingestion import last_stored_days, load_id_at, loads_with_status
from cirrolake.plans.medallion import merge_bronze
from cirrolake.plans.silver import (
    to_silver_schema,
    dated_rows,
    deduplicate_by_latest_load,
)
from cirrolake.quality.suites import ALL_VALUE_CHECKS
from cirrolake.schemas import DAY_KEY, FIRST_DAY, LOAD_ID, METRICS, RAW_COLUMNS
from cirrolake.sources import landing
from cirrolake.sources.responses import get_latest_daily_records, parse_daily_records
from cirrolake.sources.scratch import materialize
from cirrolake.sources.tables import Progress, Table

LOOKBACK_DAYS = 30

_CANDIDATE_COLUMNS = ["date", "location", *METRICS, "response_id"]

# Writer name under which Bronze commits record the last landed batch of corrections.
_LANDED_BATCH = "corrections"


@dataclass(frozen=True)
class RepairReport:
    """Counts of withdrawn loads and corrected days, plus the layer reports after a repair."""

    withdrawn_loads: int
    corrected_days: int
    silver: LayerReport
    gold: LayerReport


def run_repairs(
    lake: Lake,
    load_runs: DataFrame,
    responses: DataFrame,
    run_time: datetime,
    lookback_days: int = LOOKBACK_DAYS,
    strict: bool = True,
) -> RepairReport:
    """Withdraw failed loads, land the service's corrections, then merge as the daily run does.

    The merge applies the corrections and restores any withdrawn day that exists in another load.
    """
    withdrawn_count = withdraw_failed_loads(lake, load_runs)
    for silver in _silver_tables(lake):
        silver.merge(
            silver.read().limit(0),
            DAY_KEY,
            replacing=_find_withdrawn_days(lake, silver),
        )
    changes = find_late_corrections(lake.silver.read(), responses, lookback_days)
    corrected_count = land_corrections(lake, changes, run_time)
    silver_report = merge_bronze(lake, run_time, strict)
    refresh_gold(lake.silver, lake.gold)
    return RepairReport(
        withdrawn_count, corrected_count, silver_report, LayerReport.of(lake.gold)
    )


def withdraw_failed_loads(lake: Lake, load_runs: DataFrame) -> int:
    """Mark failed loads as withdrawn, delete their Bronze rows and return the number newly withdrawn."""
    failed_loads = loads_with_status(load_runs, "failed").select(LOAD_ID)
    lake.withdrawn_loads.create(failed_loads.schema)
    newly_failed = failed_loads.subtract(lake.withdrawn())
    if count := newly_failed.count():
        lake.withdrawn_loads.append(newly_failed)
    if not lookup_join(
        lake.bronze.read().select(LOAD_ID), lake.withdrawn(), [LOAD_ID]
    ).isEmpty():
        lake.bronze.replace(lake.standing_rows())
    return count


def roll_back_failed_loads(
    lake: Lake, load_runs: DataFrame, run_time: datetime
) -> DataFrame:
    """Roll back failed loads in Silver as if they had never landed, and return the changes.

    Each day from a failed load is restored from the latest remaining load, or deleted if there is none.
    """
    withdraw_failed_loads(lake, load_runs)
    primary_changes, *_ = [
        _roll_back(lake, silver, run_time) for silver in _silver_tables(lake)
    ]
    return primary_changes.withColumnRenamed(LOAD_ID, "ingestion_load_id")


def _silver_tables(lake: Lake) -> list[Table]:
    return [lake.silver, lake.sql_silver] if lake.sql_silver.exists() else [lake.silver]


def _find_withdrawn_days(lake: Lake, silver: Table) -> DataFrame:
    stored = silver.read().select(*DAY_KEY, col("ingestion_load_id").alias(LOAD_ID))
    return materialize(
        lookup_join(stored, lake.withdrawn(), [LOAD_ID]).withColumnRenamed(
            LOAD_ID, "failed_load_id"
        )
    )


def _roll_back(lake: Lake, silver: Table, run_time: datetime) -> DataFrame:
    affected = _find_withdrawn_days(lake, silver)
    replacements = deduplicate_by_latest_load(
        lookup_join(dated_rows(lake.bronze.read()), affected, DAY_KEY, "left_semi")
    )
    changes = materialize(
        affected.join(
            replacements.withColumn("action", lit("restore")), DAY_KEY, "left"
        )
        .fillna({"action": "delete"})
        .select("date", "location", "action", "failed_load_id", *METRICS, LOAD_ID)
    )
    restored_rows = to_silver_schema(
        changes.where(col("action") == "restore"), run_time
    )
    silver.merge(restored_rows, DAY_KEY, replacing=changes)
    return changes


def backfill_gaps(silver: Table, responses: DataFrame, run_time: datetime) -> DataFrame:
    """Backfill missing days before each location's last stored day from saved responses.

    These keys are all new, so the rows are appended without rewriting any existing files.
    """
    stored = silver.read()
    in_backfill_range = (col("date") < col("last_date")) & (col("date") >= FIRST_DAY)
    candidates = _latest_valid_candidates(
        responses, materialize(last_stored_days(stored)), in_backfill_range
    )
    existing = stored.join(candidates, DAY_KEY, "left_semi")
    gaps = materialize(
        candidates.join(existing, DAY_KEY, "left_anti").select(*_CANDIDATE_COLUMNS)
    )
    if not gaps.isEmpty():
        silver.append(_as_new_load(gaps, run_time))
    return gaps


def find_late_corrections(
    stored: DataFrame, responses: DataFrame, lookback_days: int
) -> DataFrame:
    """Return the new values for stored days in the lookback window that the service has since revised."""
    is_revised = (col("fetched_at") > col("updated_at")) & (
        struct(*METRICS) != col("stored")
    )
    in_lookback = datediff("last_date", "date").between(0, lookback_days - 1)
    last_days = materialize(last_stored_days(stored))
    candidates = _latest_valid_candidates(responses, last_days, in_lookback)
    # Older days cannot match a candidate, so filter them out before the shuffle.
    if fits_broadcast(last_days):
        stored = lookup_join(stored, last_days, ["location"]).where(in_lookback)
    current = stored.select(*DAY_KEY, "updated_at", struct(*METRICS).alias("stored"))
    return materialize(
        candidates.join(current, DAY_KEY).where(is_revised).select(*_CANDIDATE_COLUMNS)
    )


def land_corrections(lake: Lake, changes: DataFrame, run_time: datetime) -> int:
    """Land previously unseen results of :func:`find_late_corrections` as a new load and return their count.

    Corrections are first committed to the corrections table, which pins their load ID and file names.
    The landing files are written next, and the rows are appended to Bronze last. A retry after an
    interruption rewrites the same files, so no correction is lost or duplicated.
    """
    batch_id = lake.corrections.position_of(_LANDED_BATCH) + 1
    load = landing.add_load_metadata(changes, load_id_at(run_time)).withColumn(
        "batch", lit(batch_id)
    )
    lake.corrections.create(load.schema)
    new_corrections = materialize(
        load.join(lake.corrections.read(), [*DAY_KEY, "response_id"], "left_anti")
    )
    if count := new_corrections.count():
        lake.corrections.append(new_corrections, Progress(_LANDED_BATCH, batch_id))
    recorded_batch, landed_batch = (
        table.position_of(_LANDED_BATCH) for table in (lake.corrections, lake.bronze)
    )
    if recorded_batch > landed_batch:
        pending = lake.corrections.read().where(col("batch") > landed_batch)
        lines = landing.serialize_load(
            pending, RAW_COLUMNS, format_string("correction-%06d", "batch")
        )
        landing.write_lines(lines, lake.landing)
        lake.bronze.append(
            bronze_rows(lines, run_time), Progress(_LANDED_BATCH, recorded_batch)
        )
    return count


def apply_late_corrections(
    lake: Lake,
    responses: DataFrame,
    run_time: datetime,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Land the results of :func:`find_late_corrections`, upsert them into Silver in one commit and return them."""
    changes = find_late_corrections(lake.silver.read(), responses, lookback_days)
    land_corrections(lake, changes, run_time)
    lake.silver.merge(_as_new_load(changes, run_time), DAY_KEY)
    return changes


def _latest_valid_candidates(
    responses: DataFrame, last_days: DataFrame, date_filter: Column
) -> DataFrame:
    """Return the latest valid record per day matching ``date_filter``, which may use the location's ``last_date``."""
    records = parse_daily_records(responses, last_days)
    latest = get_latest_daily_records(
        records.where(date_filter).where(~any_fails(ALL_VALUE_CHECKS))
    )
    return materialize(latest.select(*_CANDIDATE_COLUMNS, "fetched_at"))


def _as_new_load(records: DataFrame, run_time: datetime) -> DataFrame:
    return to_silver_schema(
        records.withColumn(LOAD_ID, lit(load_id_at(run_time))), run_time
    )
