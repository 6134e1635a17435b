"""Streaming updates to the Bronze, Silver and Gold tables.

Late data is always accepted, so there are no watermarks, and the final tables do not depend on
arrival order or batch boundaries.
"""

from collections.abc import Callable, Iterator
from datetime import datetime
from functools import partial

import pyarrow
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull

from cirrolake.functions.dates import utc_now
from cirrolake.operators.checks import Suite
from cirrolake.operators.latest import descending
from cirrolake.plans.bronze import bronze_rows
from cirrolake.plans.gold import (
    monthly_summary,
    distinct_location_months,
    refresh_months,
)
from cirrolake.plans.silver import to_silver_schema, dated_rows
from cirrolake.quality.gate import route_rows, stage_valid_rows
from cirrolake.quality.suites import (
    SILVER_STREAM_SUITE,
    row_validation_suite,
    landing_suite,
)
from cirrolake.schemas import DAY_KEY, METRICS, ROW_ID, SILVER_SCHEMA
from cirrolake.sources.scratch import cached
from cirrolake.sources.tables import (
    HIDDEN_COLUMN_METADATA,
    Progress,
    Table,
    empty_frame,
)
from cirrolake.streaming.runner import BatchHandler, StreamRunner

Clock = Callable[[], datetime]


def append_bronze(
    lines: DataFrame,
    locations: DataFrame,
    bronze: Table,
    quarantine: Table,
    runner: StreamRunner,
    clock: Clock = utc_now,
) -> None:
    """Append newly landed lines to Bronze, or to the quarantine if they fail a landing check."""
    suite = landing_suite(locations)
    empty_bronze_df = bronze_rows(
        empty_frame(lines.sparkSession, lines.schema), clock()
    )
    bronze.create(empty_bronze_df.schema)
    quarantine.create(suite.mark(empty_bronze_df).schema)

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        if not bronze.has_seen(progress):
            checked_df = suite.mark(bronze_rows(batch_df, clock()))
            bronze.append(
                stage_valid_rows(
                    checked_df, bronze, partial(quarantine.append, progress=progress)
                ),
                progress,
            )

    runner.run(lines, process_batch)


def drop_redelivered(raw: DataFrame, table: Table, runner: StreamRunner) -> None:
    """Deduplicate raw rows by row ID and append them. The state store retains every ID seen.

    Spark shuffles all duplicates of an ID to one task, so each Arrow batch is deduplicated first.
    This reduces the rows for a hot key by a factor of several thousand.
    Rows with a null ID cannot be identified as duplicates and are always appended.
    """
    table.create(raw.schema)
    locally_deduped_df = raw.where(isnotnull(ROW_ID)).mapInArrow(
        _deduplicate_within_batches, raw.schema
    )
    deduped_df = locally_deduped_df.dropDuplicates([ROW_ID]).union(
        raw.where(isnull(ROW_ID))
    )
    runner.run_stateful(deduped_df, table, table.append)


def upsert_silver(
    raw: DataFrame,
    silver: Table,
    quarantine: Table,
    runner: StreamRunner,
    clock: Clock = utc_now,
) -> None:
    """Upsert each batch of raw rows into Silver. An older load never overwrites a newer one."""
    silver.create(SILVER_SCHEMA)
    runner.run(
        raw,
        _checked(
            SILVER_STREAM_SUITE,
            quarantine,
            partial(_upsert_latest_records, silver, clock),
        ),
    )


def refresh_gold(
    raw: DataFrame,
    locations: DataFrame,
    silver: Table,
    gold: Table,
    quarantine: Table,
    runner: StreamRunner,
    clock: Clock = utc_now,
) -> None:
    """Upsert each batch's valid rows into Silver, then recompute the affected Gold months.

    A running maximum cannot retract a value that is later corrected, so months are recomputed from
    Silver instead of being maintained as streaming aggregates.
    """
    silver.create(SILVER_SCHEMA)
    if not gold.exists():
        gold.replace(monthly_summary(silver.read()))

    def upsert_and_refresh(days: DataFrame, progress: Progress) -> None:
        _upsert_latest_records(silver, clock, days, progress)
        with cached(distinct_location_months(days)) as months_df:
            refresh_months(silver, gold, months_df, progress)

    runner.run(
        raw, _checked(row_validation_suite(locations), quarantine, upsert_and_refresh)
    )


def _checked(suite: Suite, quarantine: Table, on_valid: BatchHandler) -> BatchHandler:
    """Build a handler that quarantines invalid rows and passes the rest to ``on_valid`` with parsed dates."""

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        on_invalid = partial(quarantine.append, progress=progress)
        route_rows(
            suite.mark(batch_df),
            lambda valid_df: on_valid(dated_rows(valid_df), progress),
            on_invalid,
        )

    return process_batch


def _upsert_latest_records(
    silver: Table, clock: Clock, days: DataFrame, progress: Progress
) -> None:
    """Rank incoming and existing rows in one window, keeping the latest load per location and date.

    The row ID is stored in a hidden column as a tiebreaker for later batches.
    """
    sort_order = descending("ingestion_load_id", ROW_ID, *METRICS)
    updates_df = to_silver_schema(days, clock(), ROW_ID).withMetadata(
        ROW_ID, HIDDEN_COLUMN_METADATA
    )
    silver.merge(updates_df, DAY_KEY, newest_first=sort_order, progress=progress)


def _deduplicate_within_batches(
    batches: Iterator[pyarrow.RecordBatch],
) -> Iterator[pyarrow.RecordBatch]:
    for batch in batches:
        yield batch.take(
            pyarrow.compute.index_in(batch[ROW_ID].unique(), batch[ROW_ID])
        )
