"""Data quality gates for writes: fail the job or quarantine the invalid rows.

Both public functions expect a DataFrame with the ``reasons`` column added by a check suite.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from cirrolake.operators.checks import REASONS, filter_invalid_rows, filter_valid_rows
from cirrolake.session import run_concurrently
from cirrolake.sources.tables import Draft, Table

Sink = Callable[[DataFrame], object]


def stage_valid_rows(checked_df: DataFrame, table: Table, invalid_sink: Sink) -> Draft:
    """Stage all rows, send invalid ones to ``invalid_sink``, and return the staged valid rows.

    The input is read and written once without caching, so the files the caller commits contain
    exactly the rows that were validated. If ``invalid_sink`` raises, all staged files are discarded.
    """
    staged_valid, staged_invalid = table.draft_apart(checked_df, isnotnull(REASONS))
    try:
        invalid_sink(
            _compact_rejected_rows(
                table.scan(staged_invalid.schema, staged_invalid.folders)
            )
        )
    except Exception:
        table.discard(staged_valid)
        raise
    finally:
        table.discard(staged_invalid)
    return staged_valid.without(REASONS)


def route_rows(checked_df: DataFrame, valid_sink: Sink, invalid_sink: Sink) -> None:
    """Send valid and invalid rows to their respective sinks concurrently.

    Use this for sinks that do more than a plain write. Each sink evaluates ``checked_df``, so it
    should be cheap to re-read, such as a materialized DataFrame or a streaming micro-batch.
    """
    valid_df = filter_valid_rows(checked_df)
    invalid_df = _compact_rejected_rows(filter_invalid_rows(checked_df))
    run_concurrently(
        checked_df.sparkSession,
        lambda: valid_sink(valid_df),
        lambda: invalid_sink(invalid_df),
    )


def _compact_rejected_rows(invalid_df: DataFrame) -> DataFrame:
    """Rebalance the typically sparse invalid rows to avoid writing one small file per task."""
    return invalid_df.hint("rebalance")
