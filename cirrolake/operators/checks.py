"""Data quality checks as column expressions, so that a whole suite runs in a single pass."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from cirrolake.functions.dates import parse_date
from cirrolake.operators.lookup import fits_broadcast, lookup_join
from cirrolake.sources.scratch import materialize

REASONS = "reasons"


@dataclass(frozen=True)
class Check(ABC):
    """A named validation rule. Nulls are ignored unless the check handles them explicitly."""

    name: str

    def prepare(self, df: DataFrame) -> DataFrame:
        """Add any helper columns that the check needs."""
        return df

    def tuned_for(self, df: DataFrame) -> Check:
        """Return an equivalent check for ``df``, optimised where possible by inspecting the data."""
        return self

    @abstractmethod
    def fails(self) -> Column:
        """Return true where a row fails, false where it passes, and null where the check does not apply."""


@dataclass(frozen=True)
class NotNull(Check):
    """Check that the value is not null. Empty strings pass."""

    column: str

    def fails(self) -> Column:
        return isnull(self.column)


@dataclass(frozen=True)
class Between(Check):
    """Check that the value is within inclusive bounds. Either bound may be omitted."""

    column: str
    low: float = float("-inf")
    high: float = float("inf")

    def fails(self) -> Column:
        return ~col(self.column).between(self.low, self.high)


@dataclass(frozen=True)
class NotBelow(Check):
    """Check that ``column >= floor``. If exactly one is null, fail only when ``lone_null_fails`` is set."""

    column: str
    floor: str
    lone_null_fails: bool = False

    def fails(self) -> Column:
        is_below = col(self.column) < col(self.floor)
        if self.lone_null_fails:
            return is_below | (isnull(self.column) != isnull(self.floor))
        return is_below


@dataclass(frozen=True)
class ValidDay(Check):
    """Check that the string parses as a valid calendar date."""

    column: str

    def fails(self) -> Column:
        return when(isnotnull(self.column), parse_date(self.column).isNull())


@dataclass(frozen=True)
class InSet(Check):
    """Check that the value is in a small, fixed set of allowed values."""

    column: str
    values: Sequence

    def fails(self) -> Column:
        return when(isnotnull(self.column), ~col(self.column).isin(list(self.values)))


@dataclass(frozen=True)
class InReferenceTable(Check):
    """Check that the value exists in the reference table ``register``.

    The table must have a column of the same name with no duplicates.
    """

    column: str
    register: DataFrame

    def prepare(self, df: DataFrame) -> DataFrame:
        return _with_membership_flag(
            df, self.register.select(self.column), f"_{self.name}"
        )

    def tuned_for(self, df: DataFrame) -> Check:
        """Use a denylist of unmatched values if the reference table is too large to broadcast.

        The set of unmatched values is usually small enough to broadcast.
        """
        if fits_broadcast(self.register.select(self.column)):
            return self
        unmatched_df = (
            df.select(self.column)
            .distinct()
            .join(self.register, self.column, "left_anti")
        )
        return NotInDenylist(self.name, self.column, materialize(unmatched_df))

    def fails(self) -> Column:
        return when(isnotnull(self.column), isnull(f"_{self.name}"))


@dataclass(frozen=True)
class NotInDenylist(Check):
    """Check that the value is absent from the denylist ``barred``.

    The denylist must have a column of the same name with no duplicates.
    """

    column: str
    barred: DataFrame

    def prepare(self, df: DataFrame) -> DataFrame:
        return _with_membership_flag(
            df, self.barred.select(self.column), f"_{self.name}"
        )

    def fails(self) -> Column:
        return when(isnotnull(self.column), isnotnull(f"_{self.name}"))


def _with_membership_flag(
    df: DataFrame, lookup_df: DataFrame, flag_col: str
) -> DataFrame:
    return lookup_join(
        df, lookup_df.withColumn(flag_col, lit(True)), lookup_df.columns, "left"
    )


@dataclass(frozen=True)
class UniqueKey(Check):
    """Check that the key is unique. Nulls compare equal, and every row with a duplicate key fails.

    Reports count keys with partial aggregation and suit any input. Marking rows uses a window and
    is intended for freshly deduplicated data, which is already partitioned and sorted by key.
    """

    columns: Sequence[str]

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "_sharers", count("*").over(Window.partitionBy(*self.columns))
        )

    def fails(self) -> Column:
        return col("_sharers") > 1


def any_fails(checks: Sequence[Check]) -> Column:
    """Return whether a prepared row fails at least one check. The result is never null."""
    return coalesce(reduce(or_, (check.fails() for check in checks)), lit(False))


class SuiteFailed(ValueError):
    """Raised when data fails a required check suite. ``report`` has one row per check."""

    def __init__(self, suite: str, report: list[Row]):
        self.suite = suite
        self.report = report
        lines = [
            f"{row.check_name}: {row.rows_failed} of {row.rows_checked} failed"
            for row in report
        ]
        super().__init__("\n  ".join([f"check suite '{suite}' failed", *lines]))


@dataclass(frozen=True)
class Suite:
    """A named set of checks evaluated together. At most one may be a :class:`UniqueKey`."""

    name: str
    checks: Sequence[Check]

    def __post_init__(self) -> None:
        if sum(isinstance(check, UniqueKey) for check in self.checks) > 1:
            raise ValueError(f"suite '{self.name}' has more than one unique key")

    def tuned_for(self, df: DataFrame) -> Suite:
        """Return an optimised suite valid only for ``df``. May scan a column to avoid shuffling the rows.

        The extra scan is worthwhile for a stored table, but not for input that would be parsed twice.
        """
        return Suite(self.name, [check.tuned_for(df) for check in self.checks])

    def prepare(self, df: DataFrame) -> DataFrame:
        """Add the helper columns for all checks."""
        return _prepare_rows(df, self.checks)

    def mark(self, df: DataFrame) -> DataFrame:
        """Add ``reasons``: the comma-separated names of the failed checks, or null for valid rows."""
        failed_names = concat_ws(
            ",", *[when(check.fails(), check.name) for check in self.checks]
        )
        reasons = when(any_fails(self.checks), failed_names)
        return self.prepare(df).select(*df.columns, reasons.alias(REASONS))

    def report(self, df: DataFrame) -> DataFrame:
        """Return one row per check with ``rows_checked``, ``rows_failed``, ``passed`` and ``suite_passed``."""
        outcomes = [
            struct(
                lit(check.name).alias("check_name"),
                col(f"{check.name}_checked").alias("rows_checked"),
                col(f"{check.name}_failed").alias("rows_failed"),
                (col(f"{check.name}_failed") == 0).alias("passed"),
            )
            for check in self.checks
        ]
        summary_df = self._counts(df).select(array(*outcomes).alias("outcomes"))
        return summary_df.select(
            inline("outcomes"), array_min("outcomes.passed").alias("suite_passed")
        )

    def require(self, df: DataFrame) -> list[Row]:
        """Validate ``df`` and return the report, or raise :class:`SuiteFailed` if any check fails."""
        report = self.report(df).collect()
        if not all(row.passed for row in report):
            raise SuiteFailed(self.name, report)
        return report

    def failure(self, df: DataFrame) -> SuiteFailed:
        """Build the exception, including the report, for data already known to be invalid."""
        return SuiteFailed(self.name, self.report(df).collect())

    def _counts(self, df: DataFrame) -> DataFrame:
        """Return one row with ``<check>_checked`` and ``<check>_failed`` counts for every check."""
        unique_check = next(
            (check for check in self.checks if isinstance(check, UniqueKey)), None
        )
        row_checks = [check for check in self.checks if check is not unique_check]
        counts = []
        for check in row_checks:
            fails = check.fails()
            counts.append(count(fails).alias(f"{check.name}_checked"))
            counts.append(count_if(fails).alias(f"{check.name}_failed"))
        prepared_df = _prepare_rows(df, row_checks)
        if unique_check is None:
            return prepared_df.agg(*counts)
        row_count = count("*")
        counts_by_key = prepared_df.groupBy(*unique_check.columns).agg(
            row_count.alias(f"{unique_check.name}_checked"),
            when(row_count > 1, row_count).alias(f"{unique_check.name}_failed"),
            *counts,
        )
        count_cols = counts_by_key.columns[len(unique_check.columns) :]
        return counts_by_key.agg(
            *[coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols]
        )


def _prepare_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    return reduce(lambda acc, check: check.prepare(acc), checks, df)


def filter_valid_rows(marked_df: DataFrame) -> DataFrame:
    """Return the rows that passed every check, dropping the ``reasons`` column."""
    return marked_df.where(isnull(REASONS)).drop(REASONS)


def filter_invalid_rows(marked_df: DataFrame) -> DataFrame:
    """Return the rows that failed at least one check, with their ``reasons``."""
    return marked_df.where(isnotnull(REASONS))
