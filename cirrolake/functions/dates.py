"""Date parsing and formatting helpers, all independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, substring

# Spark's cast alone would also accept "2026", "2026-07", "2026-07-01Tnoon" and the year 0.
_LENIENT_DATE_PATTERN = r"\A *(?!0000)\d{4}-\d\d?-\d\d? *\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def parse_date(col_name: str) -> Column:
    """Parse a ``yyyy-[M]M-[d]d`` date string, ignoring surrounding spaces. Return null if invalid."""
    return _parse_date_if_matches(col_name, _LENIENT_DATE_PATTERN)


def parse_iso_date(col_name: str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date string. Return null if invalid."""
    return _parse_date_if_matches(col_name, _ISO_DATE_PATTERN)


def _parse_date_if_matches(col_name: str, pattern: str) -> Column:
    """Cast matching strings to dates. The standard format skips the regex, which is slower than the cast."""
    quoted_col = f"`{col_name}`"
    is_standard_format = f"""
        octet_length({quoted_col}) = 10 AND {quoted_col} >= '1' AND substring({quoted_col}, 5, 1) = '-'
        AND substring({quoted_col}, 8, 1) = '-' AND substring({quoted_col}, 10) BETWEEN '0' AND '9'"""
    return expr(
        f"CASE WHEN ({is_standard_format}) OR {quoted_col} RLIKE r'{pattern}' THEN try_cast({quoted_col} AS DATE) END"
    )


def year_month(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(date_col.cast("string"), 1, 7)


def month_start(year_month_col: Column) -> Column:
    """Return the first day of the month for a ``yyyy-MM`` string."""
    return concat(year_month_col, lit("-01")).cast("date")


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC."""
    return lit(to_naive_utc(timestamp).isoformat(sep=" ")).cast("timestamp_ntz")


def yesterday() -> Column:
    """Return yesterday's UTC date, evaluated per query or streaming micro-batch."""
    return expr(
        "date_from_unix_date(CAST(unix_seconds(current_timestamp()) DIV 86400 AS INT) - 1)"
    )


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC, the lake's storage format. Naive input is assumed to be UTC."""
    return (
        timestamp
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC).replace(tzinfo=None)
    )


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return to_naive_utc(datetime.now(UTC))
