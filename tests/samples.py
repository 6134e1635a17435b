"""Builders for small test inputs. All locations and readings are synthetic."""

import gzip
import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pyarrow
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cirrolake.schemas import METRICS, RAW_COLUMNS
from cirrolake.sources.datasets import SCHEMAS
from cirrolake.sources.tables import Table

NOW = datetime(2024, 3, 1, 12)
EARLIER = datetime(2024, 2, 1, 12)


def arrow_table(rows: Iterable[tuple], schema: StructType | str) -> pyarrow.Table:
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return pyarrow.Table.from_pylist(records, to_arrow_schema(struct))


def make_df(rows: Iterable[tuple], schema: StructType | str) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a StructType, a DDL string or an export table name."""
    resolved_schema = SCHEMAS.get(schema, schema)
    return SparkSession.active().createDataFrame(
        arrow_table(rows, resolved_schema), resolved_schema
    )


def places(*names: str) -> DataFrame:
    return make_df(
        [(name, 10.0, float(index)) for index, name in enumerate(names)], "locations"
    )


def raw_row(
    day="2024-01-01",
    location="alby",
    high=5.0,
    low=-1.0,
    rain=0.0,
    load="1",
    row_id=None,
) -> tuple:
    values = (day, location, high, low, rain, load)
    return (*values, row_id or "|".join(map(str, values)))


def raw(*rows: tuple) -> DataFrame:
    return make_df(rows, "weather_raw")


def daily_row(
    day="2024-01-01",
    location="alby",
    high=5.0,
    low=-1.0,
    rain=0.0,
    load="1",
    at=EARLIER,
) -> tuple:
    return (date.fromisoformat(str(day)), location, high, low, rain, load, at)


def daily(*rows: tuple) -> DataFrame:
    return make_df(rows, "weather_daily")


def body(days: list, high: list | None = None, **metric_arrays: list) -> str:
    """Build a JSON response body, filling omitted metrics with a plausible default for each day."""
    defaults = dict(
        zip(METRICS, (high or [5.0] * len(days), [-1.0] * len(days), [0.0] * len(days)))
    )
    return json.dumps({"daily": {"time": days, **defaults, **metric_arrays}})


def response_row(
    response_id: int, response_body: str | None, location="alby", at=EARLIER, status=200
) -> tuple:
    return (
        response_id,
        location,
        date(2024, 1, 1),
        date(2024, 1, 31),
        at,
        status,
        response_body,
    )


def responses(*rows: tuple) -> DataFrame:
    return make_df(rows, "api_responses")


def run_row(
    load: str, status="loaded", started=EARLIER, finished=EARLIER, attempt=1
) -> tuple:
    return (load, "scheduled", attempt, started, finished, status)


def line(row: tuple, **more_fields) -> str:
    return json.dumps(dict(zip(RAW_COLUMNS, row)) | more_fields)


def land(landing_dir: str, path: str, *lines: str) -> None:
    """Write a gzipped file to the landing directory, simulating an external loader."""
    file = Path(landing_dir, path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(gzip.compress("".join(f"{text}\n" for text in lines).encode()))


def list_files_recursively(directory: str | Path, pattern: str = "*") -> list[Path]:
    return sorted(path for path in Path(directory).rglob(pattern) if path.is_file())


@contextmanager
def stopped_before_commit(path: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` commits to the table at ``path``, then fail the block just before the next one."""
    original_commit = Table.commit
    allowed_commits = iter(range(after))

    def commit_or_fail(table: Table, *args):
        if table.path == path and next(allowed_commits, None) is None:
            raise RuntimeError("stopped by the test")
        return original_commit(table, *args)

    with mock.patch.object(Table, "commit", commit_or_fail), pytest.raises(
        Exception, match="stopped by"
    ):
        yield
