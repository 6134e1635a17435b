"""Dataset exports with edge-case rows. All rows, including the malformed text, are synthetic test data."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow
import pyarrow.parquet

from cirrolake.sources.datasets import SCHEMAS
from tests.samples import (
    arrow_table,
    body,
    daily_row,
    line,
    raw_row,
    response_row,
    run_row,
)

LOCATION_NAMES = [
    "pole",
    "pole_2",
    "a/b c",
    "50%+*",
    "",
    "Ünïcode",
    "～",
    "\U0001f327",
    'it\'s "so"',
    "..",
    "x=1",
]

DATE_STRINGS = [
    "2026-7-1",
    " 2026-07-01 ",
    "2026-07-1 ",
    "2026-07-1\t",
    "2026-07-1T",
    "2026-07-01T00:00",
    "2026-07",
    "2026",
    "2026-02-29",
    "2024-02-29",
    "12026-7-01",
    "0000-01-01",
    "+026-07-01",
    "1999-12-31",
    "2031-01-01",
    "",
    None,
]

METRIC_VALUES = [
    1.005,
    -0.0,
    0.0,
    2.675,
    -2.675,
    0.1234567891,
    60.0,
    60.1,
    -90.0,
    1e-7,
    None,
]

BASE_TIMESTAMP = datetime(2026, 3, 29, 1, 55)


def _locations() -> list[tuple]:
    coordinates = [
        (90.0, 0.0),
        (90.0, 120.0),
        (0.0, 180.0),
        (0.0, -180.0),
        (0.05, 179.95),
        (-0.1, -0.1),
    ]
    return [
        (name, *coordinates[index % len(coordinates)])
        for index, name in enumerate(LOCATION_NAMES)
    ]


def _responses() -> list[tuple]:
    days = [f"2026-12-{day}" for day in range(24, 32)]
    bodies = [
        body(days, [1, "7.5", True, None, [2.0], {"a": 1}, "NaN", 2.5e1]),
        body(
            [*DATE_STRINGS, "2027-01-01", "2026-12-01", "2026-12-01"],
            list(range(1, 30)),
        ),
        body(days[:2], [3.0], wind=["calm"]),
        body(days) + " trailing",
        body(days) + body(days),
        body(days).replace('"', "'"),
        f"[{body(days)}]",
        f"\n {body(['2026-11-30'])} \n",
        '{"daily": {"time": ["2026-11-01"]}}',
        '{"daily": null}',
        '{"Daily": {"time": ["2026-11-02"]}}',
        "null",
        "",
    ]
    responses = [(name, text) for name in LOCATION_NAMES for text in bodies]
    return [
        response_row(
            -index,
            text,
            name,
            BASE_TIMESTAMP + timedelta(minutes=10 * (index % 7 // 2)),
        )
        for index, (name, text) in enumerate(responses, 1)
    ]


def _landing_lines() -> list[tuple]:
    base_row = raw_row("2026-07-01", "pole", load="1799999999")
    texts = [
        line(base_row),
        f"  {line(base_row)}\t",
        line(
            base_row,
            temperature_2m_max="7.5",
            temperature_2m_min=False,
            precipitation_sum=[1],
        ),
        line(
            base_row,
            temperature_2m_max=7,
            Date=1,
            reasons="why",
            tags=[1, "a", {"b": 2}],
            where={"a": None},
        ),
        line(
            base_row,
            tags="no longer a list",
            station_note='tab\t, quote " and é',
            _seal="x",
        ),
        line(base_row, wind_speed_10m_max="3", **{"a.b": True, "": 1, "nothing": None}),
        line(base_row) + "]}",
        f"{line(base_row)},{line(base_row)}",
        f"[{line(base_row)}]",
        "{}",
        "7",
        "null",
        " \t",
    ]
    paths = [
        "daily_weather_pole/1.jsonl.gz",
        "daily_weather_a b+c%20/_x:[1]{2}*?.jsonl.gz",
        "daily_weather_/.jsonl.gz",
        "daily_weather_x=1/2~~é.jsonl.gz",
        "daily_weather_pole/old/1.jsonl.gz",
        "backup/daily_weather_pole/1.jsonl.gz",
        "Daily_weather_pole/1.jsonl.gz",
        "daily_weather_pole.jsonl.gz",
        "../outside.jsonl.gz",
    ]
    return [
        (path, line_number, text)
        for path in paths
        for line_number, text in enumerate(texts, 1)
    ]


def _raw() -> list[tuple]:
    date_cases = [
        raw_row(day, name, load=load_id)
        for day in DATE_STRINGS
        for name in LOCATION_NAMES[:3]
        for load_id in ("7", None)
    ]
    metric_cases = [
        raw_row(f"2026-{month:02}-{day:02}", name, value, value, value, load="12")
        for name in LOCATION_NAMES
        for month, value in enumerate(METRIC_VALUES, 1)
        for day in (1, 2)
    ]
    return [
        *date_cases,
        *metric_cases,
        *metric_cases[:20],
        raw_row(None, None, None, None, None, None),
    ]


def _daily() -> list[tuple]:
    out_of_range_rows = [
        daily_row(day, "pole") for day in ("1999-12-31", "2023-12-31", "2031-01-01")
    ]
    metric_cases = [
        daily_row(f"2026-{month:02}-{day:02}", name, value, value, value, load="9")
        for name in LOCATION_NAMES[1:]
        for month, value in enumerate([*METRIC_VALUES, 3.0], 1)
        for day in (2, 27)
    ]
    return [*out_of_range_rows, *metric_cases]


def _snapshots() -> list[tuple]:
    parent_ids = {-1: -2, -2: -3, -3: -1, -4: -4, -5: -9, -6: None, -7: -1}
    cyclic_rows = [
        (snapshot_id, "looped", parent_id, BASE_TIMESTAMP, "append")
        for snapshot_id, parent_id in parent_ids.items()
    ]
    return [*cyclic_rows, (-9, "", -1, datetime(2026, 12, 25, 12), "replace")]


def _files() -> list[tuple]:
    timestamps = [
        None,
        BASE_TIMESTAMP - timedelta(days=1),
        BASE_TIMESTAMP,
        BASE_TIMESTAMP + timedelta(microseconds=1),
    ]
    lifetimes = [
        (table, added_at, removed_at)
        for table in ("looped", "gone")
        for added_at in timestamps
        for removed_at in timestamps
    ]
    return [
        (-index, table, None, 0, 0, *interval)
        for index, (table, *interval) in enumerate(lifetimes * 2, 1)
    ]


def write_edge_case_export(source: Path, target: Path) -> str:
    """Copy an export and append the edge-case rows to its tables."""
    extra_rows = {
        "locations": _locations(),
        "load_runs": [run_row("never_finished", finished=None), run_row("", "failed")],
        "api_responses": _responses(),
        "landing_lines": _landing_lines(),
        "weather_raw": _raw(),
        "weather_daily": _daily(),
        "table_snapshots": _snapshots(),
        "data_files": _files(),
    }
    for name, schema in SCHEMAS.items():
        edge_case_table = arrow_table(extra_rows[name], schema)
        source_table = pyarrow.parquet.read_table(
            source / f"{name}.parquet", schema=edge_case_table.schema
        )
        pyarrow.parquet.write_table(
            pyarrow.concat_tables([source_table, edge_case_table]),
            target / f"{name}.parquet",
        )
    return str(target)


def write_empty_export(target: Path) -> str:
    """Write an export in which every table is empty."""
    for name, schema in SCHEMAS.items():
        pyarrow.parquet.write_table(arrow_table([], schema), target / f"{name}.parquet")
    return str(target)
