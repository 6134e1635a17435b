"""Tests for daily ingestion runs during an API outage."""

from datetime import date, datetime

import pytest

from cirrolake.plans.runs import run_history, run_ingestion
from cirrolake.sources import landing
from tests.comparison import assert_same_rows
from tests.samples import body, response_row, responses, stopped_before_commit


def january(day: int) -> date:
    return date(2024, 1, day)


def make_outage_scenario():
    """Build responses where brun fails three attempts on January 3 and its fourth exceeds the retry limit."""
    payload = body([str(january(day)) for day in (1, 2, 2, 3, 4)])
    calls = [
        (2, "alby", 200, payload),
        (3, "alby", 500, payload),
        (3, "alby", 200, payload),
    ]
    calls += [
        (3, "brun", None, None),
        (3, "brun", 503, payload),
        (3, "brun", 200, payload[:-1]),
    ]
    calls += [(3, "brun", 200, payload), (4, "brun", 200, payload)]
    return responses(
        *[
            response_row(
                index, response_body, location, datetime(2024, 1, day, 6, index), status
            )
            for index, (day, location, status, response_body) in enumerate(calls)
        ]
    )


HISTORY = [
    (january(2), "alby", 1, 0, 1, january(1), True, january(2)),
    (january(3), "alby", 1, 0, 1, january(2), False, january(4)),
    (january(3), "brun", 1, 1, 0, date(2023, 12, 31), False, january(4)),
    (january(4), "brun", 1, 0, 3, january(3), True, january(4)),
]
LANDED_DAYS = {"alby": [1, 2], "brun": [1, 2, 3]}
RELEASED_KEYS = [
    (location, str(january(day)))
    for location, days in LANDED_DAYS.items()
    for day in days
]


def released(lake):
    return landing.parse_raw_rows(landing.read_lines(lake.spark, lake.landing)).select(
        "location", "date"
    )


def test_failed_run_reports_failed_requests_and_holds_rows_until_next_success(lake):
    assert run_ingestion(lake, make_outage_scenario(), january(2), strict=False).passed
    report = run_ingestion(lake, make_outage_scenario(), january(3), strict=False)
    assert (report.passed, report.failures) == (
        False,
        ["brun from 2024-01-01 to 2024-01-31"],
    )
    assert (
        lake.run_rows.row_count() == 2 and released(lake).collect() == RELEASED_KEYS[:1]
    )
    outcomes = [
        row.outcome for row in lake.calls.read().orderBy("response_id").collect()
    ]
    assert outcomes == [
        "answer",
        "refused",
        "answer",
        "timed_out",
        "refused",
        "malformed",
        "surplus",
    ]

    assert run_ingestion(lake, make_outage_scenario(), january(4), strict=False).passed
    assert_same_rows(run_history(lake), HISTORY)
    assert_same_rows(released(lake), RELEASED_KEYS)


def test_failed_run_in_strict_mode_does_not_write_rows_or_advance_cursors(lake):
    assert not run_ingestion(lake, make_outage_scenario(), january(3)).passed
    failed_runs_df = (
        run_history(lake)
        .where("NOT run_passed")
        .select("landed_rows", "cursor_date", "released_on")
    )
    assert_same_rows(
        failed_runs_df, [(0, january(1), None), (0, date(2023, 12, 31), None)]
    )


@pytest.mark.parametrize(
    ("table", "after"), [("run_rows", 0), ("run_log", 0), ("run_rows", 1)]
)
def test_restart_on_later_day_ingests_rows_exactly_once(lake, table, after):
    with stopped_before_commit(getattr(lake, table).path, after):
        run_ingestion(lake, make_outage_scenario(), january(3), strict=False)
    run_ingestion(lake, make_outage_scenario(), january(4), strict=False)
    assert_same_rows(run_history(lake), HISTORY)
    assert_same_rows(released(lake), RELEASED_KEYS)
