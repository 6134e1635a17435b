import json
import urllib.error
from datetime import date, timedelta
from io import BytesIO
from unittest import mock
from urllib.parse import parse_qs, urlsplit

import pytest

from cirrolake.operators.evolution import SchemaViolation
from cirrolake.plans.ingestion import Loader, ingest, plan_fetches
from cirrolake.schemas import METRICS, TEMP_MAX
from cirrolake.sources import landing
from cirrolake.sources.responses import flatten
from cirrolake.sources.service import Service, fetch_responses, http_get
from tests.comparison import assert_same_rows
from tests.samples import (
    NOW,
    body,
    daily,
    daily_row,
    list_files_recursively,
    make_df,
    places,
    response_row,
    responses,
    stopped_before_commit,
)

TWO_DAYS = ["2024-01-01", "2024-01-02"]
TOMORROW = NOW + timedelta(days=1)


def read_landed_rows(lake, *columns: str):
    return landing.parse_raw_rows(landing.read_lines(lake.spark, lake.landing)).select(
        *columns
    )


def test_flatten_returns_one_row_per_day_with_mismatched_array_lengths():
    ragged_arrays = {
        "time": [*TWO_DAYS, None],
        "temperature_2m_max": [1, "n/a", 3, 4],
        "temperature_2m_min": [-1.5],
    }
    flattened_df = flatten(
        responses(response_row(1, json.dumps({"daily": ragged_arrays})))
    )
    assert flattened_df.select("position", "date", *METRICS).collect() == [
        (0, "2024-01-01", 1.0, -1.5, None),
        (1, "2024-01-02", None, None, None),
        (2, None, 3.0, None, None),
    ]


def test_flatten_skips_failed_malformed_and_empty_responses():
    bodies = [
        None,
        "{}",
        '{"daily": {}}',
        body([]),
        body(TWO_DAYS)[:-1],
        "<html>made up</html>",
    ]
    response_rows = [
        response_row(response_id, text) for response_id, text in enumerate(bodies)
    ]
    assert flatten(
        responses(*response_rows, response_row(9, body(TWO_DAYS), status=500))
    ).isEmpty()


def test_ingests_only_completed_days_after_each_cursor(lake):
    days = ["2023-12-31", "2024-01-01", "2024-01-02", "2024-02-29", "2024-03-01"]
    response_rows = [
        response_row(response_id, body(days), name)
        for response_id, name in enumerate(["alby", "new", "stray"])
    ]
    history_df = daily(daily_row("2024-01-02"))
    report = ingest(
        responses(*response_rows), places("alby", "new"), lake.landing, NOW, history_df
    )
    expected = [("alby", "2024-02-29"), *[("new", day) for day in days[1:4]]]
    assert_same_rows(read_landed_rows(lake, "location", "date"), expected)
    assert (report.load_id, report.rows, report.files) == ("1709294400.0", 4, 2)
    directories = [
        file.parent.name for file in list_files_recursively(lake.landing, "*.gz")
    ]
    assert directories == ["daily_weather_alby", "daily_weather_new"]


def test_reruns_ingest_only_new_rows_unless_lookback_is_set(lake):
    response_rows = [response_row(1, body(TWO_DAYS))]
    ingest(responses(*response_rows), places("alby"), lake.landing, NOW)
    files = list_files_recursively(lake.landing)
    assert (
        ingest(responses(*response_rows), places("alby"), lake.landing, NOW).rows == 0
    )
    assert list_files_recursively(lake.landing) == files

    response_rows.append(
        response_row(2, body([*TWO_DAYS, "2024-01-03"], [7.0, 8.0, 9.0]), at=NOW)
    )
    ingest(
        responses(*response_rows),
        places("alby"),
        lake.landing,
        TOMORROW,
        lookback_days=1,
    )
    expected = [
        ("2024-01-01", 5.0),
        ("2024-01-02", 5.0),
        ("2024-01-02", 8.0),
        ("2024-01-03", 9.0),
    ]
    assert_same_rows(read_landed_rows(lake, "date", TEMP_MAX), expected)


@pytest.mark.parametrize(("step", "after"), [("outbox", 0), ("cursors", 1)])
def test_restart_ingests_each_row_exactly_once(lake, step, after):
    responses_df = responses(response_row(1, body(TWO_DAYS)))
    with stopped_before_commit(f"{lake.landing}/_loader/{step}", after):
        ingest(responses_df, places("alby"), lake.landing, NOW)
    ingest(responses_df, places("alby"), lake.landing, TOMORROW)
    assert_same_rows(read_landed_rows(lake, "date"), [(day,) for day in TWO_DAYS])
    assert Loader(lake.spark, lake.landing).cursors().collect() == [
        ("alby", date(2024, 1, 2))
    ]


def test_schema_evolution_allows_new_fields_and_rejects_type_changes(lake):
    responses_df = responses(response_row(1, body(TWO_DAYS[:1], wind=[3.5])))
    ingest(responses_df, places("alby"), lake.landing, NOW, metrics=[*METRICS, "wind"])
    retyped_df = make_df(
        [(date(2024, 1, 2), "alby", "calm")], "date date, location string, wind string"
    )
    with pytest.raises(SchemaViolation, match="wind"):
        Loader(lake.spark, lake.landing).land(retyped_df, "2")
    (landed_row,) = landing.read_lines(lake.spark, lake.landing).collect()
    assert json.loads(landed_row.line_text)["wind"] == 3.5


def test_fetch_requests_each_due_window_and_retries_failures():
    def fake_transport(url, timeout_seconds):
        return (503, url) if "longitude=1.0" in url else (200, url)

    cursor_rows = [("alby", date(2024, 2, 27)), ("current", date(2024, 2, 29))]
    cursors_df = make_df(cursor_rows, "location string, cursor_date date")
    windows_df = plan_fetches(places("alby", "down", "current"), cursors_df, NOW.date())
    service = Service(
        "https://weather.invalid/archive",
        retry_delay_seconds=0,
        transport=fake_transport,
    )
    response_rows = (
        fetch_responses(windows_df, service, callers=1).orderBy("location").collect()
    )
    assert [(row.location, row.http_status) for row in response_rows] == [
        ("alby", 200),
        *[("down", 503)] * 3,
    ]
    assert len({row.response_id for row in response_rows}) == 4
    query_params = parse_qs(urlsplit(response_rows[0].body).query)
    assert (query_params["start_date"], query_params["end_date"]) == (
        ["2024-02-28"],
        ["2024-02-29"],
    )
    assert query_params["daily"] == [",".join(METRICS)]


@pytest.mark.parametrize(
    ("failure", "expected"),
    [
        (
            urllib.error.HTTPError("", 429, "", {}, BytesIO(b"slow down")),
            (429, "slow down"),
        ),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_reports_http_errors_and_timeouts_without_raising(failure, expected):
    with mock.patch("urllib.request.urlopen", side_effect=failure):
        assert http_get("https://weather.invalid/archive", 1.0) == expected
