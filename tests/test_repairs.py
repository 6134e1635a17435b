"""Tests for row quarantine, the load-level quality gate, and Silver table corrections."""

from datetime import timedelta

import pytest

from cirrolake.maintenance.upkeep import compact
from cirrolake.plans.corrections import (
    apply_late_corrections,
    backfill_gaps,
    roll_back_failed_loads,
    run_repairs,
)
from cirrolake.plans.gold import monthly_summary
from cirrolake.plans.medallion import run_day, run_medallion
from cirrolake.quality.quarantine import (
    match_unknown_locations,
    publish_clean_loads,
    release_repaired,
    quarantine_invalid_rows,
)
from cirrolake.schemas import RAW_COLUMNS, TEMP_MAX
from tests.comparison import assert_same_rows
from tests.samples import (
    EARLIER,
    NOW,
    body,
    daily,
    daily_row,
    make_df,
    land,
    line,
    places,
    raw,
    raw_row,
    response_row,
    responses,
    run_row,
    stopped_before_commit,
)

POST_MERGE_TIME = EARLIER + timedelta(days=1)


def collect_max_temps(table) -> dict[str, float]:
    return {str(row.date): row[TEMP_MAX] for row in table.read().collect()}


def test_quarantine_splits_input_into_valid_and_invalid_rows(lake):
    valid_rows = [raw_row()] * 2
    invalid_rows = [raw_row(rain=-1.0)] * 2
    for _ in range(2):
        quarantine_invalid_rows(
            raw(*valid_rows, *invalid_rows),
            places("alby"),
            lake.bronze,
            lake.bronze_quarantine,
        )
    assert_same_rows(lake.bronze.read(), valid_rows)
    assert_same_rows(lake.bronze_quarantine.read().select(*RAW_COLUMNS), invalid_rows)


@pytest.mark.parametrize("stopped_at", ["bronze", "bronze_quarantine"])
def test_repaired_rows_are_released_exactly_once_after_failure_and_compaction(
    lake, stopped_at
):
    unrepairable_row = raw_row(location="ALBY", load=None)
    for row in (raw_row(location=" ALBY ", high=999.9, row_id="a"), unrepairable_row):
        lake.bronze_quarantine.append(raw(row))

    def release():
        release_repaired(
            lake.bronze_quarantine, lake.bronze, lake.repairs, places("alby")
        )

    with stopped_before_commit(getattr(lake, stopped_at).path):
        release()
    compact(lake.bronze_quarantine)
    release()
    release()
    assert lake.bronze.read().collect() == [raw_row(high=None, row_id="a")]
    assert lake.bronze_quarantine.read().select(*RAW_COLUMNS).collect() == [
        unrepairable_row
    ]


def test_entire_load_is_held_until_it_passes_validation(lake):
    valid_row = raw_row(load="1")
    null_load_id_row = raw_row(load=None)
    bad_load_rows = [raw_row(load="2"), raw_row(location="brun", load="2")]
    raw_df = raw(valid_row, valid_row, *bad_load_rows, null_load_id_row)
    load_results_df = publish_clean_loads(
        raw_df, places("alby"), lake.bronze, lake.held_loads
    )
    assert_same_rows(
        load_results_df,
        [("1", 2, 0, True, 2), ("2", 2, 1, False, 0), (None, 1, 1, False, 0)],
    )
    assert_same_rows(lake.held_loads.read(), [*bad_load_rows, null_load_id_row])

    publish_clean_loads(raw_df, places("alby", "brun"), lake.bronze, lake.held_loads)
    assert_same_rows(lake.bronze.read(), [valid_row, valid_row, *bad_load_rows])
    assert_same_rows(lake.held_loads.read(), [null_load_id_row])


@pytest.mark.parametrize("joins", ["spark", "no_broadcasts"])
def test_unknown_locations_are_matched_only_when_unambiguous(request, joins):
    request.getfixturevalue(joins)
    names = ["port_alby", "PORT ALBY ", "PORT ALBY ", "brün", "Twin", "nowhere", None]
    raw_df = raw(*[raw_row(location=name) for name in names])
    assert_same_rows(
        match_unknown_locations(raw_df, places("port_alby", "brün", "twin", "twín")),
        [
            ("PORT ALBY ", 2, 1, "port_alby"),
            ("brün", 1, 1, "brün"),
            ("Twin", 1, 2, None),
            ("nowhere", 1, 0, None),
        ],
    )


def test_rollback_restores_or_deletes_rows_in_single_commit(lake):
    days = ["2024-01-01", "2024-01-02"]
    lake.silver.replace(
        daily(
            *[daily_row(day, high=9.0, load="2") for day in days],
            daily_row("2024-01-03")
        )
    )
    failed_load_rows = [raw_row(day, high=9.0, load="2") for day in days]
    lake.bronze.replace(raw(raw_row(high=1.0, load=None), *failed_load_rows))
    load_runs_df = make_df([run_row("1"), run_row("2", "failed")], "load_runs")
    changes_df = roll_back_failed_loads(lake, load_runs_df, NOW)
    assert [row.action for row in changes_df.orderBy("date").collect()] == [
        "restore",
        "delete",
    ]
    assert roll_back_failed_loads(lake, load_runs_df, NOW).isEmpty()
    assert collect_max_temps(lake.silver) == {"2024-01-01": 1.0, "2024-01-03": 5.0}
    assert lake.silver.version().number == 2


def test_backfill_fills_gaps_with_valid_readings_and_preserves_existing_rows(lake):
    lake.silver.replace(daily(daily_row("2024-01-03", high=None)))
    days = ["2023-12-31", "2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04"]
    responses_df = responses(
        response_row(1, body(days)), response_row(2, body(days[1:3], [7.0, 99.0]))
    )
    assert backfill_gaps(lake.silver, responses_df, NOW).count() == 2
    assert backfill_gaps(lake.silver, responses_df, NOW).isEmpty()
    assert collect_max_temps(lake.silver) == {
        "2024-01-01": 7.0,
        "2024-01-02": 5.0,
        "2024-01-03": None,
    }
    assert lake.silver.version().number == 2


def test_corrections_apply_only_within_lookback_and_if_fetched_later(lake):
    days = ["2024-01-01", "2024-01-02", "2024-01-31"]
    lake.silver.replace(daily(*map(daily_row, days)))
    responses_df = responses(
        response_row(1, body([*days[:2], "2024-01-15"], [7.0] * 3), at=POST_MERGE_TIME),
        response_row(2, body(days[2:], [8.0])),
    )
    assert apply_late_corrections(lake, responses_df, NOW).count() == 1
    assert apply_late_corrections(lake, responses_df, NOW).isEmpty()
    assert collect_max_temps(lake.silver) == {
        "2024-01-01": 5.0,
        "2024-01-02": 7.0,
        "2024-01-31": 5.0,
    }


@pytest.fixture
def troubled(lake):
    """Seed a two-day failed load and another day's pending correction; return load runs and API responses."""
    successful_load_rows = [
        raw_row("2024-01-01", high=10.0),
        raw_row("2024-01-02", high=10.0),
    ]
    failed_load_rows = [
        raw_row(day, high=30.0, load="15") for day in ("2024-01-02", "2024-01-03")
    ]
    land(
        lake.landing,
        "daily_weather_alby/1.jsonl.gz",
        *map(line, [*successful_load_rows, *failed_load_rows])
    )
    run_medallion(lake, places("alby"), EARLIER)
    responses_df = responses(
        response_row(1, body(["2024-01-01"], [20.0]), at=POST_MERGE_TIME)
    )
    return make_df([run_row("1"), run_row("15", "failed")], "load_runs"), responses_df


REPAIRED_MAX_TEMPS = {"2024-01-01": 20.0, "2024-01-02": 10.0}


def test_correction_and_rollback_persist_after_next_daily_run(lake, troubled):
    load_runs_df, responses_df = troubled
    apply_late_corrections(lake, responses_df, NOW)
    roll_back_failed_loads(lake, load_runs_df, NOW)
    assert collect_max_temps(lake.silver) == REPAIRED_MAX_TEMPS
    run_day(lake, responses(), places("alby"), NOW + timedelta(days=1))
    assert (
        collect_max_temps(lake.silver)
        == collect_max_temps(lake.sql_silver)
        == REPAIRED_MAX_TEMPS
        and lake.bronze.row_count() == 3
    )


@pytest.mark.parametrize(
    ("table", "after"), [("bronze", 0), ("bronze", 1), ("silver", 1)]
)
def test_retried_repairs_are_idempotent_and_persist_after_rebuild(
    lake, troubled, table, after
):
    with stopped_before_commit(getattr(lake, table).path, after):
        run_repairs(lake, *troubled, NOW)
    run_repairs(lake, *troubled, NOW + timedelta(hours=1))
    assert (
        collect_max_temps(lake.silver) == REPAIRED_MAX_TEMPS
        and lake.bronze.row_count() == 3
    )
    assert_same_rows(lake.gold.read(), monthly_summary(lake.silver.read()))
    run_medallion(lake, places("alby"), NOW + timedelta(days=1))
    assert (
        collect_max_temps(lake.silver) == REPAIRED_MAX_TEMPS
        and lake.bronze.row_count() == 3
    )
