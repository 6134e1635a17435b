import pytest

from cirrolake.operators.checks import (
    InSet,
    NotBelow,
    Suite,
    SuiteFailed,
    NotInDenylist,
)
from cirrolake.quality.suites import SILVER_SUITE, row_validation_suite, landing_suite
from tests.comparison import assert_same_rows
from tests.samples import daily, daily_row, places, raw, raw_row


def failed_checks(suite, df) -> dict[str, int]:
    with pytest.raises(SuiteFailed, match=suite.name) as exc_info:
        suite.require(df)
    return {
        row.check_name: row.rows_failed
        for row in exc_info.value.report
        if not row.passed
    }


def test_landing_suite_accepts_boundary_values_and_null_metrics():
    df = raw(
        raw_row(high=60.0, low=-90.0),
        raw_row(high=None, low=None, rain=None),
        raw_row("nonsense"),
    )
    report = landing_suite(places("alby")).require(df)
    assert len(report) == 7 and all(row.suite_passed for row in report)
    assert {row.check_name: row.rows_checked for row in report}["temp_max_range"] == 2


@pytest.mark.parametrize(
    ("row", "check"),
    [
        (raw_row(day=None), "date_not_null"),
        (raw_row(location=None), "location_not_null"),
        (raw_row(load=None), "load_id_not_null"),
        (raw_row(location="Alby"), "location_known"),
        (raw_row(high=500.0), "temp_max_range"),
        (raw_row(high=float("nan")), "temp_max_range"),
        (raw_row(low=-90.1), "temp_min_range"),
        (raw_row(rain=-0.5), "precipitation_range"),
    ],
)
def test_landing_suite_reports_failed_check(row, check):
    assert failed_checks(landing_suite(places("alby")), raw(raw_row(), row)) == {
        check: 1
    }


def test_silver_suite_rejects_all_duplicate_key_rows_and_inverted_temperatures():
    df = daily(daily_row(), daily_row(), daily_row("2024-01-02", high=3.0, low=6.0))
    assert failed_checks(SILVER_SUITE, df) == {"key_unique": 2, "max_not_below_min": 1}
    reasons = sorted(row.reasons for row in SILVER_SUITE.mark(df).collect())
    assert reasons == ["key_unique", "key_unique", "max_not_below_min"]


def test_silver_suite_accepts_equal_temperatures_one_sided_nulls_and_empty_input():
    SILVER_SUITE.require(
        daily(daily_row(high=2.0, low=2.0), daily_row("2024-01-02", high=None))
    )
    assert {
        (row.rows_checked, row.rows_failed) for row in SILVER_SUITE.require(daily())
    } == {(0, 0)}


def test_suite_failed_subclasses_value_error():
    assert issubclass(SuiteFailed, ValueError)


def test_custom_suite_enforces_allowed_values_and_rejects_one_sided_nulls():
    pair_check = NotBelow(
        "pair", "temperature_2m_max", "temperature_2m_min", lone_null_fails=True
    )
    suite = Suite("custom", [InSet("listed", "location", ["alby"]), pair_check])
    df = raw(
        raw_row(high=None),
        raw_row(location="other"),
        raw_row(location=None, high=None, low=None),
    )
    assert failed_checks(suite, df) == {"listed": 1, "pair": 1}


def test_mark_lists_all_failure_reasons_in_order():
    df = raw(raw_row(), raw_row("2024-02-30", "nowhere", -95.0, 70.0, -1.0, None))
    assert {
        row.reasons for row in row_validation_suite(places("alby")).mark(df).collect()
    } == {
        None,
        "date_invalid,location_unknown,load_id_null,temp_max_range,temp_min_range,"
        "precipitation_range,max_below_min",
    }


def test_suite_tuned_for_large_lookup_table_gives_same_results(no_broadcasts):
    df = raw(
        *[
            raw_row(location=name)
            for name in ("alby", "alby", "nowhere", "nowhere", None)
        ]
    )
    suite = landing_suite(places("alby", "unused"))
    tuned_suite = suite.tuned_for(df)
    assert any(isinstance(check, NotInDenylist) for check in tuned_suite.checks)
    assert_same_rows(tuned_suite.mark(df), suite.mark(df))
    assert_same_rows(tuned_suite.report(df), suite.report(df))
