"""Tests for the reports, using inputs small enough to verify by hand."""

from datetime import date, datetime, timedelta

from cirrolake.analytics import dashboards, series
from cirrolake.maintenance import planning
from cirrolake.maintenance.policy import RetentionPolicy
from cirrolake.plans.gold import monthly_summary, find_restatements
from cirrolake.plans.history import reading_versions, revisions_by_age
from cirrolake.quality import audits, coverage, timeliness
from cirrolake.schemas import TEMP_MAX
from tests.comparison import assert_same_rows
from tests.samples import (
    NOW,
    body,
    daily,
    daily_row,
    make_df,
    places,
    raw,
    raw_row,
    response_row,
    responses,
    run_row,
)


def january(day: int) -> date:
    return date(2024, 1, day)


def noon(day: int) -> datetime:
    return datetime(2024, 1, day, 12)


def make_daily_metric_df(metric: str, values_by_day: dict[int, float | None]):
    return daily(
        *[
            daily_row(january(day), **{metric: value})
            for day, value in values_by_day.items()
        ]
    )


def test_rolling_windows_use_calendar_days():
    rolling_df = series.rolling_weather(
        make_daily_metric_df("high", {1: 10.0, 2: 20.0, 7: None, 8: 40.0})
    ).orderBy("date")
    assert rolling_df.select(
        "temp_max_7d_c", "temp_days_7d", "temp_max_change_c"
    ).collect() == [
        (10.0, 1, None),
        (15.0, 2, 10.0),
        (15.0, 2, None),
        (30.0, 2, None),
    ]


def test_heat_wave_requires_three_consecutive_days_strictly_above_threshold():
    max_temps = dict.fromkeys(range(1, 28), 10.0) | {28: 30.0, 29: 31.0, 30: 31.0}
    expected_row = ("alby", january(28), january(30), 3, 10.0, 31.0, january(29))
    assert series.heat_waves(make_daily_metric_df("high", max_temps)).collect() == [
        expected_row
    ]
    assert series.heat_waves(
        make_daily_metric_df("high", max_temps | {30: None, 31: 31.0})
    ).isEmpty()


def test_spell_is_closed_only_when_bounded_by_non_null_readings():
    spells_df = series.dry_and_wet_spells(
        make_daily_metric_df("rain", {1: 0.0, 2: 1.0, 3: 2.0, 4: 0.0, 5: None, 6: 0.0})
    )
    assert spells_df.orderBy("start_date").select(
        "kind", "day_count", "is_closed"
    ).collect() == [
        ("dry", 1, False),
        ("wet", 2, True),
        ("dry", 1, False),
        ("dry", 1, False),
    ]


def test_record_days_exclude_ties():
    daily_df = make_daily_metric_df("high", {1: 5.0, 2: 7.0, 3: 7.0, 4: None, 5: 8.0})
    record_days_df = series.record_days(daily_df, min_earlier_values=2)
    assert record_days_df.collect() == [
        ("alby", "heat", january(5), 8.0, 7.0, january(2))
    ]


def test_only_short_gaps_are_interpolated():
    interpolated_df = series.interpolate_gaps(
        make_daily_metric_df("high", {1: 0.0, 2: None, 4: 3.0, 13: 9.0})
    )
    max_temps_df = interpolated_df.where(interpolated_df.metric == TEMP_MAX).select(
        "date", "value"
    )
    assert_same_rows(max_temps_df, [(january(2), 1.0), (january(3), 2.0)])


def test_stuck_reading_streak_ends_at_value_change_or_missing_day():
    max_temps = dict.fromkeys([1, 2, 3, 4], 1.0) | dict.fromkeys([5, 6, 7, 9, 10], 2.0)
    stuck_df = series.stuck_readings(make_daily_metric_df("high", max_temps))
    assert stuck_df.collect() == [("alby", january(1), january(4), 4, 1.0, -1.0)]


def test_rollups_average_days_rather_than_months():
    daily_df = daily(
        daily_row(high=0.0),
        daily_row("2024-01-02", high=0.0),
        daily_row("2024-02-01", "brun", 9.0),
    )
    total = (
        dashboards.compute_period_rollup(daily_df)
        .where("period = '2024-Q1' AND location IS NULL")
        .first()
    )
    assert (total.avg_temp_max_c, total.days_observed, total.location_count) == (
        3.0,
        3,
        2,
    )


def test_missing_ranges_are_classified_by_position():
    daily_df = make_daily_metric_df("high", {3: 1.0, 4: None, 7: 1.0, 20: 1.0})
    ranges_df = coverage.missing_ranges(
        places("alby", "new"), daily_df, january(1), january(10)
    )
    assert_same_rows(
        ranges_df.select("location", "kind", "day_count"),
        [
            ("alby", "leading", 2),
            ("alby", "inner", 2),
            ("alby", "trailing", 3),
            ("new", "all", 10),
        ],
    )


def test_duplicate_keys_normalizes_dates_and_treats_nulls_as_equal():
    raw_df = raw(
        raw_row(high=None),
        raw_row("2024-1-1", high=None, load=None),
        raw_row("2024-01-02"),
    )
    assert audits.duplicate_keys(raw_df).collect() == [(january(1), "alby", 2, 1, 1)]


def test_reverting_to_earlier_values_creates_new_version_and_revision():
    max_temps_by_load = {"1": 5.0, "2": 5.0, "3": 7.0, "4": 5.0}
    versions_df = reading_versions(
        raw(
            *[raw_row(high=high, load=load) for load, high in max_temps_by_load.items()]
        )
    )
    assert_same_rows(
        versions_df.select("version", "from_load_id", "to_load_id", "load_count"),
        [(1, "1", "3", 2), (2, "3", "4", 1), (3, "4", None, 1)],
    )
    load_runs_df = make_df(
        [run_row("3", started=noon(8)), run_row("4", started=noon(9))], "load_runs"
    )
    assert_same_rows(
        revisions_by_age(versions_df, load_runs_df, lookbacks=[7]),
        [
            (TEMP_MAX, True, 7, 0, 0, 1, 2.0, 2.0),
            (TEMP_MAX, True, None, 0, 0, 1, 2.0, 2.0),
        ],
    )
    unlogged_revisions_df = revisions_by_age(versions_df, load_runs_df.limit(0))
    assert_same_rows(
        unlogged_revisions_df, [(TEMP_MAX, False, None, 0, 0, 2, 2.0, 2.0)]
    )


def test_restatements_list_changed_metrics_for_published_months_only():
    revised_df = daily(daily_row(high=None), daily_row("2024-02-01"))
    restatements_df = find_restatements(
        monthly_summary(daily(daily_row())), monthly_summary(revised_df)
    )
    expected_rows = [
        ("2024-01", "alby", metric, 5.0, None)
        for metric in ("avg_temp_max_c", "max_temp_max_c")
    ]
    assert_same_rows(restatements_df, expected_rows)


def test_daily_load_health_classifies_each_day():
    def make_run(day: int, minutes: int, status: str = "loaded"):
        return run_row(
            str(day), status, noon(day), noon(day) + timedelta(minutes=minutes)
        )

    load_runs_df = make_df(
        [make_run(1, 20), make_run(2, 21), make_run(3, 5, "failed"), make_run(4, 5)],
        "load_runs",
    )
    health_df = timeliness.daily_load_health(
        load_runs_df, raw(raw_row(load="1"), raw_row(load="3")), january(5)
    )
    verdicts = [row.verdict for row in health_df.orderBy("run_date").collect()]
    assert verdicts == ["ok", "late", "failed", "empty", "missed"]


def test_freshness_reports_blocking_stage_per_location():
    freshness_df = timeliness.location_freshness(
        places("fresh", "unmerged", "unlanded", "mute"),
        responses(response_row(1, body(["2024-01-01"]), "unlanded")),
        raw(raw_row(location="unmerged"), raw_row("2024-01-03", "mute")),
        daily(daily_row("2024-01-02", "fresh")),
        january(3),
    )
    assert_same_rows(
        freshness_df.select("location", "days_behind", "held_up_at"),
        [
            ("fresh", 0, None),
            ("unmerged", 2, "merge"),
            ("unlanded", 2, "ingestion"),
            ("mute", 2, "service"),
        ],
    )


def test_file_is_deletable_unless_referenced_by_retained_snapshot():
    snapshots_df = make_df(
        [(1, "t", None, noon(2), "append"), (2, "t", 1, noon(5), "append")],
        "table_snapshots",
    )
    lifetimes = {
        1: (noon(1), noon(5)),
        2: (noon(5), noon(6)),
        4: (noon(1), None),
        8: (None, None),
    }
    files_df = make_df(
        [(size, "t", None, 1, size, *lifetime) for size, lifetime in lifetimes.items()],
        "data_files",
    )
    deletable_df = planning.find_deletable_files(
        files_df, snapshots_df, NOW, RetentionPolicy(keep_last=1)
    )
    assert_same_rows(
        deletable_df.select("file_id", "reason"), [(1, "expired"), (8, "orphan")]
    )
    assert planning.compute_storage_footprint(files_df, deletable_df).collect() == [
        ("t", 4, 4, 2, 1, 8)
    ]
