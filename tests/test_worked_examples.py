"""End-to-end query tests on small exports with hand-calculated expected results."""

from datetime import date, datetime, timedelta

import pyarrow.parquet
import pytest

from cirrolake.catalog import QUERIES
from cirrolake.schemas import PRECIPITATION, TEMP_MAX, TEMP_MIN
from cirrolake.sources.datasets import SCHEMAS, table_path
from tests.awkward import write_empty_export
from tests.comparison import assert_same_rows
from tests.samples import arrow_table, daily_row, line, raw_row, response_row, run_row

FILE = "daily_weather_alby/1.jsonl.gz"
OTHER_FILE = "daily_weather_alby/2.jsonl.gz"
ALBY = ("alby", 10.0, 20.0)
MIB = 1024 * 1024


@pytest.fixture
def result_of(spark, tmp_path):
    def run_query(query_name: str, **tables: list[tuple]):
        export_dir = write_empty_export(tmp_path)
        for name, rows in tables.items():
            pyarrow.parquet.write_table(
                arrow_table(rows, SCHEMAS[name]), table_path(export_dir, name)
            )
        return QUERIES[query_name](spark, export_dir)

    return run_query


def january(day: int) -> date:
    return date(2024, 1, day)


def noon(day: int) -> datetime:
    return datetime(2024, 1, day, 12)


def make_landing_line_rows(path: str, *lines: str) -> list[tuple]:
    return [(path, line_number, text) for line_number, text in enumerate(lines, 1)]


def test_recovered_cursor_uses_only_valid_dates_from_completed_loads(result_of):
    windows_df = result_of(
        "fetch_windows",
        locations=[ALBY, ("current", 0.0, 0.0), ("old", 0.0, 0.0)],
        load_runs=[run_row("1"), run_row("2", "failed")],
        weather_raw=[
            raw_row(" 2026-12-9 "),
            raw_row("2026-12-32"),
            raw_row("2026-12-20", load="2"),
            raw_row("2026-12-21", load="unlogged"),
            raw_row("2026-12-31", "current"),
            raw_row("2020-01-01", "old"),
        ],
    )
    assert_same_rows(
        windows_df.drop("latitude", "longitude"),
        [
            (
                "alby",
                date(2026, 12, 9),
                date(2026, 12, 10),
                date(2026, 12, 31),
                22,
                False,
            ),
            ("current", date(2026, 12, 31), None, None, 0, True),
            (
                "old",
                date(2023, 12, 31),
                january(1),
                date(2026, 12, 31),
                366 + 365 + 365,
                False,
            ),
        ],
    )


def test_change_feed_emits_inserts_and_updates_but_skips_unchanged_reloads(result_of):
    changes_df = result_of(
        "silver_change_feed",
        weather_daily=[daily_row(january(day)) for day in (1, 2, 3, 9)],
        weather_raw=[
            raw_row("2024-01-01", load="2"),
            raw_row("2024-01-02", high=None, load="0"),
            raw_row("2024-01-03", high=6.0),
            raw_row("2024-01-03", high=99.0, load="2"),
            raw_row("2024-01-04"),
        ],
    )
    assert_same_rows(
        changes_df.drop("location"),
        [
            (january(2), "update", None, -1.0, 0.0, "0", 5.0, -1.0, 0.0, "1"),
            (january(4), "insert", 5.0, -1.0, 0.0, "1", None, None, None, None),
        ],
    )


def test_as_of_view_includes_only_loads_completed_by_cutoff(result_of):
    cutoff = datetime(2026, 9, 1)
    as_of_df = result_of(
        "silver_as_of",
        load_runs=[
            run_row("1", finished=cutoff),
            run_row("2", "failed"),
            run_row("3", finished=cutoff + timedelta(seconds=1)),
        ],
        weather_raw=[
            *[
                raw_row("2024-01-01", high=high, load=load_id)
                for load_id, high in zip("123", (1.0, 2.0, 3.0))
            ],
            *[
                raw_row("2024-01-02", high=high, load=load_id)
                for load_id, high in zip("123", (1.0, 2.0, 1.0))
            ],
            raw_row("2024-01-03", load="3"),
        ],
    )
    assert_same_rows(
        as_of_df.select("date", TEMP_MAX, "ingestion_load_id", "revised_since"),
        [(january(1), 1.0, "1", True), (january(2), 1.0, "1", False)],
    )


def test_load_audit_includes_empty_unlogged_and_null_id_loads(result_of):
    first_load_rows = [
        *[raw_row()] * 2,
        raw_row("2024-01-02", "brun"),
        raw_row("2024-01-05", None),
        raw_row("soon"),
    ]
    audit_df = result_of(
        "load_audit",
        load_runs=[run_row("1"), run_row("2", "failed")],
        weather_raw=[*first_load_rows, raw_row(load="7"), raw_row(load=None)],
    )
    assert_same_rows(
        audit_df,
        [
            ("1", "loaded", 5, 2, january(1), january(5), 1),
            ("2", "failed", 0, 0, None, None, 0),
            ("7", "unlogged", 1, 1, january(1), january(1), 1),
            (None, "unlogged", 1, 1, january(1), january(1), 0),
        ],
    )


def test_late_arrival_profile_uses_first_load_and_counts_dates_behind_cursor(result_of):
    days_by_load = {"10": (9, 8), "11": (4, 3, 9, 10)}
    profile_df = result_of(
        "late_arrival_profile",
        load_runs=[
            run_row(load_id, started=noon(int(load_id))) for load_id in days_by_load
        ],
        weather_raw=[
            raw_row(str(january(day)), load=load_id)
            for load_id, days in days_by_load.items()
            for day in days
        ],
    )
    assert_same_rows(profile_df, [("alby", 5, 2, 2, 1, 8, 2)])


def test_fetch_reliability_counts_first_attempt_successes_retries_and_failures(
    result_of,
):
    statuses = [
        ("alby", 200),
        ("alby", 500),
        ("brun", 429),
        ("brun", 200),
        ("cove", None),
        ("cove", 503),
    ]
    responses = [
        response_row(i, None, name, noon(5), status)
        for i, (name, status) in enumerate(statuses)
    ]
    reliability_df = result_of(
        "fetch_reliability",
        api_responses=[*responses, response_row(9, None, "cove", noon(6))],
    )
    assert_same_rows(
        reliability_df,
        [(january(5), 6, 3, 1, 1, 1, 1, 1), (january(6), 1, 1, 1, 0, 0, 0, 0)],
    )


def test_completeness_includes_months_without_rows(result_of):
    rows = [
        daily_row("2024-02-01"),
        daily_row("2024-02-02", rain=None),
        daily_row(location="stray"),
    ]
    rows += [
        daily_row("2024-02-29", high=None, low=None, rain=None),
        daily_row("2023-12-31"),
    ]
    completeness_df = result_of(
        "monthly_completeness", locations=[ALBY], weather_daily=rows
    ).orderBy("year_month")
    first, second, *others = completeness_df.collect()
    assert (first[1:], second[1:]) == (
        ("2024-01", 31, 0, 0, 0, 0.0),
        ("2024-02", 29, 3, 1, 1, 1 / 29),
    )
    assert len(others) == 34 and others[-1].year_month == "2026-12"


def test_column_profile_computes_separate_numeric_and_string_statistics(result_of):
    values = [
        ("b", 0.0),
        ("b", -0.0),
        ("é猫", 6.0),
        ("é猫", None),
        ("", None),
        (None, None),
    ]
    rows = [raw_row(location=name, high=high, low=None) for name, high in values]
    profile = {
        row[0]: row[1:]
        for row in result_of("raw_column_profile", weather_raw=rows).collect()
    }
    assert len(profile) == 7
    assert profile["location"] == (6, 1, 3, None, None, None, 0, 2, "b")
    assert profile[TEMP_MAX] == (6, 3, 2, 0.0, 6.0, 2.0, None, None, None)
    assert profile[TEMP_MIN] == (6, 6, 0, *[None] * 6)


def test_schema_contract_infers_new_field_type_from_earliest_load(result_of):
    later_rows = make_landing_line_rows(
        FILE,
        '{"_dlt_load_id": "2", "wind": 3, "precipitation_sum": "0"}',
        '{"wind": 4}',
    )
    earlier_rows = make_landing_line_rows(
        OTHER_FILE, '{"_dlt_load_id": "1", "wind": "calm", "date": null}'
    )
    backup_rows = make_landing_line_rows(f"backup/{FILE}", '{"ignored": 1}')
    assert_same_rows(
        result_of(
            "schema_contract_report",
            landing_lines=[*later_rows, *earlier_rows, *backup_rows],
        ),
        [
            ("_dlt_load_id", "string", 2, 2, "1", "declared"),
            ("wind", "string", 1, 1, "1", "added"),
            ("wind", "number", 2, 1, "2", "type_changed"),
            (PRECIPITATION, "string", 1, 1, "2", "type_changed"),
        ],
    )


def test_landing_audit_classifies_lines_as_blank_json_object_or_malformed(result_of):
    # The malformed lines are synthetic test data.
    lines = [
        " ",
        "{}",
        '{"precipitation_sum": "7.5"}',
        '{"wind": null}',
        "[1]",
        '{"date": ',
    ]
    audit_df = result_of(
        "landing_file_audit",
        landing_lines=[*make_landing_line_rows(FILE, *lines), (f"{FILE}.tmp", 1, "{}")],
    )
    assert_same_rows(
        audit_df,
        [(FILE, True, 6, 1, 3, 2, 1, 1), (f"{FILE}.tmp", False, 1, 0, 1, 0, 0, 0)],
    )


def test_compaction_requires_at_least_five_small_live_files_per_partition(result_of):
    live = (noon(1), None)
    removed = (noon(1), noon(2))
    uncommitted = (None, None)
    files = [(None, 10, 200 * MIB, *live)] * 5 + [(None, 10, 384 * MIB, *live)]
    files += [
        ("alby", 1, 1, *interval) for interval in (*[live] * 4, removed, uncommitted)
    ]
    file_rows = [(file_id, "t", *file) for file_id, file in enumerate(files)]
    candidates_df = result_of("compaction_candidates", data_files=file_rows)
    assert_same_rows(candidates_df, [("t", None, 6, 5, 1000 * MIB, 50, 2)])


def test_snapshot_expiry_retains_recent_and_last_five_snapshots(result_of):
    cutoff = datetime(2026, 12, 25, 12)
    commit_times = [noon(1)] * 5 + [cutoff - timedelta(seconds=1), cutoff]
    snapshots = [
        (snapshot_id, "t", None, time, "append")
        for snapshot_id, time in enumerate(commit_times, 1)
    ]
    decisions_df = result_of(
        "snapshot_expiry",
        table_snapshots=[*snapshots, (0, "T", None, noon(1), "append")],
    )
    retained_rows = [
        (snapshot_id, 8 - snapshot_id, "keep_last") for snapshot_id in (3, 4, 5, 6)
    ]
    assert_same_rows(
        decisions_df.select("snapshot_id", "recency", "decision"),
        [
            (0, 1, "keep_last"),
            (1, 7, "expire"),
            (2, 6, "expire"),
            *retained_rows,
            (7, 1, "keep_recent"),
        ],
    )


def test_monthly_normal_weights_years_equally(result_of):
    highs = {
        "2023-01-01": 1.0,
        "2023-01-02": 3.0,
        "2024-01-01": 5.0,
        "2026-01-01": 11.0,
    }
    rows = [
        daily_row(day, high=high, low=None, rain=None) for day, high in highs.items()
    ]
    assert_same_rows(
        result_of("monthly_anomalies", weather_daily=rows).drop("location"),
        [
            ("2023-01", TEMP_MAX, 2.0, 6.0, 3, -4.0, None),
            ("2024-01", TEMP_MAX, 5.0, 6.0, 3, -1.0, 3.0),
            ("2026-01", TEMP_MAX, 11.0, 6.0, 3, 5.0, None),
        ],
    )


def test_ranking_rounds_before_sorting_and_returns_top_ten(result_of):
    rows = [
        daily_row(location=f"p{rain:02}", high=None, low=None, rain=float(rain))
        for rain in range(12)
    ]
    rows += [
        daily_row(january(1), "b", 7.004, -2.0, None),
        daily_row(january(1), "a", 6.995, 1.0, None),
    ]
    wettest = [
        ("wettest", rank, f"p{12 - rank:02}", 12.0 - rank, 1) for rank in range(1, 11)
    ]
    hottest = [("hottest", 1, "a", 7.0, 1), ("hottest", 2, "b", 7.0, 1)]
    coldest = [("coldest", 1, "b", -2.0, 1), ("coldest", 2, "a", 1.0, 1)]
    ranking_df = result_of("monthly_location_ranking", weather_daily=rows).drop(
        "year_month"
    )
    assert_same_rows(ranking_df, [*wettest, *hottest, *coldest])


def test_grid_cell_weights_locations_equally_regardless_of_day_count(result_of):
    highs = [
        ("a", 1, 1.0),
        ("a", 2, 3.0),
        ("b", 1, 10.0),
        ("c", 1, None),
        ("stray", 1, 50.0),
    ]
    cells_df = result_of(
        "grid_cell_summary",
        locations=[("a", -0.1, 5.0), ("b", -5.0, 9.9), ("c", 0.0, 5.0)],
        weather_daily=[
            daily_row(january(day), name, high) for name, day, high in highs
        ],
    )
    assert_same_rows(
        cells_df,
        [(-5, 5, "2024-01", 2, 6.0, -1.0, 0.0), (0, 5, "2024-01", 1, None, -1.0, 0.0)],
    )


def test_max_five_day_precipitation_requires_consecutive_non_null_days_in_same_year(
    result_of,
):
    rain_by_day = {1: 10.0, 2: 1.0, 3: 1.0, 4: 1.0, 5: 1.0, 6: None, 7: 50.0}
    rows = [
        daily_row(january(day), high=None, low=0.0, rain=rain)
        for day, rain in rain_by_day.items()
    ]
    rows += [
        daily_row("2024-07-01", high=30.0, low=20.0),
        daily_row("2024-07-02", high=25.0, low=-1.0),
    ]
    rows.append(daily_row("2023-12-31", high=None, low=None, rain=99.0))
    assert_same_rows(
        result_of("yearly_climate_indices", weather_daily=rows),
        [
            ("alby", 2023, 1, 0, 0, 1, None, None, None),
            ("alby", 2024, 9, 1, 1, 2, 6.0, 7.0, 14.0),
        ],
    )


def test_lineage_attributes_each_deduplicated_day_to_one_source_file(result_of):
    single_file_row = raw_row("2024-01-01")
    shared_row = raw_row("2024-01-02")
    inverted_row = raw_row("2024-01-03", low=9.0, load="2")
    first_file_rows = [
        single_file_row,
        single_file_row,
        shared_row,
        raw_row("2024-01-03"),
        raw_row("2024-01-02", high=99.0, load="3"),
    ]
    lines = [
        *make_landing_line_rows(FILE, *map(line, first_file_rows)),
        *make_landing_line_rows(OTHER_FILE, line(shared_row), line(inverted_row)),
    ]
    lineage_df = result_of("gold_lineage", locations=[ALBY], landing_lines=lines)
    assert_same_rows(
        lineage_df.drop("year_month", "location"),
        [(FILE, 4, 1, 0, 1), (OTHER_FILE, 2, 1, 1, 0)],
    )


def test_commit_growth_counts_files_only_in_snapshots_where_they_are_live(result_of):
    live_intervals = [
        (noon(1), noon(4)),
        (noon(3), None),
        (noon(3), noon(4)),
        (None, noon(4)),
        (noon(9), None),
    ]
    commit_days = {9: 2, 2: 4, 3: 4}
    growth_df = result_of(
        "commit_growth",
        table_snapshots=[
            (snapshot_id, "t", None, noon(day), "append")
            for snapshot_id, day in commit_days.items()
        ],
        data_files=[
            (i, "t", None, i, 10**i, *interval)
            for i, interval in enumerate(live_intervals, 1)
        ],
    )
    assert_same_rows(
        growth_df.drop("table_name", "committed_at"),
        [
            (9, 1, 1, 10, 1, 1, 10, 0, 0, 0),
            (2, 1, 2, 100, 1, 2, 100, 1, 1, 10),
            (3, 1, 2, 100, *[0] * 6),
        ],
    )
