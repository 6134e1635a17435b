"""Tests for the Bronze, Silver and Gold jobs, the SQL path, and end-to-end runs."""

from datetime import date
from threading import Event
from unittest import mock

import pytest

from cirrolake.maintenance.upkeep import compact
from cirrolake.operators.checks import SuiteFailed
from cirrolake.plans import sql_path
from cirrolake.plans.bronze import load_bronze
from cirrolake.plans.gold import monthly_summary, rebuild_gold, refresh_gold
from cirrolake.plans.medallion import (
    count_rows_per_layer,
    run_and_count_day,
    run_day,
    run_medallion,
)
from cirrolake.plans.silver import merge_silver, read_location
from cirrolake.schemas import DAY_KEY, RAW_COLUMNS, SILVER_SCHEMA, SOURCE_FILE
from cirrolake.session import overridden
from cirrolake.sources import landing
from tests.comparison import assert_same_rows
from tests.samples import (
    NOW,
    body,
    daily,
    daily_row,
    list_files_recursively,
    land,
    line,
    places,
    raw,
    raw_row,
    response_row,
    responses,
    stopped_before_commit,
)

FILE = "daily_weather_alby/1.jsonl.gz"


def run_bronze(lake, strict: bool):
    return load_bronze(
        lake.landing, places("alby"), lake.bronze, lake.bronze_quarantine, NOW, strict
    )


def test_bronze_adds_lineage_quarantines_invalid_rows_and_is_idempotent(lake):
    land(lake.landing, FILE, line(raw_row()), line(raw_row()), line(raw_row(high=99.0)))
    for _ in range(2):
        report = run_bronze(lake, strict=False)
        assert (report.rows, report.quarantined_rows) == (2, 1)
    assert lake.bronze.read().collect() == [(*raw_row(), NOW, FILE)] * 2
    assert lake.bronze_quarantine.read().first().reasons == "temp_max_range"


def test_strict_bronze_is_unchanged_when_a_check_fails(lake):
    land(lake.landing, FILE, line(raw_row()))
    run_bronze(lake, strict=True)
    files_before = list_files_recursively(lake.bronze.path)
    land(
        lake.landing, "daily_weather_alby/2.jsonl.gz", line(raw_row(location="nowhere"))
    )
    with pytest.raises(SuiteFailed, match="(?s)'landing'.*location_known: 1 of 2"):
        run_bronze(lake, strict=True)
    assert list_files_recursively(lake.bronze.path) == files_before


def test_silver_upserts_latest_load_without_falling_back_when_it_is_invalid(lake):
    unrelated_row = daily_row("2023-06-01")
    existing_valid_row = daily_row("2024-01-02", high=1.0)
    lake.silver.replace(daily(unrelated_row, existing_valid_row, daily_row(load="99")))
    bronze_df = raw(
        raw_row(" 2024-1-1", high=None, load="9"),
        raw_row(high=6.0, load="10"),
        raw_row("2024-01-02", load="1"),
        raw_row("2024-01-02", high=3.0, low=6.0, load="2"),
        raw_row("2024-01-03"),
        raw_row("2024-02-30"),
        raw_row("soon"),
        raw_row(None),
        raw_row(location=None),
    )
    upserted_rows = [
        daily_row(high=None, load="9", at=NOW),
        daily_row("2024-01-03", at=NOW),
    ]
    for _ in range(2):
        report = merge_silver(
            bronze_df, lake.silver, lake.silver_quarantine, NOW, strict=False
        )
        assert_same_rows(
            lake.silver.read(), [unrelated_row, existing_valid_row, *upserted_rows]
        )
        assert report.rows == 4
    assert_same_rows(
        lake.silver_quarantine.read().select("date_text", "reasons"),
        [
            (None, "max_not_below_min"),
            ("2024-02-30", "date_not_null"),
            ("soon", "date_not_null"),
        ],
    )


@pytest.mark.parametrize("bad_row", [raw_row("soon"), raw_row("2024-01-02", low=-99.0)])
def test_strict_silver_is_unchanged_when_a_check_fails(lake, bad_row):
    initial_version = lake.silver.create(SILVER_SCHEMA)
    with pytest.raises(SuiteFailed, match="'silver'"):
        merge_silver(raw(raw_row(), bad_row), lake.silver, lake.silver_quarantine, NOW)
    assert lake.silver.version().number == initial_version.number


def test_read_location_prunes_silver_files(lake):
    lake.silver.replace(daily(*[daily_row(location=f"place_{i}") for i in range(20)]))
    location_df = read_location(lake.silver, "place_7")
    assert location_df.collect() == [daily_row(location="place_7")]
    assert len(location_df.inputFiles()) < len(lake.silver.read().inputFiles())


@pytest.mark.parametrize("job", ["insert_only_merge", "compaction"])
def test_adopted_history_is_rewritten_to_allow_pruning_by_location(lake, tmp_path, job):
    daily(*[daily_row(location=f"place_{i}") for i in range(40)]).write.parquet(
        f"{tmp_path}/old"
    )
    lake.silver.adopt(f"{tmp_path}/old", SILVER_SCHEMA)
    if job == "compaction":
        compact(lake.silver)
    else:
        merge_silver(
            raw(raw_row("2025-06-01")), lake.silver, lake.silver_quarantine, NOW
        )
    location_df = read_location(lake.silver, "place_7")
    assert location_df.collect() == [daily_row(location="place_7")]
    assert lake.spark.read.parquet(*location_df.inputFiles()).count() < 20


@pytest.mark.parametrize("summarise", [monthly_summary, sql_path.gold_model])
def test_dataframe_and_sql_monthly_summaries_match(summarise):
    daily_df = daily(
        daily_row("2024-01-01", high=10.0, low=0.01, rain=0.0),
        daily_row("2024-01-02", high=20.01, low=-2.02, rain=5.0),
        daily_row("2024-01-31", high=None, low=None, rain=None),
        daily_row("2024-02-01", high=1.005, low=None, rain=None),
    )
    january = ("2024-01", "alby", 15.01, -1.01, 20.01, -2.02, 5.0, 2.5, 1, 3)
    february = ("2024-02", "alby", 1.01, None, 1.01, None, None, None, 0, 1)
    assert_same_rows(summarise(daily_df), [january, february])


def test_gold_refresh_applies_all_changes_since_last_run(any_lake):
    lake = any_lake
    lake.silver.replace(
        daily(*[daily_row(date(2024, month, 1)) for month in range(1, 5)])
    )
    rebuild_gold(lake.silver, lake.gold)
    reloaded_row = daily_row("2024-01-01", load="2")
    revised_row = daily_row("2024-02-01", rain=None)
    lake.silver.merge(
        daily(reloaded_row, revised_row, daily_row("2025-01-01")), DAY_KEY
    )
    lake.silver.merge(daily(), DAY_KEY, replacing=daily(daily_row("2024-03-01")))
    refreshed_df = refresh_gold(lake.silver, lake.gold)
    assert sorted(row.year_month for row in refreshed_df.collect()) == [
        "2024-02",
        "2024-03",
        "2025-01",
    ]
    assert_same_rows(lake.gold.read(), monthly_summary(lake.silver.read()))


def test_sql_test_failures_are_reported_and_output_tables_are_kept(lake):
    bronze_df = raw(raw_row(high=None), raw_row(location="nowhere", high=999.0))
    report = sql_path.run_sql_path(bronze_df, places("alby"), lake, NOW)
    assert not report.passed
    assert report.failed_tests == [
        "silver_location_accepted",
        "silver_temp_max_not_null",
    ]
    assert lake.sql_silver.row_count() == lake.sql_gold.row_count() == 2
    assert lake.sql_test_results.row_count() == 9
    assert (
        not lake.silver.exists()
        and not lake.gold.exists()
        and not lake.spark.catalog.listTables()
    )


def test_sql_tests_detect_null_and_duplicate_keys():
    silver_df = daily(
        daily_row(), daily_row(), daily_row(location=None), (None, *daily_row()[1:])
    )
    failed_df = sql_path.run_table_tests(
        silver_df, monthly_summary(silver_df), places("alby")
    ).where("NOT passed")
    assert {row.test_name: row.failures for row in failed_df.collect()} == {
        "silver_key_unique": 1,
        "silver_date_not_null": 1,
        "silver_location_not_null": 1,
        "gold_year_month_not_null": 1,
        "gold_location_not_null": 1,
    }


def test_failed_check_stops_downstream_layers(lake):
    land(lake.landing, FILE, line(raw_row(high=3.0, low=6.0)))
    with pytest.raises(SuiteFailed, match="'silver'"):
        run_medallion(lake, places("alby"), NOW)
    assert lake.bronze.exists() and not lake.silver.exists() and not lake.gold.exists()


def test_interrupted_gold_commit_does_not_block_sql_path_and_rerun_recovers(lake):
    responses_df = responses(
        response_row(
            1, body(["2024-01-31", "2024-02-01", "2024-02-02"], [5.0, -3.0, 99.0])
        )
    )
    locations_df = places("alby", "silent")
    with stopped_before_commit(lake.gold.path):
        run_day(lake, responses_df, locations_df, NOW, strict=False)
    assert lake.sql_test_results.exists() and not lake.gold.exists()
    report = run_day(lake, responses_df, locations_df, NOW, strict=False)
    assert report.passed and report.load.rows == 0
    assert_same_rows(
        count_rows_per_layer(lake, locations_df),
        [("alby", 3, 2, 1, 1, 2, 2), ("silent", *[0] * 6)],
    )


def test_bronze_coalesces_small_files_and_splits_only_large_files(lake):
    large_file_rows = [raw_row(row_id=f"long {i}") for i in range(3000)]
    small_file_rows = [raw_row(row_id=f"short {i}") for i in range(3000)]
    land(lake.landing, FILE, *map(line, large_file_rows))
    for i in range(1000):
        land(
            lake.landing,
            f"daily_weather_alby/short{i}.jsonl.gz",
            *map(line, small_file_rows[i::1000]),
        )
    with (
        mock.patch.object(landing, "SHORT_FILE_BYTES", 1000),
        overridden(
            lake.spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ),
    ):
        run_bronze(lake, strict=True)
    bronze_df = lake.bronze.read()
    assert_same_rows(
        bronze_df.select(*RAW_COLUMNS), [*large_file_rows, *small_file_rows]
    )
    files_per_source_df = (
        bronze_df.select(SOURCE_FILE, "_metadata.file_path")
        .distinct()
        .groupBy(SOURCE_FILE)
        .count()
    )
    assert [source for source, count in files_per_source_df.collect() if count > 1] == [
        FILE
    ]
    coalesced_files_df = (
        bronze_df.where(bronze_df[SOURCE_FILE] != FILE)
        .select("_metadata.file_path")
        .distinct()
    )
    assert coalesced_files_df.count() <= lake.spark.sparkContext.defaultParallelism + 1


def test_landing_folder_lines_are_counted_concurrently_with_the_pipeline(lake):
    responses_df = responses(
        response_row(
            1, body(["2024-01-31", "2024-02-01", "2024-02-02"], [5.0, -3.0, 99.0])
        )
    )
    land(lake.landing, FILE, line(raw_row()))
    count_started = Event()
    original_read_lines = landing.read_lines

    def signal_and_read_lines(*args, **kwargs):
        if lake.bronze.exists():
            count_started.set()
        return original_read_lines(*args, **kwargs)

    def wait_and_rebuild_gold(*tables):
        assert count_started.wait(30)
        return rebuild_gold(*tables)

    with (
        mock.patch.object(landing, "read_lines", signal_and_read_lines),
        mock.patch("cirrolake.plans.medallion.rebuild_gold", wait_and_rebuild_gold),
    ):
        counts_df = run_and_count_day(
            lake, responses_df, places("alby", "silent"), NOW, strict=False
        )
    assert_same_rows(counts_df, [("alby", 4, 3, 2, 1, 3, 2), ("silent", *[0] * 6)])
