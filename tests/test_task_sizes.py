"""Task count, not task size, must scale with row count, regardless of the shuffle partition setting."""

from datetime import date, timedelta
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from cirrolake.analytics.series import rolling_weather
from cirrolake.operators.latest import descending
from cirrolake.operators.medians import middle_values
from cirrolake.quality.profiles import profile_columns
from cirrolake.schemas import DAY_KEY, MONTH_KEY
from tests.comparison import assert_same_rows
from tests.samples import daily, daily_row, make_df

DAYS = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(50)]


@pytest.fixture(autouse=True)
def small_tasks():
    with (
        mock.patch("cirrolake.operators.spread.ROWS_PER_TASK", 100),
        mock.patch("cirrolake.sources.tables.ROWS_PER_TASK", 100),
    ):
        yield


def max_rows_per_partition(df: DataFrame) -> int:
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


def max_rows_per_file(df: DataFrame) -> int:
    return max(
        count for _, count in df.groupBy("_metadata.file_path").count().collect()
    )


def test_median_tasks_are_sized_by_row_count_after_area_join():
    value_counts_df = make_df(
        [(1, day, 5.0, 2) for day in DAYS],
        "patch long, date date, value double, count long",
    )
    middle_values_df = middle_values(
        value_counts_df,
        make_df([(area, 1) for area in range(64)], "area long, patch long"),
    )
    assert (
        middle_values_df.count() == 64 * len(DAYS)
        and max_rows_per_partition(middle_values_df) <= 500
    )


def test_small_merge_into_large_target_is_split_across_tasks(lake):
    schema = "year_month string, location string, days_observed long"
    monthly_rows = [("2024-01", f"place_{i}", 1) for i in range(1000)]
    lake.gold.replace(make_df(monthly_rows, schema))
    updates_df = make_df([("2024-01", "place_0", 2)], schema)
    lake.gold.merge(updates_df, MONTH_KEY, replacing=make_df(monthly_rows[:2], schema))
    assert_same_rows(lake.gold.read(), [("2024-01", "place_0", 2), *monthly_rows[2:]])
    assert max_rows_per_file(lake.gold.read()) <= 150


def test_rolling_window_task_count_scales_with_locations():
    readings = [daily_row(day, f"place_{i}") for i in range(300) for day in DAYS[:10]]
    rolling_df = rolling_weather(daily(*readings))
    assert rolling_df.count() == 3000 and max_rows_per_partition(rolling_df) <= 250


def test_profile_task_count_scales_with_distinct_ids(spark):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "profile")
    try:
        (profile,) = profile_columns(spark.range(0, 4000, 1, 2), ["id"]).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("profile"))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert (
        profile.distinct_count == 4000
        and max(stage.numTasks for stage in stages if stage) >= 40
    )


def test_merge_clusters_rows_by_location_for_compression(lake):
    table = lake.table("days")
    readings = [daily_row(day, f"place_{i}") for i in range(100) for day in DAYS[:5]]
    table.merge(daily(*readings), DAY_KEY)
    assert_same_rows(table.read(), readings)
    location_files_df = (
        table.read().select("location", "_metadata.file_path").distinct()
    )
    assert len(table.read().inputFiles()) == 5 and location_files_df.count() == 100


def test_skewed_silver_partition_gets_more_tasks_than_sparse_partitions(lake):
    historical_rows = [daily_row(f"{year}-01-01") for year in range(2000, 2024)]
    skewed_rows = [daily_row(location=f"place_{i}", load="2") for i in range(2000)]
    lake.silver.merge(
        daily(*historical_rows, *skewed_rows),
        DAY_KEY,
        newest_first=descending("ingestion_load_id"),
    )
    assert_same_rows(lake.silver.read(), [*historical_rows, *skewed_rows])
    assert max_rows_per_file(lake.silver.read()) <= 150
