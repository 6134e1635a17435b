"""Tests for the physical plan properties that determine whether a job scales to large tables."""

import re
from unittest import mock

import pytest

from cirrolake.catalog import QUERIES
from cirrolake.sources.tables import Table

SERIES_REPORTS = [
    "rolling_weather",
    "heat_waves",
    "dry_and_wet_spells",
    "record_days",
    "yearly_climate_indices",
    "gap_interpolation",
    "stuck_readings",
]


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain_query(name: str) -> str:
        QUERIES[name](spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def steps(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_deduplication_pushes_down_filters_and_applies_group_limit_before_single_shuffle(
    plan_of,
):
    plan = plan_of("latest_readings")
    assert "PushedFilters: [IsNotNull(date), IsNotNull(location)]" in plan
    assert "row_number(), 1, Partial" in plan and steps(plan, "Exchange") == 1


def test_monthly_summary_prunes_columns_and_aggregates_before_shuffle(plan_of):
    plan = plan_of("gold_preview")
    assert "ingestion_load_id" not in plan and "updated_at" not in plan
    assert (
        steps(plan, "HashAggregate") == 2 and steps(plan, "TakeOrderedAndProject") == 1
    )


def test_check_suite_runs_in_a_single_scan(plan_of):
    plan = plan_of("landing_checks")
    assert plan.count("weather_raw.parquet") == 1 and steps(plan, "Exchange") == 1


def test_fetch_reliability_prunes_response_body_column(plan_of):
    assert "body" not in plan_of("fetch_reliability")


@pytest.mark.parametrize("name", SERIES_REPORTS)
def test_series_report_uses_one_scan_one_shuffle_and_no_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert (steps(plan, "Scan"), steps(plan, "Exchange")) == (
        1,
        1,
    ) and "Python" not in plan


@pytest.mark.parametrize(
    "name", ["landing_checks", "fetch_windows", "silver_as_of", "late_arrival_profile"]
)
def test_query_respects_session_broadcast_threshold(plan_of, no_broadcasts, name):
    assert "Broadcast" not in plan_of(name)


@pytest.mark.parametrize("name", ["silver_merge", "stream_silver_upsert"])
def test_merge_uses_one_hash_shuffle_one_window_and_no_range_partitioning(
    plan_of, no_broadcasts, name
):
    original_write_folders = Table.write_folders

    def explain_and_write(table, df, *args):
        if table.path.endswith("silver/daily"):
            df.explain("formatted")
        return original_write_folders(table, df, *args)

    with mock.patch.object(Table, "write_folders", explain_and_write):
        _, *merge_plans, _ = plan_of(name).split("== Physical Plan ==")
    assert merge_plans and not any("rangepartitioning" in plan for plan in merge_plans)
    assert {
        (steps(plan, "Exchange"), steps(plan, "Window")) for plan in merge_plans
    } == {(1, 1)}


def test_parity_check_computes_each_silver_table_once(plan_of):
    plan = plan_of("path_parity")
    assert steps(plan, "Window") == 0 and "weather_raw.parquet" not in plan


def test_restatements_deduplicate_bronze_once(plan_of):
    assert plan_of("gold_restatements").count("weather_raw.parquet") == 1


@pytest.mark.parametrize(
    "name",
    ["nearest_locations", "location_groups", "neighbour_outliers", "snapshot_ancestry"],
)
def test_spatial_and_ancestry_queries_use_no_python_udfs_at_any_step(
    spark, plan_of, name
):
    dataframe_cls = type(spark.range(0))
    get_writer = dataframe_cls.write.fget
    with mock.patch.object(
        dataframe_cls, "write", property(lambda df: df.explain() or get_writer(df))
    ):
        plans = plan_of(name)
    assert plans.count("== Physical Plan ==") > 2 and not re.search(
        "Python|InArrow|InPandas", plans
    )
