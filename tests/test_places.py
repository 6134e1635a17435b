"""Test grid-based spatial searches against brute-force pairwise SQL on edge-case locations."""

import random
from datetime import date
from statistics import median

import pyarrow.parquet
import pytest

from cirrolake.analytics import expected_sql
from cirrolake.analytics.places import location_groups, neighbour_outliers
from cirrolake.operators.nearest import nearest_neighbours
from cirrolake.sources.datasets import SCHEMAS, read_table, read_tables
from tests.awkward import write_empty_export
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.samples import arrow_table, daily, daily_row, make_df


@pytest.fixture(scope="module")
def export(tmp_path_factory) -> str:
    rng = random.Random(4)
    coordinates = [
        *[(48.0, 11.0)] * 60,
        *[(rng.gauss(48.0, 0.3), rng.gauss(11.0, 0.4)) for _ in range(150)],
        *[(rng.gauss(-20.0, 1e-5), rng.gauss(30.0, 1e-5)) for _ in range(30)],
        *[(rng.uniform(89.7, 90.0), rng.uniform(-180, 180)) for _ in range(20)],
        *[(0.0, (358 + 0.17 * step) % 360 - 180) for step in range(40)],
        *[(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(20)],
    ]
    locations = [
        (f"place_{i}", *point)
        for i, point in enumerate(rng.sample(coordinates, len(coordinates)))
    ]
    readings = [
        daily_row(
            date(2024, 1, day),
            location,
            rng.choice([None, *[round(rng.gauss(10, day), 1)] * 9]),
        )
        for location, *_ in locations
        for day in range(1, 8)
    ]
    export_dir = write_empty_export(tmp_path_factory.mktemp("places"))
    for table_name, rows in [("locations", locations), ("weather_daily", readings)]:
        pyarrow.parquet.write_table(
            arrow_table(rows, SCHEMAS[table_name]), f"{export_dir}/{table_name}.parquet"
        )
    return export_dir


@pytest.mark.parametrize("few_spots", [1000, 15], ids=["broadcast", "shuffled"])
def test_nearest_neighbours_are_exact(spark, export, no_broadcasts, few_spots):
    nearest_df = nearest_neighbours(
        read_table(spark, export, "locations"), "location", 3, few_spots
    )
    assert_matches_sql(nearest_df, expected_sql.NEAREST_LOCATIONS_SQL, export)


def test_nearest_neighbour_of_remote_location_is_on_cluster_boundary(
    spark, no_broadcasts
):
    cluster_df = spark.range(10_000).selectExpr(
        "string(id)", "id DIV 100 / 100D", "id % 100 / 100D"
    )
    nearest_df = nearest_neighbours(
        make_df([("remote", 60.0, 0.5)], "locations").union(cluster_df), "location", 1
    )
    assert (
        nearest_df.count() == 10_001
        and nearest_df.where("location = 'remote'").first().neighbour == "9950"
    )


def test_medians_are_exact_for_colocated_sites_with_unrounded_values(no_broadcasts):
    rng = random.Random(10)
    highs = {f"place_{i}": rng.gauss(10, 3) for i in range(3000)}
    readings_df = daily(
        *[daily_row(location=name, high=high) for name, high in highs.items()]
    )
    outliers_df = neighbour_outliers(
        readings_df, make_df([(name, 48.0, 11.0) for name in highs], "locations")
    )
    candidates = [name for name, high in highs.items() if abs(high - 10) > 7]
    medians = {
        name: median(high for neighbour, high in highs.items() if neighbour != name)
        for name in candidates
    }
    expected = [
        (name, 2999, medians[name])
        for name in candidates
        if abs(round(highs[name] - medians[name], 2)) > 8
    ]
    assert_same_rows(
        outliers_df.select("location", "neighbour_count", "neighbour_median_c"),
        expected,
    )


def test_nearest_neighbours_finds_sole_neighbour_at_antipode():
    poles_df = make_df([("north", 90.0, 0.0), ("south", -90.0, 45.0)], "locations")
    antipodal_distance_km = 20015.086796020572
    expected = [
        ("north", 1, "south", antipodal_distance_km),
        ("south", 1, "north", antipodal_distance_km),
    ]
    assert_same_rows(nearest_neighbours(poles_df, "location", 3), expected)


@pytest.mark.parametrize("leaf_sites", [1000, 12], ids=["sparse", "crowded"])
def test_location_groups_include_all_transitive_neighbours(spark, export, leaf_sites):
    groups_df = location_groups(
        read_table(spark, export, "locations"), leaf_sites=leaf_sites
    )
    assert_matches_sql(groups_df, expected_sql.LOCATION_GROUPS_SQL, export)


@pytest.mark.parametrize("leaf_sites", [1000, 12], ids=["sparse", "crowded"])
def test_outlier_detection_uses_all_neighbours(spark, export, leaf_sites):
    tables = read_tables(spark, export, "weather_daily", "locations")
    outliers_df = neighbour_outliers(*tables, leaf_sites=leaf_sites)
    assert_matches_sql(outliers_df, expected_sql.NEIGHBOUR_OUTLIERS_SQL, export)
