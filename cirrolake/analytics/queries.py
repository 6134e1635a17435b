"""Analytics queries that run on an exported dataset."""

from pyspark.sql import DataFrame, SparkSession

from cirrolake.analytics import dashboards, places, series
from cirrolake.operators.nearest import nearest_neighbours
from cirrolake.sources.datasets import read_table, read_tables


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up readings by month, quarter, year and all time, per location and overall."""
    return dashboards.compute_period_rollup(
        read_table(spark, data_dir, "weather_daily")
    )


def monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's monthly means with its normals and the previous year."""
    return dashboards.monthly_anomalies(read_table(spark, data_dir, "weather_daily"))


def monthly_location_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten hottest, coldest and wettest locations of each month."""
    return dashboards.rank_locations_by_month(
        read_table(spark, data_dir, "weather_daily")
    )


def grid_cell_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly means per five-degree grid cell."""
    return dashboards.grid_cell_summary(
        *read_tables(spark, data_dir, "weather_daily", "locations")
    )


def rolling_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-day mean temperature and 30-day and year-to-date precipitation per reading."""
    return series.rolling_weather(read_table(spark, data_dir, "weather_daily"))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least three days that are unusually hot for their location."""
    return series.heat_waves(read_table(spark, data_dir, "weather_daily"))


def dry_and_wet_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each location's history into dry and wet spells."""
    return series.dry_and_wet_spells(read_table(spark, data_dir, "weather_daily"))


def record_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a location broke its heat, cold or precipitation record."""
    return series.record_days(read_table(spark, data_dir, "weather_daily"))


def yearly_climate_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard climate indices per location and year."""
    return series.compute_yearly_indices(read_table(spark, data_dir, "weather_daily"))


def gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate temperatures across gaps of up to a week."""
    return series.interpolate_gaps(read_table(spark, data_dir, "weather_daily"))


def stuck_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of four or more days with identical temperatures."""
    return series.stuck_readings(read_table(spark, data_dir, "weather_daily"))


def nearest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's three nearest neighbours."""
    return nearest_neighbours(read_table(spark, data_dir, "locations"), "location", 3)


def neighbour_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily maxima more than 8 degrees from the median of neighbours within 50 km."""
    return places.neighbour_outliers(
        *read_tables(spark, data_dir, "weather_daily", "locations")
    )


def location_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into connected components, linking those up to 20 km apart."""
    return places.location_groups(read_table(spark, data_dir, "locations"))
