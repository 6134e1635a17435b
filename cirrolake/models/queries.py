"""Entry points that fit the models and apply them to an exported dataset."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cirrolake.models import anomalies, forecasts, level_shifts, seasonal, zones
from cirrolake.sources.datasets import read_table, read_tables

# Train/test split: forecasts are trained on data before this date and evaluated on the rest.
HOLDOUT_FROM = date(2026, 1, 1)


def seasonal_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each location's annual temperature cycle and trend."""
    return seasonal.seasonal_trend_fit(read_table(spark, data_dir, "weather_daily"))


def next_day_temperature(
    spark: SparkSession, data_dir: str, split: date = HOLDOUT_FROM
) -> DataFrame:
    """Forecast the next-day maximum temperature over the holdout period."""
    return forecasts.forecast_temperature(
        read_table(spark, data_dir, "weather_daily"), split
    )


def next_day_rain(
    spark: SparkSession, data_dir: str, split: date = HOLDOUT_FROM
) -> DataFrame:
    """Forecast the next-day probability of precipitation over the holdout period."""
    return forecasts.forecast_rain(read_table(spark, data_dir, "weather_daily"), split)


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each location to one of six climate zones."""
    return zones.climate_zones(read_table(spark, data_dir, "weather_daily"))


def level_shift_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each reading's temperatures for the level shifts detected at its location."""
    daily, locations = read_tables(spark, data_dir, "weather_daily", "locations")
    return level_shifts.correct_level_shifts(
        daily, level_shifts.find_level_shifts(daily, locations)
    )


def reading_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading for anomalies that suggest a sensor fault."""
    return anomalies.score_readings(
        *read_tables(spark, data_dir, "weather_daily", "locations")
    )
