"""Test the models against NumPy, holdout data, and synthetic weather with injected faults."""

import math
import random
from datetime import date, timedelta

import numpy
import pytest
from pyspark.sql.functions import avg, col, when

from cirrolake.models.anomalies import score_readings
from cirrolake.models.forecasts import forecast_rain, forecast_temperature
from cirrolake.models.level_shifts import correct_level_shifts, find_level_shifts
from cirrolake.models.seasonal import seasonal_trend_fit
from cirrolake.models.zones import FEATURES, climate_zones
from cirrolake.schemas import FIRST_DAY, METRICS, PRECIPITATION, TEMP_MAX
from cirrolake.sources.datasets import read_table
from tests.samples import daily, daily_row, make_df

SPLIT_DATE = date(2026, 1, 1)
VALLEY_LOCATIONS = [f"valley_{i}" for i in range(6)]
NUM_DAYS = 900


def day(day_index: int) -> date:
    return FIRST_DAY + timedelta(days=day_index)


def location_day_key(row) -> tuple[str, int]:
    return row.location, (row.date - FIRST_DAY).days


def valley_weather() -> dict[tuple[str, int], list]:
    """Generate correlated readings for the valley locations and independent ones for a remote ``island``."""
    rng, readings = random.Random(8), {}
    for locations in (VALLEY_LOCATIONS, ["island"]):
        regional_anomaly = 0.0
        for day_index in range(NUM_DAYS):
            regional_anomaly = 0.7 * regional_anomaly + rng.gauss(0, 2)
            for elevation, location in enumerate(locations):
                mean = (
                    12
                    - elevation
                    + 9 * math.sin(2 * math.pi * day_index / 365.25)
                    + regional_anomaly
                )
                temperatures = [
                    round(mean + offset + rng.gauss(0, 0.5), 1) for offset in (4, -4)
                ]
                readings[location, day_index] = [
                    *temperatures,
                    max(round(rng.gauss(0, 4), 1), 0.0),
                ]
    for location, day_index in rng.sample(sorted(readings), 200):
        if day_index % 100 > 10:
            readings[location, day_index] = [None, None, None]
    return readings


def to_daily_df(readings: dict):
    return daily(
        *[
            daily_row(day(day_index), location, *values)
            for (location, day_index), values in readings.items()
        ]
    )


def make_valley_locations():
    valley_rows = [
        (location, 46.0, 8.0 + 0.1 * i) for i, location in enumerate(VALLEY_LOCATIONS)
    ]
    return make_df(
        [*valley_rows, ("island", -30.0, 100.0), ("no_readings", 46.0, 8.05)],
        "locations",
    )


@pytest.fixture(scope="module")
def history(spark, data_root):
    return read_table(spark, str(data_root / "sf0.01"), "weather_daily")


def test_seasonal_fit_matches_least_squares_solution():
    readings = {
        key: values
        for key, values in valley_weather().items()
        if key[0] in ("island", VALLEY_LOCATIONS[0])
    }
    readings |= {("flat", day_index): [7.0, 1.0, 0.0] for day_index in range(365)}
    readings |= {
        ("ramp", day_index): [day_index / 10, 1.0, 0.0] for day_index in range(600)
    }
    readings |= {
        ("short", day_index): [7.0 if day_index else None, 1.0, 0.0]
        for day_index in range(365)
    }
    fits = {
        row.location: row for row in seasonal_trend_fit(to_daily_df(readings)).collect()
    }
    assert set(fits) == {"island", VALLEY_LOCATIONS[0], "flat", "ramp"}
    for location, fit in fits.items():
        observations = [
            (key[1] / 365.25, high)
            for key, (high, *_) in readings.items()
            if key[0] == location
        ]
        years, highs = numpy.array(
            [pair for pair in observations if pair[1] is not None]
        ).T
        angles = 2 * math.pi * years
        design_matrix = numpy.column_stack(
            [numpy.ones_like(years), years, numpy.sin(angles), numpy.cos(angles)]
        )
        coefficients = numpy.linalg.lstsq(design_matrix, highs, rcond=None)[0]
        rmse = math.sqrt(numpy.mean((design_matrix @ coefficients - highs) ** 2))
        assert list(fit[1:]) == pytest.approx(
            [len(highs), *coefficients, rmse], abs=1e-7
        )


def test_temperature_forecast_beats_persistence_baseline_on_holdout(history):
    predictions = forecast_temperature(history, SPLIT_DATE).toPandas()
    assert (
        len(predictions) > 5000
        and numpy.isfinite(predictions.predicted_c).all()
        and predictions.date.min() == SPLIT_DATE
    )
    rmse = (
        predictions[["predicted_c", "previous_c"]].sub(predictions.actual_c, axis=0)
        ** 2
    ).mean() ** 0.5
    assert rmse.predicted_c <= 0.98 * rmse.previous_c


def test_rain_forecast_beats_base_rate_on_holdout(history):
    predictions = forecast_rain(history, SPLIT_DATE).toPandas()
    is_wet = (col(PRECIPITATION) > 0).cast("int")
    base_rate = history.where(col("date") < SPLIT_DATE).agg(avg(is_wet)).first()[0]
    assert len(predictions) > 5000 and predictions.wet_probability.between(0, 1).all()
    assert ((predictions.wet_probability - predictions.is_wet) ** 2).mean() <= 0.9 * (
        (base_rate - predictions.is_wet) ** 2
    ).mean()


@pytest.mark.parametrize("forecast", [forecast_temperature, forecast_rain])
def test_forecast_covers_unseen_locations_and_has_no_target_leakage(forecast):
    readings = {key: values for key, values in valley_weather().items() if key[1] < 110}
    readings |= {("new", day_index): [20.0, None, 1.0] for day_index in (100, 101, 103)}
    daily_df = to_daily_df(readings)
    perturbation = when(col("date") >= day(105), 30).otherwise(0)
    perturbed_df = daily_df.withColumns(
        {metric: col(metric) + perturbation for metric in METRICS}
    )
    predictions, perturbed_predictions = (
        {
            row[:2]: row[-1]
            for row in forecast(df, day(100)).where(col("date") <= day(105)).collect()
        }
        for df in (daily_df, perturbed_df)
    )
    assert [key for key in predictions if key[1] == "new"] == [(day(101), "new")]
    assert None not in predictions.values() and predictions == pytest.approx(
        perturbed_predictions, abs=1e-4
    )


def test_climate_zones_are_compact(history):
    zones = climate_zones(history).toPandas()
    scaled = (zones[list(FEATURES)] - zones[list(FEATURES)].mean()) / zones[
        list(FEATURES)
    ].std(ddof=0)
    centroids = scaled.groupby(zones.zone).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[numpy.arange(len(zones)), zones.zone - 1]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.45 * (scaled**2).to_numpy().sum()


def test_each_climate_gets_a_zone_when_there_are_fewer_climates_than_clusters():
    highs = {"a": 1.0, "twin": 1.0, "b": 9.0}
    rows = [
        daily_row(date(2024, month, 1), location, high)
        for location, high in highs.items()
        for month in (1, 7)
    ]
    zones = {
        row.location: row.zone
        for row in climate_zones(daily(*rows, daily_row())).collect()
    }
    assert (
        set(zones) == set(highs)
        and zones["a"] == zones["twin"]
        and set(zones.values()) == {1, 2}
    )


def test_injected_level_shifts_are_detected_per_location_and_corrected():
    ground_truth = valley_weather()
    injected_shifts = [
        (VALLEY_LOCATIONS[1], 303, 2.5),
        (VALLEY_LOCATIONS[1], 607, -4.0),
        (VALLEY_LOCATIONS[4], 405, -1.8),
    ]
    readings = {key: list(values) for key, values in ground_truth.items()}
    for location, start_day, shift_c in injected_shifts:
        for values in (
            readings[location, day_index] for day_index in range(start_day, NUM_DAYS)
        ):
            values[:2] = [
                None if value is None else value + shift_c for value in values[:2]
            ]
    readings[VALLEY_LOCATIONS[2], 500][0] += 25
    daily_df = to_daily_df(readings)

    shifts = find_level_shifts(daily_df, make_valley_locations())
    detected_shifts = shifts.jumps.orderBy("location", "date").collect()
    assert [row.location for row in detected_shifts] == [
        location for location, *_ in injected_shifts
    ]
    assert [(row.date - FIRST_DAY).days for row in detected_shifts] == pytest.approx(
        [shift[1] for shift in injected_shifts], abs=1
    )
    assert [row.shift_c for row in detected_shifts] == pytest.approx(
        [shift[2] for shift in injected_shifts], abs=0.3
    )

    corrected_rows = correct_level_shifts(daily_df, shifts).collect()
    assert {
        (row.location, row.shift_c) for row in corrected_rows if not row.is_tested
    } == {("island", None)}
    assert {
        row.shift_c for row in corrected_rows if row.location == VALLEY_LOCATIONS[0]
    } == {0.0}
    errors = [
        abs(row[f"corrected_{TEMP_MAX}"] - ground_truth[location_day_key(row)][0])
        for row in corrected_rows
        if row[TEMP_MAX] is not None
    ]
    assert (
        len(corrected_rows) == len(ground_truth)
        and sum(error > 0.5 for error in errors) <= 4
    )


def test_flags_injected_faults_but_not_regional_weather_events():
    readings = valley_weather()
    readings[VALLEY_LOCATIONS[0], 100][0] += 15
    readings["island", 200][:2] = [value + 25 for value in readings["island", 200][:2]]
    readings[VALLEY_LOCATIONS[3], 400][2] = 2000.0
    for day_index in range(301, 305):
        readings[VALLEY_LOCATIONS[2], day_index][:2] = readings[
            VALLEY_LOCATIONS[2], 300
        ][:2]
    for location in VALLEY_LOCATIONS:
        readings[location, 500][:2] = [
            value + 15 for value in readings[location, 500][:2]
        ]

    scores = score_readings(to_daily_df(readings), make_valley_locations()).collect()
    detected_faults = {
        location_day_key(row): row.likely_fault for row in scores if row.is_suspect
    }
    stuck_keys = {(VALLEY_LOCATIONS[2], day_index) for day_index in range(300, 305)}
    point_faults = {
        (VALLEY_LOCATIONS[0], 100): "temperature",
        ("island", 200): "temperature",
        (VALLEY_LOCATIONS[3], 400): "precipitation",
    }
    assert len(scores) == len(readings)
    assert (
        set(detected_faults) == stuck_keys | set(point_faults)
        and point_faults.items() <= detected_faults.items()
    )


def test_flags_opposing_and_single_metric_temperature_faults():
    readings = valley_weather()
    faults = {
        (VALLEY_LOCATIONS[0], 100): (15, -15),
        (VALLEY_LOCATIONS[1], 200): (0, -6),
        (VALLEY_LOCATIONS[2], 300): (6, 0),
    }
    faults["island", 400] = (20, -20)
    for key, offsets in faults.items():
        readings[key][:2] = [
            value + offset for value, offset in zip(readings[key], offsets)
        ]
    suspect_rows = (
        score_readings(to_daily_df(readings), make_valley_locations())
        .where("is_suspect")
        .collect()
    )
    assert {
        location_day_key(row): row.likely_fault for row in suspect_rows
    } == dict.fromkeys(faults, "temperature")


def test_flags_monsoon_level_rain_only_in_dry_season():
    readings = {
        key: values for key, values in valley_weather().items() if key[0] == "island"
    }
    for (_, day_index), values in readings.items():
        values[2] = (60.0 if day(day_index).month in (7, 8, 9) else 0.3) * (
            1 + day_index % 3
        )
    readings["island", 20][2] = 120.0
    suspect_rows = (
        score_readings(to_daily_df(readings), make_valley_locations())
        .where("is_suspect")
        .collect()
    )
    assert {location_day_key(row): row.likely_fault for row in suspect_rows} == {
        ("island", 20): "precipitation"
    }
