"""Anomaly scores for readings that pass the rule-based checks but may still be sensor faults.

Baselines are learnt per location: annual temperature cycles, plus the temperature dispersion and
wet-day precipitation for each season. Scores are in standard deviations, so a single threshold
applies across all climates.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    log,
    median,
    quarter,
    size,
    sqrt,
    when,
)

from cirrolake.functions.values import median_of_sorted, sorted_non_null
from cirrolake.models.seasonal import seasonal_baseline, fit_cycles
from cirrolake.models.witnesses import (
    NEIGHBOUR_COLUMNS,
    select_reference_neighbours,
    with_neighbour_values,
)
from cirrolake.operators.runs import daily_window, on_adjacent_day, equals_previous_day
from cirrolake.schemas import (
    DAY_KEY,
    METRICS,
    PRECIPITATION,
    TEMP_MAX,
    TEMP_MIN,
    TEMPERATURES,
)
from cirrolake.session import run_concurrently
from cirrolake.sources.scratch import materialize

ANOMALY_THRESHOLD = 6.0

# Converts median absolute deviation (MAD) to standard deviation for normally distributed noise.
_MAD_TO_SIGMA = 1.4826

# Lower bounds on estimated standard deviations, so short or low-variance series cannot inflate scores.
_MIN_SPREAD_C = 0.5
_MIN_LOG_RAIN_SPREAD = 0.5

# Score added for each consecutive day that repeats the same maximum and minimum temperatures.
_SCORE_PER_REPEAT = 3.0

# An adjacent day whose departure is larger by this much is the likelier fault, so it is not used as a reference.
_FAULT_ATTRIBUTION_THRESHOLD_C = 6.0

# Fall back to the location's full history when the season has fewer other wet days than this.
_MIN_WET_DAYS = 10

_RIDGE_PENALTY = 1.0

_TEMPERATURE_COLUMNS = {"max": TEMP_MAX, "min": TEMP_MIN}
_NEIGHBOUR_DEPARTURE_COLUMNS = {
    f"{stat}_departure_c": [f"{stat}_{name}" for name in NEIGHBOUR_COLUMNS]
    for stat in _TEMPERATURE_COLUMNS
}
_RESIDUAL_COLUMNS = [f"{stat}_unexplained_c" for stat in _TEMPERATURE_COLUMNS]


def _with_departures(daily: DataFrame) -> DataFrame:
    """Add the departures of the maximum and minimum temperatures from their seasonal baselines."""
    df = daily.select(*DAY_KEY, *METRICS)
    for stat, name in _TEMPERATURE_COLUMNS.items():
        fitted = df.join(
            fit_cycles(daily, ["location"], name, _RIDGE_PENALTY), "location", "left"
        )
        df = fitted.select(
            *df.columns, (col(name) - seasonal_baseline()).alias(f"{stat}_departure_c")
        )
    return df


def _with_anomaly_features(df: DataFrame) -> DataFrame:
    """Add departure residuals, neighbour coverage flags and a ``run`` ID for repeated temperatures."""
    context_cols = {"repeats": equals_previous_day(TEMPERATURES, "location")}
    feature_cols = {"run": count_if(~col("repeats")).over(daily_window("location"))}
    for stat, (name, neighbour_cols) in zip(
        _TEMPERATURE_COLUMNS, _NEIGHBOUR_DEPARTURE_COLUMNS.items()
    ):
        departure, sorted_col, adjacent_cols = (
            col(name),
            f"{stat}_others",
            (f"{stat}_before", f"{stat}_after"),
        )
        context_cols[sorted_col] = sorted_non_null(*neighbour_cols)
        context_cols |= {
            day: on_adjacent_day(departure, offset, "location")
            for day, offset in zip(adjacent_cols, (-1, 1))
        }
        max_departure = F.abs(departure) + _FAULT_ATTRIBUTION_THRESHOLD_C
        prev_departure, next_departure = (
            when(F.abs(day) < max_departure, col(day)) for day in adjacent_cols
        )
        interpolated = coalesce(
            (prev_departure + next_departure) / 2,
            prev_departure,
            next_departure,
            lit(0.0),
        )
        has_enough_neighbours = size(sorted_col) >= 3
        expected = when(has_enough_neighbours, median_of_sorted(sorted_col)).otherwise(
            interpolated
        )
        feature_cols |= {
            f"{stat}_witnessed": has_enough_neighbours,
            f"{stat}_unexplained_c": departure - expected,
        }
    return (
        df.withColumns(context_cols)
        .withColumns(feature_cols)
        .select(*DAY_KEY, *METRICS, *_NEIGHBOUR_DEPARTURE_COLUMNS, *feature_cols)
    )


def _temperature_score() -> Column:
    """Return the largest robust z-score of the two temperature residuals and their mean.

    The mean is more sensitive to faults that affect both temperatures.
    """
    tmax_residual, tmin_residual = map(col, _RESIDUAL_COLUMNS)
    has_enough_neighbours = (col("max_witnessed") | tmax_residual.isNull()) & (
        col("min_witnessed") | tmin_residual.isNull()
    )
    season_window = Window.partitionBy(
        "location", has_enough_neighbours, quarter("date")
    )
    abs_residuals = [
        F.abs(value)
        for value in (tmax_residual, tmin_residual, (tmax_residual + tmin_residual) / 2)
    ]
    sigmas = [
        _MAD_TO_SIGMA * median(residual).over(season_window)
        for residual in abs_residuals
    ]
    min_sigma = lit(_MIN_SPREAD_C)
    return greatest(
        *[
            residual / greatest(sigma, min_sigma)
            for residual, sigma in zip(abs_residuals, sigmas)
        ]
    )


def _precipitation_score() -> Column:
    """Return the z-score of log precipitation against the other wet days, floored at zero.

    The current day is excluded so that an outlier cannot skew its own baseline.
    """
    log_rain = log(when(col(PRECIPITATION) > 0, col(PRECIPITATION)))

    def leave_one_out_z_score(window: WindowSpec) -> Column:
        other_count = count(log_rain).over(window) - 1
        mean, mean_square = (
            (F.sum(value).over(window) - value) / other_count
            for value in (log_rain, log_rain**2)
        )
        variance = greatest(mean_square - mean**2, lit(_MIN_LOG_RAIN_SPREAD**2))
        return when(other_count >= _MIN_WET_DAYS, (log_rain - mean) / sqrt(variance))

    season_window = Window.partitionBy("location", quarter("date"))
    location_window = Window.partitionBy("location")
    score = greatest(
        coalesce(
            leave_one_out_z_score(season_window), leave_one_out_z_score(location_window)
        ),
        lit(0.0),
    )
    return when(isnotnull(PRECIPITATION), score)


def _fault_scores() -> dict[str, Column]:
    repeat_count = count("*").over(Window.partitionBy("location", "run")) - 1
    return {
        "precipitation": _precipitation_score(),
        "stuck": when(
            coalesce(*TEMPERATURES).isNotNull(), repeat_count * _SCORE_PER_REPEAT
        ),
        "temperature": _temperature_score(),
    }


def score_readings(daily: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each reading with its ``anomaly_score``, ``is_suspect`` flag and ``likely_fault``.

    The anomaly score is the maximum of three components:

    - ``temperature_score``: the departure of the maximum or minimum from its seasonal baseline,
      minus the expected departure. Real weather also affects nearby readings, so the expected
      departure comes from the neighbours, or from the adjacent days if fewer than three report.
    - ``stuck_score``: grows with the length of a run of identical temperatures.
    - ``precipitation_score``: how far the amount exceeds the location's wet-day mean for that
      calendar quarter, on a log scale.

    The score is null when all of a reading's metrics are null.
    """
    departures, neighbours = run_concurrently(
        daily.sparkSession,
        lambda: materialize(_with_departures(daily)),
        lambda: select_reference_neighbours(daily, locations),
    )
    scores = _fault_scores()
    scored = _with_anomaly_features(
        with_neighbour_values(departures, _NEIGHBOUR_DEPARTURE_COLUMNS, neighbours)
    ).select(
        "date",
        "location",
        *METRICS,
        *_NEIGHBOUR_DEPARTURE_COLUMNS,
        *_RESIDUAL_COLUMNS,
        *[score.alias(f"{fault}_score") for fault, score in scores.items()],
    )
    max_score = greatest(*[f"{fault}_score" for fault in scores])
    likely_fault = coalesce(
        *[when(col(f"{fault}_score") == max_score, fault) for fault in scores]
    )
    is_suspect = coalesce(max_score >= ANOMALY_THRESHOLD, lit(False))
    return scored.withColumns(
        {
            "anomaly_score": max_score,
            "is_suspect": is_suspect,
            "likely_fault": when(is_suspect, likely_fault),
        }
    )
