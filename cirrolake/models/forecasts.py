"""Next-day forecasts, trained on data before a split date and applied from that date onward.

A single model covers all locations. Features use only each location's recent history, so the model
adapts to the local climate and season and needs no training data for new locations.
"""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

import numpy
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, greatest, lit, rint, signum

from cirrolake.operators.runs import daily_window, mean_between, on_adjacent_day
from cirrolake.schemas import PRECIPITATION, TEMP_MAX, TEMP_MIN
from cirrolake.sources.scratch import materialize

# Trailing window sizes, in days, for the rolling features.
TRAILING_WINDOW_DAYS = (3, 10, 30)

# A deviation this large from the 10-day mean is more likely a sensor spike than real weather.
_SPIKE_THRESHOLD_C = 8.0

# Wet-day fractions are binned so that identical samples can be aggregated before training.
_WET_FRACTION_BINS = 30


def _trailing_mean(value: Column, days: int) -> Column:
    bounds = [
        daily_window("location").rangeBetween(Window.unboundedPreceding, end)
        for end in (-days - 1, -1)
    ]
    return mean_between(value, *bounds)


def _lag_one_day(value: Column) -> Column:
    return on_adjacent_day(value, -1, "location")


def _filter_with_lookback(daily: DataFrame, split: date) -> DataFrame:
    """Return rows from the split date onward, plus the lookback period their features need."""
    return daily.where(col("date") >= split - timedelta(days=max(TRAILING_WINDOW_DAYS)))


def _linear_predictor(
    features: Sequence[str], weights: Iterable[float], intercept: float
) -> Column:
    terms = [col(name) * float(weight) for name, weight in zip(features, weights)]
    return sum(terms, lit(float(intercept)))


def _fit_least_squares(
    train_df: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """Fit a least-squares regression and return its prediction expression, or zero for empty input.

    The normal equations are built in one aggregation, so the data is scanned once and not persisted.
    """
    terms = [*map(col, features), lit(1.0)]
    sums = train_df.agg(
        *[F.sum(left * right) for left in terms for right in [*terms, label]]
    ).first()
    equations = numpy.reshape([total or 0.0 for total in sums], (len(terms), -1))
    *weights, intercept = numpy.linalg.lstsq(
        equations[:, :-1], equations[:, -1], rcond=1e-10
    )[0]
    return _linear_predictor(features, weights, intercept)


def _fit_logistic_regression(
    train_df: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """Fit a logistic regression and return its log-odds expression, or zero for empty input.

    Identical samples are aggregated into weighted rows, so the solver iterates over a table of bounded size.
    """
    weighted_samples = materialize(
        train_df.groupBy(*features, label.cast("double").alias("label")).count()
    )
    if weighted_samples.isEmpty():
        return lit(0.0)
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        weighted_samples
    )
    model = LogisticRegression(
        family="binomial", weightCol="count", regParam=1e-4, tol=1e-4
    ).fit(vectors)
    return _linear_predictor(features, model.coefficients, model.intercept)


def _build_temperature_features(daily: DataFrame) -> DataFrame:
    """Build features measuring the previous day's deviation from the trailing means.

    Rows missing the current or previous day's maximum temperature are dropped.
    """
    temp_max = col(TEMP_MAX)
    temp_range = col(TEMP_MAX) - col(TEMP_MIN)
    previous_max = _lag_one_day(temp_max)
    features = {
        f"below_{days}_day_mean": _trailing_mean(temp_max, days) - previous_max
        for days in TRAILING_WINDOW_DAYS
    }
    features["unusual_range"] = _lag_one_day(temp_range) - _trailing_mean(
        temp_range, 10
    )
    departure = col("below_10_day_mean")
    return (
        daily.repartition("location")
        .select(
            "date",
            "location",
            temp_max.alias("actual_c"),
            previous_max.alias("previous_c"),
            *[
                coalesce(value, lit(0.0)).alias(name)
                for name, value in features.items()
            ],
        )
        .dropna(subset=["actual_c", "previous_c"])
        .withColumn(
            "spike",
            signum(departure) * greatest(F.abs(departure) - _SPIKE_THRESHOLD_C, lit(0)),
        )
    )


def forecast_temperature(daily: DataFrame, split: date) -> DataFrame:
    """Return ``predicted_c`` with ``actual_c`` and ``previous_c``, using a linear model of the daily change."""
    base_cols = ["date", "location", "actual_c", "previous_c"]
    train_df = _build_temperature_features(daily.where(col("date") < split))
    predicted_change = _fit_least_squares(
        train_df, train_df.drop(*base_cols).columns, col("actual_c") - col("previous_c")
    )
    test_df = _build_temperature_features(_filter_with_lookback(daily, split)).where(
        col("date") >= split
    )
    return test_df.select(
        *base_cols, (col("previous_c") + predicted_change).alias("predicted_c")
    )


def _build_rain_features(daily: DataFrame) -> DataFrame:
    """Build features from the fraction of wet days in each trailing window.

    Rows missing the current or previous day's precipitation are dropped.
    """
    is_wet = col(PRECIPITATION) > 0
    wet_fractions = {
        f"wet_share_{days}": rint(
            _trailing_mean(is_wet.cast("int"), days) * _WET_FRACTION_BINS
        )
        / _WET_FRACTION_BINS
        for days in (1, 2, *TRAILING_WINDOW_DAYS)
    }
    wet_flags = {"is_wet": is_wet, "previous_wet": _lag_one_day(is_wet)}
    samples = (
        daily.repartition("location")
        .withColumns(wet_flags | wet_fractions)
        .dropna(subset=list(wet_flags))
    )
    return samples.select("date", "location", *wet_flags, *wet_fractions)


def forecast_rain(daily: DataFrame, split: date) -> DataFrame:
    """Return ``wet_probability`` with ``is_wet`` and ``previous_wet``, using logistic regression."""
    base_cols = ["date", "location", "is_wet", "previous_wet"]
    train_df = _build_rain_features(daily.where(col("date") < split))
    log_odds = _fit_logistic_regression(
        train_df, train_df.drop(*base_cols).columns, col("is_wet")
    )
    test_df = _build_rain_features(_filter_with_lookback(daily, split)).where(
        col("date") >= split
    )
    return test_df.select(
        *base_cols, (1 / (1 + exp(-log_odds))).alias("wet_probability")
    )
