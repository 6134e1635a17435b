"""Least-squares fit of each location's annual cycle and trend.

The model is ``intercept + trend * t + sine * sin(2 pi t) + cosine * cos(2 pi t)``, with ``t`` in
years since ``FIRST_DAY``. All locations are fitted at once: a single aggregation computes
their covariances, and the three normal equations are solved as column expressions.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    covar_pop,
    datediff,
    expr,
    greatest,
    lit,
    sin,
    sqrt,
    try_divide,
    var_pop,
)

from cirrolake.schemas import FIRST_DAY, TEMP_MAX
from cirrolake.sources.scratch import materialize

DAYS_PER_YEAR = 365.25
SLOPES = ("trend_c_per_year", "sine_c", "cosine_c")

_MIN_RELIABLE_RMSE_C = 0.01


def _regression_terms() -> list[Column]:
    years = datediff("date", lit(FIRST_DAY)) / DAYS_PER_YEAR
    return [years, sin(2 * math.pi * years), cos(2 * math.pi * years)]


def _determinant(matrix: Sequence[Sequence[str]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return expr(
        f"{a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g}) + {c} * ({d} * {h} - {e} * {g})"
    )


def fit_cycles(
    df: DataFrame, key_cols: Sequence[str], value_col: str, ridge_penalty: float = 0.0
) -> DataFrame:
    """Fit ``value_col`` per key and return ``day_count``, ``intercept_c``, the slopes and ``rmse_c``.

    ``ridge_penalty`` applies L2 regularisation to the slopes, which keeps series of only a few days
    or months solvable. The penalty is included in the reported error.
    """
    terms = {f"x{index}": term for index, term in enumerate(_regression_terms())}
    count = F.count("*")
    covariances = [
        (
            covar_pop(left, right) + (ridge_penalty / count if left == right else 0)
        ).alias(left + right)
        for left, right in combinations_with_replacement(terms, 2)
    ]
    moments = (
        df.dropna(subset=value_col)
        .withColumns(terms)
        .groupBy(*key_cols)
        .agg(
            count.alias("day_count"),
            avg(value_col).alias("y"),
            var_pop(value_col).alias("variance"),
            *[avg(term).alias(term) for term in terms],
            *[covar_pop(term, value_col).alias(f"{term}y") for term in terms],
            *covariances,
        )
    )
    # Cramer's rule; the matrix is symmetric, so a row can be replaced instead of a column.
    matrix = [["".join(sorted((left, right))) for right in terms] for left in terms]
    targets = [f"{term}y" for term in terms]
    slopes = {
        name: try_divide(
            _determinant([*matrix[:index], targets, *matrix[index + 1 :]]),
            _determinant(matrix),
        )
        for index, name in enumerate(SLOPES)
    }
    intercept = col("y") - sum(
        col(slope) * col(term) for slope, term in zip(SLOPES, terms)
    )
    explained_variance = sum(
        col(slope) * col(target) for slope, target in zip(SLOPES, targets)
    )
    rmse = sqrt(greatest(col("variance") - explained_variance, lit(0.0)))
    return moments.withColumns(slopes).select(
        *key_cols,
        "day_count",
        intercept.alias("intercept_c"),
        *SLOPES,
        rmse.alias("rmse_c"),
    )


def seasonal_baseline() -> Column:
    """Return the fitted value on ``date`` for rows joined to the output of :func:`fit_cycles`."""
    return col("intercept_c") + sum(
        col(slope) * term for slope, term in zip(SLOPES, _regression_terms())
    )


def seasonal_trend_fit(daily: DataFrame, min_days: int = 365) -> DataFrame:
    """Return the cycle, trend and RMSE of the daily maximum for locations with at least ``min_days``.

    Most locations need only one scan. A near-zero RMSE loses precision when derived from the
    covariances, so it is recomputed from the daily residuals for those locations only.
    """
    fits = materialize(
        fit_cycles(daily, ["location"], TEMP_MAX).where(col("day_count") >= min_days)
    )
    is_near_zero = col("rmse_c") < _MIN_RELIABLE_RMSE_C
    if fits.where(is_near_zero).isEmpty():
        return fits
    residual = col(TEMP_MAX) - seasonal_baseline()
    recomputed = (
        daily.join(materialize(fits.where(is_near_zero)), "location")
        .groupBy(fits.drop("rmse_c").columns)
        .agg(sqrt(avg(residual * residual)).alias("rmse_c"))
    )
    return fits.where(~is_near_zero).unionByName(recomputed)
