"""Order-independent sums and means that treat each double as its printed decimal value.

Floating-point sums can differ in the last digit between runs, which changes the result when a mean
falls exactly on a rounding tie. High-precision decimals are exact but several times slower.
Instead, each value is split into whole units, whole millionths and a remainder in units of 1e-18.
All three are integers, which doubles sum exactly. Typical readings have no remainder, so they skip
decimal arithmetic entirely.

Totals are exact up to about nine trillion; larger totals fall back to a floating-point sum.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def rounded_sum(col_name: str) -> Column:
    """Aggregate a column to its exact sum, rounded half away from zero to two decimal places."""
    return _rounded_ratio(f"`{col_name}`", "1")


def rounded_mean(col_name: str) -> Column:
    """Aggregate a column to the exact mean of its non-null values, rounded like :func:`rounded_sum`."""
    return _rounded_ratio(f"`{col_name}`", f"greatest(count(`{col_name}`), 1)")


def _rounded_ratio(value: str, divisor: str) -> Column:
    units = f"rint({value})"
    millionths = f"rint(({value} - {units}) * 1e6)"
    remainder = f"""
        CASE WHEN (abs({value}) < 1e9 AND rint({value} * 1e6) / 1e6 = {value}) OR abs({value}) >= 1e15 THEN 0
             ELSE rint(1e18 * (CAST({value} AS DECIMAL(33, 18)) - CAST({units} AS DECIMAL(16, 0))
                               - CAST({millionths} AS DECIMAL(7, 0)) * 0.000001BD))
        END"""
    # Rounding ties fall on whole millionths, so the total's magnitude can be truncated to millionths.
    sign = f"if(sum({value}) < 0, -1, 1)"
    total_millionths = (
        f"CAST(sum({units}) AS BIGINT) * 1000000 + CAST(sum({millionths}) AS BIGINT)"
    )
    magnitude = (
        f"{sign} * ({total_millionths}) + floor({sign} * sum({remainder}) / 1e12)"
    )
    hundredths = f"{sign} * (({magnitude} + {divisor} * 5000) DIV ({divisor} * 10000))"
    return expr(
        f"if(abs(sum({units})) < 9e12, {hundredths} / 100, sum({value}) / {divisor})"
    )
