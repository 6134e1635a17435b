"""Dashboard tables, each built from daily rows pre-aggregated by location and month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    first,
    floor,
    lit,
    map_from_arrays,
    month,
    rint,
    struct,
    substring,
    try_divide,
    when,
)

from cirrolake.functions.dates import month_start
from cirrolake.functions.exact import rounded_mean, rounded_sum
from cirrolake.operators.latest import top_per_key
from cirrolake.operators.periods import aggregate_by_month
from cirrolake.schemas import METRICS, PRECIPITATION, TEMP_MAX, TEMP_MIN


def compute_period_rollup(daily_df: DataFrame) -> DataFrame:
    """Roll up readings by month, quarter, year and all time, per location and overall.

    Overall rows have a null location. Means are computed from monthly sums and counts, so every
    daily reading has equal weight.
    """
    monthly_df = aggregate_by_month(
        daily_df,
        ["location"],
        high_sum=F.sum(TEMP_MAX),
        high_count=count(TEMP_MAX),
        low_sum=F.sum(TEMP_MIN),
        low_count=count(TEMP_MIN),
        # Sum whole millimetres separately to limit floating-point error in the grand totals.
        rain_whole=rint(F.sum(PRECIPITATION)),
        rain_fraction=F.sum(PRECIPITATION) - rint(F.sum(PRECIPITATION)),
        wet_days=count_if(col(PRECIPITATION) > 0),
        days=count("*"),
        highest=F.max(TEMP_MAX),
        lowest=F.min(TEMP_MIN),
    )
    agg_funcs = dict.fromkeys(monthly_df.columns[2:], F.sum) | {
        "highest": F.max,
        "lowest": F.min,
    }
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    year = substring("year_month", 1, 4)
    quarter = concat_ws("-Q", year, F.quarter(month_start(col("year_month"))))
    periods = {
        "month": col("year_month"),
        "quarter": quarter,
        "year": year,
        "all": lit("all"),
    }
    period_by_grain = map_from_arrays(lit(list(periods)), array(*periods.values()))
    return (
        monthly_df.select("*", explode(period_by_grain).alias("grain", "period"))
        .groupBy("grain", "period", "location")
        .agg(*agg_exprs)
        .withColumn("location", explode(array("location", lit(None))))
        .groupBy("grain", "period", "location")
        .agg(
            try_divide(F.sum("high_sum"), F.sum("high_count")).alias("avg_temp_max_c"),
            try_divide(F.sum("low_sum"), F.sum("low_count")).alias("avg_temp_min_c"),
            F.max("highest").alias("max_temp_max_c"),
            F.min("lowest").alias("min_temp_min_c"),
            (F.sum("rain_whole") + F.sum("rain_fraction")).alias(
                "total_precipitation_mm"
            ),
            F.sum("wet_days").alias("days_with_precipitation"),
            F.sum("days").alias("days_observed"),
            count("*").alias("location_count"),
        )
    )


def _compute_monthly_means(daily_df: DataFrame) -> DataFrame:
    return aggregate_by_month(
        daily_df, ["location"], **{name: avg(name) for name in METRICS}
    )


def monthly_anomalies(daily_df: DataFrame) -> DataFrame:
    """Compare each monthly mean with the location's calendar-month normal and the previous year."""
    first_day = month_start(col("year_month"))
    means_df = (
        _compute_monthly_means(daily_df)
        .unpivot(["location", "year_month"], list(METRICS), "metric", "month_mean")
        .dropna(subset="month_mean")
        .withColumns({"year": F.year(first_day), "month": month(first_day)})
    )
    year_window = Window.partitionBy("location", "metric", "month").orderBy("year")
    all_years_window = year_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    mean = col("month_mean")
    normal = avg(mean).over(all_years_window)
    return means_df.select(
        "location",
        "year_month",
        "metric",
        mean,
        normal.alias("normal"),
        count("*").over(all_years_window).cast("int").alias("normal_years"),
        (mean - normal).alias("anomaly"),
        (mean - first(mean).over(year_window.rangeBetween(-1, -1))).alias(
            "year_change"
        ),
    )


def rank_locations_by_month(daily_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each month's ``hottest``, ``coldest`` and ``wettest`` locations, breaking ties by name."""

    def build_score(value: Column, metric: str) -> Column:
        return struct(value.alias("value"), count(metric).alias("value_count"))

    categories = {
        "hottest": build_score(rounded_mean(TEMP_MAX), TEMP_MAX),
        "coldest": build_score(rounded_mean(TEMP_MIN), TEMP_MIN),
        "wettest": build_score(rounded_sum(PRECIPITATION), PRECIPITATION),
    }
    scores_df = (
        aggregate_by_month(daily_df, ["location"], **categories)
        .unpivot(["year_month", "location"], list(categories), "category", "score")
        .select("year_month", "category", "location", "score.*")
        .where(col("value_count") > 0)
    )
    sort_key = when(col("category") == "coldest", col("value")).otherwise(-col("value"))
    ranked_df = top_per_key(
        scores_df, ["year_month", "category"], [sort_key, "location"], top_n, "position"
    )
    return ranked_df.select(
        "year_month", "category", "position", "location", "value", "value_count"
    )


def grid_cell_summary(
    daily_df: DataFrame, locations_df: DataFrame, cell_degrees: int = 5
) -> DataFrame:
    """Compute monthly means per grid cell, weighting every location equally."""

    def snap_to_grid(coordinate: str) -> Column:
        return (floor(floor(coordinate) / cell_degrees) * cell_degrees).cast("int")

    cells_df = locations_df.select(
        "location",
        snap_to_grid("latitude").alias("cell_lat"),
        snap_to_grid("longitude").alias("cell_lon"),
    )
    return (
        _compute_monthly_means(daily_df)
        .join(cells_df, "location")
        .groupBy("cell_lat", "cell_lon", "year_month")
        .agg(
            count("*").alias("location_count"),
            avg(TEMP_MAX).alias("avg_temp_max_c"),
            avg(TEMP_MIN).alias("avg_temp_min_c"),
            avg(PRECIPITATION).alias("avg_precipitation_mm"),
        )
    )
