"""Per-location time series analytics: trends, spells and records.

Every function shuffles once, by location. Silver has one row per location and day, so a location
always fits in one task. The repartition is explicit so that rows are shuffled before window input
columns widen them, and so that the partition count scales with the row count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    min_by,
    rank,
    sequence,
    struct,
    when,
    year,
)

from cirrolake.operators.runs import (
    daily_window,
    consecutive_runs,
    on_adjacent_day,
    equals_previous_day,
)
from cirrolake.operators.spread import target_task_count
from cirrolake.schemas import DAY_KEY, PRECIPITATION, TEMP_MAX, TEMP_MIN, TEMPERATURES

# Thresholds for the yearly climate indices.
FROST_THRESHOLD_C = 0
SUMMER_THRESHOLD_C = 25
HEAVY_RAIN_THRESHOLD_MM = 10
DEGREE_DAY_BASE_C = 18

# Record kind -> (metric, sign), where the sign is 1 for record highs and -1 for record lows.
RECORD_KINDS = {
    "heat": (TEMP_MAX, 1),
    "cold": (TEMP_MIN, -1),
    "precipitation": (PRECIPITATION, 1),
}


def _repartition_by_location(daily_df: DataFrame) -> DataFrame:
    """Repartition by location, sized by row count. A stored table is counted from its Parquet footers."""
    return daily_df.repartition(
        target_task_count(daily_df.sparkSession, daily_df.count()), "location"
    )


def rolling_weather(daily_df: DataFrame) -> DataFrame:
    """Compute rolling means and sums. Windows span calendar days, so gaps do not extend them."""
    location_window = daily_window("location")
    week_window = location_window.rangeBetween(-6, 0)
    temp_max = col(TEMP_MAX)
    return _repartition_by_location(daily_df).select(
        "date",
        "location",
        avg(temp_max).over(week_window).alias("temp_max_7d_c"),
        count(temp_max).over(week_window).cast("int").alias("temp_days_7d"),
        F.sum(PRECIPITATION)
        .over(location_window.rangeBetween(-29, 0))
        .alias("precipitation_30d_mm"),
        F.sum(PRECIPITATION)
        .over(daily_window("location", year("date")))
        .alias("precipitation_ytd_mm"),
        (temp_max - on_adjacent_day(temp_max, -1, "location")).alias(
            "temp_max_change_c"
        ),
    )


def heat_waves(
    daily_df: DataFrame, percentile: int = 90, min_days: int = 3
) -> DataFrame:
    """Find runs of days whose maximum exceeds the given percentile of the location's daily maxima."""
    rank_window = Window.partitionBy("location").orderBy(TEMP_MAX)
    all_days_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cooler_day_count = rank().over(rank_window) - 1
    hot_days_df = (
        _repartition_by_location(daily_df)
        .dropna(subset=TEMP_MAX)
        .withColumn(
            "hot",
            cooler_day_count * 100 >= count("*").over(all_days_window) * percentile,
        )
        .withColumn(
            "threshold", F.max(when(~col("hot"), col(TEMP_MAX))).over(all_days_window)
        )
        .where("hot")
    )
    return consecutive_runs(
        hot_days_df,
        ["location"],
        threshold_c=F.max("threshold"),
        peak_c=F.max(TEMP_MAX),
        peak_date=min_by("date", struct(-col(TEMP_MAX), "date")),
    ).where(col("day_count") >= min_days)


def dry_and_wet_spells(daily_df: DataFrame) -> DataFrame:
    """Find runs of ``dry`` or ``wet`` days. ``is_closed`` means both adjacent days have precipitation data."""
    kind = when(col(PRECIPITATION) > 0, "wet").otherwise("dry")
    observed_df = (
        _repartition_by_location(daily_df)
        .dropna(subset=PRECIPITATION)
        .withColumn("kind", kind)
    )
    spells_df = consecutive_runs(
        observed_df, ["location", "kind"], total=F.sum(PRECIPITATION)
    )
    spell_window = daily_window("location", day="start_date")
    has_previous_day = (
        lag("end_date").over(spell_window).eqNullSafe(date_sub("start_date", 1))
    )
    has_next_day = (
        lead("start_date").over(spell_window).eqNullSafe(date_add("end_date", 1))
    )
    return spells_df.select(
        "location",
        "start_date",
        "end_date",
        "kind",
        "day_count",
        col("total").alias("total_precipitation_mm"),
        (has_previous_day & has_next_day).alias("is_closed"),
    )


def record_days(daily_df: DataFrame, min_earlier_values: int = 365) -> DataFrame:
    """Find each location's record-breaking days, requiring ``min_earlier_values`` prior readings."""
    history_window = daily_window("location").rowsBetween(Window.unboundedPreceding, -1)
    record_candidates = [
        struct(
            lit(kind).alias("kind"),
            col(metric).alias("value"),
            (sign * col(metric) > F.max(sign * col(metric)).over(history_window)).alias(
                "beats_all"
            ),
            count(metric).over(history_window).alias("earlier_values"),
        )
        for kind, (metric, sign) in RECORD_KINDS.items()
    ]
    is_first_value = isnotnull("value") & (col("earlier_values") == 0)
    record_window = daily_window("location", "kind")
    return (
        _repartition_by_location(daily_df)
        .select(*DAY_KEY, array(*record_candidates).alias("contests"))
        .select(*DAY_KEY, inline("contests"))
        .where(col("beats_all") | is_first_value)
        .withColumn("previous_record", lag("value").over(record_window))
        .withColumn("previous_date", lag("date").over(record_window))
        .where(col("earlier_values") >= min_earlier_values)
        .select("location", "kind", "date", "value", "previous_record", "previous_date")
    )


def compute_yearly_indices(daily_df: DataFrame) -> DataFrame:
    """Compute yearly frost, summer and heavy-rain days, degree days and maximum 5-day precipitation."""
    five_day_window = daily_window("location", "year").rangeBetween(-4, 0)
    is_complete_window = count(PRECIPITATION).over(five_day_window) == 5
    degrees_above_base = (col(TEMP_MAX) + col(TEMP_MIN)) / 2 - DEGREE_DAY_BASE_C
    return (
        _repartition_by_location(daily_df)
        .withColumn("year", year("date"))
        .withColumn(
            "five_day_total",
            when(is_complete_window, F.sum(PRECIPITATION).over(five_day_window)),
        )
        .groupBy("location", "year")
        .agg(
            count("*").alias("days_observed"),
            count_if(col(TEMP_MIN) < FROST_THRESHOLD_C).alias("frost_days"),
            count_if(col(TEMP_MAX) > SUMMER_THRESHOLD_C).alias("summer_days"),
            count_if(col(PRECIPITATION) >= HEAVY_RAIN_THRESHOLD_MM).alias(
                "heavy_rain_days"
            ),
            F.sum((F.abs(degrees_above_base) - degrees_above_base) / 2).alias(
                "heating_degree_days"
            ),
            F.sum((F.abs(degrees_above_base) + degrees_above_base) / 2).alias(
                "cooling_degree_days"
            ),
            F.max("five_day_total").alias("max_5day_precipitation_mm"),
        )
    )


def interpolate_gaps(daily_df: DataFrame, max_span_days: int = 8) -> DataFrame:
    """Linearly interpolate missing temperatures between readings at most ``max_span_days`` apart."""
    history_window = daily_window("location").rowsBetween(Window.unboundedPreceding, -1)
    gap_bounds = [
        struct(
            lit(metric).alias("metric"),
            last(metric, ignorenulls=True).over(history_window).alias("before"),
            F.max(when(isnotnull(metric), col("date")))
            .over(history_window)
            .alias("before_date"),
            col(metric).alias("after"),
            col("date").alias("after_date"),
        )
        for metric in TEMPERATURES
    ]
    span_days = datediff("after_date", "before_date")
    interpolated = (
        col("before") + (col("after") - col("before")) * col("offset") / span_days
    )
    return (
        _repartition_by_location(daily_df)
        .select("location", array(*gap_bounds).alias("steps"))
        .select("location", inline("steps"))
        .where(isnotnull("after") & span_days.between(2, max_span_days))
        .withColumn("offset", explode(sequence(lit(1), span_days - 1)))
        .select(
            "location",
            "metric",
            date_add("before_date", col("offset")).alias("date"),
            interpolated.alias("value"),
            "before_date",
            "after_date",
        )
    )


def stuck_readings(daily_df: DataFrame, min_days: int = 4) -> DataFrame:
    """Find runs of days on which a location's minimum and maximum temperatures did not change."""
    is_repeat = equals_previous_day(TEMPERATURES, "location")
    repeats_df = (
        _repartition_by_location(daily_df)
        .withColumn("repeats", is_repeat)
        .where("repeats")
    )
    runs_df = consecutive_runs(
        repeats_df, ["location"], **{name: F.max(name) for name in TEMPERATURES}
    )
    first_day_adjustments = {
        "start_date": date_sub("start_date", 1),
        "day_count": col("day_count") + 1,
    }
    return runs_df.withColumns(first_day_adjustments).where(
        col("day_count") >= min_days
    )
