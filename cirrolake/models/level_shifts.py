"""Detect and correct persistent temperature level shifts, such as those caused by moving a sensor.

Weather and seasonality cancel out in the difference between two nearby locations, so a shift at
either one appears as a change point in that series. A shift is attributed to a location when it
appears against most of its neighbours. This is pairwise homogenisation (Menne and Williams, 2009)
with a moving-window test.

Detection runs on ten-day means, a tenth of the rows. Only the few locations with a change point
are then compared at daily resolution to estimate its date and magnitude.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    min_by,
    pmod,
    signum,
    size,
    struct,
    unix_date,
    when,
)

from cirrolake.functions.values import median_of_sorted, evaluate_once, sorted_non_null
from cirrolake.models.witnesses import (
    NEIGHBOUR_COLUMNS,
    select_reference_neighbours,
    with_neighbour_values,
)
from cirrolake.operators.runs import daily_window, mean_between
from cirrolake.schemas import DAY_KEY, TEMP_MAX, TEMP_MIN, TEMPERATURES
from cirrolake.sources.scratch import materialize, replace_materialized

BLOCK_DAYS = 10
MIN_DAYS_PER_BLOCK = 7

# Number of blocks on each side of a change point used to measure the shift.
SHORT_WINDOW_BLOCKS = 6
MIN_SHORT_WINDOW_BLOCKS = 3

# The shift must also hold over up to a year on each side, to rule out seasonal differences between sites.
LONG_WINDOW_BLOCKS = 36
MIN_LONG_WINDOW_BLOCKS = 12

MIN_SHIFT_C = 1.0
MIN_AGREEING_NEIGHBOURS = 2

# Daily values more than this far beyond either level are treated as spikes and clipped to this limit.
_SPIKE_THRESHOLD_C = 3.0

_NEIGHBOUR_MEAN_COLUMNS = {"mean_c": NEIGHBOUR_COLUMNS}


class LevelShifts(NamedTuple):
    """Detected level shifts (``jumps``) and the locations with enough data to test (``tested``).

    Each shift has a ``location``, start ``date``, magnitude ``shift_c``, and the number of
    neighbours compared and in agreement.
    """

    jumps: DataFrame
    tested: DataFrame


def find_level_shifts(daily: DataFrame, locations: DataFrame) -> LevelShifts:
    """Detect level shifts at locations with about eight months or more of overlap with two neighbours.

    Locations with fewer neighbours are skipped, since a shift between two series could belong to
    either. Shifts within four months of either end of a series are indistinguishable from
    seasonality and are not reported. Shifts less than two months apart are reported as one.
    """
    daily_means = daily.select(
        *DAY_KEY, ((col(TEMP_MAX) + col(TEMP_MIN)) / 2).alias("mean_c")
    ).dropna()
    blocks = materialize(_compute_block_means(daily_means))
    neighbours = select_reference_neighbours(blocks, locations)
    comparisons = materialize(
        _compare_with_neighbours(
            with_neighbour_values(blocks, _NEIGHBOUR_MEAN_COLUMNS, neighbours)
        )
    )
    change_points = materialize(_detect_change_points(comparisons))
    surrounding_days = materialize(
        _days_around_change_points(change_points, daily_means, neighbours)
    )
    days_with_neighbours = with_neighbour_values(
        surrounding_days,
        _NEIGHBOUR_MEAN_COLUMNS,
        neighbours.join(change_points, "location", "left_semi"),
    )
    return LevelShifts(
        materialize(_refine_change_points(change_points, days_with_neighbours)),
        replace_materialized(comparisons, comparisons.select("location").distinct()),
    )


def correct_level_shifts(daily: DataFrame, shifts: LevelShifts) -> DataFrame:
    """Adjust both temperatures in every reading to the initial level of the location's series.

    ``shift_c`` is the cumulative shift to date, and ``shifted_since`` is the date of the latest shift.
    For locations that could not be tested, ``is_tested`` is false, ``shift_c`` is null rather than
    0, and the temperatures are unchanged.
    """
    location_window = daily_window("location")
    shift_intervals = shifts.jumps.select(
        col("location").alias("shifted_location"),
        col("date").alias("shifted_since"),
        lead("date").over(location_window).alias("until"),
        F.round(F.sum("shift_c").over(location_window), 2).alias("shift_c"),
    )
    in_interval = (
        (col("location") == col("shifted_location"))
        & (col("date") >= col("shifted_since"))
        & (isnull("until") | (col("date") < col("until")))
    )
    shift = coalesce("shift_c", lit(0.0))
    return (
        daily.join(shifts.tested.withColumn("is_tested", lit(True)), "location", "left")
        .join(shift_intervals, in_interval, "left")
        .select(
            "date",
            "location",
            *TEMPERATURES,
            isnotnull("is_tested").alias("is_tested"),
            "shifted_since",
            when(col("is_tested"), shift).alias("shift_c"),
            *[(col(name) - shift).alias(f"corrected_{name}") for name in TEMPERATURES],
        )
    )


def _compute_block_means(daily_means: DataFrame) -> DataFrame:
    """Return the mean of each block with enough days, keyed by location and block start date."""
    block_start = date_sub("date", pmod(unix_date("date"), lit(BLOCK_DAYS)))
    has_enough_days = count("*") >= MIN_DAYS_PER_BLOCK
    blocks = daily_means.groupBy("location", block_start.alias("date"))
    return blocks.agg(when(has_enough_days, avg("mean_c")).alias("mean_c")).dropna()


def _levels(start_offset: int, end_offset: int, min_blocks: int) -> Column:
    """Return the mean difference from each neighbour over a window relative to the current block."""
    bounds = [
        daily_window("location").rowsBetween(Window.unboundedPreceding, end)
        for end in (start_offset - 1, end_offset)
    ]
    return struct(
        *[
            mean_between(col(name), *bounds, min_blocks).alias(name)
            for name in NEIGHBOUR_COLUMNS
        ]
    )


def _compare_with_neighbours(blocks: DataFrame) -> DataFrame:
    """Return testable blocks with per-neighbour shifts over the short (``near``) and long (``lasting``) windows."""

    def sorted_shifts(prefix: str) -> Column:
        before = col(f"{prefix}_before")
        after = col(f"{prefix}_after")
        return evaluate_once(
            sorted_non_null(*[after[name] - before[name] for name in NEIGHBOUR_COLUMNS])
        )

    centred_window = daily_window("location").rowsBetween(
        -SHORT_WINDOW_BLOCKS, SHORT_WINDOW_BLOCKS - 1
    )
    differences = blocks.withColumns(
        {name: col("mean_c") - col(name) for name in NEIGHBOUR_COLUMNS}
    )
    levels = differences.select(
        *DAY_KEY,
        _levels(-SHORT_WINDOW_BLOCKS, -1, MIN_SHORT_WINDOW_BLOCKS).alias("near_before"),
        _levels(0, SHORT_WINDOW_BLOCKS - 1, MIN_SHORT_WINDOW_BLOCKS).alias(
            "near_after"
        ),
        _levels(-LONG_WINDOW_BLOCKS, -1, MIN_LONG_WINDOW_BLOCKS).alias(
            "lasting_before"
        ),
        _levels(0, LONG_WINDOW_BLOCKS - 1, MIN_LONG_WINDOW_BLOCKS).alias(
            "lasting_after"
        ),
        F.min("date").over(centred_window).alias("first_day"),
        date_add(F.max("date").over(centred_window), BLOCK_DAYS - 1).alias("last_day"),
    )
    shifts = levels.withColumn("near", sorted_shifts("near")).withColumn(
        "lasting", sorted_shifts("lasting")
    )
    testable = shifts.where(
        (size("near") >= MIN_AGREEING_NEIGHBOURS) & (size("lasting") > 0)
    )
    return testable.drop("lasting_before", "lasting_after")


def _detect_change_points(comparisons: DataFrame) -> DataFrame:
    """Return the blocks where a location shifts persistently relative to most of its neighbours."""
    direction = signum("step_c")
    agreeing_count = size(
        F.filter("near", lambda shift: shift * direction >= MIN_SHIFT_C)
    )
    rank_key = struct(F.abs("step_c"), "date")
    window_days = SHORT_WINDOW_BLOCKS * BLOCK_DAYS
    local_max = F.max(rank_key).over(
        daily_window("location").rangeBetween(-window_days, window_days)
    )
    return (
        comparisons.withColumn("step_c", median_of_sorted("near"))
        .where(F.abs("step_c") >= MIN_SHIFT_C)
        .where(median_of_sorted("lasting") * direction >= F.abs("step_c") / 2)
        .withColumns({"witness_count": size("near"), "agreeing_count": agreeing_count})
        .where(col("agreeing_count") >= MIN_AGREEING_NEIGHBOURS)
        .where(2 * col("agreeing_count") > col("witness_count"))
        .withColumn("is_peak", rank_key == local_max)
        .where("is_peak")
        .withColumnRenamed("date", "block")
    )


def _days_around_change_points(
    change_points: DataFrame, daily_means: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Return the daily rows around each change point, for its location and that location's neighbours."""
    location_col = explode(array("location", "neighbour")).alias("place")
    date_ranges = change_points.join(neighbours, "location").select(
        location_col, "first_day", "last_day"
    )
    in_range = col("date").between(col("first_day"), col("last_day"))
    return daily_means.join(
        materialize(date_ranges.distinct()),
        (col("location") == col("place")) & in_range,
        "left_semi",
    )


def _refine_change_points(
    change_points: DataFrame, daily_means: DataFrame
) -> DataFrame:
    """Estimate the exact date and magnitude of each change point.

    A day's ``offset`` is its difference from the neighbours, centred on the midpoint of the two
    levels. The cumulative sum (CUSUM) of the offsets therefore has its extremum on the shift date.
    """
    offsets = [
        col("mean_c")
        - col(name)
        - (col("near_before")[name] + col("near_after")[name]) / 2
        for name in NEIGHBOUR_COLUMNS
    ]
    clip_limit = F.abs("step_c") / 2 + _SPIKE_THRESHOLD_C
    preceding_window = daily_window("location", "block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_totals = struct(
        "date",
        F.sum("offset").over(preceding_window).alias("total"),
        count("offset").over(preceding_window).alias("days"),
    )
    extremum = min_by("so_far", col("so_far.total") * signum("step_c"))
    mean_before = extremum["total"] / extremum["days"]
    mean_after = (F.sum("offset") - extremum["total"]) / (
        count("offset") - extremum["days"]
    )
    return (
        daily_means.join(change_points, "location")
        .where(col("date").between(col("first_day"), col("last_day")))
        .withColumn("offsets", evaluate_once(sorted_non_null(*offsets)))
        .where(size("offsets") > 0)
        .withColumn(
            "offset",
            least(greatest(median_of_sorted("offsets"), -clip_limit), clip_limit),
        )
        .withColumn("so_far", running_totals)
        .groupBy("location", "block", "witness_count", "agreeing_count")
        .agg(
            extremum["date"].alias("date"),
            F.round(mean_after - mean_before, 2).alias("shift_c"),
        )
        .where(F.abs("shift_c") >= MIN_SHIFT_C)
        .select(*DAY_KEY, "shift_c", "witness_count", "agreeing_count")
    )
