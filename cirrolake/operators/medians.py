"""Exact medians over heavily overlapping groups, without shuffling a copy of each value per group.

Each *area* is a union of *patches*. Areas are grouped into *tiles* of 64 consecutive IDs, and an
area's offset in its tile is stored in ``seat``. A patch is shuffled once per tile, with a bitmask of
the areas that include it, and is exploded to those areas only after the shuffle. Assigning nearby IDs
to overlapping areas therefore eliminates most of the shuffle volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    explode,
    expr,
    getbit,
    least,
    lit,
    sequence,
    when,
)

from cirrolake.operators.lookup import lookup_join
from cirrolake.operators.spread import target_task_count
from cirrolake.sources.scratch import materialize

_SEATS = 64
_MIDDLE_VALUE_COLUMNS = ("first", "second", "third")


def middle_values(value_counts: DataFrame, area_patches: DataFrame) -> DataFrame:
    """Return the value count and three middle values for each ``area`` and ``date``.

    The count is in ``values``; the middle values are those at rank ``values DIV 2`` and the next two.
    ``value_counts`` has the ``count`` of each ``patch``, ``date`` and ``value``. ``area_patches`` maps
    each ``area``, a non-negative ID, to its patches. Days with a single value are excluded.

    Ranks are running sums of the counts over a sorted window, which can spill to disk, so a dense
    area may have any number of distinct values. Tasks are sized by the exploded row count, which
    can be 64 times the row count that Spark sees in the shuffle.
    """
    tile = expr(f"area DIV {_SEATS}").alias("tile")
    area_mask = bit_or(expr(f"shiftleft(1L, CAST(area % {_SEATS} AS INT))")).alias(
        "seats"
    )
    area_day_key = ["tile", "date", "seat"]
    running_window = (
        Window.partitionBy(*area_day_key)
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    mid_rank = expr("values DIV 2")
    last_rank = col("last_rank")
    middle_aggs = [
        F.min(
            when(last_rank >= least(mid_rank + offset, "values"), col("value"))
        ).alias(name)
        for offset, name in enumerate(_MIDDLE_VALUE_COLUMNS)
    ]
    value_counts = materialize(value_counts)
    masks = materialize(area_patches.groupBy(tile, "patch").agg(area_mask))
    patch_sizes = value_counts.groupBy("patch").count().join(masks, "patch")
    exploded_count = (
        patch_sizes.agg(F.sum(col("count") * bit_count("seats"))).first()[0] or 0
    )
    return (
        lookup_join(value_counts, masks, ["patch"])
        .repartition(
            target_task_count(value_counts.sparkSession, exploded_count), "tile", "date"
        )
        .withColumn("seat", explode(sequence(lit(0), lit(_SEATS - 1))))
        .where(getbit("seats", "seat") == 1)
        .groupBy(*area_day_key, "value")
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "last_rank": F.sum("count").over(running_window),
                "values": F.sum("count").over(full_window),
            }
        )
        .where(
            (mid_rank > 0)
            & (last_rank >= mid_rank)
            & (last_rank - col("count") < mid_rank + 2)
        )
        .groupBy(*area_day_key, "values")
        .agg(*middle_aggs)
        .select(
            (col("tile") * _SEATS + col("seat")).alias("area"),
            "date",
            "values",
            *_MIDDLE_VALUE_COLUMNS,
        )
    )


def leave_one_out_median(excluded_value: Column) -> Column:
    """Return an area's median without ``excluded_value``, from a :func:`middle_values` row that counts it."""
    first, second, third = map(col, _MIDDLE_VALUE_COLUMNS)
    lower = when(first < excluded_value, first).otherwise(second)
    upper = when(second < excluded_value, second).otherwise(third)
    return when(col("values") % 2 == 0, lower).otherwise((lower + upper) / 2)
