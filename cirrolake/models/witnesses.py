"""Reference neighbours: nearby locations with similar weather but independent sensor faults."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cirrolake.operators.lookup import lookup_join
from cirrolake.operators.nearest import nearest_neighbours
from cirrolake.schemas import DAY_KEY
from cirrolake.sources.scratch import materialize

NEIGHBOUR_COLUMNS = [f"witness_{position}" for position in range(1, 6)]
MAX_NEIGHBOUR_DISTANCE_KM = 300.0


def select_reference_neighbours(daily: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each location's nearest neighbours with readings, as ``position`` and ``neighbour``."""
    reporting_locations = locations.join(
        daily.select("location").distinct(), "location", "left_semi"
    )
    nearest = nearest_neighbours(
        materialize(reporting_locations), "location", len(NEIGHBOUR_COLUMNS)
    )
    return materialize(
        nearest.where(col("distance_km") <= MAX_NEIGHBOUR_DISTANCE_KM).drop(
            "distance_km"
        )
    )


def with_neighbour_values(
    df: DataFrame, column_mapping: Mapping[str, Sequence[str]], neighbours: DataFrame
) -> DataFrame:
    """Add columns holding each neighbour's values for the same date.

    ``column_mapping`` maps each source column to its output columns, one per neighbour position.
    For a given location, an output column always refers to the same neighbour, and is null if that
    neighbour or its value is missing. The result is partitioned by location, ready for
    per-location window functions.
    """
    passthrough_cols = df.drop(*DAY_KEY).columns
    aliased_cols = [
        col(source_col).alias(f"seen_{source_col}") for source_col in column_mapping
    ]
    readings = df.dropna("all", subset=[*column_mapping]).select(
        col("location").alias("neighbour"), "date", *aliased_cols
    )
    neighbour_readings = lookup_join(readings, neighbours, ["neighbour"]).drop(
        "neighbour"
    )
    pivot_cols = [
        F.max(when(col("position") == position, col(f"seen_{source_col}"))).alias(name)
        for source_col, output_cols in column_mapping.items()
        for position, name in enumerate(output_cols, 1)
    ]
    return (
        df.withColumn("position", lit(0))
        .unionByName(neighbour_readings, allowMissingColumns=True)
        .repartition("location")
        .groupBy(*DAY_KEY)
        .agg(
            F.min("position").alias("position"),
            *[F.max(name).alias(name) for name in passthrough_cols],
            *pivot_cols,
        )
        .where(col("position") == 0)
        .drop("position")
    )
