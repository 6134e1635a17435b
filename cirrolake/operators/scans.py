"""Running aggregates (prefix scans) over groups that may be too large for one task.

A window function sends an entire group to one task. These functions instead range-partition the rows,
scan each partition independently, and combine the result with the totals of preceding partitions.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, spark_partition_id

from cirrolake.sources.scratch import materialize


def with_row_number(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Number each key's rows from 1. ``order_by`` should have no ties within a key."""
    return with_running_sums(df, key, order_by, {output_col: lit(1)})


def with_running_sums(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a per-key running sum, including the current row, for each named value. Values must be non-null."""
    sums = [
        col(f"_within_{name}") + coalesce(f"_carried_{name}", lit(0)) for name in values
    ]
    return (
        _prefix_scan(df, key, order_by, values, F.sum)
        .select(*df.columns, *sums)
        .toDF(*df.columns, *values)
    )


def with_running_min(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    value_col: str,
    name: str,
) -> DataFrame:
    """Add the per-key running minimum of ``value_col``, including the current row, as column ``name``."""
    minimum = least(f"_within_{name}", f"_carried_{name}")
    return _prefix_scan(df, key, order_by, {name: col(value_col)}, F.min).select(
        *df.columns, minimum.alias(name)
    )


def _prefix_scan(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
) -> DataFrame:
    """Add each value's running aggregate ``_within`` its partition and the one ``_carried`` from prior partitions."""
    # Range bounds are sampled, so materialize to ensure both uses see the same partition IDs.
    partitioned = materialize(
        df.repartitionByRange(*key, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_key = [*key, "_slice"]
    preceding_window = (
        Window.partitionBy(*key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_cols = {
        f"_carried_{name}": aggregate(col(name)).over(preceding_window)
        for name in values
    }
    preceding_totals = (
        partitioned.groupBy(*partition_key)
        .agg(*[aggregate(value).alias(name) for name, value in values.items()])
        .withColumns(carry_cols)
        .drop(*values)
        .dropna("all", subset=list(carry_cols))
    )
    running_window = (
        Window.partitionBy(*partition_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = {
        f"_within_{name}": aggregate(value).over(running_window)
        for name, value in values.items()
    }
    return partitioned.withColumns(running_cols).join(
        preceding_totals, partition_key, "left"
    )
