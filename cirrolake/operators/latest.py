"""Top-N selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows for each key, numbered from 1 in ``rank_col``.

    Spark applies the limit within each input partition before the shuffle (``WindowGroupLimit``),
    so even a hot key shuffles at most ``limit`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= limit)


def latest_per_key(
    df: DataFrame, key: Sequence[str], newest_first: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row for each key. The result is deterministic only if tied rows are identical."""
    return top_per_key(df, key, newest_first, 1, "_position").drop("_position")


def descending(*columns: str) -> list[Column]:
    """Return descending sort expressions with nulls last."""
    return [desc_nulls_last(column) for column in columns]
