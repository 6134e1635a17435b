"""Compare two keyed tables at the row or group level."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_xor,
    col,
    greatest,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)


def diff_by_key(
    left: DataFrame, right: DataFrame, key: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key in either table, with the comparison ``outcome``.

    The outcome is ``matched``, ``different``, ``only_left`` or ``only_right``. Only ``value_cols`` are
    compared, using null-safe equality. Keys must be unique and non-null on each side.
    """
    joined = left.select(*key, struct(*value_cols).alias("left")).join(
        right.select(*key, struct(*value_cols).alias("right")), list(key), "full"
    )
    outcome = (
        when(isnull("right"), "only_left")
        .when(isnull("left"), "only_right")
        .when(col("left") == col("right"), "matched")
        .otherwise("different")
    )
    return joined.select(*key, outcome.alias("outcome"))


def find_changed_groups(
    before: DataFrame,
    after: DataFrame,
    group_cols: Sequence[Column],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the groups whose rows differ in ``value_cols``.

    ``value_cols`` must uniquely identify the rows within a group on each side. Each group's 128-bit
    row digests are XORed, so identical rows cancel out. This avoids a join and shuffles one row per
    group rather than every row of both tables.
    """
    # Spark's hash skips nulls, so also hash a null indicator for each column.
    hash_inputs = [*value_cols, *map(isnull, value_cols)]
    digests = {
        f"_digest_{seed}": xxhash64(lit(seed), *hash_inputs) for seed in range(2)
    }
    old, new = (
        df.withColumns(digests).select(*group_cols, *digests) for df in (before, after)
    )
    differs = greatest(*[bit_xor(name) != 0 for name in digests])
    groups = (
        old.union(new)
        .groupBy(old.drop(*digests).columns)
        .agg(differs.alias("_differs"))
    )
    return groups.where("_differs").drop("_differs")
