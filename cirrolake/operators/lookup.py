"""Lookup joins that handle key skew by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    expr,
    get,
    greatest,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from cirrolake.session import (
    get_broadcast_threshold,
    estimate_size_bytes,
    get_shuffle_partitions,
)

STREAM_SALTS = 16

# Keys are counted in hash buckets, several per shuffle partition, so that salting fills partitions evenly.
_BUCKETS_PER_PARTITION = 8
_FEWEST_SLOTS, _MOST_SLOTS = 256, 1 << 16
_MIN_ROWS_PER_SALT = 64
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is known to fit within the session's broadcast threshold."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    demand: str | None = None,
) -> DataFrame:
    """Compute ``df.join(lookup, on, how)`` without sending all rows of a hot key to one task.

    A lookup table within the session's broadcast threshold is broadcast, so ``df`` is not shuffled.
    A larger one uses a salted join. Each key's salt count scales with its frequency, and replication
    grows a lookup table with unique keys by at most 50%, regardless of its size. Key frequencies
    come from counting ``df``, unless ``demand`` names a lookup column with precomputed counts.
    A stream cannot be counted in advance, so all of its keys get a small, fixed number of salts.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"a lookup join is one of {_JOIN_TYPES}, not {how!r}")
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(on), how)
    if df.isStreaming:
        num_salts = lit(STREAM_SALTS)
    else:
        key_hash = xxhash64(
            *(col(name).try_cast(df.schema[name].dataType) for name in on)
        )
        num_salts = (
            _salt_count(lookup, key_hash, col(demand))
            if demand
            else _salt_count(df, key_hash, lit(1))
        )
    salted = df.withColumn("_salt", pmod(_row_hash(df), num_salts))
    replicated = lookup.withColumn("_salt", num_salts).withColumn(
        "_salt", expr("explode(sequence(0, _salt - 1))")
    )
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def with_salt(df: DataFrame, on: Sequence[str], salt_col: str) -> DataFrame:
    """Add a salt column that spreads each hot key over many values and is 0 for nearly all other keys."""
    return df.withColumn(salt_col, pmod(_row_hash(df), salts_per_key(df, on)))


def salts_per_key(df: DataFrame, on: Sequence[str]) -> Column:
    """Return the number of salts that :func:`with_salt` uses for each row's key."""
    return _salt_count(df, xxhash64(*on), lit(1))


def _salt_count(df: DataFrame, key_hash: Column, weight: Column) -> Column:
    """Return a key's salt count: roughly its hash bucket's size divided by twice the average bucket size."""
    spark = df.sparkSession
    num_buckets = min(
        max(_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark), _FEWEST_SLOTS),
        _MOST_SLOTS,
    )
    bucket = pmod(key_hash, lit(num_buckets)).cast("int")
    all_buckets = spark.range(0, num_buckets, 1, 1).select("id", lit(0))
    bucket_sizes = (
        df.select(bucket.alias("slot"), weight.alias("rows"))
        .union(all_buckets)
        .groupBy("slot")
        .agg(F.sum("rows").alias("rows"))
        .agg(
            sort_array(collect_list(struct("slot", "rows")))["rows"].alias("sizes"),
            greatest(2 * avg("rows"), lit(_MIN_ROWS_PER_SALT)).alias("per_salt"),
        )
    )
    salt_counts = transform(
        "sizes", lambda size: (size / col("per_salt")).cast("int") + 1
    )
    return get(bucket_sizes.select(salt_counts).scalar(), bucket)


def _row_hash(df: DataFrame) -> Column:
    """Hash row content and partition ID, which spreads exact duplicates and is stable across task retries."""
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.hash(spark_partition_id(), *hashable_cols)
