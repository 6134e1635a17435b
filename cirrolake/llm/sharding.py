"""Contiguous, size-balanced sharding using global prefix sums of bytes. No Python runs on executors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    crc32,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    xxhash64,
)

from cirrolake.sources.scratch import materialize, pinned

_SORT_COLUMNS = ("doc_id", "size", "text_hash")


def _size_and_checksum_columns() -> list[Column]:
    content = coalesce("text", lit("")).cast("binary")
    return [
        (octet_length(content).cast("long") + 1).alias("size"),
        xxhash64("text").alias("text_hash"),
        crc32(content).alias("text_crc32"),
    ]


def build_shard_manifest(docs: DataFrame, num_shards: int) -> DataFrame:
    """Return each row's ``shard``, ``slot`` and ``byte_offset``, with its id, ``size`` and two checksums.

    A document's size is its UTF-8 length plus one separator byte. Documents are sorted by id (nulls
    first, ties broken by size and hash) into a single byte range, which is split into equal parts.
    Each document is assigned to the part containing its midpoint, so no shard deviates from the
    target size by more than the largest document. With fewer documents than shards, some shards are
    empty. Slots and offsets are zero-based within a shard, and each duplicate row gets its own slot.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    prefix_sums = _with_prefix_sums(
        docs.select("doc_id", *_size_and_checksum_columns())
    )
    # Use decimals because bytes * num_shards can overflow 64 bits.
    doubled_midpoint = (2 * col("bytes_before") + col("size")).cast("decimal(20, 0)")
    shard = call_function("div", doubled_midpoint * num_shards, 2 * col("total"))
    sharded = prefix_sums.withColumn("shard", shard.cast("int"))
    shard_starts = sharded.groupBy("shard").agg(
        F.min("rows_before").alias("first_row"),
        F.min("bytes_before").alias("first_byte"),
    )
    return sharded.join(broadcast(shard_starts), "shard").select(
        *_SORT_COLUMNS,
        "text_crc32",
        "shard",
        (col("rows_before") - col("first_row")).alias("slot"),
        (col("bytes_before") - col("first_byte")).alias("byte_offset"),
    )


def _with_prefix_sums(df: DataFrame) -> DataFrame:
    """Add the global exclusive prefix sums ``rows_before`` and ``bytes_before``, and the ``total`` bytes.

    Rows are range-partitioned and summed within each partition. Only the partition totals, one row
    each, are shuffled to a single task and then broadcast.
    """
    # Pin the input so range sampling does not rescan the texts, then materialize to fix the partition bounds.
    with pinned(df) as sizes:
        partitioned = materialize(
            sizes.repartitionByRange(*_SORT_COLUMNS).withColumn(
                "part", spark_partition_id()
            )
        )
    partition_totals = partitioned.groupBy("part").agg(
        count("*").alias("rows"), F.sum("size").alias("bytes")
    )
    running_window = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_offsets = partition_totals.select(
        "part",
        (F.sum("rows").over(running_window) - col("rows")).alias("base_rows"),
        (F.sum("bytes").over(running_window) - col("bytes")).alias("base_bytes"),
        F.sum("bytes").over(full_window).alias("total"),
    )
    partition_window = running_window.partitionBy("part").orderBy(*_SORT_COLUMNS)
    return partitioned.join(broadcast(partition_offsets), "part").withColumns(
        {
            "rows_before": col("base_rows") + count("*").over(partition_window) - 1,
            "bytes_before": col("base_bytes")
            + F.sum("size").over(partition_window)
            - col("size"),
        }
    )


def write_shards(
    docs: DataFrame, manifest: DataFrame, path: str, file_format: str = "parquet"
) -> None:
    """Write ``slot``, ``doc_id`` and ``text`` to a new directory, partitioned by shard.

    Multiple tasks can write to one shard. Its files contain consecutive slots in filename order.
    """
    join_key = struct(*_SORT_COLUMNS).alias("key")
    texts = (
        docs.select("doc_id", "text", *_size_and_checksum_columns())
        .select(join_key, "text")
        .distinct()
    )
    sharded = (
        manifest.select(join_key, "shard", "slot", "doc_id")
        .join(texts, "key")
        .drop("key")
    )
    sharded.orderBy("shard", "slot").write.partitionBy("shard").format(
        file_format
    ).save(path)
