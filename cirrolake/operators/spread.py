"""Parallelism tuning for input that is small on disk but CPU- or memory-intensive per row."""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from cirrolake.session import estimate_size_bytes, overridden

# Spark's default minimum split size for a scan task.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024

# Target rows per sort or aggregation task. A few bytes on disk can expand to hundreds in memory.
ROWS_PER_TASK = 1_000_000


def spread(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition across all cores if the scan would use fewer; leave larger or streaming input unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or estimate_size_bytes(df) >= cores * _MIN_SPLIT_BYTES:
        return df
    return df.repartition(cores, *partition_cols)


def target_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses all cores and limits each task to about ``ROWS_PER_TASK`` rows."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_TASK)
    )


def scoped_parallelism(df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily set scan and shuffle parallelism to the :func:`target_task_count` for ``df``.

    Useful for aggregations, where ``repartition`` would shuffle the rows before partial aggregation.
    """
    num_tasks = str(target_task_count(df.sparkSession, df.count()))
    settings = {
        "spark.sql.files.minPartitionNum": num_tasks,
        "spark.sql.shuffle.partitions": num_tasks,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return overridden(df.sparkSession, settings)
