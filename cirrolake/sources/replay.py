"""Replay historical data as a stream, so that a job can be backfilled through its streaming input."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cirrolake.session import estimate_size_bytes
from cirrolake.sources import landing
from cirrolake.sources.datasets import read_table, table_path
from cirrolake.sources.folders import Folder
from cirrolake.sources.scratch import new_scratch_folder

DEFAULT_NUM_BATCHES = 3
_MIN_FILE_BYTES = 1 << 19
_MAX_FILE_BYTES = 1 << 27


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder, regardless of file age."""
    reader = spark.readStream.schema(schema)
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(path)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream an exported table, unchanged, in multiple micro-batches.

    A table with enough files is streamed in place; otherwise it is first split into more files.
    """
    df = read_table(spark, data_dir, name)
    folder = Folder(spark, table_path(data_dir, name))
    if _count_parquet_files(folder) < num_batches:
        folder = _split_into_files(df, num_batches)
    return stream_parquet(
        spark,
        folder.path,
        df.schema,
        _files_per_batch(_count_parquet_files(folder), num_batches),
    )


def replay_landing(
    lines: DataFrame, landing_path: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Restore archived lines to a landing folder and stream them back, file by file."""
    num_files = landing.write_lines(lines, landing_path)
    return landing.stream_lines(
        lines.sparkSession, landing_path, _files_per_batch(num_files, num_batches)
    )


def _split_into_files(df: DataFrame, num_batches: int) -> Folder:
    """Write ``df`` as multiple files in a scratch folder, using ``maxRecordsPerFile`` to avoid a shuffle."""
    spark = df.sparkSession
    batch_bytes = estimate_size_bytes(df) / num_batches
    parallelism = min(
        spark.sparkContext.defaultParallelism, batch_bytes / _MIN_FILE_BYTES
    )
    num_files = num_batches * math.ceil(
        max(batch_bytes / _MAX_FILE_BYTES, parallelism, 1)
    )
    folder = new_scratch_folder(spark, "arrivals")
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_files)).parquet(
        folder.path
    )
    return folder


def _count_parquet_files(folder: Folder) -> int:
    return sum(name.endswith(".parquet") for name in folder.names())


def _files_per_batch(num_files: int, num_batches: int) -> int:
    return max(math.ceil(num_files / num_batches), 1)
