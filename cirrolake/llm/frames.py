"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    xxhash64,
)
from pyspark.sql.types import StructType

from cirrolake.llm.words import (
    SLICE_BYTES,
    to_list_array,
    as_numpy,
    slice_bounds,
    slice_batches,
)
from cirrolake.session import get_broadcast_threshold, estimate_size_bytes

Batches = Iterator[pa.RecordBatch]

# Broadcast annotations up to this size on disk, since the alternative shuffles every document's text.
MAX_ANNOTATION_BROADCAST_BYTES = 16 * 1024 * 1024

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_VALUES_PER_BLOCK = 8192


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name, appending underscores until it is unique in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def row_key() -> Column:
    """Return a hash key that distinguishes documents even with null or equal ids. Duplicate rows share a key."""
    return xxhash64("doc_id", "text")


def nondeterministic_arrow_udf(func: Callable, schema: str) -> Callable[..., Column]:
    """Create an Arrow UDF marked nondeterministic so that it is evaluated once per row.

    Spark inlines a deterministic expression into every filter on its result, which would process each
    text twice, in two concurrent Python workers.
    """
    return arrow_udf(func, schema).asNondeterministic()


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``SLICE_BYTES``, unless the session already configures a size.

    The default limit is sixteen times larger, and several copies of each batch are held off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, SLICE_BYTES)


@contextmanager
def _task_memory_scope() -> Iterator[None]:
    """Release unused memory when a task ends, since the Python worker is reused for other tasks.

    Within the scope, Arrow shares the system allocator with NumPy, so each reuses what the other frees.
    """
    original_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(original_pool)
        original_pool.release_unused()
        system_pool.release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` while limiting Python worker memory usage."""

    def map_partition(batches: Batches) -> Batches:
        with _task_memory_scope():
            yield from func(batches)

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


def with_text_metrics(
    docs: DataFrame,
    metrics_func: Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``metrics_func`` independently to each slice of texts."""

    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _task_memory_scope():
            for texts in batches:
                for bounds in slice_bounds(texts, slice_bytes):
                    yield pa.record_batch(
                        dict(metrics_func(texts[bounds]))
                    ).to_struct_array()

    _limit_arrow_batch_size(docs.sparkSession)
    struct_col = unique_column_name(docs, "measures")
    fields = {name: col(struct_col)[name] for name in StructType.fromDDL(schema).names}
    metrics = nondeterministic_arrow_udf(compute_metrics, schema)(
        coalesce("text", lit(""))
    )
    return docs.withColumn(struct_col, metrics).withColumns(fields).drop(struct_col)


def with_annotation(
    docs: DataFrame, join_key: Column, annotations: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``annotations``, a materialized (key, value) table with unique keys, to add ``output_col``.

    Small tables are broadcast to avoid shuffling the text. Larger ones use a shuffle join, which is
    not skewed because each key identifies one document.
    """
    key_col = unique_column_name(docs, f"{output_col}_key")
    annotations = annotations.toDF(key_col, output_col)
    if (
        get_broadcast_threshold(docs.sparkSession) >= 0
        and estimate_size_bytes(annotations) <= MAX_ANNOTATION_BROADCAST_BYTES
    ):
        annotations = broadcast(annotations)
    return docs.join(annotations, join_key == col(key_col), "left").drop(key_col)


def sample_documents(docs: DataFrame, eligible: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` of the ``eligible`` rows by ``doc_id`` hash and add their text."""
    uniform_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    # Prefilter with a generous margin. Otherwise every partition would send its top rows to a single task.
    prefiltered = eligible.where(uniform_hash * eligible.count() <= 2 * max_rows + 100)
    sampled = prefiltered.orderBy(uniform_hash, "doc_id").limit(max_rows)
    joined = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    return joined.groupBy(*eligible.columns).agg(
        F.max(coalesce("text", lit(""))).alias("text")
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents, returning ``doc_id``, ``label`` (0 or 1) and ``text``.

    Null labels are ignored. Multiple labels for a document are resolved by majority vote, with 1 on a tie.
    """
    votes = labels.where(col(label_col).isNotNull()).groupBy("doc_id")
    majority_labels = votes.agg(
        (avg(col(label_col).cast("int")) >= 0.5).cast("int").alias("label")
    )
    return sample_documents(
        docs,
        majority_labels.join(docs.select("doc_id"), "doc_id", "left_semi"),
        max_rows,
    )


def collect_features(
    sample: DataFrame,
    feature_func: Callable[[pa.RecordBatch], np.ndarray],
    num_features: int,
) -> tuple[np.ndarray, pa.Table]:
    """Collect a bounded sample's feature matrix and non-text columns to the driver, sorted by ``doc_id``."""
    passthrough_schema = sample.drop("text").schema

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.drop_columns("text").append_column(
                "features", to_list_array(list(feature_func(batch)))
            )

    table = map_batches(
        sample,
        extract_features,
        f"{passthrough_schema.toDDL()}, features array<double>",
    ).toArrow()
    table = table.sort_by("doc_id")
    return (
        as_numpy(table["features"].combine_chunks().flatten()).reshape(
            -1, num_features
        ),
        table,
    )


def sum_arrays(
    df: DataFrame,
    partition_func: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays of the given ``shape`` that ``partition_func`` yields across all partitions of ``df``.

    Each task computes a partial sum. These are split into blocks and aggregated by block in a shuffle,
    so the driver collects only one array regardless of the number of partitions.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = reduce(np.add, partition_func(batches), np.zeros(shape)).ravel()
        if partial_sum.any():
            blocks = np.split(
                partial_sum,
                range(_VALUES_PER_BLOCK, len(partial_sum), _VALUES_PER_BLOCK),
            )
            yield pa.record_batch(
                {"block": np.arange(len(blocks)), "values": to_list_array(blocks)}
            )

    block_sums = (
        map_batches(df, sum_partition, "block long, values array<double>")
        .groupBy("block")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector(col("values")))).alias(
                "values"
            )
        )
        .toArrow()
    )
    values = as_numpy(block_sums.sort_by("block")["values"].combine_chunks().flatten())
    return values.reshape(shape) if len(values) else np.zeros(shape)
