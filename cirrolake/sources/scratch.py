"""Materialize and cache intermediate results in ways that tolerate executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from cirrolake.session import get_shuffle_partitions, estimate_task_count
from cirrolake.sources.folders import Folder

_scratch_by_application: dict[str, str] = {}
_materialized_folders: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


def get_checkpoint_root(spark: SparkSession) -> Folder:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Where none is named, a local session gets a temporary folder and a cluster gets an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="cirrolake-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir)


def new_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a new scratch folder in this application's subfolder of the checkpoint root."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _scratch_by_application:
        app_folder = get_checkpoint_root(spark).new_child("cirrolake")
        _scratch_by_application.setdefault(app_id, app_folder.path)
    return Folder(spark, _scratch_by_application[app_id]).new_child(prefix)


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch folders. Call it once all results have been read."""
    path = _scratch_by_application.pop(spark.sparkContext.applicationId, None)
    if path:
        Folder(spark, path).remove_if_own()


def materialize(rows: DataFrame, sized_like: DataFrame | None = None) -> DataFrame:
    """Write rows to scratch and read them back to truncate lineage and get accurate size statistics.

    ``sized_like`` is a stored table of similar size. If it is small relative to the session's shuffle
    partition count, the rows are repartitioned to avoid writing one tiny file per shuffle partition.
    """
    if sized_like is not None and 4 * estimate_task_count(
        sized_like
    ) < get_shuffle_partitions(rows.sparkSession):
        rows = rows.repartition(estimate_task_count(sized_like))
    folder = new_scratch_folder(rows.sparkSession, "pinned")
    rows.write.parquet(folder.path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results. The DataFrames must not be read again."""
    for df in dfs:
        _materialized_folders.pop(df).remove_if_own()


def replace_materialized(
    previous_df: DataFrame, rows: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Materialize ``rows`` and delete ``previous_df``, so that a loop keeps only its latest iteration on disk."""
    materialized_df = materialize(rows, sized_like)
    delete_materialized(previous_df)
    return materialized_df


@contextmanager
def pinned(rows: DataFrame, sized_like: DataFrame | None = None) -> Iterator[DataFrame]:
    """Yield the result of :func:`materialize` and delete its files when the ``with`` block exits."""
    materialized_df = materialize(rows, sized_like)
    try:
        yield materialized_df
    finally:
        delete_materialized(materialized_df)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows for the duration of a ``with`` block. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
