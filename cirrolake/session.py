"""Utilities for SparkSession creation, configuration, concurrency and task sizing."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_BYTES_PER_TASK = 16 * 1024 * 1024


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which affect performance but not results."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit.

    Overrides are visible to all threads sharing the session, so only use settings that cannot affect results.
    """
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    Waits for all steps to finish even if some fail, then raises the first exception in step order.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a scan, usually an overestimate otherwise."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if it is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count for stages that Spark cannot resize adaptively.

    Scales with input size up to the shuffle partition count, with a minimum of one task per core.
    """
    spark = df.sparkSession
    shuffle_partitions = get_shuffle_partitions(spark)
    return max(
        spark.sparkContext.defaultParallelism,
        min(estimate_size_bytes(df) // _BYTES_PER_TASK, shuffle_partitions),
    )
