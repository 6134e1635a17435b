"""Maintenance planning queries over an exported dataset."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cirrolake.maintenance import growth, planning
from cirrolake.sources.datasets import EXPORT_TIME, read_table, read_tables


def compaction_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table partitions that would benefit from compaction."""
    return planning.compaction_candidates(read_table(spark, data_dir, "data_files"))


def snapshot_expiry(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the retention decision for each snapshot, including the reason it is retained."""
    return planning.plan_snapshot_expiry(
        read_table(spark, data_dir, "table_snapshots"), now
    )


def expired_data_files(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the data files that can be deleted once old snapshots have expired."""
    return planning.find_deletable_files(
        *read_tables(spark, data_dir, "data_files", "table_snapshots"), now
    )


def storage_footprint(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Break down each table's bytes into live, retained for time travel, and reclaimable."""
    files = read_table(spark, data_dir, "data_files")
    return planning.compute_storage_footprint(
        files, expired_data_files(spark, data_dir, now)
    )


def snapshot_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each snapshot is an ancestor of its table's current snapshot, and at what depth."""
    return planning.mark_current_ancestors(
        read_table(spark, data_dir, "table_snapshots")
    )


def commit_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, added and removed files, records and bytes for each table commit."""
    return growth.commit_growth(
        *read_tables(spark, data_dir, "table_snapshots", "data_files")
    )
