"""Plan maintenance across many tables from their snapshot and file metadata."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from cirrolake.functions.dates import timestamp_literal
from cirrolake.maintenance.policy import (
    SMALL_FILE_RATIO,
    TARGET_FILE_BYTES,
    RetentionPolicy,
)
from cirrolake.operators.chains import compute_chain_depths
from cirrolake.operators.latest import descending, top_per_key
from cirrolake.operators.scans import with_row_number, with_running_min
from cirrolake.sources.scratch import materialize

_COMMIT_ORDER = ("committed_at", "snapshot_id")


def compaction_candidates(
    files: DataFrame, target_bytes: int = TARGET_FILE_BYTES, min_small_files: int = 5
) -> DataFrame:
    """Return partitions with at least ``min_small_files`` small live files, and their target file counts."""
    is_small = col("size_bytes") < SMALL_FILE_RATIO * target_bytes
    target_files = greatest(expr(f"(small_bytes - 1) DIV {target_bytes} + 1"), lit(1))
    return (
        files.where(isnotnull("added_at") & isnull("removed_at"))
        .groupBy("table_name", "partition_value")
        .agg(
            count("*").alias("live_files"),
            count_if(is_small).alias("small_files"),
            F.sum(when(is_small, col("size_bytes"))).alias("small_bytes"),
            F.sum(when(is_small, col("record_count"))).alias("small_records"),
        )
        .where(col("small_files") >= min_small_files)
        .withColumn("target_files", target_files)
    )


def plan_snapshot_expiry(
    snapshots: DataFrame,
    run_time: datetime,
    retention: RetentionPolicy = RetentionPolicy(),
) -> DataFrame:
    """Rank each table's snapshots by ``recency`` and label them ``keep_recent``, ``keep_last`` or ``expire``."""
    commits = snapshots.select("snapshot_id", "table_name", "committed_at")
    ranked = with_row_number(
        commits, ["table_name"], descending(*_COMMIT_ORDER), "recency"
    )
    decision = (
        when(
            col("committed_at") >= timestamp_literal(retention.cutoff(run_time)),
            "keep_recent",
        )
        .when(col("recency") <= retention.keep_last, "keep_last")
        .otherwise("expire")
    )
    return ranked.withColumns(
        {"recency": col("recency").cast("int"), "decision": decision}
    )


def find_deletable_files(
    files: DataFrame,
    snapshots: DataFrame,
    run_time: datetime,
    retention: RetentionPolicy = RetentionPolicy(),
) -> DataFrame:
    """Return ``expired`` files (not referenced by any retained snapshot) and ``orphan`` files (never committed).

    A removed file is still referenced only if the first retained snapshot at or after ``added_at``
    precedes ``removed_at``. A single ordered scan per table finds that snapshot, avoiding a range
    join between files and snapshots.
    """
    latest = top_per_key(
        snapshots,
        ["table_name"],
        descending(*_COMMIT_ORDER),
        retention.keep_last,
        "recency",
    )
    recent = snapshots.where(
        col("committed_at") >= timestamp_literal(retention.cutoff(run_time))
    )
    retained_snapshots = recent.unionByName(latest.drop("recency")).select(
        "table_name", "committed_at", col("committed_at").alias("time")
    )
    removed_files = files.dropna(subset=["added_at", "removed_at"]).select(
        "file_id",
        "table_name",
        "size_bytes",
        "removed_at",
        col("added_at").alias("time"),
    )
    timeline = with_running_min(
        removed_files.unionByName(retained_snapshots, allowMissingColumns=True),
        ["table_name"],
        [desc("time"), asc_nulls_first("file_id")],
        "committed_at",
        "next_kept_at",
    )
    is_unreferenced = coalesce(col("next_kept_at") >= col("removed_at"), lit(True))
    file_cols = ["file_id", "table_name", "size_bytes"]
    orphans = files.where(isnull("added_at")).select(
        *file_cols, lit("orphan").alias("reason")
    )
    expired = timeline.where(isnotnull("file_id") & is_unreferenced).select(
        *file_cols, lit("expired")
    )
    return orphans.union(expired)


def compute_storage_footprint(
    files: DataFrame, deletable_files: DataFrame
) -> DataFrame:
    """Sum each table's bytes by category: live, retained for time travel, expired or orphaned.

    ``deletable_files`` is the result of :func:`find_deletable_files`.
    """
    in_use_category = when(isnull("removed_at"), "live").otherwise("retained")
    category = coalesce("reason", in_use_category)
    size_aggs = [
        F.sum(when(category == name, col("size_bytes")).otherwise(0)).alias(
            f"{name}_bytes"
        )
        for name in ("live", "retained", "expired", "orphan")
    ]
    joined = files.join(deletable_files.select("file_id", "reason"), "file_id", "left")
    return joined.groupBy("table_name").agg(count("*").alias("file_count"), *size_aggs)


def mark_current_ancestors(snapshots: DataFrame) -> DataFrame:
    """Flag the ancestors of each table's current snapshot, which are valid rollback targets."""
    current = snapshots.groupBy(col("table_name").alias("group")).agg(
        F.max(struct(*_COMMIT_ORDER))["snapshot_id"].alias("start")
    )
    nodes = snapshots.select("table_name", "snapshot_id", "parent_id").toDF(
        "group", "node", "parent"
    )
    return compute_chain_depths(nodes, materialize(current)).select(
        col("node").alias("snapshot_id"),
        col("group").alias("table_name"),
        col("start").alias("current_snapshot_id"),
        isnotnull("depth").alias("is_ancestor"),
        "depth",
    )
