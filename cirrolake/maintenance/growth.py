"""Table growth metrics: size after each commit, and the data each commit added and removed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from cirrolake.operators.scans import with_running_min, with_running_sums
from cirrolake.sources.scratch import materialize

_METRICS = ("files", "records", "bytes")
_CHANGE_TYPES = ("added", "removed")


def commit_growth(snapshots: DataFrame, files: DataFrame) -> DataFrame:
    """Compute the ``total_``, ``added_`` and ``removed_`` files, records and bytes for each snapshot.

    A table's snapshots are ordered by commit time, then id. A snapshot references the files added at
    or before its commit time and not yet removed; files added and removed between two consecutive
    snapshots are ignored. Large additions and removals in one commit indicate an expensive rewrite,
    and a decreasing total indicates lost rows.
    """
    commits = snapshots.select(
        "table_name", struct("committed_at", "snapshot_id").alias("commit")
    )
    changes = _file_commit_ranges(files, commits).unpivot(
        ["table_name", *_METRICS], _CHANGE_TYPES, "change", "commit"
    )
    aggs = {
        f"{change}_{metric}": F.sum(
            when(col("change") == change, col(metric)).otherwise(0)
        )
        for change in _CHANGE_TYPES
        for metric in _METRICS
    }
    per_commit = (
        commits.unionByName(changes.dropna(subset="commit"), allowMissingColumns=True)
        .groupBy("table_name", "commit")
        .agg(*[expr.alias(name) for name, expr in aggs.items()])
    )
    deltas = {
        f"total_{metric}": col(f"added_{metric}") - col(f"removed_{metric}")
        for metric in _METRICS
    }
    running_totals = with_running_sums(
        materialize(per_commit), ["table_name"], [col("commit")], deltas
    )
    return running_totals.select(
        "commit.snapshot_id", "table_name", "commit.committed_at", *deltas, *aggs
    )


def _file_commit_ranges(files: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each file referenced by a snapshot, with the commits that ``added`` and ``removed`` it.

    These are the first commits at or after ``added_at`` and ``removed_at``. A single reverse
    chronological scan per table finds them, avoiding a range join between files and snapshots.
    """
    metric_cols = lit(1), col("record_count"), col("size_bytes")
    time_cols = [col(f"{change}_at").alias(change) for change in _CHANGE_TYPES]
    file_cols = ["file_id", "table_name", *_METRICS]
    events = (
        files.select("file_id", "table_name", *metric_cols, *time_cols)
        .toDF(*file_cols, *_CHANGE_TYPES)
        .unpivot(file_cols, _CHANGE_TYPES, "change", "time")
        .dropna(subset="time")
        .unionByName(
            commits.withColumn("time", col("commit.committed_at")),
            allowMissingColumns=True,
        )
    )
    order_by = [desc("time"), asc_nulls_first("file_id")]
    timeline = with_running_min(
        events, ["table_name"], order_by, "commit", "next_commit"
    )
    aggs = [
        F.max(when(col("change") == change, col("next_commit"))).alias(change)
        for change in _CHANGE_TYPES
    ]
    ranges = timeline.dropna(subset="file_id").groupBy(*file_cols).agg(*aggs)
    return ranges.where(
        isnotnull("added") & (isnull("removed") | (col("added") < col("removed")))
    )
