"""Table compaction, and the maintenance job that combines it with version expiry."""

import logging
import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import accumulate

import pyarrow
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod, substring_index

from cirrolake.maintenance.expiry import ExpiryReport, expire
from cirrolake.maintenance.policy import (
    SMALL_FILE_RATIO,
    TARGET_FILE_BYTES,
    RetentionPolicy,
)
from cirrolake.operators.lookup import lookup_join
from cirrolake.session import overridden
from cirrolake.sources.tables import (
    PARTITION_COLUMN,
    Table,
    Version,
    get_partition_label,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CompactionReport:
    """File count and total size of a table's current version, before and after compaction."""

    files_before: int
    bytes_before: int
    files_after: int
    bytes_after: int


@dataclass(frozen=True)
class MaintenanceReport:
    """Result of running :func:`maintain` on one table."""

    table: str
    compaction: CompactionReport
    expiry: ExpiryReport


def get_folder_stats(table: Table, version: Version) -> list[Row]:
    """Return the file count, total bytes and largest file size of each folder written by the table."""
    paths = [(table.data / folder).path for folder in version.own_folders]
    if not paths:
        return []
    folder = substring_index(substring_index("path", "/", -3), "/", 2).alias("folder")
    files = table.spark.read.format("binaryFile").load(paths)
    stats = files.groupBy(folder).agg(
        count("*").alias("files"),
        F.sum("length").alias("bytes"),
        F.max("length").alias("largest"),
    )
    return stats.collect()


def _total_files_and_bytes(folders: Sequence[Row]) -> tuple[int, int]:
    return sum(folder.files for folder in folders), sum(
        folder.bytes for folder in folders
    )


def _target_file_count(folders: Sequence[Row], target_bytes: int) -> int:
    return max(math.ceil(_total_files_and_bytes(folders)[1] / target_bytes), 1)


def _output_prefix(target_bytes: int) -> str:
    return f"compacted_to_{target_bytes}"


def _select_compaction_candidates(
    folders: Sequence[Row], target_bytes: int
) -> list[Row]:
    """Select the folders in a partition where a rewrite would reduce the file count or split oversized files."""
    oversized = [folder for folder in folders if folder.largest > 2 * target_bytes]
    undersized = [
        folder
        for folder in folders
        if folder.bytes < folder.files * SMALL_FILE_RATIO * target_bytes
        and folder not in oversized
    ]
    # Compacted files may shrink below the target; rewriting them alone again would gain little.
    already_compacted = len(undersized) == 1 and undersized[0].folder.startswith(
        f"{_output_prefix(target_bytes)}-"
    )
    if already_compacted or _total_files_and_bytes(undersized)[0] <= _target_file_count(
        undersized, target_bytes
    ):
        return oversized
    return [*oversized, *undersized]


def _rewrite_folders(
    table: Table, base: Version, candidates: dict[str, list[Row]], target_bytes: int
) -> Version:
    """Rewrite each partition's candidate folders and commit the replacements."""
    folder_stats = [stats for folders in candidates.values() for stats in folders]
    old_folders = {stats.folder for stats in folder_stats}
    df = table.scan(base.schema, sorted(old_folders))
    max_file_bytes = max(stats.largest for stats in folder_stats)
    prefix = _output_prefix(target_bytes)
    if base.layout.partition_by or max_file_bytes > SMALL_FILE_RATIO * target_bytes:
        repartitioned = _repartition_to_target_size(
            base.layout.labelled(df), candidates, target_bytes
        )
        new_folders = table.write_folders(repartitioned, base.layout, prefix)
    else:
        with overridden(table.spark, _bin_packing_conf(max_file_bytes, target_bytes)):
            new_folders = table.draft(df, prefix).folders
    return table.commit(
        base, "compact", base.schema, [*set(base.folders) - old_folders, *new_folders]
    )


def _bin_packing_conf(max_file_bytes: int, target_bytes: int) -> dict[str, str]:
    """Return Spark settings that make the scan bin-pack whole files into tasks, avoiding a shuffle.

    Each task has one file of headroom, so it reaches the target size and merges at least two files.
    """
    return {
        "spark.sql.files.maxPartitionBytes": str(target_bytes + max_file_bytes),
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.files.minPartitionNum": "1",
    }


def _repartition_to_target_size(
    df: DataFrame, candidates: dict[str, list[Row]], target_bytes: int
) -> DataFrame:
    """Distribute each table partition's rows evenly across one Spark partition per output file."""
    counts = [
        _target_file_count(folders, target_bytes) for folders in candidates.values()
    ]
    id_ranges = pyarrow.table(
        {
            PARTITION_COLUMN: list(candidates),
            "_files": counts,
            "_end": list(accumulate(counts)),
        }
    )
    # Salting by row index within the file spreads duplicate rows and is deterministic across task retries.
    salted = df.withColumn(
        "_turn", F.hash("_metadata.file_name") + col("_metadata.row_index")
    )
    partition_id = (col("_end") - 1 - pmod("_turn", "_files")).cast("int")
    return (
        lookup_join(
            salted, df.sparkSession.createDataFrame(id_ranges), [PARTITION_COLUMN]
        )
        .select(*df.columns, partition_id.alias("_slot"))
        .repartitionById(sum(counts), "_slot")
        .drop("_slot")
    )


def _rewrite_adopted_files(table: Table) -> Version:
    base = table.version()
    adopted_folders = sorted(set(base.folders) - set(base.own_folders))
    if not adopted_folders:
        return base
    staged = table.draft(table.scan(base.schema, adopted_folders))
    return table.commit(
        base, "compact", base.schema, [*base.own_folders, *staged.folders]
    )


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> CompactionReport:
    """Compact small files to about the target size in a single commit, without changing any rows.

    Well-sized folders are skipped, and no commit is made if nothing needs rewriting. Adopted
    (externally written) files are first copied into the table's partitions in a separate commit.
    """
    base = _rewrite_adopted_files(table)
    stats_before = stats_after = get_folder_stats(table, base)
    by_partition = defaultdict(list)
    for stats in stats_before:
        by_partition[get_partition_label(stats.folder)].append(stats)
    candidates = {
        partition: selected
        for partition, folders in by_partition.items()
        if (selected := _select_compaction_candidates(folders, target_bytes))
    }
    if candidates:
        stats_after = get_folder_stats(
            table, _rewrite_folders(table, base, candidates, target_bytes)
        )
    return CompactionReport(
        *_total_files_and_bytes(stats_before), *_total_files_and_bytes(stats_after)
    )


def maintain(
    tables: Iterable[Table],
    run_time: datetime,
    retention: RetentionPolicy = RetentionPolicy(),
    target_bytes: int = TARGET_FILE_BYTES,
) -> list[MaintenanceReport]:
    """Compact each table, then expire its old versions. Safe to interrupt and rerun at any point."""
    reports = []
    for table in tables:
        compaction = compact(table, target_bytes)
        reports.append(
            MaintenanceReport(
                table.path, compaction, expire(table, run_time, retention)
            )
        )
        log.info("%s", reports[-1])
    return reports
