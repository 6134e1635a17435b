"""Expire old table versions and track the resulting unreferenced files in a ledger.

The library only deletes files written by the current run. Files from earlier runs stay ``pending``
in the ledger for external storage tooling to delete; the next expiry run detects those deletions.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

import pyarrow
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from cirrolake.functions.dates import timestamp_literal, to_naive_utc
from cirrolake.maintenance.policy import RetentionPolicy
from cirrolake.sources.tables import Draft, Progress, Table, VersionUnavailable

PENDING, DELETED = "pending", "deleted"

LEDGER_SCHEMA = (
    StructType()
    .add("path", "string")
    .add("folder", "string")
    .add("version", "integer")
    .add("row_count", "long")
    .add("size_bytes", "long")
    .add("expired_at", "timestamp_ntz")
    .add("status", "string")
)

# Checkpoint key in the ledger's commits: the last expired version whose files have been recorded.
_EXPIRED_VERSION_KEY = "expired_version"


@dataclass(frozen=True)
class ExpiryReport:
    """Result of an expiry run: readable versions, bytes confirmed freed and bytes pending deletion.

    ``uncommitted`` lists folders that belong to an interrupted job or an in-progress write.
    """

    versions_before: list[int]
    versions_after: list[int]
    freed_bytes: int
    pending_bytes: int
    uncommitted: list[str]


def get_ledger_table(table: Table) -> Table:
    """Return the ledger: one row per unreferenced file, with the last ``version`` that referenced it."""
    return Table(table.spark, f"{table.path}/_ledger")


def expire(
    table: Table, run_time: datetime, retention: RetentionPolicy = RetentionPolicy()
) -> ExpiryReport:
    """Expire old versions, record their unreferenced files in the ledger, and delete eligible files.

    Each step resumes from the state persisted by the previous one, so an interrupted run never loses
    or duplicates entries. Only the commits of retained and newly expired versions are read.
    """
    if not (before := table.version_numbers()):
        raise VersionUnavailable(f"there is no table at {table.path}")
    for version in before[: -retention.keep_last]:
        if table.describe(version).committed_at >= retention.cutoff(run_time):
            break
        table.expire_oldest(to_naive_utc(run_time))
    after = table.version_numbers()
    in_use = {
        folder for version in after for folder in table.describe(version).own_folders
    }

    ledger = get_ledger_table(table)
    ledger.create(LEDGER_SCHEMA)
    if unrecorded := range(ledger.position_of(_EXPIRED_VERSION_KEY) + 1, after[0]):
        ledger.append(
            _build_ledger_entries(table, unrecorded, in_use),
            Progress(_EXPIRED_VERSION_KEY, unrecorded[-1]),
        )
    freed_bytes, pending_bytes = _purge_expired_files(table, ledger)
    return ExpiryReport(
        before,
        after,
        freed_bytes,
        pending_bytes,
        _find_uncommitted_writes(table, ledger, in_use),
    )


def _relative_data_path(path_col: str) -> Column:
    return substring_index(path_col, "/", -3).alias("file")


def _list_data_files(table: Table, folders: list[str]) -> DataFrame:
    """List the ``path`` and ``size_bytes`` of each ``file`` in the given folders without opening it."""
    files = table.spark.read.format("binaryFile").load(
        [(table.data / name).path for name in folders]
    )
    return files.select(
        "path", _relative_data_path("path"), col("length").alias("size_bytes")
    )


def _build_ledger_entries(
    table: Table, versions: range, in_use: set[str]
) -> DataFrame | Draft:
    """Build ledger rows for expired versions, with each file's actual size and footer row count."""
    last_version = {
        folder: version
        for version in versions
        for folder in table.describe(version).own_folders
    }
    folders = [
        name
        for name in last_version
        if name not in in_use and (table.data / name).exists()
    ]
    if not folders:
        return Draft(LEDGER_SCHEMA, [])
    expiry_info = {
        v: {"version": v, "expired_at": table.expired_at(v).isoformat()}
        for v in versions
    }
    folder_info = pyarrow.Table.from_pylist(
        [{"folder": name, **expiry_info[last_version[name]]} for name in folders]
    )
    df = table.scan(table.describe(versions[-1]).schema, folders)
    row_counts = df.groupBy(_relative_data_path("_metadata.file_path")).agg(
        count("*").alias("row_count")
    )
    return (
        _list_data_files(table, folders)
        .join(row_counts, "file", "left")
        .withColumns(
            {"folder": substring_index("file", "/", 2), "status": lit(PENDING)}
        )
        .join(table.spark.createDataFrame(folder_info), "folder")
        .fillna({"row_count": 0})
        .select(*[col(field.name).cast(field.dataType) for field in LEDGER_SCHEMA])
    )


def _purge_expired_files(table: Table, ledger: Table) -> tuple[int, int]:
    """Delete eligible files, mark missing files as deleted, and return (freed bytes, pending bytes)."""
    entries = ledger.read()
    is_pending = col("status") == PENDING
    remaining_folders = []
    for (folder,) in entries.where(is_pending).select("folder").distinct().collect():
        if not (table.data / folder).remove_if_own() and (table.data / folder).exists():
            remaining_folders.append(folder)
    existing_files = _list_data_files(table, remaining_folders).select(
        "file", lit(True).alias("present")
    )
    joined = entries.select("*", _relative_data_path("path")).join(
        existing_files, "file", "left"
    )
    is_deleted = is_pending & isnull("present")
    size_aggs = [
        F.sum(when(condition, col("size_bytes")))
        for condition in (is_deleted, col("present"))
    ]
    deleted_count, freed_bytes, pending_bytes = joined.agg(
        count_if(is_deleted), *size_aggs
    ).first()
    if deleted_count:
        status = when(is_deleted, DELETED).otherwise(col("status"))
        ledger.replace(joined.withColumn("status", status).select(*LEDGER_SCHEMA.names))
    return freed_bytes or 0, pending_bytes or 0


def _find_uncommitted_writes(
    table: Table, ledger: Table, in_use: set[str]
) -> list[str]:
    """Return write directories that contain data folders, none of which are in use or in the ledger."""
    unreferenced = set(table.data.names()) - {
        folder.partition("/")[0] for folder in in_use
    }
    candidates = [
        name
        for name in sorted(unreferenced)
        if any("=" in child for child in (table.data / name).names())
    ]
    if not candidates:
        return []
    prefix = substring_index("folder", "/", 1)
    recorded = {
        name
        for (name,) in ledger.read()
        .where(prefix.isin(candidates))
        .select(prefix)
        .distinct()
        .collect()
    }
    return [(table.data / name).path for name in candidates if name not in recorded]


def storage_by_version(table: Table) -> DataFrame:
    """Return the commit time, expiry time and storage statistics of every ``version`` of the table.

    ``readable_rows`` is counted by reading the version, and is null for expired versions. The
    ``reclaimable_`` columns aggregate the version's ledger entries, both pending and deleted.
    """
    readable = table.version_numbers()
    version_structs = [
        struct(
            lit(version).alias("version"),
            timestamp_literal(table.describe(version).committed_at).alias(
                "committed_at"
            ),
            (
                lit(None)
                if version in readable
                else timestamp_literal(table.expired_at(version))
            ).alias("expired_at"),
        )
        for version in range(1, readable[-1] + 1)
    ]
    row_counts = [
        table.read(version).agg(
            lit(version).alias("version"), count("*").alias("readable_rows")
        )
        for version in readable
    ]
    totals = {
        "rows": F.sum("row_count"),
        "files": count("*"),
        "bytes": F.sum("size_bytes"),
    }
    ledger = get_ledger_table(table)
    entries = ledger.read() if ledger.exists() else ledger.scan(LEDGER_SCHEMA, [])
    aggs = [total.alias(f"reclaimable_{name}") for name, total in totals.items()]
    reclaimable = entries.groupBy("version").agg(*aggs)
    return (
        table.spark.tvf.inline(array(*version_structs))
        .join(reduce(DataFrame.union, row_counts), "version", "left")
        .join(reclaimable, "version", "left")
        .fillna(0, reclaimable.columns)
    )
