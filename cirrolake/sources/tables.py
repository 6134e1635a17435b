"""Versioned Parquet tables with atomic commits.

Spark writes every change to a new folder under ``data/``; a small numbered file in ``_commits/``
then lists the folders that make up the table. Nothing is overwritten, so readers see a consistent
snapshot, and a failed job leaves the previous version intact. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from cirrolake.functions.dates import utc_now
from cirrolake.operators.evolution import evolve_schema
from cirrolake.operators.latest import latest_per_key
from cirrolake.operators.lookup import fits_broadcast
from cirrolake.operators.merge import find_overlapping_groups, upsert, upsert_clustered
from cirrolake.operators.spread import ROWS_PER_TASK
from cirrolake.sources.folders import Folder

PARTITION_COLUMN = "_partition"
_UNPARTITIONED_LABEL = "all"
_ISOLATED_LABEL = "apart"

# Marks a column that is preserved by merges and compaction but hidden from readers.
HIDDEN_COLUMN_METADATA = {"hidden": True}

# Number of hash buckets used to count rows by series key and detect skew.
_KEY_BUCKETS = 4096


class VersionUnavailable(LookupError):
    """The table or version was never committed, or it has expired."""


class Progress(NamedTuple):
    """A writer's position, such as a streaming batch ID, saved with the commit."""

    writer: str
    position: int


@dataclass(frozen=True)
class Layout:
    """The partitioning and sort order of a table's files.

    ``partition_by`` maps a column to a low-cardinality SQL expression with short values, such as its
    year or hash bucket. Files are sorted by ``sort_by`` to enable data skipping on Parquet statistics.
    """

    partition_by: Mapping[str, str] = field(default_factory=dict)
    sort_by: Sequence[str] = ()

    def part(self, column: str) -> Column:
        """Return the partition label component for one column."""
        return expr(f"coalesce(CAST({self.partition_by[column]} AS STRING), 'null')")

    def label(self) -> Column:
        """Return the expression for a row's partition label."""
        if not self.partition_by:
            return lit(_UNPARTITIONED_LABEL)
        return concat_ws("_", *map(self.part, self.partition_by))

    def labelled(self, df: DataFrame) -> DataFrame:
        """Add the partition label column."""
        return df.withColumn(PARTITION_COLUMN, self.label())

    def gathered(self, labelled_df: DataFrame) -> DataFrame:
        """Rebalance rows by partition label, splitting large partitions across tasks."""
        return (
            labelled_df.hint("rebalance", PARTITION_COLUMN)
            if self.partition_by
            else labelled_df
        )


def get_partition_label(folder: str) -> str:
    """Extract the partition label from a data folder's path."""
    return folder.rpartition("=")[2]


def is_external_path(folder: str) -> bool:
    """Return whether an entry is the URI of external files, which may contain any partition."""
    return ":/" in folder


@dataclass(frozen=True)
class Version:
    """The table metadata recorded by one commit."""

    number: int
    committed_at: datetime
    operation: str
    schema: StructType
    layout: Layout
    folders: Sequence[str]
    progress: Mapping[str, int]

    def to_json(self) -> str:
        encoded = {
            "committed_at": self.committed_at.isoformat(),
            "schema": self.schema.jsonValue(),
            "layout": asdict(self.layout),
        }
        return json.dumps(vars(self) | encoded)

    @classmethod
    def from_json(cls, text: str) -> Version:
        payload = json.loads(text)
        decoded = {
            "committed_at": datetime.fromisoformat(payload["committed_at"]),
            "schema": StructType.fromJson(payload["schema"]),
            "layout": Layout(**payload["layout"]),
        }
        return cls(**payload | decoded)

    @property
    def own_folders(self) -> list[str]:
        return [folder for folder in self.folders if not is_external_path(folder)]

    @property
    def visible_schema(self) -> StructType:
        return StructType(
            [
                column
                for column in self.schema
                if column.metadata != HIDDEN_COLUMN_METADATA
            ]
        )

    def has_seen(self, progress: Progress | None) -> bool:
        return (
            progress is not None
            and self.progress.get(progress.writer, -1) >= progress.position
        )

    def folders_for(self, filter_df: DataFrame) -> list[str]:
        """Return the folders left after pruning on the partition columns present in ``filter_df``.

        Only distinct partition labels are collected, so the layout bounds the result size.
        """
        partition_columns = list(self.layout.partition_by)
        filter_columns = [
            column for column in partition_columns if column in filter_df.columns
        ]
        if not filter_columns or not self.folders:
            return list(self.folders)
        labels = set(
            map(
                tuple,
                filter_df.select(*map(self.layout.part, filter_columns))
                .distinct()
                .collect(),
            )
        )

        def matches_filter(folder: str) -> bool:
            if is_external_path(folder):
                return bool(labels)
            partition_values = dict(
                zip(partition_columns, get_partition_label(folder).split("_"))
            )
            return (
                tuple(partition_values[column] for column in filter_columns) in labels
            )

        return [folder for folder in self.folders if matches_filter(folder)]


@dataclass(frozen=True)
class Draft:
    """Data written under a table's path that is invisible to readers until committed."""

    schema: StructType
    folders: Sequence[str]

    def without(self, *names: str) -> Draft:
        """Return a staged write of the same files, with the named columns dropped from its schema."""
        return Draft(
            StructType([column for column in self.schema if column.name not in names]),
            self.folders,
        )


def _series_key_columns(key: Sequence[str]) -> Sequence[str]:
    """Return the key prefix that identifies a series, such as location in a (location, date) key."""
    return key[:-1] or key


class _Incoming(NamedTuple):
    """Merge key statistics: row counts per partition and the range of the last key column.

    ``repeats`` bounds the rows per series (see :func:`_series_key_columns`), and so per key, in a partition.
    """

    rows: Counter[str]
    repeats: int
    in_range: Column

    @classmethod
    def of(cls, keys_df: DataFrame, layout: Layout) -> _Incoming:
        """Compute the statistics. Collects one row per partition, so the layout bounds the result size."""
        last_field = keys_df.schema[-1]
        min_max = [
            agg_func(last_field.name).alias(agg_func.__name__)
            for agg_func in (F.min, F.max)
        ]
        bucket = pmod(
            xxhash64(*_series_key_columns(keys_df.columns)), lit(_KEY_BUCKETS)
        )
        bucket_df = (
            layout.labelled(keys_df)
            .groupBy(PARTITION_COLUMN, bucket)
            .agg(F.count("*").alias("rows"), *min_max)
        )
        stats_df = bucket_df.groupBy(PARTITION_COLUMN).agg(
            F.sum("rows"),
            F.max("rows"),
            F.min("min").alias("min"),
            F.max("max").alias("max"),
        )
        stats = stats_df.select(
            "*", col("min").cast("string"), col("max").cast("string")
        ).collect()
        if not stats:
            return cls(Counter(), 0, lit(False))
        (
            labels,
            row_counts,
            max_bucket_sizes,
            min_values,
            max_values,
            min_strings,
            max_strings,
        ) = zip(*stats)
        bounds = (
            min(zip(min_values, min_strings))[1],
            max(zip(max_values, max_strings))[1],
        )
        in_range = col(last_field.name).between(
            *(lit(bound).cast(last_field.dataType) for bound in bounds)
        )
        return cls(
            Counter(dict(zip(labels, row_counts))), max(max_bucket_sizes), in_range
        )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_columns = [
        lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(1).select(null_columns).limit(0)


def _list_partition_folders(write_dir: Folder) -> list[str]:
    return [
        f"{write_dir.name}/{name}"
        for name in write_dir.names()
        if name.startswith(f"{PARTITION_COLUMN}=")
    ]


class Table:
    """A versioned table. ``layout`` applies on creation and in :meth:`lay_out`; otherwise the stored one is used."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout = Layout(),
        clock: Callable[[], datetime] = utc_now,
    ):
        self.spark = spark
        self.root = Folder(spark, path)
        self.data = self.root / "data"
        self._commits = self.root / "_commits"
        self._first_layout = layout
        self._clock = clock
        self._last_seen = 0

    @property
    def path(self) -> str:
        return self.root.path

    def version_numbers(self) -> list[int]:
        """List readable versions, oldest first. Versions expire in order, so binary search finds the first."""
        numbers = range(1, self._last_number() + 1)
        return list(
            numbers[
                bisect_left(
                    numbers, True, key=lambda number: not self._has(number, "expired")
                ) :
            ]
        )

    def describe(self, number: int) -> Version:
        """Return a commit's metadata, even if the version has expired."""
        return Version.from_json(self._commits.read_text(f"{number:010d}.json"))

    def current(self) -> Version | None:
        """Return the latest version, or None if the table does not exist."""
        number = self._last_number()
        return self.describe(number) if number else None

    def version(self, number: int | None = None) -> Version:
        """Return a readable version, by default the current one."""
        latest_number = self._last_number()
        if not latest_number:
            raise VersionUnavailable(f"there is no table at {self.path}")
        if number is not None and (
            not 0 < number <= latest_number or self._has(number, "expired")
        ):
            raise VersionUnavailable(
                f"version {number} of {self.path} is expired or unknown"
            )
        return self.describe(latest_number if number is None else number)

    def expired_at(self, number: int) -> datetime | None:
        """Return the time a version expired, or None if it has not."""
        if not self._has(number, "expired"):
            return None
        return datetime.fromisoformat(self._commits.read_text(f"{number:010d}.expired"))

    def last_change(self) -> int:
        """Return the number of the latest commit that may have changed data, skipping compactions."""
        version = self.version()
        while version.operation == "compact":
            version = self.describe(version.number - 1)
        return version.number

    def exists(self) -> bool:
        return bool(self._last_number())

    def has_seen(self, progress: Progress) -> bool:
        """Return whether the writer has committed this position or a later one."""
        current = self.current()
        return current is not None and current.has_seen(progress)

    def position_of(self, writer: str) -> int:
        """Return a writer's last committed position, or 0 if there is none."""
        current = self.current()
        return current.progress.get(writer, 0) if current else 0

    def read(self, number: int | None = None) -> DataFrame:
        """Read a snapshot of a version. Later commits do not affect the returned DataFrame."""
        version = self.version(number)
        return self.scan(version.visible_schema, version.folders)

    def read_partitions_of(self, filter_df: DataFrame) -> DataFrame:
        """Read the current version, pruned to the partitions that match ``filter_df``."""
        version = self.version()
        return self.scan(version.visible_schema, version.folders_for(filter_df))

    def scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        """Read the given data folders. Columns added after a folder was written are null."""
        if not folders:
            return empty_frame(self.spark, schema)
        paths = [
            unquote(name) if is_external_path(name) else (self.data / name).path
            for name in folders
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def row_count(self) -> int:
        """Return the row count, which Spark reads from the Parquet footers."""
        return self.read().count()

    def create(self, schema: StructType) -> Version:
        """Create an empty table if it does not exist."""
        return self.current() or self.commit(None, "create", schema, [])

    def adopt(self, path: str, schema: StructType) -> Version:
        """Create the table, if it does not exist, by registering existing Parquet files in place.

        The files are never modified. The first merge or compaction copies their rows into the layout.
        """
        return self.current() or self.commit(
            None, "adopt", schema, [Folder(self.spark, path).uri]
        )

    def replace(
        self, source: DataFrame | Draft, progress: Progress | None = None
    ) -> Version:
        """Create the table, or replace its rows and schema."""
        base = self.current()
        return self.commit(
            base, "replace", source.schema, self._write(base, source), progress
        )

    def append(
        self, source: DataFrame | Draft, progress: Progress | None = None
    ) -> Version:
        """Append rows, adding any new columns to the schema. No-op if ``progress`` is already committed."""
        base = self.current()
        if base and base.has_seen(progress):
            return base
        schema = evolve_schema(base.schema, source.schema) if base else source.schema
        folders = [*(base.folders if base else ()), *self._write(base, source)]
        return self.commit(base, "append", schema, folders, progress)

    def merge(
        self,
        source_df: DataFrame,
        key: Sequence[str],
        *,
        replacing: DataFrame | None = None,
        newest_first: Sequence[Column] = (),
        progress: Progress | None = None,
    ) -> Version:
        """Upsert rows that are unique by key, rewriting only the partitions that may contain those keys.

        ``source_df`` replaces the target rows that match its keys, or the keys in ``replacing`` if
        given, which also allows deletes. With ``newest_first``, source and target rows are instead
        deduplicated by key in that sort order, and the source may contain duplicate keys. No-op if
        ``progress`` is already committed. The DataFrame that supplies the keys is evaluated more
        than once, so it should be cheap to recompute.
        """
        base = self.current()
        layout = self._layout(base)
        if not set(layout.partition_by) <= set(key):
            raise ValueError(
                f"the key {list(key)} must cover the partition columns of {self.path}"
            )
        if base and base.has_seen(progress):
            return base
        schema = (
            evolve_schema(base.schema, source_df.schema) if base else source_df.schema
        )
        keys_df = (source_df if replacing is None else replacing).select(*key)
        external_paths = (
            [name for name in base.folders if is_external_path(name)] if base else []
        )
        all_keys_df = (
            keys_df.union(self.scan(schema, external_paths).select(*key))
            if external_paths
            else keys_df
        )
        new_stats = _Incoming.of(all_keys_df, layout)
        overlapping_folders = (
            self._overlapped_folders(base, keys_df, new_stats) if base else []
        )
        affected_folders = [*external_paths, *overlapping_folders]
        target_df = self.scan(schema, affected_folders)
        if newest_first and new_stats.repeats > ROWS_PER_TASK:
            # A hot key would overload a single task, so reduce its duplicates before any shuffle.
            source_df = latest_per_key(source_df, key, newest_first)
        old_stats = _Incoming.of(
            self.scan(schema, overlapping_folders).select(*key), layout
        )
        row_counts = new_stats.rows + old_stats.rows
        if (
            newest_first
            or row_counts.total() > ROWS_PER_TASK
            or (affected_folders and not fits_broadcast(keys_df))
        ):
            splits = {
                label: math.ceil(count / ROWS_PER_TASK)
                for label, count in row_counts.most_common()
            }
            deletes_df = None if replacing is None else layout.labelled(keys_df)
            inputs = layout.labelled(target_df), layout.labelled(source_df)
            # Co-locating a series improves compression and lets it be aggregated locally later.
            split_by = (
                _series_key_columns(key)
                if 2 * (new_stats.repeats + old_stats.repeats) <= ROWS_PER_TASK
                else key
            )
            merged_df = upsert_clustered(
                *inputs,
                [PARTITION_COLUMN, *key],
                deletes_df,
                newest_first,
                splits,
                split_by,
            )
        else:
            merged_df = layout.labelled(
                upsert(target_df, source_df, key, keys_df)
            ).hint("rebalance", PARTITION_COLUMN)
        new_folders = self.write_folders(merged_df, layout)
        if base and not (affected_folders or new_folders or progress):
            return base
        unchanged_folders = set(base.folders if base else ()) - set(affected_folders)
        return self.commit(
            base, "merge", schema, [*unchanged_folders, *new_folders], progress
        )

    def restore(self, number: int) -> Version:
        """Restore an earlier version with a new metadata-only commit."""
        target_version = self.version(number)
        base = replace(
            self.version(),
            progress=target_version.progress,
            layout=target_version.layout,
        )
        return self.commit(
            base, "restore", target_version.schema, target_version.folders
        )

    def lay_out(self) -> Version:
        """Rewrite the table in the layout passed to the constructor, if the partitioning differs."""
        current = self.version()
        if current.layout.partition_by == self._first_layout.partition_by:
            return current
        base = replace(current, layout=self._first_layout)
        df = self.scan(base.schema, base.folders)
        return self.commit(base, "compact", base.schema, self._write(base, df))

    def draft(self, df: DataFrame, prefix: str = "rows") -> Draft:
        """Stage rows in the table's layout so they can be inspected before committing."""
        return Draft(df.schema, self._write(self.current(), df, prefix))

    def draft_apart(self, df: DataFrame, condition: Column) -> tuple[Draft, Draft]:
        """Split rows on ``condition`` in one pass, returning (non-matching, matching) staged writes."""
        layout = self._layout(self.current())
        label = when(condition, _ISOLATED_LABEL).otherwise(layout.label())
        folders = self.write_folders(
            layout.gathered(df.withColumn(PARTITION_COLUMN, label)), layout
        )
        isolated = [
            folder
            for folder in folders
            if get_partition_label(folder) == _ISOLATED_LABEL
        ]
        return Draft(df.schema, sorted(set(folders) - set(isolated))), Draft(
            df.schema, isolated
        )

    def discard(self, staged: Draft) -> None:
        """Delete the files of a staged write that this run created and that is no longer needed."""
        for folder in staged.folders:
            (self.data / folder).remove_if_own()
        for write_dir in {folder.partition("/")[0] for folder in staged.folders}:
            if not _list_partition_folders(self.data / write_dir):
                (self.data / write_dir).remove_if_own()

    def write_folders(
        self, labelled_df: DataFrame, layout: Layout, prefix: str = "rows"
    ) -> list[str]:
        """Write rows that already have a partition label. They are invisible to readers until committed."""
        write_dir = self.data.new_child(prefix)
        sorted_df = labelled_df.sortWithinPartitions(PARTITION_COLUMN, *layout.sort_by)
        sorted_df.write.partitionBy(PARTITION_COLUMN).parquet(write_dir.path)
        return _list_partition_folders(write_dir)

    def commit(
        self,
        base: Version | None,
        operation: str,
        schema: StructType,
        folders: Sequence[str],
        progress: Progress | None = None,
    ) -> Version:
        """Commit the version after ``base``. Raises ``FileExistsError`` if another writer committed first."""
        positions = dict(base.progress) if base else {}
        if progress:
            positions[progress.writer] = progress.position
        number = base.number + 1 if base else 1
        version = Version(
            number,
            self._clock(),
            operation,
            schema,
            self._layout(base),
            sorted(folders),
            positions,
        )
        self._commits.publish_text(f"{number:010d}.json", version.to_json())
        return version

    def expire_oldest(self, expired_at: datetime) -> None:
        """Mark the oldest readable version as expired."""
        oldest, *newer_versions = self.version_numbers()
        if not newer_versions:
            raise ValueError(f"version {oldest} is the current version of {self.path}")
        self._commits.publish_text(f"{oldest:010d}.expired", expired_at.isoformat())

    def _has(self, number: int, suffix: str) -> bool:
        return (self._commits / f"{number:010d}.{suffix}").exists()

    def _last_number(self) -> int:
        """Find the latest version by exponential search. Numbers are contiguous, so no listing is needed."""
        step = 1
        while step:
            if self._has(candidate := self._last_seen + step, "json"):
                self._last_seen, step = candidate, 2 * step
            else:
                step //= 2
        return self._last_seen

    def _overlapped_folders(
        self, base: Version, keys_df: DataFrame, key_stats: _Incoming
    ) -> list[str]:
        """Return the managed folders that may contain any of the keys. Insert-only partitions are excluded.

        Only key columns are read, and Parquet statistics skip files outside the key range. For a
        batch of new dates, every file is skipped.
        """
        candidates = [
            name
            for name in base.own_folders
            if get_partition_label(name) in key_stats.rows
        ]
        if not candidates:
            return []
        df = self.scan(base.schema, candidates).where(key_stats.in_range)
        groups_df = find_overlapping_groups(
            *map(base.layout.labelled, (df, keys_df)),
            [PARTITION_COLUMN, *keys_df.columns],
        )
        labels = {
            label
            for (label,) in groups_df.select(PARTITION_COLUMN).distinct().collect()
        }
        return [name for name in candidates if get_partition_label(name) in labels]

    def _layout(self, base: Version | None) -> Layout:
        return base.layout if base else self._first_layout

    def _write(
        self, base: Version | None, source: DataFrame | Draft, prefix: str = "rows"
    ) -> Sequence[str]:
        if isinstance(source, Draft):
            return source.folders
        layout = self._layout(base)
        if layout.partition_by or layout.sort_by:
            return self.write_folders(
                layout.gathered(layout.labelled(source)), layout, prefix
            )
        folder = f"{self.data.new_child(prefix).name}/{PARTITION_COLUMN}={_UNPARTITIONED_LABEL}"
        source.write.parquet((self.data / folder).path)
        return [folder]
