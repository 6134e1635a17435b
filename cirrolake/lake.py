"""Storage paths and partition layouts for the lake's tables."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cirrolake.operators.lookup import lookup_join
from cirrolake.schemas import DAY_KEY, LOAD_ID, SILVER_SCHEMA
from cirrolake.session import estimate_size_bytes, run_concurrently
from cirrolake.sources.datasets import read_table, table_path
from cirrolake.sources.scratch import new_scratch_folder
from cirrolake.sources.tables import Layout, Table

log = logging.getLogger(__name__)

GIB = 1 << 30
_PARTITIONING_THRESHOLD_BYTES = GIB
_MONTHLY_PARTITIONING_THRESHOLD_BYTES = 32 * GIB
_BYTES_PER_BUCKET = 64 * GIB
_MIN_BUCKETS = 4
_MAX_BUCKETS = 1024


def _period_partition_expr(column: str, expected_bytes: int) -> str:
    """Return a monthly partition expression, or a yearly one for small tables to avoid small files."""
    if expected_bytes < _MONTHLY_PARTITIONING_THRESHOLD_BYTES:
        return f"year({column})"
    return f"year({column}) * 100 + month({column})"


def _location_bucket_expr(expected_bytes: int) -> str:
    num_buckets = math.ceil(expected_bytes / _BYTES_PER_BUCKET)
    return (
        f"pmod(xxhash64(location), {min(max(num_buckets, _MIN_BUCKETS), _MAX_BUCKETS)})"
    )


def silver_layout(expected_bytes: int = 0) -> Layout:
    """Return a layout partitioned by period and location hash bucket, scaled to the expected table size.

    Period partitions limit a daily upsert to recent data. Hash buckets allow partition pruning when
    reading one location, without creating a directory for each of millions of locations.
    """
    period = _period_partition_expr("date", expected_bytes)
    bucket = _location_bucket_expr(expected_bytes)
    return Layout({"date": period, "location": bucket}, DAY_KEY)


def _summary_layout(column: str, partition_expr: str, expected_bytes: int) -> Layout:
    """Return a single-level partition layout, or an unpartitioned one for lakes small enough to rewrite in full."""
    if expected_bytes < _PARTITIONING_THRESHOLD_BYTES:
        return Layout()
    return Layout({column: partition_expr}, ["location"])


def exclude_loads(raw_df: DataFrame, loads_df: DataFrame | None) -> DataFrame:
    """Filter out the raw rows whose load ID appears in ``loads_df``."""
    return (
        raw_df
        if loads_df is None
        else lookup_join(raw_df, loads_df, [LOAD_ID], "left_anti").select(
            *raw_df.columns
        )
    )


class Lake:
    """Catalog of the tables under one root path, plus the landing zone (``<root>/landing`` by default).

    ``expected_bytes`` is the expected size of Silver, which determines its partition layout at creation.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        expected_bytes: int = 0,
        landing: str | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.landing = landing or f"{self.root}/landing"
        daily_layout = silver_layout(expected_bytes)
        monthly_layout, cursor_layout, session_layout = (
            _summary_layout(column, partition_expr, expected_bytes)
            for column, partition_expr in [
                (
                    "year_month",
                    _period_partition_expr("CAST(year_month AS DATE)", expected_bytes),
                ),
                ("location", _location_bucket_expr(expected_bytes)),
                ("started_at", _period_partition_expr("started_at", expected_bytes)),
            ]
        )
        self.bronze = self.table("bronze/readings")
        self.silver = self.table("silver/daily", daily_layout)
        self.gold = self.table("gold/monthly", monthly_layout)
        self.bronze_quarantine = self.table("bronze/quarantine")
        self.silver_quarantine = self.table("silver/quarantine")
        self.held_loads = self.table("bronze/held_loads")
        self.repairs = self.table("bronze/repairs")
        self.withdrawn_loads = self.table("bronze/withdrawn_loads")
        self.corrections = self.table("bronze/corrections")
        self.calls = self.table("ingestion/calls")
        self.run_rows = self.table("ingestion/rows")
        self.run_log = self.table("ingestion/runs")
        self.sql_silver = self.table("sql/daily", daily_layout)
        self.sql_gold = self.table("sql/monthly", monthly_layout)
        self.sql_test_results = self.table("sql/test_results")
        self.check_counts = self.table("monitors/check_counts")
        self.cursors = self.table("monitors/cursors", cursor_layout)
        self.sessions = self.table("monitors/sessions", session_layout)

    @classmethod
    def scratch(cls, reference_df: DataFrame) -> Lake:
        """Create an empty lake in the shared scratch directory, partitioned for the size of ``reference_df``."""
        spark = reference_df.sparkSession
        return cls(
            spark,
            new_scratch_folder(spark, "lake").path,
            estimate_size_bytes(reference_df),
        )

    @classmethod
    def scratch_with_history(cls, spark: SparkSession, data_dir: str) -> Lake:
        """Create a scratch lake whose Silver table is seeded from an exported dataset."""
        lake = cls.scratch(read_table(spark, data_dir, "weather_daily"))
        lake.silver.adopt(table_path(data_dir, "weather_daily"), SILVER_SCHEMA)
        return lake

    def table(self, name: str, layout: Layout = Layout()) -> Table:
        """Return a handle to the table at a path under the root, whether or not it exists yet."""
        return Table(self.spark, f"{self.root}/{name}", layout)

    def existing_tables(self) -> dict[str, Table]:
        """Return the tables that have been created, keyed by name."""
        tables = {
            name: member
            for name, member in vars(self).items()
            if isinstance(member, Table)
        }
        return {name: table for name, table in tables.items() if table.exists()}

    def create_views(self) -> None:
        """Register the current version of each table as a temp view (``silver``, ``gold``, etc.)."""
        for name, table in self.existing_tables().items():
            table.read().createOrReplaceTempView(name)

    def history(self) -> DataFrame | None:
        """Read the Silver table, or return None if it does not exist."""
        return self.silver.read() if self.silver.exists() else None

    def withdrawn(self) -> DataFrame | None:
        """Return the IDs of rolled-back loads, or None if their table does not exist."""
        return self.withdrawn_loads.read() if self.withdrawn_loads.exists() else None

    def standing_rows(self) -> DataFrame:
        """Read Bronze for downstream layers, excluding rolled-back loads however they were ingested."""
        return exclude_loads(self.bronze.read(), self.withdrawn())

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.root}/checkpoints/{stream_name}"


@dataclass(frozen=True)
class LayerReport:
    """A table's version and row counts after a job has run."""

    table: str
    version: int
    rows: int
    quarantined_rows: int = 0

    @classmethod
    def of(cls, table: Table, quarantine: Table | None = None) -> LayerReport:
        """Build and log a report from the stored row counts."""
        counts = run_concurrently(
            table.spark, *[tbl.row_count for tbl in (table, quarantine) if tbl]
        )
        report = cls(table.path, table.version().number, *counts)
        log.info("%s", report)
        return report
