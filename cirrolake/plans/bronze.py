"""Bronze layer: all raw landed data, with lineage metadata."""

from datetime import datetime

from pyspark.sql import DataFrame

from cirrolake.functions.dates import timestamp_literal
from cirrolake.lake import LayerReport, exclude_loads
from cirrolake.quality.gate import stage_valid_rows
from cirrolake.quality.suites import landing_suite
from cirrolake.schemas import INGESTED_AT, RAW_COLUMNS, SOURCE_FILE
from cirrolake.sources import landing
from cirrolake.sources.tables import Table


def bronze_rows(lines: DataFrame, run_time: datetime) -> DataFrame:
    """Parse landed lines into the Bronze schema.

    Gzip files are not splittable and vary in size, so the lines are rebalanced before parsing.
    The same shuffle also produces well-sized output files.
    """
    return _parse_landing_lines(lines.hint("rebalance"), run_time)


def _parse_landing_lines(lines: DataFrame, run_time: datetime) -> DataFrame:
    return landing.parse_raw_rows(lines).select(
        *RAW_COLUMNS, timestamp_literal(run_time).alias(INGESTED_AT), SOURCE_FILE
    )


def load_bronze(
    landing_path: str,
    locations: DataFrame,
    bronze: Table,
    quarantine: Table,
    run_time: datetime,
    strict: bool = True,
    withdrawn_loads: DataFrame | None = None,
) -> LayerReport:
    """Overwrite Bronze from the entire landing folder, so that reruns create no duplicates.

    In strict mode, a failed landing check raises and leaves Bronze unchanged. Otherwise the invalid
    rows overwrite the quarantine table. Rows from ``withdrawn_loads`` are excluded before validation.

    Small files are parsed by the task that reads them. This keeps each location's days together and
    in order, which makes sorts and shuffles cheaper in downstream layers.
    """
    suite = landing_suite(locations)
    lines = landing.read_lines(bronze.spark, landing_path, spread_long_files=True)
    parsed = exclude_loads(_parse_landing_lines(lines, run_time), withdrawn_loads)

    def handle_invalid_rows(invalid_rows: DataFrame) -> None:
        if strict and not invalid_rows.isEmpty():
            raise suite.failure(parsed)
        quarantine.replace(invalid_rows)

    with landing.balance_scan_partitions(bronze.spark):
        bronze.replace(
            stage_valid_rows(suite.mark(parsed), bronze, handle_invalid_rows)
        )
    return LayerReport.of(bronze, quarantine)
