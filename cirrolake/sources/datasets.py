"""Readers for a lake export: a directory containing each table as ``<name>.parquet``.

The functions in each package's ``queries`` module run a job or report against such a directory.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cirrolake.schemas import RAW_SCHEMA, RESPONSE_SCHEMA, SILVER_SCHEMA

# Fixed timestamp that queries use as "now" to keep their results reproducible.
EXPORT_TIME = datetime(2027, 1, 1, 12)

SCHEMAS = {
    "locations": "location string, latitude double, longitude double",
    "load_runs": (
        "load_id string, run_kind string, attempt int, started_at timestamp_ntz, "
        "finished_at timestamp_ntz, status string"
    ),
    "api_responses": RESPONSE_SCHEMA,
    "landing_lines": "file_path string, line_no int, line_text string",
    "weather_raw": RAW_SCHEMA,
    "weather_daily": SILVER_SCHEMA,
    "table_snapshots": (
        "snapshot_id bigint, table_name string, parent_id bigint, committed_at timestamp_ntz, "
        "operation string"
    ),
    "data_files": (
        "file_id bigint, table_name string, partition_value string, record_count bigint, "
        "size_bytes bigint, added_at timestamp_ntz, removed_at timestamp_ntz"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path to an exported table's Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an exported table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple exported tables and return them in the order given."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]
