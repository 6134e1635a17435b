"""Column names and fixed schemas for the data lake layers."""

from datetime import date

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEMP_MAX = "temperature_2m_max"
TEMP_MIN = "temperature_2m_min"
PRECIPITATION = "precipitation_sum"
TEMPERATURES = (TEMP_MAX, TEMP_MIN)
METRICS = (TEMP_MAX, TEMP_MIN, PRECIPITATION)

LOAD_ID = "_dlt_load_id"
ROW_ID = "_dlt_id"
INGESTED_AT = "_bronze_ingested_at"
SOURCE_FILE = "_bronze_source_file"

DAY_KEY = ["location", "date"]
MONTH_KEY = ["location", "year_month"]

# Incremental cursor for a location with no data loaded yet; its history starts the next day.
INITIAL_CURSOR = date(2023, 12, 31)
FIRST_DAY = date(2024, 1, 1)


def _build_schema(columns: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RESPONSE_SCHEMA = _build_schema(
    {
        "response_id": LongType(),
        "location": StringType(),
        "start_date": DateType(),
        "end_date": DateType(),
        "fetched_at": TimestampNTZType(),
        "http_status": IntegerType(),
        "body": StringType(),
    }
)

RAW_SCHEMA = _build_schema(
    {
        "date": StringType(),
        "location": StringType(),
        **dict.fromkeys(METRICS, DoubleType()),
        LOAD_ID: StringType(),
        ROW_ID: StringType(),
    }
)

SILVER_SCHEMA = _build_schema(
    {
        "date": DateType(),
        "location": StringType(),
        **dict.fromkeys(METRICS, DoubleType()),
        "ingestion_load_id": StringType(),
        "updated_at": TimestampNTZType(),
    }
)

RAW_COLUMNS = RAW_SCHEMA.fieldNames()
SILVER_COLUMNS = SILVER_SCHEMA.fieldNames()
