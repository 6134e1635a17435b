"""Data quality check suites that records must pass before being written to each layer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cirrolake.operators.checks import (
    Between,
    NotBelow,
    NotNull,
    InReferenceTable,
    Suite,
    UniqueKey,
    ValidDay,
)
from cirrolake.schemas import DAY_KEY, LOAD_ID, PRECIPITATION, TEMP_MAX, TEMP_MIN

# Plausible air temperature range, in degrees Celsius.
MIN_VALID_TEMPERATURE = -90.0
MAX_VALID_TEMPERATURE = 60.0

TEMPERATURE_RANGE_CHECKS = [
    Between("temp_max_range", TEMP_MAX, MIN_VALID_TEMPERATURE, MAX_VALID_TEMPERATURE),
    Between("temp_min_range", TEMP_MIN, MIN_VALID_TEMPERATURE, MAX_VALID_TEMPERATURE),
]
METRIC_RANGE_CHECKS = [
    *TEMPERATURE_RANGE_CHECKS,
    Between("precipitation_range", PRECIPITATION, low=0.0),
]
MAX_NOT_BELOW_MIN = NotBelow("max_not_below_min", TEMP_MAX, TEMP_MIN)

DAY_KEY_NOT_NULL_CHECKS = [
    NotNull("date_not_null", "date"),
    NotNull("location_not_null", "location"),
]
RAW_KEY_NOT_NULL_CHECKS = [
    *DAY_KEY_NOT_NULL_CHECKS,
    NotNull("load_id_not_null", LOAD_ID),
]

SILVER_VALUE_CHECKS = [*TEMPERATURE_RANGE_CHECKS, MAX_NOT_BELOW_MIN]
ALL_VALUE_CHECKS = [*METRIC_RANGE_CHECKS, MAX_NOT_BELOW_MIN]


def build_silver_suite(key_columns: Sequence[str]) -> Suite:
    """Build the Bronze-to-Silver suite for deduplicated rows, which must be unique by ``key_columns``."""
    return Suite(
        "silver",
        [
            *DAY_KEY_NOT_NULL_CHECKS,
            UniqueKey("key_unique", key_columns),
            *SILVER_VALUE_CHECKS,
        ],
    )


SILVER_SUITE = build_silver_suite(DAY_KEY)

# A stream cannot wait for the latest record per key, so each raw row is validated on arrival.
SILVER_STREAM_SUITE = Suite(
    "silver_stream",
    [*RAW_KEY_NOT_NULL_CHECKS, ValidDay("date_valid", "date"), *SILVER_VALUE_CHECKS],
)


def location_known(locations_df: DataFrame) -> InReferenceTable:
    """Build a check that the location exactly matches a registered name."""
    return InReferenceTable("location_known", "location", locations_df)


def landing_suite(locations_df: DataFrame) -> Suite:
    """Build the suite that validates landing data before it is written to Bronze."""
    return Suite(
        "landing",
        [*RAW_KEY_NOT_NULL_CHECKS, location_known(locations_df), *METRIC_RANGE_CHECKS],
    )


def row_validation_suite(locations_df: DataFrame) -> Suite:
    """Build a suite of all row-level landing and Silver checks for raw rows, named by failure reason."""
    checks = [
        NotNull("date_null", "date"),
        ValidDay("date_invalid", "date"),
        NotNull("location_null", "location"),
        InReferenceTable("location_unknown", "location", locations_df),
        NotNull("load_id_null", LOAD_ID),
        *METRIC_RANGE_CHECKS,
        NotBelow("max_below_min", TEMP_MAX, TEMP_MIN),
    ]
    return Suite("row_faults", checks)
