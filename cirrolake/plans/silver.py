"""Silver layer: one typed, validated reading per location and date."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from cirrolake.functions.dates import timestamp_literal, parse_date
from cirrolake.functions.values import evaluate_once
from cirrolake.lake import LayerReport
from cirrolake.operators.checks import REASONS, any_fails, filter_invalid_rows
from cirrolake.operators.latest import descending, latest_per_key
from cirrolake.quality.gate import route_rows
from cirrolake.quality.suites import (
    SILVER_SUITE,
    SILVER_VALUE_CHECKS,
    build_silver_suite,
)
from cirrolake.schemas import (
    DAY_KEY,
    LOAD_ID,
    METRICS,
    RAW_COLUMNS,
    ROW_ID,
    SILVER_COLUMNS,
    SILVER_SCHEMA,
)
from cirrolake.sources.scratch import pinned
from cirrolake.sources.tables import Table

# Load IDs compare as strings, so "7" is newer than "12". The other columns are deterministic tie-breakers.
RECENCY_COLUMNS = (LOAD_ID, ROW_ID, *METRICS)


def typed_rows(bronze: DataFrame) -> DataFrame:
    """Drop rows with a null date or location, then parse the date. Invalid dates become null."""
    with_keys = bronze.where(isnotnull("date") & isnotnull("location"))
    return with_keys.withColumn("date", evaluate_once(parse_date("date")))


def dated_rows(bronze: DataFrame) -> DataFrame:
    """Return rows that have a location and a valid date, with the date parsed."""
    return typed_rows(bronze).where(isnotnull("date"))


def deduplicate_by_latest_load(df: DataFrame) -> DataFrame:
    """Deduplicate typed rows by location and date, keeping the row from the latest load."""
    return latest_per_key(df, DAY_KEY, descending(*RECENCY_COLUMNS))


def get_latest_readings(bronze: DataFrame) -> DataFrame:
    """Return the latest Bronze reading per location and valid date, without applying value checks."""
    return deduplicate_by_latest_load(dated_rows(bronze))


def get_valid_latest_readings(bronze: DataFrame) -> DataFrame:
    """Return the latest readings that pass the Silver value checks, with no fallback to older readings."""
    return get_latest_readings(bronze).where(~any_fails(SILVER_VALUE_CHECKS))


def to_silver_schema(
    df: DataFrame, run_time: datetime, *extra_columns: str
) -> DataFrame:
    """Project typed Bronze rows to the Silver schema, followed by ``extra_columns``."""
    audit_columns = {
        "ingestion_load_id": col(LOAD_ID),
        "updated_at": timestamp_literal(run_time),
    }
    return df.withColumns(audit_columns).select(*SILVER_COLUMNS, *extra_columns)


def preview_merge(
    bronze: DataFrame, silver: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the rows Silver would contain after :func:`merge_silver`, without writing anything.

    Bronze is deduplicated once, and the join reuses the resulting partitioning.
    """
    target = silver.select(*DAY_KEY, struct(*SILVER_COLUMNS).alias("old"))
    source = to_silver_schema(get_valid_latest_readings(bronze), run_time).select(
        *DAY_KEY, struct("*").alias("new")
    )
    return (
        target.join(source, DAY_KEY, "full")
        .select(coalesce("new", "old").alias("row"))
        .select("row.*")
    )


def merge_silver(
    bronze: DataFrame,
    silver: Table,
    quarantine: Table,
    run_time: datetime,
    strict: bool = True,
) -> LayerReport:
    """Upsert the latest Bronze readings into Silver in one commit. Existing rows are never deleted.

    In strict mode, a failed Silver check raises and leaves Silver unchanged. Otherwise, the
    quarantine table is overwritten with the latest readings that fail validation and the rows
    with invalid dates (preserved in ``date_text``).
    """
    with pinned(_validate_batch(bronze)) as batch:
        if strict and not filter_invalid_rows(batch).isEmpty():
            raise SILVER_SUITE.failure(batch)
        silver.create(SILVER_SCHEMA)
        route_rows(
            batch,
            lambda valid_rows: silver.merge(
                to_silver_schema(valid_rows, run_time), DAY_KEY
            ),
            quarantine.replace,
        )
    return LayerReport.of(silver, quarantine)


def _validate_batch(bronze: DataFrame) -> DataFrame:
    """Annotate the latest readings and distinct invalid-date rows with Silver check results.

    Invalid-date rows get a synthetic deduplication key, so one scan of Bronze yields both sets.
    Row IDs account for most of the batch size and are kept only for rows that will be quarantined.
    """
    has_invalid_date = isnull("date")
    typed = typed_rows(bronze.withColumn("date_text", col("date"))).withColumns(
        {
            "date_text": when(has_invalid_date, col("date_text")),
            "own_key": when(has_invalid_date, struct("date_text", *RECENCY_COLUMNS)),
        }
    )
    dedup_key = [*DAY_KEY, "own_key"]
    batch = latest_per_key(
        typed.select(*RAW_COLUMNS, "date_text", "own_key"),
        dedup_key,
        descending(*RECENCY_COLUMNS),
    )
    flagged = build_silver_suite(dedup_key).mark(batch).drop("own_key")
    return flagged.withColumn(ROW_ID, when(isnotnull(REASONS), col(ROW_ID)))


def read_location(silver: Table, location: str) -> DataFrame:
    """Return one location's readings, scanning only the files in its bucket."""
    location_df = silver.spark.range(1).select(lit(location).alias("location"))
    return silver.read_partitions_of(location_df).where(col("location") == location)


def change_feed(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Dry-run the upsert and return the rows it would insert or update, with their existing values.

    Rows with a new load ID but unchanged metrics are excluded.
    """
    value_columns = [*METRICS, "ingestion_load_id"]
    source = get_valid_latest_readings(bronze).withColumnRenamed(
        LOAD_ID, "ingestion_load_id"
    )
    target = silver.select(*DAY_KEY, struct(*value_columns).alias("old"))
    metrics_changed = struct(*METRICS) != struct(*[f"old.{name}" for name in METRICS])
    change_type = when(isnull("old"), "insert").when(metrics_changed, "update")
    return (
        source.join(target, DAY_KEY, "left")
        .where(change_type.isNotNull())
        .select(
            "date",
            "location",
            change_type.alias("change"),
            *value_columns,
            *[col("old")[name].alias(f"old_{name}") for name in value_columns],
        )
    )
