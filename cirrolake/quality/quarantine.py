"""Quarantine invalid rows and loads, and release rows that can be repaired."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    count,
    count_if,
    isnull,
    struct,
    translate,
    trim,
    when,
)

from cirrolake.operators.checks import REASONS, any_fails
from cirrolake.operators.lookup import lookup_join
from cirrolake.quality.gate import stage_valid_rows
from cirrolake.quality.suites import (
    METRIC_RANGE_CHECKS,
    row_validation_suite,
    landing_suite,
    location_known,
)
from cirrolake.schemas import LOAD_ID
from cirrolake.session import run_concurrently
from cirrolake.sources.scratch import materialize
from cirrolake.sources.tables import Progress, Table


def quarantine_invalid_rows(
    raw_df: DataFrame, locations_df: DataFrame, target: Table, quarantine: Table
) -> None:
    """Overwrite ``target`` with valid rows and ``quarantine`` with invalid rows and their ``reasons``."""
    checked_df = row_validation_suite(locations_df).tuned_for(raw_df).mark(raw_df)
    target.replace(stage_valid_rows(checked_df, target, quarantine.replace))


def repair(quarantined_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Apply safe repairs and return each row with its ``original`` values and a ``released`` flag.

    Unknown locations are trimmed and lowercased (ASCII only), and out-of-range metrics are set to
    null. Keys are never imputed. A row is released if it passes the landing checks after repair.
    """
    location_check = location_known(locations_df)
    normalized_location = translate(
        trim("location"), string.ascii_uppercase, string.ascii_lowercase
    )
    repairs = {
        check.column: when(~check.fails(), col(check.column))
        for check in METRIC_RANGE_CHECKS
    }
    repairs["location"] = when(location_check.fails(), normalized_location).otherwise(
        col("location")
    )
    repaired_df = (
        location_check.prepare(quarantined_df.withColumn("original", struct("*")))
        .withColumns(repairs)
        .select(*quarantined_df.drop(REASONS).columns, "original")
    )
    checked_df = landing_suite(locations_df).mark(repaired_df)
    return checked_df.withColumn("released", isnull(REASONS)).drop(REASONS)


def release_repaired(
    quarantine: Table, bronze: Table, journal: Table, locations_df: DataFrame
) -> DataFrame:
    """Move rows that are valid after :func:`repair` to Bronze, and return every row's outcome.

    Outcomes are persisted to ``journal`` first, and the Bronze commit records the source quarantine
    version. This makes retries idempotent: rerunning an interrupted job never releases a row twice.
    """
    progress = Progress(quarantine.root.uri, quarantine.last_change())
    if not journal.has_seen(progress):
        journal.replace(repair(quarantine.read(), locations_df), progress)
    outcomes_df = journal.read()
    is_released = col("released")
    if not outcomes_df.where(is_released).isEmpty():
        bronze.append(
            outcomes_df.where(is_released).drop("original", "released"), progress
        )
        quarantine.replace(outcomes_df.where(~is_released).select("original.*"))
    return outcomes_df


def match_unknown_locations(raw_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Suggest a registered location for each unknown location name in the raw data.

    Matching ignores case, accents, Unicode form and surrounding spaces, and treats inner spaces and
    hyphens as underscores. ``suggested_location`` is null unless exactly one registered name matches.
    """
    join_key = collate(translate(trim("location"), " -", "__"), "UNICODE_CI_AI").alias(
        "spelling"
    )
    lookup_df = locations_df.groupBy(join_key).agg(
        count("*").alias("match_count"),
        when(count("*") == 1, F.min("location")).alias("suggested_location"),
    )
    return (
        raw_df.dropna(subset="location")
        .groupBy("location")
        .agg(count("*").alias("row_count"))
        .join(locations_df, "location", "left_anti")
        .select("*", join_key)
        .join(lookup_df, "spelling", "left")
        .drop("spelling")
        .fillna({"match_count": 0})
    )


def validate_loads(raw_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Run the landing checks and return each load's row count, failed row count and ``published`` flag."""
    suite = landing_suite(locations_df).tuned_for(raw_df)
    failed_rows = count_if(any_fails(suite.checks))
    return (
        suite.prepare(raw_df)
        .groupBy(LOAD_ID)
        .agg(
            count("*").alias("row_count"),
            failed_rows.alias("failed_rows"),
            (failed_rows == 0).alias("published"),
        )
    )


def publish_clean_loads(
    raw_df: DataFrame, locations_df: DataFrame, bronze: Table, load_quarantine: Table
) -> DataFrame:
    """Append fully valid loads to Bronze and write all other loads in full to ``load_quarantine``.

    Loads already in Bronze are not appended again. A resubmitted load replaces its quarantined
    copy. Returns the validation results with each load's ``bronze_rows`` count after the write.
    """
    results_df = materialize(validate_loads(raw_df, locations_df))
    valid_ids_df = results_df.where("published").select(LOAD_ID)

    def append_valid_loads() -> None:
        bronze.create(raw_df.schema)
        new_ids_df = valid_ids_df.join(
            bronze.read().select(LOAD_ID).distinct(), LOAD_ID, "left_anti"
        )
        bronze.append(
            lookup_join(raw_df, new_ids_df, [LOAD_ID], "left_semi").select(
                *raw_df.columns
            )
        )

    def quarantine_invalid_loads() -> None:
        load_quarantine.create(raw_df.schema)
        # Wrap the load ID in a struct for a null-safe join, so rows without an ID match each other.
        join_key = struct(LOAD_ID).alias("load")
        retained_df = lookup_join(
            load_quarantine.read().select("*", join_key),
            results_df.select(join_key),
            ["load"],
            "left_anti",
        )
        invalid_df = lookup_join(raw_df, valid_ids_df, [LOAD_ID], "left_anti")
        load_quarantine.replace(
            retained_df.drop("load").unionByName(invalid_df, allowMissingColumns=True)
        )

    run_concurrently(raw_df.sparkSession, append_valid_loads, quarantine_invalid_loads)
    bronze_counts_df = (
        bronze.read().groupBy(LOAD_ID).agg(count("*").alias("bronze_rows"))
    )
    report_df = results_df.join(bronze_counts_df, LOAD_ID, "left").fillna(
        {"bronze_rows": 0}
    )
    return report_df.withColumnRenamed(LOAD_ID, "load_id")
