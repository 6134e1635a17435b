"""File-level lineage from the landing folder to each Gold month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lead, row_number, struct

from cirrolake.operators.checks import any_fails, filter_valid_rows
from cirrolake.operators.latest import descending
from cirrolake.operators.periods import aggregate_by_month
from cirrolake.operators.spread import spread
from cirrolake.plans.silver import RECENCY_COLUMNS, dated_rows
from cirrolake.quality.suites import SILVER_VALUE_CHECKS, landing_suite
from cirrolake.schemas import DAY_KEY, SOURCE_FILE
from cirrolake.sources.landing import is_data_file, parse_raw_rows


def gold_lineage(lines: DataFrame, locations: DataFrame) -> DataFrame:
    """Trace the lines that pass Bronze validation to Gold, per month, location and ``source_file``.

    ``line_count`` counts those with a valid date. Of the days whose latest record is in the file,
    ``gold_days`` reach Gold and ``rejected_days`` fail the Silver checks; ties go to the greatest path.
    ``sole_days`` counts the Gold days found in no other file, which would be lost without this one.

    Lines are first aggregated per key and file, so each window partition has at most one row per
    file, regardless of the number of duplicates.
    """
    data_lines = spread(lines.where(is_data_file(col("file_path"))), "line_text")
    valid_rows = dated_rows(
        filter_valid_rows(landing_suite(locations).mark(parse_raw_rows(data_lines)))
    )
    per_file = valid_rows.groupBy(*DAY_KEY, col(SOURCE_FILE).alias("source_file")).agg(
        count("*").alias("lines"), F.max(struct(*RECENCY_COLUMNS)).alias("best")
    )
    recency_window = Window.partitionBy(*DAY_KEY).orderBy(
        *descending("best", "source_file")
    )
    ranked = per_file.select(
        "*",
        "best.*",
        (row_number().over(recency_window) == 1).alias("wins"),
        lead("source_file").over(recency_window).isNull().alias("is_last"),
    )
    is_rejected = any_fails(SILVER_VALUE_CHECKS)
    return aggregate_by_month(
        ranked,
        ["location", "source_file"],
        line_count=F.sum("lines"),
        gold_days=count_if(col("wins") & ~is_rejected),
        rejected_days=count_if(col("wins") & is_rejected),
        sole_days=count_if(col("wins") & ~is_rejected & col("is_last")),
    )
