"""Parse weather API responses, whose bodies contain a date array and one parallel array per metric."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    isnull,
    posexplode,
    posexplode_outer,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from cirrolake.functions.dates import parse_iso_date
from cirrolake.functions.json_values import parse_json_map, parse_json_struct
from cirrolake.functions.values import evaluate_once
from cirrolake.operators.latest import descending, latest_per_key
from cirrolake.operators.lookup import lookup_join
from cirrolake.operators.spread import spread
from cirrolake.schemas import DAY_KEY, METRICS

HTTP_OK = 200

# Calls with the same values in these columns are attempts at the same request.
REQUEST_KEY = ["location", "start_date", "end_date"]


def request_failure_reason() -> Column:
    """Return a call's failure reason: ``timed_out``, ``refused`` or ``malformed``, or null on success."""
    return (
        when(isnull("http_status"), "timed_out")
        .when(col("http_status") != HTTP_OK, "refused")
        .when(isnull(parse_json_map("body")), "malformed")
    )


def flatten(
    responses_df: DataFrame,
    metrics: Sequence[str] = METRICS,
    keep_dayless: bool = False,
) -> DataFrame:
    """Explode each successful, well-formed response into one row per entry of ``daily.time``.

    ``body`` is replaced by ``position`` (zero-based), ``date`` (unparsed) and the metrics. A metric is
    null if its array is missing or too short, or its entry is non-numeric; extra entries are
    ignored. With ``keep_dayless``, a response without dates is kept as one row with a null position.
    """
    is_success = col("http_status") == HTTP_OK
    if keep_dayless:
        bodies_df = responses_df.withColumn("body", when(is_success, col("body")))
    else:
        bodies_df = responses_df.where(is_success)
    daily_schema = StructType(
        [StructField(name, ArrayType(DoubleType())) for name in metrics]
    )
    body_schema = StructType().add(
        "daily", daily_schema.add("time", ArrayType(StringType()))
    )
    parsed_df = bodies_df.withColumn(
        "daily", evaluate_once(parse_json_struct("body", body_schema)["daily"])
    )

    dates = col("daily.time")
    metric_arrays = [
        coalesce(col("daily")[name], array()).alias(name) for name in metrics
    ]
    entries = F.slice(
        arrays_zip(dates.alias("date"), *metric_arrays), 1, array_size(dates)
    )
    explode = posexplode_outer if keep_dayless else posexplode
    passthrough_cols = [column for column in responses_df.columns if column != "body"]
    exploded_df = parsed_df.select(
        *passthrough_cols, explode(entries).alias("position", "entry")
    )
    return exploded_df.select(*passthrough_cols, "position", "entry.*")


def parse_daily_records(
    responses_df: DataFrame, locations_df: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Flatten responses and parse ``date``, dropping entries without a valid ``yyyy-MM-dd`` date.

    Only responses whose ``location`` is in ``locations_df`` are parsed, and its other columns are joined in.
    """
    matched_df = lookup_join(
        spread(responses_df, "response_id"), locations_df, ["location"]
    )
    return (
        flatten(matched_df, metrics)
        .withColumn("date", evaluate_once(parse_iso_date("date")))
        .dropna(subset="date")
    )


def get_latest_daily_records(df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the most recently fetched record for each location, date and any additional ``group_cols``."""
    return latest_per_key(
        df, [*group_cols, *DAY_KEY], descending("fetched_at", "response_id", "position")
    )
