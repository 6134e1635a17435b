"""Schema drift detection and audits of landing files against the expected Bronze schema."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    is_variant_null,
    isnull,
    lit,
    map_keys,
    min_by,
    struct,
    when,
)

from cirrolake.functions.json_values import parse_json_map, json_type
from cirrolake.functions.values import evaluate_once
from cirrolake.operators.spread import spread
from cirrolake.schemas import LOAD_ID, METRICS, RAW_COLUMNS
from cirrolake.sources.landing import is_blank, is_data_file, parse_json_objects

DECLARED_TYPES = {
    name: "number" if name in METRICS else "string" for name in RAW_COLUMNS
}


def field_values(json_objects: DataFrame) -> DataFrame:
    """Explode landed objects into one row per field, with ``field_name`` and ``json_type``.

    JSON nulls are excluded. Lines read directly from the landing folder have no ``line_no``, so it
    defaults to 0 and lines within a file tie on position.
    """
    load_id = col("fields")[LOAD_ID].cast("string").alias("load_id")
    line_no = (
        col("line_no") if "line_no" in json_objects.columns else lit(0).alias("line_no")
    )
    return (
        json_objects.select("file_path", line_no, load_id, "fields")
        .select(
            "file_path",
            "line_no",
            "load_id",
            explode("fields").alias("field_name", "value"),
        )
        .where(~is_variant_null("value"))
        .withColumn("json_type", json_type(col("value")))
        .drop("value")
    )


def arrival_order() -> Column:
    """Return the arrival sort key for :func:`field_values` rows: load ID (nulls last), file and line."""
    return struct(isnull("load_id"), "load_id", "file_path", "line_no", "json_type")


def _summarise_field_types(json_objects: DataFrame) -> DataFrame:
    per_file = (
        field_values(json_objects)
        .groupBy("field_name", "json_type", "file_path", "load_id")
        .agg(count("*").alias("lines"), F.min("line_no").alias("line_no"))
    )
    return per_file.groupBy("field_name", "json_type").agg(
        F.sum("lines").alias("line_count"),
        count_distinct("file_path").alias("file_count"),
        F.min(arrival_order()).alias("first_seen"),
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Classify each observed field and type as ``declared``, ``added`` or ``type_changed``.

    The expected type of an undeclared field is inferred from its first value.
    """
    field_name = col("field_name")
    declared_type = when(field_name.isin(*METRICS), "number").when(
        field_name.isin(RAW_COLUMNS), "string"
    )
    first_type = min_by("json_type", "first_seen").over(Window.partitionBy(field_name))
    drift_status = (
        when(col("json_type") != coalesce(declared_type, first_type), "type_changed")
        .when(declared_type.isNull(), "added")
        .otherwise("declared")
    )
    return _summarise_field_types(parse_json_objects(lines)).select(
        "field_name",
        "json_type",
        "line_count",
        "file_count",
        col("first_seen.load_id").alias("first_load_id"),
        drift_status.alias("verdict"),
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Report whether Bronze reads each landing file and how many of its lines would lose data.

    A mistyped metric silently becomes null in Bronze, and an extra field is silently dropped.
    """
    fields = col("fields")
    is_blank_line = is_blank(col("line_text"))
    has_type_mismatch = reduce(
        or_, (json_type(fields[name]) != "number" for name in METRICS)
    )
    extra_fields = array_except(map_keys(fields), lit(RAW_COLUMNS))
    return (
        spread(lines, "line_text")
        .withColumn("fields", evaluate_once(parse_json_map("line_text")))
        .groupBy("file_path")
        .agg(
            is_data_file(col("file_path")).alias("is_read"),
            count("*").alias("line_count"),
            count_if(is_blank_line).alias("blank_lines"),
            count(fields).alias("object_lines"),
            count_if(fields.isNull() & ~is_blank_line).alias("broken_lines"),
            count_if(has_type_mismatch).alias("mistyped_lines"),
            count_if(array_size(extra_fields) > 0).alias("extra_field_lines"),
        )
    )
