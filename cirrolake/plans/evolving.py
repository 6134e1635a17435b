"""Additive schema evolution for landed rows: new fields add columns, and existing types never change."""

import hashlib
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    lit,
    map_filter,
    nullif,
    struct,
    transform_values,
    when,
)
from pyspark.sql.types import StructType

from cirrolake.functions.json_values import json_type
from cirrolake.functions.values import evaluate_once
from cirrolake.operators.checks import REASONS
from cirrolake.operators.evolution import SchemaViolation
from cirrolake.quality.drift import DECLARED_TYPES, arrival_order, field_values
from cirrolake.quality.gate import stage_valid_rows
from cirrolake.schemas import RAW_SCHEMA
from cirrolake.sources.landing import parse_json_objects
from cirrolake.sources.tables import Progress, Table

# Fields announced by the upstream service. Their types are fixed before they first appear in the data.
ANNOUNCED_TYPES = {"wind_speed_10m_max": "number", "station_note": "string"}

COLUMN_TYPES = {
    "string": "string",
    "number": "double",
    "boolean": "boolean",
    "array": "array<string>",
    "object": "map<string,string>",
}


def column_name(field: str) -> str:
    """Return the column name for a field. Names that could collide, such as ``Date``, get a hash suffix."""
    if field in DECLARED_TYPES or (
        re.fullmatch(r"[a-z](_?[a-z0-9])*", field) and field != REASONS
    ):
        return field
    digest = hashlib.sha256(field.encode()).hexdigest()[:8]
    return f"{re.sub('[^a-z0-9]', '_', field.lower())}__{digest}"


def append_evolving(
    lines: DataFrame,
    table: Table,
    quarantine: Table,
    strict: bool = True,
    announced_types: Mapping[str, str] = ANNOUNCED_TYPES,
    progress: Progress | None = None,
) -> None:
    """Append the JSON objects in ``lines`` in a single commit, without rewriting existing files.

    In strict mode, any type change raises and nothing is appended. Otherwise, a row that changes the
    type of a declared or announced field is rejected, and its line is quarantined with those fields
    as ``reasons``. Any other field's type is inferred from its first value, and values of another
    type go to a variant column, ``<name>__<type>``. Pass ``progress`` to make a replayed batch a
    no-op.
    """
    if progress and table.has_seen(progress):
        return
    expected_types = {**DECLARED_TYPES, **announced_types}
    objects = parse_json_objects(lines)
    columns = {
        field.name: col("fields")[field.name].try_cast(field.dataType)
        for field in RAW_SCHEMA
    }
    columns |= _added_columns(
        objects, table.create(RAW_SCHEMA).schema, announced_types, strict
    )
    type_mismatches = [
        when(json_type(col("fields")[field]) != type_name, field)
        for field, type_name in expected_types.items()
    ]
    validated = objects.withColumn(
        REASONS, evaluate_once(nullif(concat_ws(",", *type_mismatches), lit("")))
    )
    fields_by_type = {
        f"{type_name}_fields": _undeclared_fields_of_type(type_name)
        for type_name in COLUMN_TYPES
    }
    flagged = validated.withColumns(fields_by_type).select(
        *[value.alias(name) for name, value in columns.items()],
        REASONS,
        when(isnotnull(REASONS), struct("file_path", "line_text")).alias("_line"),
    )

    def handle_invalid_rows(invalid_rows: DataFrame) -> None:
        quarantine_rows = invalid_rows.select("_line.*", REASONS)
        if strict and (first := quarantine_rows.first()):
            raise SchemaViolation(
                f"{first.file_path} changes the type of {first.reasons}"
            )
        quarantine.append(quarantine_rows, progress)

    table.append(
        stage_valid_rows(flagged, table, handle_invalid_rows).without("_line"), progress
    )


def with_announced(
    df: DataFrame, announced_types: Mapping[str, str] = ANNOUNCED_TYPES
) -> DataFrame:
    """Add a typed null column for each announced field that is not yet in ``df``."""
    missing_columns = {
        column_name(field): lit(None).cast(COLUMN_TYPES[type_name])
        for field, type_name in announced_types.items()
        if column_name(field) not in df.columns
    }
    return df.withColumns(missing_columns)


def _undeclared_fields_of_type(type_name: str) -> Column:
    """Build a map of a row's undeclared fields of one JSON type, so each added column is just a lookup."""
    undeclared = map_filter("fields", lambda name, _: ~name.isin(*DECLARED_TYPES))
    matching = map_filter(undeclared, lambda _, value: json_type(value) == type_name)
    return transform_values(
        matching, lambda _, value: value.try_cast(COLUMN_TYPES[type_name])
    )


def _get_typed_field(field: str, type_name: str) -> Column:
    return col(f"{type_name}_fields")[field]


def _added_columns(
    objects: DataFrame,
    table_schema: StructType,
    announced_types: Mapping[str, str],
    strict: bool,
) -> dict[str, Column]:
    """Return columns for a batch's undeclared fields, keyed by name. Only schema metadata is collected."""
    observed_fields = (
        field_values(objects)
        .where(~col("field_name").isin(*DECLARED_TYPES))
        .groupBy("field_name", "json_type")
        .agg(F.min(arrival_order()).alias("first_seen"))
        .orderBy("first_seen", "field_name")
        .collect()
    )
    types = {
        column_name(field): COLUMN_TYPES[type_name]
        for field, type_name in announced_types.items()
    }
    types |= {column.name: column.dataType.simpleString() for column in table_schema}
    columns = {}
    for field, type_name, _ in observed_fields:
        name = column_name(field)
        if types.setdefault(name, COLUMN_TYPES[type_name]) == COLUMN_TYPES[type_name]:
            columns[name] = _get_typed_field(field, type_name)
        elif strict:
            raise SchemaViolation(
                f"the batch changes the type of {field} to {type_name}"
            )
        elif field not in announced_types:
            columns[f"{name}__{type_name}"] = _get_typed_field(field, type_name)
    return columns
