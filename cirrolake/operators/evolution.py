"""Schema evolution rules for all tables: columns may be added, but types may not change."""

from dataclasses import dataclass

from pyspark.sql.types import StructType


class SchemaViolation(ValueError):
    """Raised when incoming data is incompatible with the target schema."""


@dataclass(frozen=True)
class SchemaDiff:
    """Names of the columns that are added, missing or retyped relative to the stored schema."""

    added: list[str]
    missing: list[str]
    retyped: list[str]


def schema_diff(stored: StructType, incoming: StructType) -> SchemaDiff:
    """Compare schemas by column name and type, ignoring case, order and nullability as Spark does."""
    old_types, new_types = (
        {column.name.lower(): column.dataType.simpleString() for column in schema}
        for schema in (stored, incoming)
    )
    return SchemaDiff(
        added=[name for name in incoming.names if name.lower() not in old_types],
        missing=[name for name in stored.names if name.lower() not in new_types],
        retyped=[
            name
            for name in new_types
            if name in old_types and old_types[name] != new_types[name]
        ],
    )


def evolve_schema(
    stored: StructType, incoming: StructType, allow_new: bool = True
) -> StructType:
    """Return the stored schema with any new incoming columns appended.

    Raises :class:`SchemaViolation` if a type changed, or if columns were added and ``allow_new`` is false.
    """
    diff = schema_diff(stored, incoming)
    if diff.retyped:
        raise SchemaViolation(
            f"the type of {diff.retyped} is frozen: "
            f"{incoming.simpleString()} does not fit {stored.simpleString()}"
        )
    if diff.added and not allow_new:
        raise SchemaViolation(f"new columns are not allowed: {diff.added}")
    return StructType([*stored, *(incoming[name] for name in diff.added)])
