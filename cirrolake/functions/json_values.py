"""Strict JSON parsing that rejects malformed input and avoids type coercion.

By default, ``from_json`` accepts single quotes, ignores trailing content after the first value and
discards an entire array when one element has the wrong type.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    map_from_arrays,
    schema_of_variant,
    struct,
    substring,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_SENTINEL_FIELD = "_seal"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Maps the three-letter prefix of a parsed variant's SQL type to its JSON type.
_JSON_TYPES = {
    "STR": "string",
    "DEC": "number",
    "BIG": "number",
    "DOU": "number",
    "BOO": "boolean",
    "ARR": "array",
    "OBJ": "object",
}


def parse_json_map(col_name: str) -> Column:
    """Parse a JSON object into a map of variants. Return null for any other input."""
    return _parse_strict_object(col_name, MapType(StringType(), VariantType()))


def parse_json_struct(col_name: str, schema: StructType) -> Column:
    """Parse a JSON object into a struct with the given ``schema``. Return null for any other input.

    Where a double is expected, a value that is not a JSON number becomes null without affecting
    other values. Only rows that fail the typed parse are reparsed and cast value by value.
    """
    fallback = _bind_once(
        _parse_strict_object(col_name, _replace_doubles_with_variants(schema)),
        lambda record: _cast_variants_to_doubles(record, schema),
    )
    return coalesce(_parse_strict_object(col_name, schema), fallback)


def json_type(variant: Column) -> Column:
    """Return ``string``, ``number``, ``boolean``, ``array`` or ``object``, or null for a JSON null."""
    type_map = map_from_arrays(lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values())))
    return try_element_at(type_map, substring(schema_of_variant(variant), 1, 3))


def variant_to_double(variant: Column) -> Column:
    """Cast a JSON number variant to double. Other values, such as ``"7.5"`` and ``true``, become null."""
    return when(~is_variant_null(variant), to_json(variant).try_cast("double"))


def _parse_strict_object(col_name: str, schema: StructType | MapType) -> Column:
    """Parse a JSON column, returning null unless it is exactly one object that conforms to ``schema``.

    The input is wrapped in an array and followed by a sentinel object containing its hash. The
    sentinel parses as the second element only if the input has no trailing content.
    """
    checksum = xxhash64(col_name)
    wrapped_json = concat(
        lit('{"pair":['),
        col_name,
        lit(f',{{"{_SENTINEL_FIELD}":'),
        checksum.cast("string"),
        lit("}]}"),
    )
    is_struct = isinstance(schema, StructType)
    element_type = (
        StructType([*schema, StructField(_SENTINEL_FIELD, StringType())])
        if is_struct
        else schema
    )
    envelope_schema = (
        StructType().add("pair", ArrayType(element_type)).add("fault", StringType())
    )

    def unwrap(parsed: Column) -> Column:
        payload = get(parsed["pair"], 0)
        sentinel = get(parsed["pair"], 1)
        is_valid = parsed["fault"].isNull() & (
            sentinel[_SENTINEL_FIELD].try_cast("long") == checksum
        )
        return when(
            is_valid, payload.dropFields(_SENTINEL_FIELD) if is_struct else payload
        )

    return _bind_once(
        from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS), unwrap
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return transform(array(value), func)[0]


def _replace_doubles_with_variants(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _replace_doubles_with_variants(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_replace_doubles_with_variants(data_type.elementType))
    return VariantType() if isinstance(data_type, DoubleType) else data_type


def _cast_variants_to_doubles(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = [
            _cast_variants_to_doubles(value[field.name], field.dataType).alias(
                field.name
            )
            for field in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            value,
            lambda element: _cast_variants_to_doubles(element, data_type.elementType),
        )
    return variant_to_double(value) if isinstance(data_type, DoubleType) else value
