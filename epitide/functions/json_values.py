"""Strictly typed JSON access using Spark's VARIANT type.

`from_json` coerces numbers to strings to match the schema and cannot distinguish null from missing
fields. Configs need both distinctions, so a value is used only if it has the expected JSON type.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    schema_of_variant,
    struct,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    MapType,
    StringType,
    StructType,
)

from epitide.functions.arrays import bind

_PROPERTIES = "map<string,variant>"

# Spark type -> regex matching the compatible VARIANT types.
_JSON_TYPES = {
    StringType: "^STRING",
    IntegerType: "^BIGINT",
    DoubleType: "^(BIGINT|DECIMAL|DOUBLE)",
    ArrayType: "^ARRAY",
    MapType: "^OBJECT",
    StructType: "^OBJECT",
}


def variant_to_map(value: Column) -> Column:
    """Convert a JSON object to a map from name to VARIANT; null for any other value."""
    return try_variant_get(value, "$", _PROPERTIES)


def parse_object(text: Column) -> Column:
    """Parse exactly one JSON object into a map of its properties; null for any other text.

    Spark's parser ignores content after the first value. To detect trailing content, the text is
    parsed as `[text, checksum]` and accepted only if the second element equals the checksum.
    """
    checksum = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
    return bind(
        try_parse_json(wrapped),
        lambda parsed: when(
            try_variant_get(parsed, "$[1]", "bigint") == checksum,
            try_variant_get(parsed, "$[0]", _PROPERTIES),
        ),
    )


def has_type(value: Column, data_type: DataType) -> Column:
    """Check whether a VARIANT is present and its top-level JSON type matches `data_type`."""
    type_matches = schema_of_variant(value).rlike(_JSON_TYPES[type(data_type)])
    if isinstance(data_type, IntegerType):
        type_matches &= try_variant_get(value, "$", "int").isNotNull()
    return coalesce(type_matches, lit(False))


def cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a VARIANT to `data_type`. Missing and mistyped values, at any depth, become null."""
    if isinstance(data_type, StructType):
        return bind(
            variant_to_map(value), lambda props: _cast_to_struct(props, data_type)
        )
    if isinstance(data_type, MapType):
        return transform_values(
            variant_to_map(value), lambda _, v: cast_variant(v, data_type.valueType)
        )
    if isinstance(data_type, ArrayType):
        elements = try_variant_get(value, "$", "array<variant>")
        return transform(
            elements, lambda element: cast_variant(element, data_type.elementType)
        )
    type_matches = schema_of_variant(value).rlike(_JSON_TYPES[type(data_type)])
    return when(type_matches, try_variant_get(value, "$", data_type.simpleString()))


def _cast_to_struct(properties: Column, schema: StructType) -> Column:
    fields = [
        cast_variant(properties[field.name], field.dataType).alias(field.name)
        for field in schema
    ]
    return when(properties.isNotNull(), struct(*fields))
