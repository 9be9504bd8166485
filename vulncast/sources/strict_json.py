"""Strict JSON parsing: the input must be exactly one value that matches a declared schema.

Spark's built-in parser is more permissive in two ways. It ignores trailing content after the first value, and it
coerces any value to text where the schema declares a string.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from vulncast.functions.basic import any_of

_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "damage",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# The field name is random so that input cannot spoof the envelope that wraps it.
_SENTINEL = f"seal_{uuid.uuid4().hex}"


def with_parsed_json(
    df: DataFrame, json_col: Column, schema: str, output_col: str
) -> DataFrame:
    """Parse the JSON object in ``json_col`` into ``output_col``, which is null unless it fully matches ``schema``.

    Any field or element may be missing or null, and undeclared fields are ignored. The input is parsed only once.
    """
    data_type = DataType.fromDDL(schema)
    element_schema = _replace_strings_with_variants(data_type).add(
        _SENTINEL, BooleanType()
    )
    envelope_schema = (
        StructType()
        .add(_SENTINEL, ArrayType(element_schema))
        .add("damage", StringType())
    )
    # Trailing content either makes this array malformed, adds elements, or leaves the sentinel element outside it.
    wrapped_json = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), json_col, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    values = F.col(output_col)[_SENTINEL]
    value = F.get(values, 0).dropFields(_SENTINEL)
    is_well_formed = (
        F.col(output_col)["damage"].isNull()
        & (F.array_size(values) == 2)
        & F.get(values, 1)[_SENTINEL]
    )
    validated_value = F.when(
        is_well_formed & ~_has_string_type_mismatch(value, data_type),
        value.cast(data_type),
    )
    return df.withColumn(
        output_col, F.from_json(wrapped_json, envelope_schema, _JSON_OPTIONS)
    ).withColumn(output_col, validated_value)


def _replace_strings_with_variants(data_type: DataType) -> DataType:
    """Recursively replace string types with variants, which preserve each value's original JSON type."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _replace_strings_with_variants(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_replace_strings_with_variants(data_type.elementType))
    return VariantType() if isinstance(data_type, StringType) else data_type


def _has_string_type_mismatch(value: Column, data_type: DataType) -> Column:
    """Check for a non-null, non-string value where ``data_type`` declares a string. The result is never null."""
    if isinstance(data_type, StructType):
        return any_of(
            _has_string_type_mismatch(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return F.exists(
            value, lambda item: _has_string_type_mismatch(item, data_type.elementType)
        ).eqNullSafe(True)
    if isinstance(data_type, StringType):
        return F.schema_of_variant(value).isin("STRING", "VOID").eqNullSafe(False)
    return F.lit(False)
