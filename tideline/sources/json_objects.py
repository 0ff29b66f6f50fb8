"""Strict parsing of record values that should each contain a single JSON object."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    is_valid_utf8,
    is_variant_null,
    lit,
    schema_of_variant,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_MARKER = "_end_of_record"

# Maps each declared type to the schema_of_variant types it accepts.
_ACCEPTED_VARIANT_TYPES = {
    StringType(): ["STRING"],
    BooleanType(): ["BOOLEAN"],
    IntegerType(): ["BIGINT"],
    LongType(): ["BIGINT"],
    DoubleType(): ["BIGINT", "DECIMAL", "DOUBLE"],
}


def with_json_object(
    df: DataFrame, output_col: str, value_col: str, schema: StructType
) -> DataFrame:
    """Parse ``value_col`` into the struct ``output_col``, or null if it is not a single valid UTF-8 JSON object.

    A missing or mistyped field becomes null without affecting other fields.

    ``from_json`` alone cannot distinguish ``{}`` from malformed input and ignores content after the first
    value. The text is therefore wrapped in an array whose second element is a sentinel holding the text's
    checksum. The parser finds the sentinel at that index only if exactly one value precedes it.

    A syntax error inside a declared field only nulls that field. To detect this, rows with a null field
    (and only those) are parsed again without any declared fields.
    """
    text = col(value_col).cast("string")
    checksum = xxhash64(value_col)
    wrapped_json = concat(
        lit("["), text, lit(f',{{"{_END_MARKER}":'), checksum.cast("string"), lit("}]")
    )

    def parse_fields(*fields: StructField) -> Column:
        item_type = StructType([*fields, StructField(_END_MARKER, LongType())])
        return from_json(wrapped_json, ArrayType(item_type), _STRICT_JSON_OPTIONS)

    # Use explode as an optimization barrier. Otherwise Catalyst inlines the parse into every filter on the result.
    items = explode(array(parse_fields(*schema)))
    is_single_value = (get(output_col, 1)[_END_MARKER] == checksum) & is_valid_utf8(
        text
    )
    has_all_fields = reduce(
        and_,
        [get(output_col, 0)[field].isNotNull() for field in schema.names],
        lit(True),
    )
    is_well_formed = has_all_fields | (get(parse_fields(), 1)[_END_MARKER] == checksum)
    validated = explode(
        array(when(is_single_value & is_well_formed, get(output_col, 0)))
    )
    return df.withColumn(output_col, items).withColumn(output_col, validated)


def to_variant_schema(schema: StructType) -> StructType:
    """Return ``schema`` with every field as a variant, so parsing preserves each value's JSON type."""
    return StructType([StructField(name, VariantType()) for name in schema.names])


def is_absent(variant: Column) -> Column:
    """Return whether a variant field is missing or JSON ``null``."""
    return variant.isNull() | is_variant_null(variant)


def is_unreadable(variant: Column, value_col: str, field: str) -> Column:
    """Return whether ``field`` is in ``value_col`` but is not a valid variant, e.g. an object with duplicate keys."""
    as_text = from_json(
        col(value_col).cast("string"),
        StructType().add(field, StringType()),
        _STRICT_JSON_OPTIONS,
    )
    return variant.isNull() & as_text[field].isNotNull()


def has_type(variant: Column, data_type: DataType) -> Column:
    """Return whether a variant field matches ``data_type`` without coercion. A quoted number counts as a string."""
    if data_type not in _ACCEPTED_VARIANT_TYPES:
        raise ValueError(f"cannot check JSON fields of type {data_type.simpleString()}")
    type_matches = substring_index(schema_of_variant(variant), "(", 1).isin(
        _ACCEPTED_VARIANT_TYPES[data_type]
    )
    return (
        type_matches & variant.try_cast(data_type).isNotNull()
        if data_type == IntegerType()
        else type_matches
    )
