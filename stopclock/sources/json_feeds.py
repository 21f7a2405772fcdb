"""Parse feed JSON with declared schemas. Missing fields are null; unknown fields are ignored."""

from __future__ import annotations

import operator
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    forall,
    from_json,
    get,
    inline,
    lit,
    schema_of_variant,
    size,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from stopclock.schemas import FeedType

_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "malformed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_json_records(
    payloads: DataFrame, json_col: str, record_type: FeedType
) -> DataFrame:
    """Replace ``json_col`` with a ``records`` column containing the parsed JSON array.

    ``records`` is null unless the input is one complete array of objects matching the schema.
    ``from_json`` alone is too permissive: it accepts a single object as an array, ignores trailing
    text and nulls out mistyped fields. Wrapping the input in an envelope detects all three cases.
    """
    # Emitting these from a generator runs each parse once, however many filters reference it.
    parse_results = struct(
        _parse_with_envelope(json_col, record_type.json).alias("_envelope"),
        _has_valid_string_fields(json_col, record_type.json).alias("_has_strings"),
    )
    records = get("_envelope.payloads", 0)
    is_valid = _is_well_formed(col("_envelope")) & col("_has_strings")
    if isinstance(record_type.json, StructType):
        is_valid &= forall(records, lambda record: record.isNotNull())
    return (
        payloads.select("*", inline(array(parse_results)))
        .withColumn(
            "records", when(is_valid, records.cast(ArrayType(record_type.table)))
        )
        .drop(json_col, "_envelope", "_has_strings")
    )


def _parse_with_envelope(json_col: str, element_type: DataType) -> Column:
    envelope_schema = (
        StructType()
        .add("payloads", ArrayType(ArrayType(element_type)))
        .add("closed", BooleanType())
        .add("malformed", StringType())
    )
    wrapped_json = concat(lit('{"payloads":['), json_col, lit('],"closed":true}'))
    return from_json(wrapped_json, envelope_schema, _JSON_OPTIONS)


def _is_well_formed(envelope: Column) -> Column:
    return (
        envelope["closed"]
        & envelope["malformed"].isNull()
        & (size(envelope["payloads"]) == 1)
    )


def _has_valid_string_fields(json_col: str, element_type: DataType) -> Column:
    """Check that every string field contains a JSON string or null.

    Spark coerces any value to a string, so this requires a second parse with those fields as
    variants. That parse is skipped unless the JSON contains a Unicode-escaped letter, or a string
    field's name followed by something other than a string or null.
    """
    field_pattern = "|".join(sorted(set(_iter_string_fields(element_type))))
    if not field_pattern:
        return lit(True)
    needs_reparse = col(json_col).rlike(rf'"(?:{field_pattern})"\s*+:\s*+[^"n]')
    needs_reparse |= col(json_col).rlike(r"\\u00[4-7]")

    def is_valid(envelope: Column) -> Column:
        payloads_type = ArrayType(ArrayType(element_type))
        return _is_well_formed(envelope) & _variants_are_strings(
            envelope["payloads"], payloads_type
        )

    reparsed = array(
        _parse_with_envelope(json_col, _replace_strings_with_variants(element_type))
    )
    return when(needs_reparse, forall(reparsed, is_valid)).otherwise(True)


def _iter_string_fields(dtype: DataType, name: str = "") -> Iterator[str]:
    match dtype:
        case StringType():
            yield name
        case ArrayType():
            yield from _iter_string_fields(dtype.elementType, name)
        case StructType():
            for field in dtype:
                yield from _iter_string_fields(field.dataType, field.name)


def _replace_strings_with_variants(dtype: DataType) -> DataType:
    match dtype:
        case StringType():
            return VariantType()
        case ArrayType():
            return ArrayType(_replace_strings_with_variants(dtype.elementType))
        case StructType():
            fields = (
                StructField(field.name, _replace_strings_with_variants(field.dataType))
                for field in dtype
            )
            return StructType(list(fields))
    return dtype


def _variants_are_strings(value: Column, dtype: DataType) -> Column:
    match dtype:
        case StringType():
            return value.isNull() | schema_of_variant(value).isin("STRING", "VOID")
        case ArrayType():
            return value.isNull() | forall(
                value, lambda x: _variants_are_strings(x, dtype.elementType)
            )
        case StructType():
            return reduce(
                operator.and_,
                (
                    _variants_are_strings(value[field.name], field.dataType)
                    for field in dtype
                ),
            )
    return lit(True)
