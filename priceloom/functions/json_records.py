"""Strict parsing of a string as exactly one JSON object, with or without a schema.

Spark's parsers ignore trailing content after the first value, and ``from_json`` coerces any value to a string if
the schema declares one. Both behaviors would mask scraper errors, so this module prevents them.
"""

import secrets
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_max,
    concat,
    from_json,
    get,
    lit,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    VariantType,
)

from priceloom.functions.binding import let
from priceloom.functions.json_values import (
    OBJECT_TYPE,
    as_boolean,
    as_integer,
    as_number,
    as_string,
    is_present,
)

# Extra record field that lists the schema fields with a type mismatch.
MISTYPED = "_mistyped"

# Randomly generated per process to avoid collisions with input data.
_END_SENTINEL = f"_end_{secrets.token_hex(6)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# Matches an array, object, boolean or number that ``from_json`` has coerced to a string.
_STRINGIFIED_JSON_PATTERN = r'\A(?:[\[{]|(?:true|false|"-?Infinity"|-?[0-9]++(?:\.[0-9]++)?(?:[Ee][-+]?[0-9]++)?)\z)'


def parse_object(text: Column) -> Column:
    """Parse ``text`` into a map of keys to variants, or null unless it is exactly one valid JSON object."""

    def unwrap_object(wrapper: Column) -> Column:
        is_single_value = try_variant_get(
            wrapper, f"$.items[1].{_END_SENTINEL}", "variant"
        ).isNotNull()
        return when(
            is_single_value, try_variant_get(wrapper, "$.items[0]", OBJECT_TYPE)
        )

    return let(try_parse_json(_wrap_with_sentinel(text)), unwrap_object)


def parse_record(text: Column, schema: str) -> Column:
    """Parse ``text`` into a struct of ``schema`` fields plus ``MISTYPED``, or null unless it is exactly one valid JSON object.

    Fields may be strings, booleans, numbers, variants or structs of these. A missing, null or mistyped field
    becomes null without affecting the others. ``from_json`` handles nearly every line. If it fails, or returns a
    string that may have been coerced, the line is reparsed field by field at five times the cost.
    """
    return _parse(text, StructType.fromDDL(schema))


def is_json_object(text: Column) -> Column:
    return _parse(text, StructType()).isNotNull()


def has_value(record: Column, field_name: str) -> Column:
    """Check whether a ``parse_record`` field was non-null in the input, even if it had the wrong type."""
    return record[field_name].isNotNull() | array_contains(record[MISTYPED], field_name)


def _wrap_with_sentinel(text: Column) -> Column:
    """Wrap ``text`` in an array with a trailing sentinel, which is at index 1 only if ``text`` is one complete value."""
    return concat(lit('{"items":['), text, lit(f',{{"{_END_SENTINEL}":true}}]}}'))


def _parse(text: Column, schema: StructType) -> Column:
    def parse_from_variants(members: Column) -> Column:
        def with_mistyped(record: Column) -> Column:
            mistyped_names = (
                when(is_present(members[name]) & record[name].isNull(), name)
                for name in schema.names
            )
            return record.withField(
                MISTYPED, array_compact(array(*mistyped_names)).cast("array<string>")
            )

        return let(_cast_fields(members, schema), with_mistyped)

    def unwrap_or_reparse(wrapper: Column) -> Column:
        record = get(wrapper["items"], 0)
        is_valid = wrapper["error"].isNull() & get(wrapper["items"], 1)[_END_SENTINEL]
        coercion_flags = array(
            lit(False),
            *(
                field.rlike(_STRINGIFIED_JSON_PATTERN)
                for field in _iter_string_fields(record, schema)
            ),
        )
        fast_path_record = record.withField(
            MISTYPED, array().cast("array<string>")
        ).dropFields(_END_SENTINEL)
        return when(is_valid & ~array_max(coercion_flags), fast_path_record).otherwise(
            let(parse_object(text), parse_from_variants)
        )

    item_schema = StructType(list(schema)).add(_END_SENTINEL, "boolean")
    wrapper_schema = (
        StructType().add("items", ArrayType(item_schema)).add("error", "string")
    )
    return let(
        from_json(_wrap_with_sentinel(text), wrapper_schema, _STRICT_JSON_OPTIONS),
        unwrap_or_reparse,
    )


def _iter_string_fields(record: Column, schema: StructType) -> Iterator[Column]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_string_fields(record[field.name], field.dataType)
        elif isinstance(field.dataType, StringType):
            yield record[field.name]


def _cast_fields(members: Column, schema: StructType) -> Column:
    fields = (
        _cast_value(members[field.name], field.dataType).alias(field.name)
        for field in schema
    )
    return when(members.isNotNull(), struct(*fields))


def _cast_value(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType():
            return as_string(value)
        case BooleanType():
            return as_boolean(value)
        case IntegerType() | LongType():
            return as_integer(value, data_type.simpleString())
        case DoubleType():
            return as_number(value)
        case VariantType():
            return value
        case StructType():
            return let(
                value.try_cast(OBJECT_TYPE),
                lambda members: _cast_fields(members, data_type),
            )
    raise TypeError(f"a record cannot have a field of type {data_type.simpleString()}")
