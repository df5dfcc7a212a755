"""Strict JSON serialization and parsing of rows, without loss of precision."""

import re
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    md5,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    substr,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from eventferry.functions.times import (
    as_wall_clock,
    format_message_time,
    parse_event_time,
)
from eventferry.schemas import columns

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_STRING_LITERAL_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'
_TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)
_FLOAT_TYPES = (FloatType, DoubleType)


def row_json(schema: StructType) -> Column:
    """Serialize the ``schema`` columns as a compact JSON object, preserving key order, nulls and microseconds."""

    def format_column(name: str, data_type: DataType) -> Column:
        if isinstance(data_type, TimestampType):
            return format_message_time(as_wall_clock(col(name)))
        return (
            format_message_time(col(name))
            if isinstance(data_type, TimestampNTZType)
            else col(name)
        )

    members = [
        format_column(field.name, field.dataType).alias(field.name) for field in schema
    ]
    return to_json(struct(*members), {"ignoreNullFields": "false"})


def parse_json(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``. Return null unless it is exactly one well-formed value of that type.

    ``from_json`` ignores anything after the first value. Parsing the text as the first of two
    array elements makes trailing content a syntax error, still in a single pass. The wrapper object
    ends with a checksum of the text, so the input cannot close the wrapper early undetected.
    """

    def parse(text: Column) -> Column:
        checksum = xxhash64(text)
        wrapped = concat(
            lit('{"values":['),
            text,
            lit(',null],"seal":'),
            checksum.cast("string"),
            lit("}"),
        )

        def extract_value(result: Column) -> Column:
            is_valid = (
                result["corrupt"].isNull()
                & (result["seal"] == checksum)
                & (size(result["values"]) == 2)
            )
            return when(is_valid, get(result["values"], 0))

        wrapper_schema = columns(
            values=ArrayType(data_type), seal=LongType(), corrupt=StringType()
        )
        return _let(
            from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS), extract_value
        )

    return _let(text, parse)


def parse_payload(text: Column, schema: StructType) -> Column:
    """Parse a message into the types of :func:`payload_schema`. Return null unless it is a JSON object.

    Typical messages are parsed once. The parser reformats fractional numbers in string fields and
    fails on some objects in integer fields, so messages that may contain either are reparsed.
    """
    verbatim_names = [
        field.name
        for field in schema
        if isinstance(field.dataType, StringType | IntegralType)
    ]
    if not verbatim_names:
        return parse_json(text, payload_schema(schema))
    key_pattern = "|".join(f'"{re.escape(name)}"' for name in verbatim_names)
    # The second alternative matches an escaped ASCII character, which could hide a key from the first.
    reparse_pattern = (
        rf'["\\](?:(?=\s*+:\s*+(?:[\[{{]|-0|-?\d++[.eE]))(?<={key_pattern})|u00[2-7])'
    )

    def may_be_altered(parsed: Column) -> Column:
        """Check cheaply for signs of a reformatted number, array or object, so most messages skip the regex."""
        strings = array(
            lit(""),
            *(
                parsed[name]
                for name in verbatim_names
                if schema[name].dataType == StringType()
            ),
        )
        has_json_syntax = _let(
            array_join(strings, ""),
            lambda joined: reduce(or_, map(joined.contains, '.[{"')),
        )
        return parsed.isNull() | has_json_syntax | array_contains(strings, "0")

    def parse(text: Column) -> Column:
        def reparse_if_needed(parsed: Column) -> Column:
            needs_reparse = when(may_be_altered(parsed), text.rlike(reparse_pattern))
            return when(
                needs_reparse, _parse_verbatim(text, schema, verbatim_names)
            ).otherwise(parsed)

        return _let(parse_json(text, payload_schema(schema)), reparse_if_needed)

    return _let(text, parse)


def _parse_verbatim(
    text: Column, schema: StructType, verbatim_names: list[str]
) -> Column:
    """Parse the ``verbatim_names`` fields via :func:`_wrap_numbers_in_sentinels`, and the rest from the raw text."""
    field_types = {field.name: field.dataType for field in payload_schema(schema)}
    string_overrides = dict.fromkeys(verbatim_names, StringType())

    def extract_member(name: str, parsed: Column, verbatim: Column) -> Column:
        if name not in verbatim_names:
            return parsed[name]
        value = _strip_sentinels(verbatim[name], text)
        if isinstance(field_types[name], StringType):
            return value
        return coalesce(
            when(verbatim[name].startswith(_sentinel(text)), try_parse_json(value)),
            value.cast("variant"),
        )

    def merge_results(results: Column) -> Column:
        members = [
            extract_member(name, results["plain"], results["verbatim"]).alias(name)
            for name in field_types
        ]
        return when(results["plain"].isNotNull(), struct(*members))

    parsed = parse_json(text, columns(**field_types | string_overrides))
    verbatim = parse_json(_wrap_numbers_in_sentinels(text), columns(**string_overrides))
    return _let(
        struct(parsed.alias("plain"), verbatim.alias("verbatim")), merge_results
    )


def _sentinel(text: Column) -> Column:
    """Build a sentinel from the hash of ``text``, so that it does not occur in ``text``."""
    return concat(lit("#"), md5(text))


def _wrap_numbers_in_sentinels(text: Column) -> Column:
    """Rewrite each JSON number as a sentinel-delimited string so the parser does not reformat it."""
    replacement = concat(
        lit('$1"'), _sentinel(text), lit("$2"), _sentinel(text), lit('"')
    )
    return regexp_replace(text, lit(_NEXT_NUMBER_PATTERN), replacement)


def _strip_sentinels(value: Column, text: Column) -> Column:
    pattern = concat(
        lit('"?'), _sentinel(text), lit("(.*?)"), _sentinel(text), lit('"?')
    )
    return regexp_replace(value, pattern, lit("$1"))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return transform(array(value), func)[0]


def payload_schema(schema: StructType) -> StructType:
    """Build the lenient schema for the initial parse, so one invalid field does not affect the others."""

    def to_lenient_type(data_type: DataType) -> DataType:
        if isinstance(data_type, IntegralType):
            return VariantType()
        return (
            StringType()
            if isinstance(data_type, _TIMESTAMP_TYPES + _FLOAT_TYPES)
            else data_type
        )

    return columns(**{field.name: to_lenient_type(field.dataType) for field in schema})


def to_warehouse_value(member: Column, declared_type: DataType) -> Column:
    """Cast a :func:`payload_schema` member to its warehouse type, or null if it is not a valid ``declared_type``."""
    if isinstance(declared_type, IntegralType):
        return when(
            schema_of_variant(member) == "BIGINT",
            member.try_cast(declared_type).cast("long"),
        )
    if isinstance(declared_type, _TIMESTAMP_TYPES):
        return parse_event_time(member)
    return (
        member.try_cast(declared_type)
        if isinstance(declared_type, _FLOAT_TYPES)
        else member
    )


def object_members(text: Column) -> Column:
    """Return a JSON object's top-level ``(key, value)`` string pairs in order, or null for any other input."""
    return map_entries(parse_json(text, MapType(StringType(), StringType())))


def verbatim_members(text: Column) -> Column:
    """Return :func:`object_members` with the original formatting of every number preserved."""

    def parse_members(text: Column) -> Column:
        wrapped = object_members(_wrap_numbers_in_sentinels(text))
        unwrapped = transform(
            wrapped,
            lambda member: member.withField(
                "value", _strip_sentinels(member["value"], text)
            ),
        )
        return when(object_members(text).isNotNull(), unwrapped)

    return _let(text, parse_members)


def member_types(text: Column) -> Column:
    """Return a JSON object's top-level ``(key, json_type)`` pairs in order, or null for any other input."""
    # "2" and 2 are indistinguishable once parsed as strings, so prefix every string literal with "#" first.
    prefixed_json = regexp_replace(text, _STRING_LITERAL_PATTERN, '"#$1"')

    def infer_member_type(member: Column) -> Column:
        value = member["value"]
        json_type = (
            when(value.isNull(), "null")
            .when(value.startswith("#"), "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .when(value.rlike(r"^-?\d+\z"), "integer")
            .otherwise("float")
        )
        return struct(
            substr(member["key"], lit(2)).alias("key"), json_type.alias("json_type")
        )

    return transform(object_members(prefixed_json), infer_member_type)
