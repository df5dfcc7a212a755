"""Split CSV lines into fields and convert between fields and typed values.

Spark's CSV parser silently repairs malformed quoting and cannot distinguish a short record from one
with trailing nulls. Loaders that must report every bad record need the stricter parsing in this module.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import DataType, IntegralType, TimestampNTZType, TimestampType

from eventferry.functions.times import (
    as_wall_clock,
    format_event_time,
    parse_event_time,
    parse_wall_clock,
)

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_INTEGER_PATTERN = r"^[+-]?\d+\z"
_DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Return null if a quoted field does not end at its closing quote."""

    def unquote(field: Column) -> Column:
        inner = substr(field, lit(2), length(field) - 2)
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    terminated_line = concat(line, lit(","))
    fields = transform(
        regexp_extract_all(terminated_line, lit(f"({_FIELD_PATTERN}),"), 1), unquote
    )
    is_well_formed = terminated_line.rlike(rf"^(?:{_FIELD_PATTERN},)++\z")
    return when(~line.contains('"'), split(line, ",")).when(is_well_formed, fields)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type`` without trimming it. Return null if it is invalid."""
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, TimestampNTZType):
        return parse_wall_clock(text)
    return (
        parse_event_time(text)
        if isinstance(data_type, TimestampType)
        else text.try_cast(data_type)
    )


def format_field(value: Column, data_type: DataType) -> Column:
    """Format a value for CSV export; the inverse of :func:`parse_field`."""
    if isinstance(data_type, TimestampType):
        return format_event_time(as_wall_clock(value))
    return (
        format_event_time(value)
        if isinstance(data_type, TimestampNTZType)
        else value.cast("string")
    )


def is_decimal_number(text: Column) -> Column:
    """Check that ``text`` is an optional sign, digits with at most one decimal point, and an optional exponent."""
    return text.rlike(_DECIMAL_PATTERN)
