"""Parse CSV lines into typed records, validating each against its own file's header.

Lines are rows of ``file_id, line_no, line_text``, each a complete record. Headers are attached
with a join rather than a window, so a file of any size can be parsed in parallel.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    get,
    lit,
    min_by,
    nullif,
    octet_length,
    posexplode,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import LongType, StringType, StructType

from eventferry.functions.csv_text import is_decimal_number, parse_field, split_fields
from eventferry.functions.text import ascii_lower
from eventferry.operators.joins import lookup
from eventferry.operators.messages import evaluate_once
from eventferry.operators.running import min_after, sum_before, with_running_aggregates
from eventferry.schemas import EVENT
from eventferry.scratch import materialize

# Rejection reason overrides for unparsable values. The default reason is the column name.
_REASON_BY_COLUMN = {"item_quantity": "quantity", "event_time": "time"}
_TYPES_BY_WIDTH = ("empty", "integer", "float", "text")


def join_continued_lines(lines: DataFrame, max_lines: int = 100_000) -> DataFrame:
    """Merge each record with line breaks in quoted fields into one row, keeping its first line number.

    A multiline record spans from one line with an odd number of quotes to the next such line. Only those
    lines are sorted, so a file of any size stays distributed across tasks. If a quote is not closed within
    ``max_lines``, its line is left unchanged, to be reported as a bad record.
    """
    n_quotes = octet_length("line_text") - octet_length(replace("line_text", lit('"')))
    boundaries_df = materialize(
        lines.filter(n_quotes % 2 == 1).select("file_id", "line_no")
    )
    aggregates = {"n_before": sum_before(lit(1)), "last": min_after(col("line_no"))}
    paired_df = with_running_aggregates(
        boundaries_df, ["file_id"], col("line_no"), aggregates
    ).fillna({"n_before": 0})
    spans_df = paired_df.filter(
        (col("n_before") % 2 == 0) & (col("last") - col("line_no") < max_lines)
    )
    span_lines_df = spans_df.select(
        "file_id", col("line_no").alias("first"), explode(sequence("line_no", "last"))
    )
    span_lines_df = materialize(span_lines_df.toDF("file_id", "first", "line_no"))
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    merged_df = (
        lines.join(span_lines_df, ["file_id", "line_no"])
        .groupBy("file_id", "first")
        .agg(array_join(sorted_lines, "\n"))
    )
    return lines.join(span_lines_df, ["file_id", "line_no"], "left_anti").union(
        merged_df
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """Return the ``header_line_no`` and column names (``header``) from each file's first non-empty line."""
    first_lines_df = (
        lines.filter(col("line_text") != "")
        .groupBy("file_id")
        .agg(
            F.min("line_no").alias("header_line_no"),
            min_by("line_text", "line_no").alias("header"),
        )
    )
    return materialize(first_lines_df.withColumn("header", split_fields(col("header"))))


def classify_records(lines: DataFrame, schema: StructType = EVENT) -> DataFrame:
    """Return one row per record with its source line, the typed ``schema`` columns and a rejection ``reason``.

    Columns are matched by header name, ignoring case and order; missing columns and empty fields are null.
    The reason is null for a valid record. Otherwise it names the first failed check: ``header`` (unknown or
    duplicate name), ``shape`` (malformed quoting or wrong field count), then the first unparsable column.
    """
    names = transform("header", ascii_lower)
    is_known = size(
        array_intersect(names, lit([n.lower() for n in schema.names]))
    ) == size(names)
    positions = array(
        *(array_position(names, n.lower()).cast("int") - 1 for n in schema.names)
    )
    headers_df = file_headers(lines).withColumns(
        {"header_is_known": col("header").isNotNull() & is_known, "places": positions}
    )

    reason = when(~col("header_is_known"), "header").when(~col("fits_header"), "shape")
    typed_columns = []
    for index, field in enumerate(schema):
        text = nullif(get("fields", col("places")[index]), lit(""))
        value = parse_field(text, field.dataType)
        typed_columns.append(value.alias(field.name))
        if not isinstance(field.dataType, StringType):
            reason = reason.when(
                text.isNotNull() & value.isNull(),
                _REASON_BY_COLUMN.get(field.name, field.name),
            )
    return _split_records(lines, headers_df).select(
        *lines.columns, reason.alias("reason"), *typed_columns
    )


def materialize_records(lines: DataFrame, schema: StructType = EVENT) -> DataFrame:
    """Materialize :func:`classify_records` to avoid reparsing. Only bad records keep their ``line_text``."""
    records_df = classify_records(lines, schema)
    return materialize(
        records_df.withColumn(
            "line_text", when(col("reason").isNotNull(), col("line_text"))
        )
    )


def first_bad_records(records: DataFrame) -> DataFrame:
    """Return the ``line_no``, ``reason`` and ``line_text`` of each file's first bad record, if any."""
    bad_df = records.filter(col("reason").isNotNull())
    first_bad_df = bad_df.groupBy("file_id").agg(
        F.min(struct("line_no", "reason", "line_text")).alias("first")
    )
    return first_bad_df.select("file_id", "first.*")


def lines_before(lines: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Keep the lines before each file's ``line_no`` in ``cutoffs``. Files without a cutoff keep all lines."""
    limits_df = cutoffs.select("file_id", col("line_no").alias("stop_line_no"))
    is_before = col("stop_line_no").isNull() | (col("line_no") < col("stop_line_no"))
    return (
        lookup(lines, limits_df, ["file_id"], "left")
        .filter(is_before)
        .drop("stop_line_no")
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type (empty, integer, float or text) that fits all values, per file and column."""
    headers_df = file_headers(lines)
    field = col("field")
    type_rank = (
        when(field == "", 0)
        .when(parse_field(field, LongType()).isNotNull(), 1)
        .when(is_decimal_number(field), 2)
        .otherwise(3)
    )
    stats_df = (
        _split_records(lines, headers_df)
        .filter("fits_header")
        .select("file_id", posexplode("fields").alias("place", "field"))
        .groupBy("file_id", "place")
        .agg(
            F.max(type_rank).alias("width"),
            count_if(field != "").alias("n_values"),
            count_if(field == "").alias("n_empty"),
        )
    )
    columns_df = headers_df.select(
        "file_id", posexplode("header").alias("place", "column_name")
    )
    profile_df = columns_df.join(stats_df, ["file_id", "place"], "left").fillna(
        0, ["width", "n_values", "n_empty"]
    )
    return profile_df.select(
        "file_id",
        (col("place") + 1).alias("column_no"),
        "column_name",
        get(lit(list(_TYPES_BY_WIDTH)), col("width")).alias("inferred_type"),
        "n_values",
        "n_empty",
    )


def _split_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Split non-empty data lines into ``fields`` and flag whether the field count matches the header."""
    with_header_df = lookup(lines.filter(col("line_text") != ""), headers, ["file_id"])
    records_df = with_header_df.filter(col("line_no") > col("header_line_no"))
    split_df = evaluate_once(records_df, "fields", split_fields(col("line_text")))
    field_count_matches = array_size("fields") == array_size("header")
    return split_df.withColumn("fits_header", coalesce(field_count_matches, lit(False)))
