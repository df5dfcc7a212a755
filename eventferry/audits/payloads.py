"""Payload audits: timestamp formats, schema drift and oversized notifications."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    inline,
    lit,
    octet_length,
    regexp_replace,
    struct,
    transform,
    when,
)

from eventferry.functions.json_text import member_types, row_json
from eventferry.functions.text import decode_text
from eventferry.functions.times import ZONE_SUFFIX_PATTERN, parse_event_time, utc_date
from eventferry.operators.messages import evaluate_once, with_payload
from eventferry.schemas import EVENT, EVENT_FIELDS, TEXT_FIELDS
from eventferry.sources.datasets import read_dataset

# A PostgreSQL NOTIFY payload must be smaller than this many bytes.
NOTIFICATION_LIMIT = 8_000
# JSON escaping expands a byte to at most six bytes, and the rest of a serialized event is under 200 bytes.
_MAX_ESCAPED_BYTES = 6
_MAX_OVERHEAD_BYTES = 200


def profile_timestamp_formats(messages: DataFrame) -> DataFrame:
    """Count total and parseable messages per message date and event time format.

    ``n_strict`` counts values parsed by ``yyyy-MM-dd HH:mm:ss``; ``n_lenient`` counts those the ingest job parses.
    """
    raw_time = col("payload.event_time")
    parsed_time = col("time")
    valid_format = concat(
        when(raw_time.contains("T"), "iso").otherwise("space"),
        when(raw_time.contains("."), "_fraction").otherwise("_seconds"),
    )
    time_format = (
        when(raw_time.isNull(), "missing")
        .when(parsed_time.isNotNull(), valid_format)
        .when(
            parse_event_time(
                regexp_replace(raw_time, ZONE_SUFFIX_PATTERN, "")
            ).isNotNull(),
            "zoned",
        )
        .otherwise("invalid")
    )
    parsed = with_payload(messages, EVENT[-1:]).withColumn(
        "time", parse_event_time(raw_time)
    )
    classified = parsed.select(
        utc_date("msg_time").alias("msg_date"),
        time_format.alias("spelling"),
        parsed_time,
    )
    return classified.groupBy("msg_date", "spelling").agg(
        count("*").alias("n_messages"),
        count_if(col("spelling") == "space_seconds").alias("n_strict"),
        count(parsed_time).alias("n_lenient"),
        F.min(parsed_time).alias("earliest"),
        F.max(parsed_time).alias("latest"),
    )


def profile_payload_schema(messages: DataFrame) -> DataFrame:
    """Return the message count, first and last seen times and ``expected`` flag per top-level key and JSON type.

    Event fields missing from a payload get the type ``absent``. Messages are first grouped by their
    full list of keys and types, so only the few distinct schemas need to be exploded.
    """
    members = col("members")
    payloads = evaluate_once(
        messages, "members", member_types(decode_text(col("msg_value")))
    )
    schema_stats = (
        payloads.filter(members.isNotNull())
        .groupBy(members)
        .agg(
            count("*").alias("n_messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )

    def is_last_key_occurrence(member: Column, index: Column) -> Column:
        return ~array_contains(
            F.slice(members["key"], index + 2, F.size(members)), member["key"]
        )

    def build_absent_member(key: Column) -> Column:
        return struct(key.alias("key"), lit("absent").alias("json_type"))

    missing_fields = transform(
        array_except(lit(list(EVENT_FIELDS)), members["key"]), build_absent_member
    )
    field_types = inline(
        concat(F.filter(members, is_last_key_occurrence), missing_fields)
    ).alias("field_name", "json_type")
    field_stats = (
        schema_stats.select("*", field_types)
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("n_messages").alias("n_messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    expected_type = when(col("field_name") == "item_quantity", "integer").otherwise(
        "string"
    )
    is_expected = col("field_name").isin(*EVENT_FIELDS) & col("json_type").isin(
        expected_type, lit("null")
    )
    return field_stats.withColumn("expected", is_expected)


def oversize_rows(df: DataFrame, limit: int = NOTIFICATION_LIMIT) -> DataFrame:
    """Return the operational rows whose JSON is at least ``limit`` bytes, with their largest text field.

    Rows that cannot reach the limit even with worst-case escaping are filtered out before serialization.
    """
    field_sizes = [
        coalesce(octet_length(field), lit(0)).cast("long") for field in TEXT_FIELDS
    ]
    max_size = greatest(*field_sizes)
    candidates = df.filter(
        _MAX_ESCAPED_BYTES * sum(field_sizes) + _MAX_OVERHEAD_BYTES >= limit
    ).select(
        "row_seq",
        "event_id",
        octet_length(row_json(EVENT)).cast("long").alias("payload_bytes"),
        coalesce(
            *(when(size == max_size, f) for f, size in zip(TEXT_FIELDS, field_sizes))
        ).alias("largest_field"),
        max_size.alias("largest_bytes"),
    )
    return candidates.filter(col("payload_bytes") >= limit)


def audit_event_time_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the event time formats producers use and how many values a whole-second pattern would reject."""
    return profile_timestamp_formats(read_dataset(spark, data_dir, "topic_messages"))


def detect_payload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload keys and types with first seen times, to catch drift the fixed schema would silently drop."""
    return profile_payload_schema(read_dataset(spark, data_dir, "topic_messages"))


def find_oversize_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the operational rows that are too large for the database's notification channel."""
    return oversize_rows(read_dataset(spark, data_dir, "source_events"))
