"""Route invalid messages to a dead-letter table instead of loading nulls, and reprocess repairable ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    decode,
    is_valid_utf8,
    is_variant_null,
    lit,
    octet_length,
    regexp_replace,
    struct,
    to_json,
    try_element_at,
    try_validate_utf8,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType

from eventferry.functions.csv_text import parse_field
from eventferry.functions.json_text import parse_json, verbatim_members
from eventferry.functions.record import has_event_id
from eventferry.functions.text import ascii_lower
from eventferry.functions.times import (
    as_wall_clock,
    format_message_time,
    parse_zoned_time,
)
from eventferry.operators.messages import (
    clean_events,
    evaluate_once,
    flatten_payload,
    with_payload,
)
from eventferry.schemas import (
    EVENT_FIELDS,
    MESSAGE,
    POSITION_FIELDS,
    POSITIONED_EVENT,
    columns,
    joined,
)
from eventferry.scratch import cached
from eventferry.sources.datasets import dataset_topic
from eventferry.sources.tables import Sink
from eventferry.streaming.runs import BatchWriter, StreamRun
from eventferry.workspace import Workspace

DEAD_LETTER = joined(MESSAGE, columns(reason=StringType()))
_JSON_WHITESPACE = r"[ \t\r\n]*"


def validate_messages(messages: DataFrame, value: str = "msg_value") -> DataFrame:
    """Parse each message's ``value`` column into event fields and add a rejection ``reason``, null if valid.

    The reasons, in order of precedence: ``empty``, ``encoding``, ``not_object``, ``quantity`` and
    ``time`` (present but unparseable), and ``no_event_id``.
    """
    raw, payload = col(value), col("payload")
    passthrough_columns = list(dict.fromkeys([*MESSAGE.names, value, "payload"]))
    events = clean_events(
        flatten_payload(with_payload(messages, value=value), keep=passthrough_columns)
    )
    has_quantity = payload["item_quantity"].isNotNull() & ~is_variant_null(
        payload["item_quantity"]
    )
    reason = (
        when(raw.isNull() | (octet_length(raw) == 0), "empty")
        .when(~is_valid_utf8(raw.cast("string")), "encoding")
        .when(payload.isNull(), "not_object")
        .when(has_quantity & col("item_quantity").isNull(), "quantity")
        .when(payload["event_time"].isNotNull() & col("event_time").isNull(), "time")
        .when(~has_event_id(), "no_event_id")
    )
    return events.select(*MESSAGE.names, reason.alias("reason"), *EVENT_FIELDS)


def repair_messages(messages: DataFrame) -> DataFrame:
    """Normalize recoverable payloads, then validate the messages. ``msg_value`` is left unchanged.

    Handles Latin-1 text, one level of wrapping in an array or a string, upper-case keys, quantities
    sent as strings and timestamps with a time zone.
    """
    parsed_df = evaluate_once(
        messages,
        "members",
        verbatim_members(_unwrap_json(_decode_with_fallback(col("msg_value")))),
    )
    raw_fields = {
        field: _last_field_value(col("members"), field) for field in EVENT_FIELDS
    }
    quantity = col("item_quantity")
    event_time = col("event_time")
    normalized_df = parsed_df.withColumns(raw_fields).withColumns(
        {
            "item_quantity": coalesce(
                parse_field(quantity, IntegerType()).cast("variant"),
                quantity.cast("variant"),
            ),
            "event_time": coalesce(
                format_message_time(as_wall_clock(parse_zoned_time(event_time))),
                event_time,
            ),
        }
    )
    normalized_json = to_json(struct(*EVENT_FIELDS)).cast("binary")
    repaired_value = when(col("members").isNotNull(), normalized_json).otherwise(
        col("msg_value")
    )
    return validate_messages(
        normalized_df.select(*MESSAGE.names, repaired_value.alias("repaired")),
        "repaired",
    )


def _decode_with_fallback(value: Column) -> Column:
    return coalesce(
        try_validate_utf8(value.cast("string")), decode(value, "ISO-8859-1")
    )


def _unwrap_json(text: Column) -> Column:
    """Unwrap a JSON string or array. A multi-element array yields invalid JSON, which later fails to parse."""
    array_contents = regexp_replace(
        text, rf"(?s)^{_JSON_WHITESPACE}\[(.*)\]{_JSON_WHITESPACE}\z", "$1"
    )
    return when(
        text.rlike(f'^{_JSON_WHITESPACE}"'), parse_json(text, StringType())
    ).otherwise(array_contents)


def _last_field_value(members: Column, field: str) -> Column:
    matching_members = F.filter(
        members, lambda member: ascii_lower(member["key"]) == field
    )
    return try_element_at(matching_members, lit(-1))["value"]


def start_validating_ingest(
    messages: DataFrame, table: Sink, dead_letters: Sink, run: StreamRun
) -> StreamingQuery:
    """Append valid events to ``table`` and invalid messages, byte for byte, to ``dead_letters``."""
    return run.convert_batches(
        messages, validate_messages, _make_routing_writer(table, dead_letters)
    )


def start_recovery(
    dead_letters: DataFrame, table: Sink, unrecoverable: Sink, run: StreamRun
) -> StreamingQuery:
    """Reprocess each dead letter once, appending repaired events to ``table`` and the rest to ``unrecoverable``."""
    return run.convert_batches(
        dead_letters, repair_messages, _make_routing_writer(table, unrecoverable)
    )


def _make_routing_writer(valid_sink: Sink, rejected_sink: Sink) -> BatchWriter:
    valid_sink.ensure()
    rejected_sink.ensure()

    def write_batch(batch: DataFrame, load_id: str) -> None:
        with cached(batch):
            valid_sink.append(batch.filter(col("reason").isNull()), load_id)
            rejected_sink.append(batch.filter(col("reason").isNotNull()), load_id)

    return write_batch


def _union_outcomes(
    valid_df: DataFrame, rejected_df: DataFrame, outcome: Column
) -> DataFrame:
    combined_df = rejected_df.select(*POSITION_FIELDS, "reason").unionByName(
        valid_df, allowMissingColumns=True
    )
    return combined_df.select(*POSITION_FIELDS, outcome, *EVENT_FIELDS)


def ingest_with_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic with validation and return each message's event or rejection reason."""
    workspace = Workspace(spark)
    table = workspace.table("events", POSITIONED_EVENT)
    dead_letters = workspace.table("dead_letters", DEAD_LETTER)
    messages = dataset_topic(spark, data_dir).stream()
    start_validating_ingest(
        messages, table, dead_letters, workspace.run()
    ).awaitTermination()
    return _union_outcomes(table.read(), dead_letters.read(), col("reason"))


def recover_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to repair every message that fails validation and report which ones were recovered."""
    workspace = Workspace(spark)
    table = workspace.table("events", POSITIONED_EVENT)
    unrecoverable = workspace.table("dead_letters", DEAD_LETTER)
    validated_df = validate_messages(dataset_topic(spark, data_dir).stream())
    rejected_df = validated_df.filter(col("reason").isNotNull()).select(
        *DEAD_LETTER.names
    )
    start_recovery(
        rejected_df, table, unrecoverable, workspace.run()
    ).awaitTermination()
    return _union_outcomes(
        table.read(), unrecoverable.read(), col("reason").isNull().alias("recovered")
    )
