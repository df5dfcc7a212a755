"""Run individual pipeline stages on a data directory to inspect their output on real data before deployment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, is_valid_utf8, lit, octet_length

from eventferry.functions.json_text import row_json
from eventferry.functions.record import normalize_label
from eventferry.functions.text import decode_text
from eventferry.functions.times import (
    format_event_time,
    format_message_time,
    parse_event_time,
)
from eventferry.operators.changes import inserted_rows
from eventferry.operators.messages import (
    parse_messages,
    to_messages,
    to_warehouse_form,
    with_payload,
)
from eventferry.plans.topic_tools import replay
from eventferry.schemas import (
    EVENT,
    EVENT_FIELDS,
    MESSAGE,
    POSITION_FIELDS,
    TEXT_FIELDS,
    WAREHOUSE_EVENT,
)
from eventferry.sources.datasets import dataset_topic, read_dataset, stream_dataset
from eventferry.workspace import Workspace

WHOLE_SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"


def captured_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed's inserts, the only changes the relay receives."""
    return inserted_rows(read_dataset(spark, data_dir, "source_changes")).select(
        "change_id", *EVENT_FIELDS
    )


def source_rows_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each operational row as a JSON object."""
    return read_dataset(spark, data_dir, "source_events").select(
        "row_seq", row_json(EVENT).alias("payload")
    )


def message_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and size in bytes of each operational row's message, keyed by event id."""
    messages = to_messages(
        read_dataset(spark, data_dir, "source_events"), key="event_id", keep=["row_seq"]
    )
    size_bytes = (octet_length("msg_key") + octet_length("msg_value")).cast("long")
    return messages.select(
        "row_seq", col("msg_key").cast("string"), size_bytes.alias("n_bytes")
    )


def published_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the operational table with the relay's constant key, and read the topic back as text."""
    topic = Workspace(spark).topic()
    topic.publish(to_messages(read_dataset(spark, data_dir, "source_events")))
    return topic.read().select(
        col("msg_key").cast("string"), col("msg_value").cast("string")
    )


def streamed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic from the earliest offsets and return every message received."""
    workspace = Workspace(spark)
    sink = workspace.table("received", MESSAGE).ensure()
    workspace.run().write_batches(
        dataset_topic(spark, data_dir).stream(), sink.append
    ).awaitTermination()
    value_text = decode_text(col("msg_value")).alias("value_text")
    return sink.read().select(*POSITION_FIELDS, "msg_time", value_text)


def replayed_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic from the earliest offsets as unparsed text, as a new consumer group would read it."""
    return replay(dataset_topic(spark, data_dir))


def decoded_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message value and flag those in which invalid UTF-8 was replaced."""
    value = col("msg_value")
    return read_dataset(spark, data_dir, "topic_messages").select(
        *POSITION_FIELDS,
        decode_text(value).alias("value_text"),
        coalesce(~is_valid_utf8(value.cast("string")), lit(False)).alias("was_altered"),
    )


def parsed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's raw text and time fields, and whether it is a JSON object and has a quantity."""
    payload = col("payload")
    return with_payload(read_dataset(spark, data_dir, "topic_messages")).select(
        *POSITION_FIELDS,
        payload.isNotNull().alias("is_object"),
        *(payload[field].alias(field) for field in TEXT_FIELDS),
        payload["item_quantity"].isNotNull().alias("has_quantity"),
        payload["event_time"].alias("time_text"),
    )


def flattened_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each message into one typed column per field, before label normalization."""
    return parse_messages(
        read_dataset(spark, data_dir, "topic_messages"), EVENT, keep=POSITION_FIELDS
    )


def normalized_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label in the operational table with its normalized warehouse label and row count."""
    events_by_label = read_dataset(spark, data_dir, "source_events").groupBy(
        "event_name"
    )
    return events_by_label.agg(
        normalize_label(col("event_name")).alias("label"), count("*").alias("n_rows")
    )


def parsed_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's event time as raw text, parsed by the ingest, and parsed with a whole-second format."""
    time_text = col("payload.event_time")
    return with_payload(
        read_dataset(spark, data_dir, "topic_messages"), EVENT[-1:]
    ).select(
        *POSITION_FIELDS,
        time_text.alias("time_text"),
        parse_event_time(time_text).alias("event_time"),
        parse_event_time(time_text, WHOLE_SECONDS_FORMAT).alias("strict_time"),
    )


def formatted_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operational row's event time in the CSV export format and the message format."""
    event_time = col("event_time")
    return read_dataset(spark, data_dir, "source_events").select(
        "row_seq",
        format_event_time(event_time).alias("in_export"),
        format_message_time(event_time).alias("in_message"),
    )


def warehouse_with_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed's inserts directly into the existing warehouse table, bypassing the topic."""
    workspace = Workspace(spark)
    table = workspace.table("events", WAREHOUSE_EVENT).seed(
        read_dataset(spark, data_dir, "warehouse_events")
    )
    inserts = to_warehouse_form(
        inserted_rows(stream_dataset(spark, data_dir, "source_changes"))
    )
    workspace.run().write_batches(inserts, table.append).awaitTermination()
    return table.read()
