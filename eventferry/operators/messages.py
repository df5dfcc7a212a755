"""Message serialization and parsing. All transformations are shuffle-free and support batch and streaming."""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode_outer, lit
from pyspark.sql.types import StructField, StructType

from eventferry.functions.json_text import parse_payload, row_json, to_warehouse_value
from eventferry.functions.record import normalize_label
from eventferry.functions.text import decode_text
from eventferry.functions.times import as_instant
from eventferry.schemas import EVENT

DEFAULT_MESSAGE_KEY = "key"


def evaluate_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    The optimizer inlines a regular column's expression into every predicate that it pushes
    down, but it cannot push a predicate through the generator that produces its input.
    """
    return df.withColumn(name, explode_outer(array(value)))


def to_messages(
    df: DataFrame,
    schema: StructType = EVENT,
    key: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Serialize each row to a message with a ``msg_key`` and the ``schema`` columns as JSON in ``msg_value``.

    The message key is the ``key`` column cast to a string. If it is null or no column is given, the
    literal ``"key"`` is used, so Kafka routes all such messages to the same partition.
    """
    message_key = lit(DEFAULT_MESSAGE_KEY)
    if key is not None:
        message_key = coalesce(col(key).cast("string"), message_key)
    return df.select(
        *keep,
        message_key.cast("binary").alias("msg_key"),
        row_json(schema).cast("binary").alias("msg_value")
    )


def with_payload(
    messages: DataFrame, schema: StructType = EVENT, value: str = "msg_value"
) -> DataFrame:
    """Add a ``payload`` column with the message's raw fields, or null if the message is not a JSON object."""
    return evaluate_once(messages, "payload", _payload(value, tuple(schema)))


@lru_cache(64)
def _payload(value: str, fields: tuple[StructField, ...]) -> Column:
    """Build the payload parsing expression. Cached to avoid repeating a few hundred JVM calls in every batch."""
    return parse_payload(decode_text(col(value)), StructType(list(fields)))


def flatten_payload(
    messages: DataFrame, schema: StructType = EVENT, keep: Sequence[str] = ()
) -> DataFrame:
    """Flatten ``payload`` into columns with warehouse types. Values that cannot be converted become null."""
    fields = [
        to_warehouse_value(col("payload")[f.name], f.dataType).alias(f.name)
        for f in schema
    ]
    return messages.select(*keep, *fields)


def parse_messages(
    messages: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each message into a row using ``schema``. A malformed message produces a row of nulls."""
    return flatten_payload(with_payload(messages, schema), schema, keep)


def clean_events(events: DataFrame) -> DataFrame:
    """Normalize ``event_name`` to the warehouse format. No-op if the column is missing."""
    if "event_name" not in events.columns:
        return events
    return events.withColumn("event_name", normalize_label(col("event_name")))


def read_events(
    messages: DataFrame, *fields: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse messages into events in the warehouse format. If ``fields`` are given, only those are parsed."""
    schema = StructType([EVENT[name] for name in fields]) if fields else EVENT
    return clean_events(parse_messages(messages, schema, keep))


def to_warehouse_form(df: DataFrame) -> DataFrame:
    """Convert operational rows to the warehouse format, as if ingested from the topic. Other columns are kept."""
    return clean_events(df).withColumns(
        {
            "item_quantity": col("item_quantity").cast("long"),
            "event_time": as_instant(col("event_time")),
        }
    )
