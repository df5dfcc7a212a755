"""Deduplication and upsert jobs for topics that redeliver events as duplicates or updates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    current_timestamp,
    lag,
    lit,
    pmod,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventferry.functions.record import has_event_id
from eventferry.functions.times import HOUR, add_duration, time_bucket
from eventferry.operators.keys import latest_per_key
from eventferry.operators.messages import read_events
from eventferry.schemas import (
    EVENT_FIELDS,
    MESSAGE,
    POSITION_FIELDS,
    POSITIONED_EVENT,
    WAREHOUSE_EVENT,
    joined,
)
from eventferry.scratch import materialize
from eventferry.sources.datasets import dataset_topic, read_dataset
from eventferry.sources.keyed_tables import KeyedTable
from eventferry.sources.tables import Sink
from eventferry.sources.topics import Topic
from eventferry.streaming.runs import StreamRun, spread
from eventferry.streaming.send_order import start_in_send_order
from eventferry.workspace import Workspace

_SEND_ORDER = ("msg_time", *POSITION_FIELDS)
_DEDUP_KEYS = [*EVENT_FIELDS, "own_place"]
_N_SALTS = 1_024


def start_deduplicating_ingest(
    messages: DataFrame, table: Sink, run: StreamRun, remember: str | None = None
) -> StreamingQuery:
    """Append each distinct event once, including late events. Events without an id are not deduplicated.

    By default, duplicates are detected however far apart they arrive, so state grows with the table.
    ``remember``, such as ``"2 days"``, sets a state TTL measured from ingestion time;
    ``size_redelivery_window`` reports how many duplicates a given TTL would miss.
    """
    # Partition and offset give events without an id a unique key. current_timestamp() is fixed per micro-batch.
    fallback_key = when(~has_event_id(), concat_ws("/", *POSITION_FIELDS))
    events = read_events(messages, keep=POSITION_FIELDS).withColumns(
        {"own_place": fallback_key, "batch_time": current_timestamp()}
    )
    table.ensure()
    if remember is None:
        return run.write_batches(_deduplicate_events(events), table.append, "update")
    return run.write_batches(
        _deduplicate_within_watermark(events, remember), table.append
    )


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Emit each event only in its first batch, when its minimum and maximum batch times are equal.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle.
    """
    flagged = events.groupBy(*_DEDUP_KEYS).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return flagged.filter("is_new").select(*EVENT_FIELDS)


def _deduplicate_within_watermark(events: DataFrame, remember: str) -> DataFrame:
    """Deduplicate in two stages, salting the first so that a hot key does not overload a single task."""
    salted = events.withColumn("salt", pmod(F.hash(*POSITION_FIELDS), lit(_N_SALTS)))
    pre_deduped = salted.withWatermark(
        "batch_time", remember
    ).dropDuplicatesWithinWatermark([*_DEDUP_KEYS, "salt"])
    return pre_deduped.dropDuplicatesWithinWatermark(_DEDUP_KEYS).select(*EVENT_FIELDS)


def start_windowed_deduplication(
    topic: Topic,
    table: Sink,
    run: StreamRun,
    window: int = HOUR,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Append each event with its partition and offset, unless a duplicate was sent up to ``window`` earlier.

    A dropped duplicate extends the window, and events without an id are not deduplicated. Only events
    from the last ``window`` are kept as state between batches. The window uses send time, so the result
    does not depend on when the job runs.
    """
    table.ensure()

    def process_batch(
        batch: DataFrame, state: DataFrame | None, load_id: str
    ) -> DataFrame:
        events = read_events(
            spread(batch.drop("msg_key")), keep=_SEND_ORDER
        ).withColumn("is_new", lit(True))
        if state is not None:
            events = events.unionByName(
                state.withColumn("is_new", lit(False)), allowMissingColumns=True
            )
        # Only the first occurrence in a window-sized bucket can be kept, so combine duplicates before the shuffle.
        fallback_key = when(~has_event_id(), struct(*POSITION_FIELDS)).alias(
            "own_place"
        )
        buckets = events.groupBy(
            *EVENT_FIELDS, fallback_key, time_bucket("msg_time", window).alias("slot")
        )
        buckets = materialize(
            buckets.agg(
                F.min(struct("is_new", *_SEND_ORDER)).alias("first"),
                F.max("msg_time").alias("last"),
            )
        )
        prev_window_end = add_duration(
            lag("last").over(Window.partitionBy(*_DEDUP_KEYS).orderBy("slot")), window
        )
        first_occurrences = buckets.select(
            *EVENT_FIELDS, "first.*", prev_window_end.alias("covered_until")
        )
        is_duplicate = coalesce(col("msg_time") <= col("covered_until"), lit(False))
        table.append(first_occurrences.filter(col("is_new") & ~is_duplicate), load_id)
        is_recent = add_duration("last", window) >= buckets.agg(F.max("last")).scalar()
        return buckets.filter(has_event_id() & is_recent).select(
            *EVENT_FIELDS, col("last").alias("msg_time")
        )

    return start_in_send_order(topic, run, process_batch, batch_size)


def events_by_id(spark: SparkSession, name: str) -> KeyedTable:
    """Return a warehouse table that keeps the latest record for each event id, by send order."""
    schema = joined(
        WAREHOUSE_EVENT, StructType([MESSAGE[column] for column in _SEND_ORDER])
    )
    return KeyedTable(spark, name, schema, keys=["event_id"], version=_SEND_ORDER)


def start_upsert(
    messages: DataFrame, table: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Upsert messages into an :func:`events_by_id` table. Arrival order and replays do not affect the result."""
    table.ensure()

    def upsert_batch(batch: DataFrame, load_id: str) -> None:
        table.merge(latest_per_key(batch, ["event_id"], _SEND_ORDER), load_id)

    return run.write_batches(
        read_events(messages, keep=_SEND_ORDER).filter(has_event_id()), upsert_batch
    )


def label_merge_results(merged: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Label each merged row as ``kept``, ``updated`` or ``inserted`` relative to the pre-merge ``snapshot``."""
    from_message = col("msg_offset").isNotNull()
    existing_ids = snapshot.select(
        "event_id", lit("updated").alias("merge_result")
    ).distinct()
    upserted = (
        merged.filter(from_message)
        .join(existing_ids, "event_id", "left")
        .fillna({"merge_result": "inserted"})
    )
    unchanged = merged.filter(~from_message).withColumn("merge_result", lit("kept"))
    return unchanged.unionByName(upserted).select(*EVENT_FIELDS, "merge_result")


def ingest_without_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a new warehouse table, deduplicating redelivered events."""
    workspace = Workspace(spark)
    table = workspace.table("events", WAREHOUSE_EVENT)
    messages = dataset_topic(spark, data_dir).stream()
    start_deduplicating_ingest(messages, table, workspace.run()).awaitTermination()
    return table.read()


def ingest_with_bounded_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a new warehouse table, deduplicating within a one-hour window."""
    workspace = Workspace(spark)
    table = workspace.table("events", POSITIONED_EVENT)
    start_windowed_deduplication(
        dataset_topic(spark, data_dir), table, workspace.run()
    ).awaitTermination()
    return table.read()


def upsert_topic_into_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic into the existing warehouse table by event id and return each row with its merge result."""
    workspace = Workspace(spark)
    snapshot = read_dataset(spark, data_dir, "warehouse_events")
    table = events_by_id(spark, workspace.name("events")).seed(snapshot)
    start_upsert(
        dataset_topic(spark, data_dir).stream(), table, workspace.run()
    ).awaitTermination()
    return label_merge_results(table.read(), snapshot)
