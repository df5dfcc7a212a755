"""Streaming jobs for shopper profiles, sessions and burst alerts. Shoppers are identified only by name.

A shared name can account for a large fraction of all events, so each job pre-aggregates events before
grouping by name to limit skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_and,
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from eventferry.functions.record import (
    VISIT_GAP,
    activity_aggregates,
    all_not_null,
    has_event_id,
    activity_merge_aggregates,
)
from eventferry.functions.times import MINUTE, time_bucket_start
from eventferry.operators.joins import matching
from eventferry.operators.messages import read_events
from eventferry.operators.ranges import overlaps_any, padded_time_ranges
from eventferry.operators.timeline import aggregate_bucket_spans, with_session_start
from eventferry.scratch import cached
from eventferry.sources.datasets import dataset_topic
from eventferry.sources.keyed_tables import KeyedTable
from eventferry.streaming.memory import SeenEventStore
from eventferry.streaming.runs import StreamRun
from eventferry.workspace import Workspace


def profiles_table(spark: SparkSession, name: str) -> KeyedTable:
    schema = (
        "name string, first_seen timestamp, last_seen timestamp, "
        "n_events bigint, n_purchases bigint, units bigint, last_category string"
    )
    return KeyedTable(spark, name, schema, keys=["name"])


def start_profiles(
    messages: DataFrame, table: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Upsert one row per shopper with first and last activity times, totals and the latest category."""
    events = read_events(
        messages, "name", "event_name", "category", "item_quantity", "event_time"
    )
    timestamped_category = when(
        all_not_null("category"), struct("event_time", "category")
    )
    profiles = (
        events.filter(all_not_null("name", "event_time"))
        .groupBy("name")
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            *activity_aggregates(),
            F.max(timestamped_category)["category"].alias("last_category"),
        )
    )
    return run.write_batches(profiles, table.ensure().merge, "update")


def sessions_table(spark: SparkSession, name: str) -> KeyedTable:
    schema = (
        "name string, session_start timestamp, session_end timestamp, "
        "n_events bigint, n_purchases bigint, units bigint"
    )
    return KeyedTable(
        spark, name, schema, keys=["name", "session_start"], cluster_by="session_start"
    )


def start_sessions(
    messages: DataFrame, table: KeyedTable, run: StreamRun, max_gap: int = VISIT_GAP
) -> StreamingQuery:
    """Sessionize each shopper's events, ending a session after more than ``max_gap`` of inactivity.

    Spark's ``session_window`` needs a watermark and sorts all events for a name in one task. Instead, the
    table holds the state: each batch is aggregated into short spans and merged with nearby stored sessions.
    """
    events = read_events(messages, "name", "event_name", "item_quantity", "event_time")
    table.ensure()

    def merge_batch(batch: DataFrame, load_id: str) -> None:
        spans = aggregate_bucket_spans(
            batch, ["name"], "event_time", max_gap, *activity_aggregates()
        )
        spans = spans.withColumn("is_stored", lit(False))
        if table.is_new():
            table.merge(_build_session_changes(spans, max_gap), load_id)
            return
        with cached(spans):
            is_nearby = overlaps_any(
                padded_time_ranges(spans, "span_start", 2 * max_gap),
                "session_start",
                "session_end",
            )
            stored_sessions = table.read(
                lambda df: matching(
                    df.filter(is_nearby), spans.select("name").distinct(), ["name"]
                )
            )
            stored_spans = stored_sessions.withColumnsRenamed(
                {"session_start": "span_start", "session_end": "span_end"}
            )
            all_spans = spans.unionByName(
                stored_spans.withColumn("is_stored", lit(True))
            )
            table.merge(_build_session_changes(all_spans, max_gap), load_id)

    return run.write_batches(
        events.filter(all_not_null("name", "event_time")), merge_batch
    )


def _build_session_changes(spans: DataFrame, max_gap: int) -> DataFrame:
    """Return upserts for sessions with new spans, and tombstones for the stored sessions they supersede.

    A tombstone uses the merged session's end time, so any time-range filter that matches a stored
    session also matches its tombstone.
    """
    sessions = (
        with_session_start(spans, ["name"], max_gap)
        .groupBy("name", "run_start")
        .agg(
            F.max("span_end").alias("session_end"),
            *activity_merge_aggregates(),
            bool_and("is_stored").alias("is_unchanged"),
            collect_list(when(col("is_stored"), col("span_start"))).alias(
                "stored_starts"
            ),
        )
        .filter(~col("is_unchanged"))
    )
    changes = sessions.withColumn(
        "session_start", explode(array_union(array("run_start"), "stored_starts"))
    )
    return changes.withColumn("is_deleted", col("session_start") != col("run_start"))


def bursts_table(spark: SparkSession, name: str) -> KeyedTable:
    schema = "name string, minute_start timestamp, n_events bigint, n_items bigint"
    return KeyedTable(spark, name, schema, keys=["name", "minute_start"])


def start_burst_alerts(
    messages: DataFrame, table: KeyedTable, run: StreamRun, threshold: int = 10
) -> StreamingQuery:
    """Alert on every minute in which a shopper sent ``threshold`` or more distinct events.

    Streaming aggregations do not support exact distinct counts, so each batch recomputes the affected minutes.
    """
    events = read_events(messages, "event_id", "name", "item_id", "event_time")
    event_store = SeenEventStore(
        table.ensure(), events.schema, keys=["name"], slot_width=MINUTE
    )

    def merge_batch(batch: DataFrame, load_id: str) -> None:
        affected_events = event_store.remember(batch, load_id).within(0)
        minute_counts = affected_events.groupBy(
            "name", time_bucket_start("event_time", MINUTE).alias("minute_start")
        ).agg(
            count_distinct("event_id").alias("n_events"),
            count_distinct("item_id").alias("n_items"),
        )
        table.merge(minute_counts.filter(col("n_events") >= threshold), load_id)

    return run.write_batches(
        events.filter(has_event_id() & all_not_null("name", "event_time")), merge_batch
    )


def stream_shopper_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the whole topic and return each shopper's profile."""
    workspace = Workspace(spark)
    table = profiles_table(spark, workspace.name("profiles"))
    start_profiles(
        dataset_topic(spark, data_dir).stream(), table, workspace.run()
    ).awaitTermination()
    return table.read()


def stream_shopper_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the topic's events into sessions with a 30-minute inactivity timeout."""
    workspace = Workspace(spark)
    table = sessions_table(spark, workspace.name("sessions"))
    start_sessions(
        dataset_topic(spark, data_dir).stream(), table, workspace.run()
    ).awaitTermination()
    return table.read()


def stream_click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes in which a shopper sent ten or more events, typical of crawlers and shared accounts."""
    workspace = Workspace(spark)
    table = bursts_table(spark, workspace.name("bursts"))
    start_burst_alerts(
        dataset_topic(spark, data_dir).stream(), table, workspace.run()
    ).awaitTermination()
    return table.read()
