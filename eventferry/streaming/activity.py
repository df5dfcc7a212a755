"""Streaming aggregations of shop visitor activity by category and by item."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, lit, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from eventferry.functions.record import (
    CLICK,
    DESCRIPTION,
    all_not_null,
    has_label,
    total,
)
from eventferry.functions.times import HOUR, MINUTE, time_bucket_start
from eventferry.operators.joins import matching
from eventferry.operators.keys import top_per_key
from eventferry.operators.messages import read_events
from eventferry.scratch import cached, materialize
from eventferry.sources.datasets import dataset_topic
from eventferry.sources.keyed_tables import KeyedTable
from eventferry.sources.tables import Sink
from eventferry.sources.topics import Topic
from eventferry.streaming.runs import StreamRun, spread
from eventferry.streaming.send_order import start_in_send_order
from eventferry.workspace import Workspace

CLOSED_WINDOW_SCHEMA = "window_start timestamp, category string, n_events bigint"


def hourly_activity_table(spark: SparkSession, name: str) -> KeyedTable:
    schema = "hour_start timestamp, category string, event_name string, n_events bigint, total_quantity bigint"
    return KeyedTable(
        spark, name, schema, keys=["hour_start", "category", "event_name"]
    )


def start_hourly_activity(
    messages: DataFrame, table: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Upsert event counts and total quantities per hour, category and event name.

    There is no watermark, so late events are always counted; the state holds one row per table row.
    """
    events = read_events(
        messages, "event_name", "category", "item_quantity", "event_time"
    )
    activity = (
        events.filter(all_not_null("event_time"))
        .groupBy(
            time_bucket_start("event_time", HOUR).alias("hour_start"),
            "category",
            "event_name",
        )
        .agg(
            count("*").alias("n_events"), total("item_quantity").alias("total_quantity")
        )
    )
    return run.write_batches(activity, table.ensure().merge, "update")


def start_closed_windows(
    topic: Topic,
    table: Sink,
    run: StreamRun,
    width: int = 10 * MINUTE,
    lateness: int = HOUR,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Append each tumbling window's final count per category once event time is ``lateness`` past its end.

    Only open windows are kept in state, and late events for closed windows are dropped. Batches
    are processed in send order, so a backlog does not cause on-time events to be treated as late.
    """
    table.ensure()

    def build_closed_predicate(counts: DataFrame) -> Column:
        max_event_micros = counts.agg(F.max(unix_micros("newest"))).first()[0]
        return (
            lit(False)
            if max_event_micros is None
            else unix_micros("window_start") <= max_event_micros - lateness - width
        )

    def process_batch(
        batch: DataFrame, open_windows: DataFrame | None, load_id: str
    ) -> DataFrame:
        events = read_events(
            spread(batch.select("msg_value")), "category", "event_time"
        )
        counts = events.filter(all_not_null("event_time")).select(
            time_bucket_start("event_time", width).alias("window_start"),
            "category",
            lit(1).alias("n_events"),
            col("event_time").alias("newest"),
        )
        if open_windows is not None:
            counts = counts.filter(~build_closed_predicate(open_windows)).unionByName(
                open_windows
            )
        aggregations = F.sum("n_events").alias("n_events"), F.max("newest").alias(
            "newest"
        )
        counts = materialize(
            counts.groupBy("window_start", "category").agg(*aggregations)
        )
        is_closed = build_closed_predicate(counts)
        table.append(counts.filter(is_closed), load_id)
        return counts.filter(~is_closed)

    return start_in_send_order(topic, run, process_batch, batch_size)


def trending_table(spark: SparkSession, name: str) -> KeyedTable:
    schema = "window_start timestamp, item_rank int, item_id string, n_views bigint"
    return KeyedTable(spark, name, schema, keys=["window_start", "item_rank"])


def start_trending(
    messages: DataFrame, table: KeyedTable, run: StreamRun, top: int = 5
) -> StreamingQuery:
    """Maintain the ``top`` most viewed items per one-hour window, sliding every 15 minutes.

    Counts only increase, so a window's new top items must come from its previous top items or the
    items updated in the batch. No other counts need to be read back.
    """
    events = read_events(messages, "event_name", "item_id", "event_time")
    view_counts = (
        events.filter(
            has_label(CLICK, DESCRIPTION) & all_not_null("item_id", "event_time")
        )
        .groupBy(window("event_time", "1 hour", "15 minutes"), "item_id")
        .agg(count("*").alias("n_views"))
        .select(col("window.start").alias("window_start"), "item_id", "n_views")
    )
    table.ensure()

    def get_top_items(counts: DataFrame) -> DataFrame:
        return top_per_key(
            counts,
            ["window_start"],
            [desc("n_views"), asc("item_id")],
            top,
            "item_rank",
        )

    def upsert_batch(updated_counts: DataFrame, load_id: str) -> bool:
        if table.is_new():
            return table.merge(get_top_items(updated_counts), load_id)
        with cached(get_top_items(updated_counts)) as batch_top_items:
            stored_top_items = table.read(
                lambda rankings: matching(rankings, batch_top_items, ["window_start"])
            )
            grouped_candidates = batch_top_items.unionByName(stored_top_items).groupBy(
                "window_start", "item_id"
            )
            return table.merge(
                get_top_items(
                    grouped_candidates.agg(F.max("n_views").alias("n_views"))
                ),
                load_id,
            )

    return run.write_batches(view_counts, upsert_batch, "update")


def stream_hourly_category_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the whole topic and return the dashboard's hourly counts and quantities."""
    workspace = Workspace(spark)
    table = hourly_activity_table(spark, workspace.name("hourly_activity"))
    start_hourly_activity(
        dataset_topic(spark, data_dir).stream(), table, workspace.run()
    ).awaitTermination()
    return table.read()


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the topic and return the final counts per category for each closed ten-minute window."""
    workspace = Workspace(spark)
    table = workspace.table("closed_windows", CLOSED_WINDOW_SCHEMA)
    start_closed_windows(
        dataset_topic(spark, data_dir), table, workspace.run()
    ).awaitTermination()
    return table.read()


def stream_trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the topic and return the five most viewed items per one-hour sliding window."""
    workspace = Workspace(spark)
    table = trending_table(spark, workspace.name("trending_items"))
    start_trending(
        dataset_topic(spark, data_dir).stream(), table, workspace.run()
    ).awaitTermination()
    return table.read()
