"""Streaming purchase jobs: click attribution, abandoned-view reminders and purchase history enrichment.

A stream-stream join would require a watermark and would produce every click-purchase pair for a hot
(shopper, item) key. These jobs use running counts over event time instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from eventferry.functions.record import (
    CLICK,
    DESCRIPTION,
    PURCHASE,
    all_not_null,
    has_label,
)
from eventferry.functions.times import DAY, HOUR, add_duration
from eventferry.jvm import estimated_bytes
from eventferry.operators.joins import lookup
from eventferry.operators.messages import read_events
from eventferry.operators.timeline import count_earlier, count_recent, count_upcoming
from eventferry.schemas import EVENT_FIELDS, POSITION_FIELDS
from eventferry.scratch import cached, materialize
from eventferry.sources.datasets import dataset_topic, read_dataset
from eventferry.sources.keyed_tables import KeyedTable
from eventferry.sources.tables import Sink
from eventferry.streaming.memory import MaxEventTimeTracker, SeenEventStore
from eventferry.streaming.runs import StreamRun
from eventferry.workspace import Workspace

_WAREHOUSE_BYTES_PER_BUCKET = 256 << 20
_MAX_BUCKETS = 1 << 16
_SHOPPER_ITEM_KEYS = ["name", "item_id"]
_SHOPPER_ITEM_TIME_KEYS = [*_SHOPPER_ITEM_KEYS, "event_time"]
_PURCHASE_SCHEMA = "partition_id bigint, msg_offset bigint, name string, item_id string, purchase_time timestamp"
ENRICHED_PURCHASE_SCHEMA = f"{_PURCHASE_SCHEMA}, n_earlier bigint, previous_purchase timestamp, buyer_kind string"


def attribution_table(spark: SparkSession, name: str) -> KeyedTable:
    return KeyedTable(
        spark,
        name,
        f"{_PURCHASE_SCHEMA}, n_clicks bigint, last_click_time timestamp",
        POSITION_FIELDS,
    )


def start_attribution(
    messages: DataFrame, table: KeyedTable, run: StreamRun, span: int = HOUR
) -> StreamingQuery:
    """Attribute each purchase to the shopper's clicks on that item within the preceding ``span``.

    A late-arriving click updates the purchase's row.
    """
    events = read_events(
        messages, "event_name", *_SHOPPER_ITEM_TIME_KEYS, keep=POSITION_FIELDS
    )
    is_click = has_label(CLICK, DESCRIPTION) & all_not_null(*_SHOPPER_ITEM_TIME_KEYS)
    event_store = SeenEventStore(
        table.ensure(), events.schema, _SHOPPER_ITEM_KEYS, slot_width=span
    )

    def upsert_batch(batch: DataFrame, load_id: str) -> None:
        neighbourhood = event_store.remember(batch, load_id)
        affected = neighbourhood.within(0, 1).filter(
            has_label(PURCHASE) & all_not_null(*_SHOPPER_ITEM_TIME_KEYS)
        )
        clicks = count_recent(
            affected,
            neighbourhood.within(-1, 0, 1).filter(is_click),
            _SHOPPER_ITEM_KEYS,
            span,
        )
        null_key_df = event_store.table.read_loads([load_id]).filter(
            ~all_not_null(*_SHOPPER_ITEM_TIME_KEYS)
        )
        purchases = lookup(affected, clicks, _SHOPPER_ITEM_TIME_KEYS).unionByName(
            null_key_df, allowMissingColumns=True
        )
        renames = {
            "event_time": "purchase_time",
            "n_matches": "n_clicks",
            "last_match": "last_click_time",
        }
        table.merge(
            purchases.fillna({"n_matches": 0}).withColumnsRenamed(renames), load_id
        )

    return run.write_batches(
        events.filter(has_label(PURCHASE) | is_click), upsert_batch
    )


def reminders_table(spark: SparkSession, name: str) -> KeyedTable:
    schema = "name string, item_id string, view_time timestamp, deadline timestamp"
    return KeyedTable(spark, name, schema, keys=["name", "item_id", "view_time"])


def start_reminders(
    messages: DataFrame, table: KeyedTable, run: StreamRun, patience: int = DAY
) -> StreamingQuery:
    """Maintain reminders for description views with no purchase within the ``patience`` timeout.

    A view is evaluated once the maximum event time seen has passed its deadline. A late-arriving
    purchase made by the deadline retracts the reminder.
    """
    events = read_events(messages, "event_name", *_SHOPPER_ITEM_TIME_KEYS).filter(
        all_not_null("event_time")
    )
    event_store = SeenEventStore(
        table.ensure(), events.schema, _SHOPPER_ITEM_KEYS, slot_width=patience
    )
    time_tracker = MaxEventTimeTracker(run.store(table.spark, "clock"))

    def upsert_batch(batch: DataFrame, load_id: str) -> None:
        with cached(batch):
            views_and_purchases = batch.filter(
                has_label(DESCRIPTION, PURCHASE) & all_not_null(*_SHOPPER_ITEM_KEYS)
            )
            neighbourhood = event_store.remember(views_and_purchases, load_id)
            prev_max_time, max_time = time_tracker.advance(batch, load_id)
        if max_time is None:
            return
        is_due_view = has_label(DESCRIPTION) & (
            unix_micros("event_time") < max_time - patience
        )
        if prev_max_time is None:
            views = event_store.table.read().filter(is_due_view)
            purchases = event_store.table.read()
        else:
            newly_due = event_store.during(
                [(prev_max_time - patience, max_time - patience)]
            )
            views = materialize(
                neighbourhood.within(-1, 0).union(newly_due).filter(is_due_view)
            )
            purchases = event_store.around(views).within(0, 1)
        table.merge(
            _build_view_reminders(
                views, purchases.filter(has_label(PURCHASE)), patience
            ),
            load_id,
        )

    return run.write_batches(events, upsert_batch)


def _build_view_reminders(
    views: DataFrame, purchases: DataFrame, patience: int
) -> DataFrame:
    """Return one reminder per distinct view, marked as deleted if a purchase was made by its deadline."""
    return count_upcoming(views, purchases, _SHOPPER_ITEM_KEYS, patience).select(
        *_SHOPPER_ITEM_KEYS,
        col("event_time").alias("view_time"),
        add_duration("event_time", patience).alias("deadline"),
        (col("n_matches") > 0).alias("is_deleted"),
    )


def start_purchase_enrichment(
    messages: DataFrame, warehouse: DataFrame, table: Sink, run: StreamRun
) -> StreamingQuery:
    """Enrich each streamed purchase with the buyer's purchase history from ``warehouse`` and append it.

    On the first start, the history is snapshotted to a narrow table partitioned by a hash of the buyer's
    name. Batches and restarts read only their buyers' buckets, so they neither rescan the warehouse nor
    see later changes to it, and only those buyers' rows are aggregated.
    """
    history_store = run.store(messages.sparkSession, "purchase_history")
    n_buckets_store = run.store(messages.sparkSession, "n_buckets")
    bucket = pmod(
        F.hash("name"),
        lit(n_buckets_store.store_json_once(lambda: _n_buckets(warehouse))),
    ).alias("bucket")
    purchases = warehouse.filter(
        has_label(PURCHASE) & all_not_null("name", "event_time")
    )
    bucketed = (
        purchases.select(*EVENT_FIELDS)
        .distinct()
        .select(*_SHOPPER_ITEM_TIME_KEYS, bucket)
        .hint("rebalance", "bucket")
    )
    history_store.write_once(
        lambda staging_dir: bucketed.write.partitionBy("bucket").parquet(
            staging_dir.path
        )
    )
    history = messages.sparkSession.read.schema(bucketed.schema).parquet(
        history_store.path
    )
    table.ensure()

    def enrich_and_append(batch: DataFrame, load_id: str) -> None:
        with cached(batch):
            buyers = materialize(batch.select("name").distinct())
            buckets = [
                bucket_id for (bucket_id,) in buyers.select(bucket).distinct().collect()
            ]
            buyer_rows = materialize(
                lookup(
                    history.filter(col("bucket").isin(buckets)),
                    buyers,
                    ["name"],
                    "left_semi",
                )
            )
            with_counts = lookup(
                batch,
                count_earlier(batch, buyer_rows, ["name"], inclusive=False),
                ["name", "event_time"],
            )
            first_purchases = buyer_rows.groupBy(*_SHOPPER_ITEM_KEYS).agg(
                F.min("event_time").alias("first_bought")
            )
            enriched = lookup(
                with_counts,
                first_purchases,
                _SHOPPER_ITEM_KEYS,
                "left",
                keys_like=batch,
            )
            buyer_kind = (
                when(col("n_matches") == 0, "new")
                .when(col("first_bought") < col("event_time"), "repeat_item")
                .otherwise("returning")
            )
            renames = {
                "event_time": "purchase_time",
                "n_matches": "n_earlier",
                "last_match": "previous_purchase",
            }
            table.append(
                enriched.withColumn("buyer_kind", buyer_kind).withColumnsRenamed(
                    renames
                ),
                load_id,
            )

    events = read_events(
        messages, "event_name", *_SHOPPER_ITEM_TIME_KEYS, keep=POSITION_FIELDS
    )
    return run.write_batches(
        events.filter(has_label(PURCHASE) & all_not_null("name", "event_time")),
        enrich_and_append,
    )


def _n_buckets(warehouse: DataFrame) -> int:
    return min(
        1 + estimated_bytes(warehouse) // _WAREHOUSE_BYTES_PER_BUCKET, _MAX_BUCKETS
    )


def stream_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every purchase in the topic with the shopper's clicks on that item in the preceding hour."""
    workspace = Workspace(spark)
    table = attribution_table(spark, workspace.name("attribution"))
    start_attribution(
        dataset_topic(spark, data_dir).stream(), table, workspace.run()
    ).awaitTermination()
    return table.read()


def stream_abandoned_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the description views in the topic where the shopper did not buy the item within a day."""
    workspace = Workspace(spark)
    table = reminders_table(spark, workspace.name("reminders"))
    start_reminders(
        dataset_topic(spark, data_dir).stream(), table, workspace.run()
    ).awaitTermination()
    return table.read()


def stream_purchases_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every purchase in the topic with its buyer classified as new, returning or repeat."""
    workspace = Workspace(spark)
    table = workspace.table("purchases", ENRICHED_PURCHASE_SCHEMA)
    messages = dataset_topic(spark, data_dir).stream()
    warehouse = read_dataset(spark, data_dir, "warehouse_events")
    start_purchase_enrichment(
        messages, warehouse, table, workspace.run()
    ).awaitTermination()
    return table.read()
