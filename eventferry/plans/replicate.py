"""End-to-end replication from CSV exports or any table to the warehouse, with the stages run sequentially."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    pmod,
    repeat,
    sha1,
    when,
)

from eventferry.functions import record
from eventferry.operators.messages import to_messages
from eventferry.plans.csv_load import load_catalog_table
from eventferry.plans.topic_tools import publish_once
from eventferry.schemas import EVENT, WAREHOUSE_EVENT, warehouse_schema
from eventferry.sources.csv_files import read_lines
from eventferry.sources.datasets import read_dataset
from eventferry.sources.tables import Sink, Table
from eventferry.sources.topics import Topic
from eventferry.streaming.ingest import start_ingest
from eventferry.streaming.relay import start_table_relay
from eventferry.streaming.runs import StreamRun
from eventferry.workspace import Workspace

# Maps the external system's event types to shop labels; unmapped types default to the review label.
_SHARED_LABELS = {
    "click": record.SOURCE_CLICK,
    "view": record.SOURCE_DESCRIPTION,
    "purchase": record.SOURCE_PURCHASE,
}
_CUSTOMER_DIGITS = 9


def forward_inserts(
    source: Table,
    topic: Topic,
    warehouse: Sink,
    checkpoint: str,
    key: str | None = None,
) -> None:
    """Relay and ingest the rows inserted into ``source`` since the last call with this checkpoint.

    Messages are keyed by the ``key`` column (default: the first column) to distribute them across Kafka partitions.
    """
    run = StreamRun(checkpoint)
    start_table_relay(
        source, topic, run.stage("relay"), key or source.schema.names[0]
    ).awaitTermination()
    start_ingest(
        topic.stream(), warehouse, run.stage("ingest"), source.schema
    ).awaitTermination()


def replicate_lines(
    lines: DataFrame, source: Table, topic: Topic, warehouse: Sink, checkpoint: str
) -> DataFrame:
    """Reload ``source`` from CSV lines, forward its rows, and return the files whose load stopped at a bad record.

    Not idempotent: a rerun reinserts the rows and duplicates them in the warehouse. To resume a run
    that was interrupted after its load, call :func:`forward_inserts`.
    """
    failed_files = load_catalog_table(lines, source)
    forward_inserts(source, topic, warehouse, checkpoint)
    return failed_files


def replicate_csv_folder(
    spark: SparkSession,
    csv_dir: str,
    source_name: str,
    topic: Topic,
    warehouse_name: str,
    checkpoint: str,
) -> DataFrame:
    """Run :func:`replicate_lines` on a directory of CSV files, with catalog tables as source and warehouse."""
    source = Table(spark, source_name, EVENT)
    warehouse = Table(spark, warehouse_name, WAREHOUSE_EVENT)
    return replicate_lines(
        read_lines(spark, csv_dir), source, topic, warehouse, checkpoint
    )


def replicate_rows(
    df: DataFrame,
    topic: Topic,
    warehouse_name: str,
    checkpoint: str,
    snapshot_id: str | None = None,
    key: str | None = None,
) -> Table:
    """Replicate a snapshot of any schema through ``topic`` into a warehouse table derived from that schema.

    Folder topics skip snapshots already published; see :func:`publish_once`. For ``key``, see :func:`forward_inserts`.
    """
    warehouse = Table(df.sparkSession, warehouse_name, warehouse_schema(df.schema))
    publish_once(
        to_messages(df, df.schema, key or df.columns[0]), topic, df, snapshot_id
    )
    start_ingest(
        topic.stream(), warehouse, StreamRun(checkpoint), df.schema
    ).awaitTermination()
    return warehouse


def as_shop_events(feed: DataFrame) -> DataFrame:
    """Map a feed of ``event_id, ts, user_id, event_type`` to the shop event schema, dropping error events."""
    event_id = col("event_id").cast("string")
    user_id = col("user_id").cast("string")
    label_cases = [
        when(col("event_type") == event_type, label)
        for event_type, label in _SHARED_LABELS.items()
    ]
    label = coalesce(*label_cases, lit(record.SOURCE_REVIEW))
    category = get(
        lit(list(record.CATEGORIES)),
        pmod("user_id", len(record.CATEGORIES)).cast("int"),
    )
    quantity = (1 + pmod("event_id", record.MAX_PURCHASE_QUANTITY)).cast("int")
    padding = repeat(lit("0"), _CUSTOMER_DIGITS - length(user_id))
    return feed.filter(col("event_type") != "error").select(
        event_id.alias("event_id"),
        concat(lit("Customer#"), padding, user_id).alias("name"),
        label.alias("event_name"),
        category.alias("category"),
        sha1(event_id).alias("item_id"),
        record.purchase_quantity(label, quantity).alias("item_quantity"),
        col("ts").alias("event_time"),
    )


def replicate_csv_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from CSV exports through the operational table and topic to the warehouse."""
    workspace = Workspace(spark)
    source = workspace.table("source_events", EVENT)
    warehouse = workspace.table("events", WAREHOUSE_EVENT)
    lines = read_dataset(spark, data_dir, "export_lines")
    replicate_lines(
        lines, source, workspace.topic(), warehouse, workspace.path("checkpoints")
    )
    return warehouse.read()


def replicate_shared_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert an external event feed to shop events and replicate it through a topic to the warehouse."""
    return _replicate_in_workspace(
        as_shop_events(read_dataset(spark, data_dir, "events"))
    )


def replicate_orders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the orders table, which has its own schema, through a topic to the warehouse unchanged."""
    return _replicate_in_workspace(read_dataset(spark, data_dir, "orders"))


def _replicate_in_workspace(df: DataFrame) -> DataFrame:
    workspace = Workspace(df.sparkSession)
    return replicate_rows(
        df,
        workspace.topic(),
        workspace.name("replica"),
        workspace.path("checkpoint"),
        "first",
    ).read()
