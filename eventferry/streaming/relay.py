"""Relay jobs that publish each row inserted into the operational table as one message on the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventferry.operators.changes import inserted_rows
from eventferry.operators.messages import to_messages
from eventferry.schemas import EVENT
from eventferry.sources.datasets import stream_dataset
from eventferry.sources.tables import Table
from eventferry.sources.topics import Topic
from eventferry.streaming.runs import StreamRun
from eventferry.workspace import Workspace


def start_relay(
    inserts: DataFrame,
    topic: Topic,
    run: StreamRun,
    schema: StructType = EVENT,
    key: str | None = None,
) -> StreamingQuery:
    """Publish a stream of new rows. Rows inserted while the relay is stopped are published on restart."""
    rows = inserts.select(
        *(name for name in inserts.columns if name in schema.names or name == key)
    )
    return run.convert_batches(
        rows, lambda batch: to_messages(batch, schema, key), topic.ensure().publish
    )


def start_table_relay(
    source: Table, topic: Topic, run: StreamRun, key: str | None = None
) -> StreamingQuery:
    """Publish an initial snapshot of ``source`` and all subsequent inserts, regardless of table reloads."""
    return start_relay(
        source.stream(run.store(source.spark, "origin")), topic, run, source.schema, key
    )


def start_change_relay(
    changes: DataFrame, topic: Topic, run: StreamRun, key: str | None = None
) -> StreamingQuery:
    """Publish the inserts from a change feed, ignoring updates and deletes."""
    return start_relay(inserted_rows(changes), topic, run, key=key)


def relay_inserts_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the change feed's inserts to a topic and return the message keys and values as strings."""
    workspace = Workspace(spark)
    topic = workspace.topic()
    changes = stream_dataset(spark, data_dir, "source_changes")
    start_change_relay(changes, topic, workspace.run()).awaitTermination()
    return topic.read().select(
        col("msg_key").cast("string"), col("msg_value").cast("string")
    )
