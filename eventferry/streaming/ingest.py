"""Streaming ingest: decode and parse each message, normalise its label and timestamp, and append it.

Every message produces one row, even if it is duplicated, late or malformed. Offsets are the only state,
and batches with enough partitions are not shuffled, so throughput scales with the number of cores.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventferry.operators.messages import clean_events, parse_messages
from eventferry.operators.offsets import end_offsets, group_offsets
from eventferry.schemas import (
    EVENT,
    POSITION_FIELDS,
    POSITIONED_EVENT,
    WAREHOUSE_EVENT,
    joined,
    warehouse_schema,
)
from eventferry.sources.datasets import dataset_topic, read_dataset
from eventferry.sources.tables import Sink, Table
from eventferry.sources.topics import Topic, get_or_init_offsets
from eventferry.streaming.runs import StreamRun
from eventferry.workspace import Workspace

LOADER_GROUP = "warehouse_loader"
SUBSCRIBED_AT = datetime(2024, 2, 26, tzinfo=UTC)
_STARTING_OFFSETS = "starting_offsets"


def start_ingest(
    messages: DataFrame,
    table: Sink,
    run: StreamRun,
    schema: StructType = EVENT,
    keep: Sequence[str] = (),
) -> StreamingQuery:
    """Create ``table`` if needed and append a stream of messages parsed with ``schema``.

    ``keep`` lists additional message columns to store, such as the partition and offset.
    """
    table.ensure()
    values = messages.select(*keep, "msg_value")
    return run.convert_batches(
        values,
        lambda batch: clean_events(parse_messages(batch, schema, keep)),
        table.append,
    )


def start_schema_evolution_ingest(
    messages: DataFrame,
    table: Table,
    run: StreamRun,
    new_fields: StructType,
    keep: Sequence[str] = (),
) -> StreamingQuery:
    """Add ``new_fields`` to the table schema and resume the ingest. They are null for existing rows."""
    evolved_table = table.ensure().widen(warehouse_schema(new_fields))
    return start_ingest(messages, evolved_table, run, joined(EVENT, new_fields), keep)


def subscribe_at_commits(
    topic: Topic, run: StreamRun, commits: DataFrame, group: str
) -> DataFrame:
    """Subscribe from a consumer group's committed offsets. Restarts resume from the run's checkpoint."""
    offset_store = run.store(commits.sparkSession, _STARTING_OFFSETS)
    return topic.stream(
        get_or_init_offsets(offset_store, lambda: group_offsets(commits, group))
    )


def subscribe_at_end(
    spark: SparkSession, topic: Topic, run: StreamRun, as_of: datetime | None = None
) -> DataFrame:
    """Subscribe from the topic's end offsets at the first start, or at ``as_of`` if given.

    The starting offsets are persisted, so a restart also reads messages that arrived while the job was down.
    """
    offset_store = run.store(spark, _STARTING_OFFSETS)
    if as_of is None:
        return topic.stream_new(offset_store)
    return topic.stream(
        get_or_init_offsets(offset_store, lambda: end_offsets(topic.read(), as_of))
    )


def ingest_topic_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic into a new warehouse table."""
    workspace = Workspace(spark)
    table = workspace.table("events", WAREHOUSE_EVENT)
    start_ingest(
        dataset_topic(spark, data_dir).stream(), table, workspace.run()
    ).awaitTermination()
    return table.read()


def resume_ingest_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume ingest into the existing warehouse table from the previous loader's committed offsets."""
    workspace = Workspace(spark)
    table = workspace.table("events", WAREHOUSE_EVENT).seed(
        read_dataset(spark, data_dir, "warehouse_events")
    )
    run = workspace.run()
    commits = read_dataset(spark, data_dir, "consumer_commits")
    messages = subscribe_at_commits(
        dataset_topic(spark, data_dir), run, commits, LOADER_GROUP
    )
    start_ingest(messages, table, run).awaitTermination()
    return table.read()


def ingest_new_messages_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest messages starting from the topic's end offsets as of 26 February 2024."""
    workspace = Workspace(spark)
    table = workspace.table("events", POSITIONED_EVENT)
    run = workspace.run()
    messages = subscribe_at_end(
        spark, dataset_topic(spark, data_dir), run, SUBSCRIBED_AT
    )
    start_ingest(messages, table, run, keep=POSITION_FIELDS).awaitTermination()
    return table.read()
