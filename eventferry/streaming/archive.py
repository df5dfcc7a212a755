"""Archive raw messages by date, so that loads can be replayed beyond the broker's retention period."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, crc32, octet_length
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from eventferry.functions.record import total
from eventferry.functions.times import utc_date
from eventferry.operators.messages import read_events
from eventferry.schemas import EVENT_FIELDS, MESSAGE, WAREHOUSE_EVENT, columns, joined
from eventferry.sources.datasets import dataset_topic, read_dataset
from eventferry.sources.tables import Table
from eventferry.streaming.runs import StreamRun
from eventferry.workspace import Workspace

ARCHIVED_MESSAGE = joined(MESSAGE, columns(msg_date=DateType()))
RELOAD_DATE_RANGE = date(2024, 2, 9), date(2024, 2, 11)


def start_archive(
    messages: DataFrame, archive_path: str, run: StreamRun
) -> StreamingQuery:
    """Write raw messages to the archive, partitioned by UTC send date.

    The archive has a single writer, so Spark's exactly-once file sink is sufficient. Topics are
    roughly time-ordered, so each task writes few date partitions even without a shuffle.
    """
    dated_messages = messages.withColumn("msg_date", utc_date("msg_time"))
    writer = (
        dated_messages.writeStream.format("parquet")
        .partitionBy("msg_date")
        .option("path", archive_path)
    )
    return run.start(messages.sparkSession, writer)


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the archived messages. Filter on ``msg_date`` to prune partitions."""
    return spark.read.schema(ARCHIVED_MESSAGE).parquet(archive_path)


def archive_manifest(archive_df: DataFrame) -> DataFrame:
    """Compute counts, offset ranges and a checksum per date and topic partition, for verifying copies."""
    return archive_df.groupBy("msg_date", "partition_id").agg(
        count("*").alias("n_messages"),
        count_if(col("msg_value").isNull()).alias("n_null_values"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        total(octet_length("msg_value")).alias("value_bytes"),
        total(crc32("msg_value")).alias("checksum"),
    )


def reload_days(
    archive_df: DataFrame, table: Table, start_date: date, end_date: date
) -> None:
    """Overwrite a warehouse table's date partitions from the archive, ``start_date`` to ``end_date`` inclusive.

    Use this to repair partitions written by a faulty loader; others are untouched. Events may be sent long
    after their event date, so filter ``archive_df`` on ``msg_date`` only if the maximum delay is known.
    """
    events = read_events(archive_df).filter(
        utc_date("event_time").between(start_date, end_date)
    )
    table.replace_days(
        events,
        [start_date + timedelta(n) for n in range((end_date - start_date).days + 1)],
        table.open().loads(),
    )


def archive_raw_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic by date and return the archive manifest."""
    return archive_manifest(_build_topic_archive(Workspace(spark), data_dir))


def reload_days_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic, then backfill from it the last three full days written by the faulty loader."""
    workspace = Workspace(spark)
    table = workspace.table("events", WAREHOUSE_EVENT).ensure()
    table.replace(read_dataset(spark, data_dir, "warehouse_events"), by_day=True)
    reload_days(_build_topic_archive(workspace, data_dir), table, *RELOAD_DATE_RANGE)
    return table.read().select(*EVENT_FIELDS)


def _build_topic_archive(workspace: Workspace, data_dir: str) -> DataFrame:
    archive_path = workspace.path("archive")
    start_archive(
        dataset_topic(workspace.spark, data_dir).stream(), archive_path, workspace.run()
    ).awaitTermination()
    return read_archive(workspace.spark, archive_path)
