"""Ad hoc topic operations: publish a table snapshot, reset consumer group offsets and replay messages as text."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    crc32,
    current_timestamp,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import LongType

from eventferry.functions.record import total
from eventferry.functions.text import decode_text
from eventferry.operators.inspection import fingerprint
from eventferry.operators.messages import DEFAULT_MESSAGE_KEY, to_messages
from eventferry.operators.offsets import Offsets, group_offsets, is_between, offsets_at
from eventferry.operators.running import sum_before, with_running_aggregates
from eventferry.schemas import COMMIT, MESSAGE, POSITION_FIELDS, columns, joined
from eventferry.sources.datasets import dataset_topic, read_dataset
from eventferry.sources.tables import Table
from eventferry.sources.topics import Topic
from eventferry.workspace import Workspace

DEBUG_GROUP = "debug_reader"
SNAPSHOT_PARTITIONS = 16
DASHBOARD_GROUP = "dashboard"
RESET_TIMESTAMP = datetime(2024, 2, 23, 20, tzinfo=UTC)

logger = logging.getLogger(__name__)


def snapshot_messages(snapshot: DataFrame, partitions: int) -> DataFrame:
    """Build one message per operational row, keyed by event id, with contiguous offsets in ``row_seq`` order.

    Offsets come from a running count computed in slices, so parallelism is not limited to one task per partition.
    """
    key = coalesce("event_id", lit(DEFAULT_MESSAGE_KEY))
    with_partition = snapshot.withColumn(
        "partition_id", pmod(xxhash64(key), lit(partitions))
    )
    with_offset = with_running_aggregates(
        with_partition,
        ["partition_id"],
        col("row_seq"),
        {"msg_offset": sum_before(lit(1))},
    )
    return to_messages(
        with_offset.fillna({"msg_offset": 0}),
        key="event_id",
        keep=["row_seq", *POSITION_FIELDS],
    )


def publish_once(
    messages: DataFrame, topic: Topic, snapshot: DataFrame, snapshot_id: str | None
) -> bool:
    """Publish a snapshot's messages unless the topic already has ``snapshot_id``. Return whether they were published.

    The id defaults to a fingerprint of ``snapshot``, which costs an extra scan and skips only identical snapshots.
    """
    snapshot_id = snapshot_id or fingerprint(snapshot)
    was_published = topic.publish(messages, f"snapshot-{snapshot_id}")
    if not was_published:
        logger.warning(
            "snapshot %s is on the topic already and was not sent again", snapshot_id
        )
    return was_published


def publish_snapshot(
    snapshot: DataFrame,
    topic: Topic,
    partitions: int = SNAPSHOT_PARTITIONS,
    snapshot_id: str | None = None,
) -> bool:
    """Publish the initial snapshot of rows that predate the relay; see :func:`publish_once`.

    An empty folder topic preserves the computed offsets. Kafka preserves partition assignment and per-key ordering.
    """
    return publish_once(
        snapshot_messages(snapshot, partitions), topic, snapshot, snapshot_id
    )


def replay(topic: Topic, start_offsets: Offsets | None = None) -> DataFrame:
    """Read messages as unparsed text from ``start_offsets`` (default: earliest) to the topic's current end."""
    return topic.read(start_offsets).select(
        *POSITION_FIELDS, decode_text(col("msg_value")).alias("value_text")
    )


def reset_group(
    topic: Topic, commits: Table, group: str, timestamp: datetime
) -> DataFrame:
    """Reset the committed offsets of ``group`` to ``timestamp``, then replay from there to report the impact.

    The report has one row per partition: the old and new offsets, the count and checksum of the
    replayed messages, and the number of messages the group will reprocess or skip.
    """
    commit_log = commits.open().read()
    old_offsets = group_offsets(commit_log, group)
    new_offsets = offsets_at(topic.read(), timestamp)
    last_id = commit_log.agg(F.max("commit_id")).first()[0] or 0
    resets = topic.spark.createDataFrame(
        [
            (commit_id, p, old_offsets.get(p), new_offsets[p])
            for commit_id, p in enumerate(sorted(new_offsets), last_id + 1)
        ],
        "commit_id long, partition_id long, old_offset long, new_offset long",
    )
    commit_columns = {
        "group_name": lit(group),
        "next_offset": col("new_offset"),
        "committed_at": current_timestamp(),
    }
    commits.append(resets.withColumns(commit_columns).coalesce(1))

    replayed = (
        topic.read(group_offsets(commits.read(), group))
        .groupBy("partition_id")
        .agg(
            count("*").alias("n_replayed"),
            total(crc32("msg_value")).alias("checksum"),
            count_if(is_between(None, old_offsets)).alias("n_again"),
        )
    )
    advanced_offsets = {
        p: offset
        for p, offset in new_offsets.items()
        if p not in old_offsets or old_offsets[p] < offset
    }
    skipped = (
        topic.read(old_offsets, advanced_offsets)
        .groupBy("partition_id")
        .agg(count("*").alias("n_skipped"))
    )
    report = (
        resets.drop("commit_id")
        .join(replayed, "partition_id", "left")
        .join(skipped, "partition_id", "left")
    )
    return report.fillna(0, ["n_replayed", "checksum", "n_again", "n_skipped"])


def publish_table_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the operational table to a new 16-partition topic and return its messages as text."""
    topic = Workspace(spark).topic()
    publish_snapshot(
        read_dataset(spark, data_dir, "source_events"), topic, snapshot_id="first"
    )
    published = topic.read(schema=joined(columns(row_seq=LongType()), MESSAGE))
    text_columns = [col(name).cast("string") for name in ("msg_key", "msg_value")]
    return published.select("row_seq", *POSITION_FIELDS, *text_columns)


def replay_topic_from_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay raw messages from the debug consumer group's committed offsets."""
    start_offsets = group_offsets(
        read_dataset(spark, data_dir, "consumer_commits"), DEBUG_GROUP
    )
    return replay(dataset_topic(spark, data_dir), start_offsets)


def reset_group_to_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the dashboard consumer group to 2024-02-23 20:00 UTC and report what it will reprocess or skip."""
    commits = (
        Workspace(spark)
        .table("commits", COMMIT)
        .seed(read_dataset(spark, data_dir, "consumer_commits"))
    )
    return reset_group(
        dataset_topic(spark, data_dir), commits, DASHBOARD_GROUP, RESET_TIMESTAMP
    )
