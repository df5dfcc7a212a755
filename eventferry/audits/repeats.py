"""Audits for the causes of duplicate rows: producer redeliveries and consumer offset rewinds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    unix_micros,
)

from eventferry.functions.record import has_event_id
from eventferry.functions.times import SECOND
from eventferry.operators.messages import read_events
from eventferry.operators.running import max_before, sum_before, with_running_aggregates
from eventferry.schemas import EVENT_FIELDS, POSITION_FIELDS
from eventferry.scratch import materialize
from eventferry.sources.datasets import read_dataset, read_datasets

WINDOWS_SECONDS = (1, 60, 3_600, 21_600, 86_400, 172_800)


def count_missed_redeliveries(
    messages: DataFrame, windows: Sequence[int] = WINDOWS_SECONDS
) -> DataFrame:
    """For each window in seconds, count the events whose first-to-last delivery span exceeds it.

    These events would be loaded twice if deduplication state expired after the window.
    """
    sent_micros = unix_micros("msg_time")
    events = read_events(messages, keep=["msg_time"]).filter(has_event_id())
    delivery_stats = events.groupBy(*EVENT_FIELDS).agg(
        count("*").alias("n"), (F.max(sent_micros) - F.min(sent_micros)).alias("spread")
    )

    def build_window_stats(seconds: int) -> Column:
        return struct(
            lit(seconds).alias("window_seconds"),
            count("*").alias("n_redelivered"),
            count_if(col("spread") > seconds * SECOND).alias("n_missed"),
        )

    window_stats = delivery_stats.filter(col("n") > 1).agg(
        array(*map(build_window_stats, windows)).alias("tallies")
    )
    return window_stats.select(inline("tallies"))


def detect_offset_rewinds(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the commits that rewound a consumer group, with the number of retained messages reprocessed.

    Offsets have gaps, so that number is a difference of running counts rather than of offsets.
    """
    running_aggs = {"previous": max_before(struct("commit_id", "next_offset"))}
    offset_changes = with_running_aggregates(
        commits, ["group_name", "partition_id"], col("commit_id"), running_aggs
    ).select(
        "commit_id",
        "group_name",
        "partition_id",
        "committed_at",
        col("previous.next_offset").alias("from_offset"),
        col("next_offset").alias("to_offset"),
    )
    rewinds = materialize(offset_changes.filter(col("to_offset") < col("from_offset")))
    boundaries = rewinds.withColumn(
        "msg_offset", explode(array("from_offset", "to_offset"))
    )
    boundary_counts = boundaries.join(
        _count_messages_before_offsets(boundaries, messages), list(POSITION_FIELDS)
    )
    return boundary_counts.groupBy(*rewinds.columns).agg(
        (F.max("n_below") - F.min("n_below")).alias("n_reread")
    )


def _count_messages_before_offsets(
    positions: DataFrame, messages: DataFrame
) -> DataFrame:
    """For each distinct position in ``positions``, count the messages at lower offsets in the same partition."""
    offset_counts = (
        positions.select(*POSITION_FIELDS, lit(0).alias("n"))
        .union(messages.select(*POSITION_FIELDS, lit(1)))
        .groupBy(*POSITION_FIELDS)
        .agg(F.sum("n").alias("n_here"), (F.min("n") == 0).alias("is_asked"))
    )
    running_counts = with_running_aggregates(
        offset_counts,
        ["partition_id"],
        col("msg_offset"),
        {"n_below": sum_before(col("n_here"))},
    )
    return (
        running_counts.filter("is_asked")
        .select(*POSITION_FIELDS, "n_below")
        .fillna({"n_below": 0})
    )


def size_redelivery_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the redelivered events that each candidate deduplication window would miss."""
    return count_missed_redeliveries(read_dataset(spark, data_dir, "topic_messages"))


def find_consumer_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consumer group offset rewinds and count the messages reprocessed after each."""
    return detect_offset_rewinds(
        *read_datasets(spark, data_dir, "consumer_commits", "topic_messages")
    )
