"""Topic health metrics: consumer lag, offset gaps, partition skew, volume and lateness."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    percentile_approx,
    pmod,
    sort_array,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from eventferry.functions.record import all_not_null, total
from eventferry.functions.text import decode_text
from eventferry.functions.times import HOUR, SECOND, time_bucket, utc_date
from eventferry.operators.joins import lookup
from eventferry.operators.messages import read_events
from eventferry.operators.offsets import committed_offsets
from eventferry.operators.running import max_before, with_running_aggregates
from eventferry.schemas import POSITION_FIELDS
from eventferry.scratch import materialize
from eventferry.sources.datasets import read_dataset, read_datasets

ALLOWED_LATENESS_SECONDS = (0, 60, 600, 3_600, 21_600, 86_400)
_LATENCY_QUANTILES = {"p50_micros": 0.5, "p95_micros": 0.95, "p99_micros": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_BASELINE_DAYS = 7


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the lag per consumer group and partition, and flag offsets that have fallen behind retention.

    The committed offsets split each partition into segments. Messages are aggregated per segment in one
    pass regardless of the number of groups, then each group sums the segments from its offset onward.
    """
    offsets = materialize(committed_offsets(commits))
    boundaries = offsets.groupBy("partition_id").agg(
        collect_set("next_offset").alias("cuts")
    )
    segment_start = array_max(
        F.filter("cuts", lambda boundary: boundary <= col("msg_offset"))
    )
    segments = materialize(
        lookup(messages, materialize(boundaries), ["partition_id"], "left")
        .groupBy("partition_id", segment_start.alias("segment"))
        .agg(
            count("*").alias("n_messages"),
            total(octet_length("msg_value")).alias("n_bytes"),
            F.min("msg_time").alias("oldest"),
            F.min("msg_offset").alias("first_offset"),
        )
    )

    partition_ids = segments.agg(collect_set("partition_id")).scalar()
    consumer_groups = (
        offsets.select("group_name").distinct().withColumn("partitions", partition_ids)
    )
    group_partitions = consumer_groups.select(
        "group_name", explode("partitions").alias("partition_id")
    )
    is_unread = col("next_offset").isNull() | (
        col("first_offset") >= col("next_offset")
    )
    return (
        group_partitions.join(offsets, ["group_name", "partition_id"], "left")
        .join(segments, "partition_id")
        .groupBy("group_name", "partition_id", "next_offset")
        .agg(
            total(when(is_unread, col("n_messages"))).alias("n_unread"),
            total(when(is_unread, col("n_bytes"))).alias("unread_bytes"),
            F.min(when(is_unread, col("oldest"))).alias("oldest_unread"),
            coalesce(col("next_offset") < F.min("first_offset"), lit(False)).alias(
                "behind_retention"
            ),
        )
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive messages in each partition."""
    running_aggs = {"previous": max_before(struct("msg_offset", "msg_time"))}
    positions = messages.select(*POSITION_FIELDS, "msg_time")
    with_previous = with_running_aggregates(
        positions, ["partition_id"], col("msg_offset"), running_aggs
    )
    first_missing = col("previous.msg_offset") + 1
    return with_previous.filter(first_missing < col("msg_offset")).select(
        "partition_id",
        first_missing.alias("first_missing"),
        (col("msg_offset") - 1).alias("last_missing"),
        (col("msg_offset") - first_missing).alias("n_missing"),
        col("previous.msg_time").alias("time_before"),
        col("msg_time").alias("time_after"),
    )


def partition_skew(messages: DataFrame) -> DataFrame:
    """Return each partition's load relative to the mean, and its most frequent key."""
    key, n = col("msg_key"), col("n")
    key_stats = messages.groupBy("partition_id", key).agg(
        count("*").alias("n"), total(octet_length("msg_value")).alias("n_bytes")
    )
    most_frequent = F.min(when(key.isNotNull(), struct((-n).alias("rarity"), key)))
    partition_stats = materialize(
        key_stats.groupBy("partition_id").agg(
            F.sum(n).alias("n_messages"),
            F.sum("n_bytes").alias("value_bytes"),
            count(key).alias("n_keys"),
            total(when(key.isNull(), n)).alias("n_null_keys"),
            decode_text(most_frequent["msg_key"]).alias("top_key"),
            coalesce(-most_frequent["rarity"], lit(0)).alias("top_key_messages"),
        )
    )
    load_ratio = col("n_messages") / partition_stats.agg(avg("n_messages")).scalar()
    return partition_stats.select(
        *partition_stats.columns[:3],
        load_ratio.alias("load_ratio"),
        *partition_stats.columns[3:],
    )


def volume_anomalies(messages: DataFrame, factor: int = 3) -> DataFrame:
    """Compare each hourly count with the same hour's median over the previous seven days. Empty hours count as 0."""
    counts = materialize(
        messages.groupBy(time_bucket("msg_time", HOUR).alias("hour")).agg(
            count("*").alias("n")
        )
    )
    first_hour, last_hour = counts.agg(
        coalesce(F.min("hour"), lit(0)), coalesce(F.max("hour"), lit(0))
    ).first()
    filled_counts = (
        messages.sparkSession.range(first_hour, last_hour + 1)
        .toDF("hour")
        .join(counts, "hour", "left")
        .fillna({"n": 0})
    )

    baseline_window = (
        Window.partitionBy(pmod("hour", 24))
        .orderBy("hour")
        .rowsBetween(-_BASELINE_DAYS, -1)
    )
    median = get(
        sort_array(collect_list("n").over(baseline_window)), _BASELINE_DAYS // 2
    )
    n, baseline = col("n"), col("usual")
    status = (
        when(n > factor * baseline, "spike")
        .when(baseline > factor * n, "drop")
        .otherwise("normal")
    )
    return (
        filled_counts.withColumn("usual", median)
        .filter(col("hour") >= first_hour + 24 * _BASELINE_DAYS)
        .select(
            timestamp_micros(col("hour") * HOUR).alias("hour_start"),
            n.alias("n_messages"),
            baseline,
            status.alias("finding"),
        )
    )


def count_late_events(
    messages: DataFrame, thresholds: Sequence[int] = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Count late events per lateness threshold in seconds, relative to the partition's running maximum event time."""
    timestamped = read_events(messages, "event_time", keep=POSITION_FIELDS).filter(
        all_not_null("event_time")
    )
    event_micros = unix_micros("event_time")
    events = with_running_aggregates(
        materialize(timestamped),
        ["partition_id"],
        col("msg_offset"),
        {"reached": max_before(event_micros)},
    )

    def build_lateness_stats(seconds: int) -> Column:
        return struct(
            lit(seconds).alias("allowance_seconds"),
            count("*").alias("n_events"),
            count_if(col("reached") - event_micros > seconds * SECOND).alias("n_late"),
        )

    lateness_stats = events.agg(
        array(*map(build_lateness_stats, thresholds)).alias("tallies")
    ).select(inline("tallies"))
    return lateness_stats.withColumn("late_share", try_divide("n_late", "n_events"))


def delivery_latency(messages: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the exact maximum of event-to-message latency per message date."""
    events = read_events(messages, "event_time", keep=["msg_time"]).filter(
        all_not_null("event_time")
    )
    latency = unix_micros("msg_time") - unix_micros("event_time")
    quantiles = percentile_approx(
        latency, list(_LATENCY_QUANTILES.values()), _QUANTILE_ACCURACY
    )

    def clamp_quantile(index: int) -> Column:
        # percentile_approx uses doubles, so a latency of centuries can be rounded past the true min or max.
        return greatest(F.min(latency), least(F.max(latency), quantiles[index]))

    return events.groupBy(utc_date("msg_time").alias("msg_date")).agg(
        count("*").alias("n_messages"),
        *(
            clamp_quantile(index).alias(name)
            for index, name in enumerate(_LATENCY_QUANTILES)
        ),
        F.max(latency).alias("max_micros"),
    )


def measure_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each consumer group's lag per partition, in messages, bytes and time."""
    return consumer_lag(
        *read_datasets(spark, data_dir, "topic_messages", "consumer_commits")
    )


def find_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offsets within each partition, to validate a copy of the topic."""
    return offset_gaps(read_dataset(spark, data_dir, "topic_messages"))


def report_partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew and the most frequent message key in each partition."""
    return partition_skew(read_dataset(spark, data_dir, "topic_messages"))


def flag_hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours with more than three times, or less than a third of, the baseline message count."""
    return volume_anomalies(read_dataset(spark, data_dir, "topic_messages"))


def size_lateness_allowance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events a streaming job would drop at each allowed lateness, to help tune that threshold."""
    return count_late_events(read_dataset(spark, data_dir, "topic_messages"))


def approx_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the latency between an event and its message on the topic."""
    return delivery_latency(read_dataset(spark, data_dir, "topic_messages"))
