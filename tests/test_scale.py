"""Scalability tests for large, skewed tables: query plans, salting and scratch storage."""

import re
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    nullif,
    spark_partition_id,
    struct,
    timestamp_micros,
    when,
)

from eventferry.analytics.sales import top_items_per_category
from eventferry.audits.topic_health import offset_gaps
from eventferry.catalog import jobs
from eventferry.functions.record import PURCHASE, all_not_null, has_label
from eventferry.functions.times import DAY, HOUR
from eventferry.operators.joins import lookup
from eventferry.operators.messages import read_events, to_messages
from eventferry.operators.pairs import shared_buyer_links
from eventferry.operators.ranges import within_ranges_of
from eventferry.operators.timeline import count_recent
from eventferry.plans.capture import PolledFrame
from eventferry.schemas import WAREHOUSE_EVENT
from eventferry.scratch import materialize, scratch_scope, get_checkpoint_root
from eventferry.sources.datasets import read_dataset
from eventferry.sources.generator import generate_events
from eventferry.sources.keyed_tables import KeyedTable
from eventferry.streaming.ingest import start_ingest
from eventferry.streaming.memory import SeenEventStore
from eventferry.streaming.shoppers import bursts_table
from tests.support import assert_same_rows, get_final_plan, settings, collect_tuples

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
FULL_PLAN_TEXT_CONF = {"spark.sql.maxMetadataStringLength": "1000"}
JOBS_WITH_LOOKUPS = [
    "apply_changes_to_replica",
    "backfill_lost_events",
    "build_row_history",
    "compare_fields_by_event_id",
    "find_relay_outages",
    "group_linked_items",
    "items_bought_together",
    "load_csv_into_source_table",
    "measure_consumer_lag",
    "purchase_funnel_by_category",
    "repair_warehouse_times",
    "resume_ingest_after_stop",
    "stream_purchase_attribution",
    "stream_purchases_with_history",
    "trace_daily_delivery",
    "upsert_topic_into_warehouse",
]


@pytest.fixture
def skewed(spark):
    """Return skewed rows: a third share one hot key, a third have a null key, and the rest have distinct keys."""
    key = when(col("id") % 3 == 0, lit(7)).when(col("id") % 3 == 1, col("id"))
    return spark.range(0, 24_000, numPartitions=16).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_lookup_matches_plain_join(spark, skewed, how, nulls_match):
    lookup_df = spark.createDataFrame(
        [(7, "a"), (7, "b"), (4, "c"), (5, "d"), (None, "e")], "key int, answer string"
    )
    expected = collect_tuples(
        lookup(skewed, materialize(lookup_df), ["key"], how, nulls_match=nulls_match)
    )
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        assert_same_rows(
            lookup(skewed, lookup_df, ["key"], how, nulls_match=nulls_match), expected
        )


def test_lookup_distributes_hot_and_null_keys_without_aqe(spark, skewed):
    conf = {
        **NO_AUTO_BROADCAST_CONF,
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, conf):
        joined = lookup(skewed, spark.range(24_000).toDF("key"), ["key"], "left")
        partition_sizes = (
            joined.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        assert max(n for _, n in collect_tuples(partition_sizes)) < 24_000 / 8


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_preaggregated_lookup_returns_same_rows_and_distributes_hot_keys(
    spark, skewed, how, nulls_match
):
    keys = spark.range(12_000).select(nullif("id", lit(0)).alias("key"))
    lookup_df = keys.groupBy("key").agg(count("*").alias("answer"))
    conf = {
        **NO_AUTO_BROADCAST_CONF,
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, conf):
        joined = lookup(
            skewed,
            lookup_df,
            ["key"],
            how,
            nulls_match=nulls_match,
            answers_grouped=True,
        )
        assert_same_rows(
            joined, lookup(skewed, lookup_df, ["key"], how, nulls_match=nulls_match)
        )
        partition_sizes = (
            joined.select(spark_partition_id().alias("task"), "*")
            .groupBy("task")
            .agg(count(struct("*")))
        )
        assert max(n for _, n in collect_tuples(partition_sizes)) < 24_000 / 8


def test_encoding_and_parsing_use_no_shuffles_or_python_udfs(spark, sample_dir):
    round_trip = read_events(
        to_messages(read_dataset(spark, sample_dir, "source_events"))
    )
    assert not re.search("Exchange|Python", get_final_plan(round_trip))


@pytest.mark.parametrize(
    ("n_rows", "n_files", "is_spread"),
    [(50, 1, False), (20_000, 1, True), (20_000, 64, False)],
)
def test_only_large_batches_with_few_files_are_repartitioned(
    spark, workspace, monkeypatch, n_rows, n_files, is_spread
):
    topic = workspace.topic()
    table = workspace.table("events", WAREHOUSE_EVENT)
    messages = to_messages(generate_events(spark, n_rows)).repartition(n_files)
    topic.publish(messages)
    monkeypatch.setattr(
        type(spark.sparkContext),
        "defaultParallelism",
        max(spark.sparkContext.defaultParallelism, 3),
    )
    with patch.object(
        type(messages),
        "repartition",
        autospec=True,
        side_effect=type(messages).repartition,
    ) as spy:
        start_ingest(topic.stream(), table, workspace.run()).awaitTermination()
    assert (spy.called, table.read().count()) == (is_spread, n_rows)


def test_filters_on_parsed_fields_avoid_reparsing_and_preserve_column_pruning(
    spark, sample_dir
):
    events = read_events(
        read_dataset(spark, sample_dir, "topic_messages"),
        "name",
        "event_name",
        "event_time",
    )
    with settings(spark, FULL_PLAN_TEXT_CONF):
        plan = get_final_plan(
            events.filter(has_label(PURCHASE) & all_not_null("name", "event_time"))
        )
    # One from_json call on the common path, and two in the fallback branch for unusual messages.
    assert plan.count("from_json(") == 3
    assert plan.partition("Generate")[2].partition("RLIKE")[0].count("from_json(") == 1
    assert "ReadSchema: struct<msg_value:binary>" in plan and "item_id" not in plan


def test_poll_pushes_down_cursor_filter(spark, sample_dir):
    source = PolledFrame(read_dataset(spark, sample_dir, "source_events"))
    with settings(spark, FULL_PLAN_TEXT_CONF):
        assert "GreaterThanOrEqual(row_seq,500)" in get_final_plan(
            source.rows_between("row_seq", 500, 600)
        )


@pytest.mark.parametrize(
    "name", ["reconcile_source_with_warehouse", "compare_hourly_checksums"]
)
def test_cutoff_filter_is_pushed_down_to_both_scans(spark, sample_dir, name):
    with settings(spark, FULL_PLAN_TEXT_CONF):
        plan = get_final_plan(jobs()[name](spark, sample_dir))
    assert plan.count("PushedFilters: [Or(IsNull(event_time),LessThan(event_time,") == 2


@pytest.mark.parametrize(
    "name",
    [
        "replay_topic_from_commit",
        "resume_ingest_after_stop",
        "ingest_new_messages_only",
    ],
)
def test_start_offsets_are_pushed_down_to_topic_scan(spark, sample_dir, name):
    queries = []
    with settings(spark, FULL_PLAN_TEXT_CONF), patch(
        "eventferry.streaming.ingest.start_ingest"
    ) as mock_start:
        mock_start.side_effect = (
            lambda *args, **kwargs: queries.append(start_ingest(*args, **kwargs))
            or queries[0]
        )
        result = jobs()[name](spark, sample_dir)
        plan = (
            queries[0]._jsq.explainInternal(False)
            if queries
            else get_final_plan(result)
        )
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(msg_offset,", plan)


def test_shared_buyer_links_scale_linearly_for_items_with_identical_buyers(spark):
    purchases = spark.range(60_000).selectExpr(
        "string(id % 3) AS name", "string(id DIV 3) AS item_id"
    )
    assert shared_buyer_links(materialize(purchases), 3).count() == 19_999


def test_keyed_table_view_excludes_null_keys_from_joins(spark, workspace, skewed):
    table = KeyedTable(spark, workspace.name("keyed"), skewed.schema, ["key"]).seed(
        skewed.filter("NOT key <=> 7")
    )
    table.merge(spark.range(1, 100, 3).toDF("key"))
    conf = {
        **NO_AUTO_BROADCAST_CONF,
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    with settings(spark, conf):
        partition_sizes = collect_tuples(
            spark.table(table.name)
            .select(spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
    assert (
        sum(n for _, n in partition_sizes) == 16_000
        and max(n for _, n in partition_sizes) < 2_000
    )


def test_sparse_sequence_numbers_produce_narrow_ranges(spark):
    changed_ids = spark.range(0, 10**9, 10**7).union(spark.range(5, 5_000))
    assert (
        spark.range(3 * 10**7).filter(within_ranges_of(changed_ids, "id")).count()
        == 5_002
    )
    wide_range_ids = spark.range(-(2**62), 2**62, 2**47)
    assert wide_range_ids.filter(~within_ranges_of(wide_range_ids, "id")).isEmpty()


def test_rank_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_final_plan(top_items_per_category(spark, sample_dir)),
    )


def test_offset_gap_detection_distributes_large_topic_partition_across_tasks(spark):
    messages = spark.range(0, 2_000_000, 2).select(
        lit(0).alias("partition_id"),
        col("id").alias("msg_offset"),
        timestamp_micros("id").alias("msg_time"),
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = collect_tuples(
            offset_gaps(messages)
            .select(spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
    assert sum(n for _, n in partition_sizes) == 999_999
    assert max(n for _, n in partition_sizes) < 250_000


def test_count_recent_distributes_hot_key_within_one_hour_across_tasks(spark):
    event_time = timestamp_micros(col("id") * 10_000).alias("event_time")
    events = spark.range(360_000).select(lit("Guest").alias("name"), event_time)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        counts = count_recent(events, events, ["name"], HOUR).withColumn(
            "task", spark_partition_id()
        )
        task_stats = collect_tuples(
            counts.groupBy("task").agg(count("*"), F.sum("n_matches"))
        )
    assert sum(matches for _, _, matches in task_stats) == 360_000 * 360_001 // 2
    assert max(n for _, n, _ in task_stats) < 90_000


def test_batch_reads_only_affected_time_buckets_despite_late_event_and_outlier_timestamp(
    spark, workspace
):
    def make_events(*hours):
        df = spark.createDataFrame(
            [("Ann", hour * HOUR) for hour in hours], "name string, micros long"
        )
        return df.select("name", timestamp_micros("micros").alias("event_time"))

    start_hour = 19_740 * DAY // HOUR
    store = SeenEventStore(
        bursts_table(spark, workspace.name("owner")),
        make_events(0).schema,
        ["name"],
        HOUR,
    )
    store.remember(make_events(12, *range(start_hour, start_hour + 120)), "first")
    nearby = store.remember(
        make_events(12, start_hour + 12, start_hour + 108), "second"
    )
    partition_dirs = {Path(file).parent.name for file in nearby.events.inputFiles()}
    assert partition_dirs == {"period=0", "period=19740", "period=19744"}
    assert (nearby.events.count(), nearby.within(0).count()) == (14, 6)


def test_scratch_data_is_stored_in_checkpoint_dir_and_deleted_on_scope_exit(spark):
    def get_first_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_file(materialize(spark.range(1)))
    with scratch_scope():
        scoped_file = get_first_file(materialize(spark.range(1)))
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
    assert unscoped_file.is_relative_to(urlparse(get_checkpoint_root(spark)).path)


def test_cluster_without_checkpoint_dir_is_rejected():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_root(cluster_session)
