"""Tests for relays across table reloads, warehouse bootstrap, offset resets, snapshot CDC and the star schema."""

import zlib
from collections import Counter
from dataclasses import replace

from pyspark.sql.functions import col

from eventferry.operators.offsets import group_offsets
from eventferry.plans import bootstrap, snapshots, star_schema, topic_tools
from eventferry.schemas import COMMIT, EVENT, EVENT_FIELDS
from eventferry.sources.datasets import dataset_topic, read_dataset
from eventferry.streaming.relay import start_table_relay
from tests.support import (
    assert_same_rows,
    run_with_interruptions,
    frame,
    query_rows,
    read_table_rows,
    collect_tuples,
)


def events(spark, *ids):
    return frame(spark, "source_events", [{"event_id": event_id} for event_id in ids])


def test_relay_delivers_exactly_once_across_reloads_rewrites_and_restarts(
    spark, workspace
):
    table = workspace.table("source", EVENT)
    topic = workspace.topic()
    run = workspace.run()
    table.seed(events(spark, "dropped before the relay began")).reset().append(
        events(spark, "a")
    )
    query = start_table_relay(
        table, topic, replace(run, every="100 milliseconds"), "event_id"
    )
    for event_id in "bc":
        table.reset().append(events(spark, event_id))
    table.replace(table.read())
    query.processAllAvailable()
    query.stop()
    assert topic.read().count() == 3
    for event_id in "da":
        table.reset().append(events(spark, event_id))
    start_table_relay(table, topic, run, "event_id").awaitTermination()
    assert_same_rows(
        topic.read().select(col("msg_key").cast("string")),
        [(event_id,) for event_id in "abcda"],
    )


def test_bootstrap_has_no_gaps_or_duplicates_after_interruptions(
    spark, workspace, namespace
):
    source = workspace.table("source", EVENT).ensure()
    topic = workspace.topic()
    table_name = f"spark_catalog.{namespace}.events"
    for event_id in ("old", "new"):
        source.append(events(spark, event_id))
        start_table_relay(source, topic, workspace.run("relay")).awaitTermination()
        run_with_interruptions(
            lambda: bootstrap.start_bootstrap(
                source.read(), topic, table_name, workspace.run()
            ).awaitTermination()
        )
    assert_same_rows(
        spark.table(table_name).select("event_id", "origin"),
        [("old", "snapshot"), ("new", "stream")],
    )


def test_offset_reset_affects_one_group_and_reports_reread_and_skipped_counts(
    spark, workspace, data_dir
):
    commits_df = read_dataset(spark, data_dir, "consumer_commits")
    commits_table = workspace.table("commits", COMMIT).seed(commits_df)
    reset_time = topic_tools.RESET_TIMESTAMP
    messages = read_table_rows(data_dir, "topic_messages")
    expected = []
    old_offsets = dict(
        query_rows(
            data_dir,
            "SELECT partition_id, next_offset FROM group_positions WHERE group_name = 'dashboard'",
        )
    )
    for partition in {m["partition_id"] for m in messages}:
        by_offset, old_offset = {
            m["msg_offset"]: m for m in messages if m["partition_id"] == partition
        }, old_offsets.get(partition)
        new_offset = min(
            (offset for offset, m in by_offset.items() if m["msg_time"] >= reset_time),
            default=max(by_offset) + 1,
        )
        replayed = [offset for offset in by_offset if offset >= new_offset]
        checksum = sum(
            zlib.crc32(by_offset[offset]["msg_value"] or b"") for offset in replayed
        )
        consumed = {
            offset
            for offset in by_offset
            if old_offset is not None and offset < old_offset
        }
        counts = len(consumed.intersection(replayed)), len(
            by_offset.keys() - consumed - set(replayed)
        )
        expected.append(
            (partition, old_offset, new_offset, len(replayed), checksum, *counts)
        )
    assert_same_rows(
        topic_tools.reset_group(
            dataset_topic(spark, data_dir), commits_table, "dashboard", reset_time
        ),
        expected,
    )
    assert group_offsets(commits_table.read(), "dashboard") == {
        row[0]: row[2] for row in expected
    }
    assert group_offsets(commits_table.read(), "archiver") == group_offsets(
        commits_df, "archiver"
    )


def test_snapshot_changes_are_appended_once(spark, workspace):
    old_df = spark.createDataFrame(
        [(1, "a", None), (2, "a", None), (3, None, None)], "id int, x string, y string"
    )
    new_df = spark.createDataFrame(
        [(1, "a", None), (2, None, "a"), (4, None, None)], old_df.schema
    )
    for _ in range(2):
        table = snapshots.record_snapshot_changes(
            old_df, new_df, "id", workspace.name("changes")
        )
    expected = [
        (2, "UPDATE", "x,y", None, "a"),
        (3, "DELETE", None, None, None),
        (4, "INSERT", None, None, None),
    ]
    assert_same_rows(table.read(), expected)


def test_star_schema_join_reconstructs_events_with_final_dimension_values(
    spark, data_dir
):
    star_df = star_schema.load_star_schema(spark, data_dir)
    sql = """SELECT e.*, CASE WHEN name NOT NULL THEN min(event_time) OVER (PARTITION BY name) END, commonest
        FROM warehouse_events e LEFT JOIN (
            SELECT item_id, first(category ORDER BY n DESC, category) AS commonest
            FROM (SELECT item_id, category, count(*) AS n FROM warehouse_events WHERE category NOT NULL GROUP BY ALL)
            GROUP BY ALL) USING (item_id)"""
    rows = collect_tuples(
        star_df.select(
            *EVENT_FIELDS,
            "shopper_first_seen",
            "item_category",
            "shopper_key",
            "item_key",
        )
    )
    assert_same_rows([row[:9] for row in rows], query_rows(data_dir, sql))
    for key_pairs in (
        {(row[1], row[9]) for row in rows},
        {(row[4], row[10]) for row in rows},
    ):
        assert (
            len(key_pairs)
            == len(dict(key_pairs))
            == len({surrogate_key for _, surrogate_key in key_pairs})
        )
        assert all(
            surrogate_key > 0 if natural_key is not None else surrogate_key == 0
            for natural_key, surrogate_key in key_pairs
        )


def test_star_schema_keys_and_counts_are_stable_across_interruptions_and_reruns(
    spark, workspace
):
    star = star_schema.StarSchema(spark, workspace.name("star"))
    loads = {"one": [("Zoe", "Game")] * 3, "two": [("Zoe", "Food"), ("Ann", "Food")]}
    for load_id in ("one", "two", "one"):
        rows = [
            {"name": name, "item_id": "i", "category": category}
            for name, category in loads[load_id]
        ]
        run_with_interruptions(
            lambda: star.load(frame(spark, "warehouse_events", rows), load_id),
            3 * (load_id == "two"),
        )
    actual = Counter(
        collect_tuples(
            star.read().select("name", "shopper_key", "item_key", "item_category")
        )
    )
    assert actual == {("Zoe", 1, 1, "Game"): 4, ("Ann", 2, 1, "Game"): 1}
