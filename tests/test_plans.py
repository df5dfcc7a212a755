"""Tests for multi-stage and maintenance jobs under reruns, incremental loads and interruptions."""

import os
import signal
from datetime import UTC, date, datetime
from threading import Timer

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import StringType

from eventferry.catalog import get_reference_sql
from eventferry.operators.changes import apply_changes, get_latest_changes
from eventferry.plans import day_copy, history, maintenance, replicate
from eventferry.plans.capture import CursorCapture, PolledFrame
from eventferry.schemas import EVENT, WAREHOUSE_EVENT, columns
from eventferry.sources.datasets import read_dataset, read_datasets
from eventferry.sources.topics import FolderTopic
from eventferry.streaming import archive, dead_letters, ingest, redeliveries
from eventferry.streaming.runs import StreamRun, supervise_queries
from tests.support import (
    Stop,
    assert_matches_sql,
    assert_same_rows,
    write_input_file,
    get_final_plan,
    run_with_interruptions,
    make_message,
    query_rows,
    collect_tuples,
)


@pytest.fixture
def warehouse(spark, workspace, awkward_dir):
    return workspace.table("events", WAREHOUSE_EVENT).seed(
        read_dataset(spark, awkward_dir, "warehouse_events")
    )


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path))


def test_relay_and_ingest_restart_is_idempotent_and_new_load_appends(
    spark, workspace, awkward_dir
):
    source = workspace.table("source", EVENT)
    target = workspace.table("events", WAREHOUSE_EVENT)
    pipeline_args = source, workspace.topic(), target, workspace.path("checkpoints")
    lines_df = read_dataset(spark, awkward_dir, "export_lines")
    replicate.replicate_lines(lines_df, *pipeline_args)
    replicate.forward_inserts(*pipeline_args)
    expected = query_rows(
        awkward_dir, get_reference_sql(replicate.replicate_csv_to_warehouse)
    )
    assert_same_rows(target.read(), expected)
    replicate.replicate_lines(lines_df, *pipeline_args)
    assert_same_rows(target.read(), expected * 2)


def test_snapshot_is_replicated_exactly_once_despite_interruptions(
    spark, workspace, awkward_dir
):
    pipeline_args = (
        read_dataset(spark, awkward_dir, "orders"),
        workspace.topic(),
        workspace.name("t"),
        workspace.path("c"),
    )
    run_with_interruptions(lambda: replicate.replicate_rows(*pipeline_args))
    replica = replicate.replicate_rows(*pipeline_args)
    assert_matches_sql(
        replica.read(), awkward_dir, get_reference_sql(replicate.replicate_orders_table)
    )


def test_new_snapshot_is_replicated_and_duplicate_is_skipped_and_logged(
    spark, workspace, caplog
):
    pipeline_args = workspace.topic(), workspace.name("t"), workspace.path("c")
    for snapshot_df in (spark.range(5), spark.range(5, 50), spark.range(5)):
        replica = replicate.replicate_rows(snapshot_df, *pipeline_args)
    assert_same_rows(replica.read(), spark.range(50))
    assert caplog.text.count("was not sent again") == 1
    assert pipeline_args[0].read().select("msg_key").distinct().count() == 50


def test_subscriber_skips_initial_backlog_and_catches_up_after_restart(
    spark, workspace, topic, tmp_path
):
    table = workspace.table("events", WAREHOUSE_EVENT)
    run = workspace.run()
    batches = [
        [make_message(7, {"event_id": "old"})],
        [
            make_message(8, {"event_id": "new"}),
            make_message(0, {"event_id": "other"}, 1),
        ],
    ]
    for batch in batches:
        write_input_file(tmp_path, "topic_messages", batch)
        ingest.start_ingest(
            ingest.subscribe_at_end(spark, topic, run), table, run
        ).awaitTermination()
    assert_same_rows(table.read().select("event_id"), [("new",), ("other",)])


def test_missing_topic_raises_and_empty_topic_ingests_no_rows(workspace):
    topic = workspace.topic()
    table = workspace.table("events", WAREHOUSE_EVENT)
    with pytest.raises(FileNotFoundError):
        topic.stream()
    ingest.start_ingest(
        topic.ensure().stream(), table, workspace.run()
    ).awaitTermination()
    assert (table.read().schema, table.read().count()) == (WAREHOUSE_EVENT, 0)


@pytest.mark.parametrize("request_to_stop", [signal.SIGINT, signal.SIGTERM])
def test_continuous_ingest_shuts_down_gracefully_on_signal(
    workspace, topic, request_to_stop
):
    run = StreamRun(workspace.path("position"), every="1 second")
    query = ingest.start_ingest(
        topic.stream(), workspace.table("events", WAREHOUSE_EVENT), run
    )
    original_handler = signal.getsignal(request_to_stop)
    Timer(0.5, os.kill, (os.getpid(), request_to_stop)).start()
    supervise_queries(query)
    assert not query.isActive and query.exception() is None
    assert signal.getsignal(request_to_stop) is original_handler


def test_failure_of_one_stream_stops_the_other(workspace, topic, tmp_path):
    def fail_batch(batch_df, load_id):
        raise Stop

    write_input_file(tmp_path, "topic_messages", [make_message(0, {})])
    run = StreamRun(workspace.path("positions"), every="1 second")
    healthy_query = run.stage("healthy").write_batches(
        topic.stream(), lambda batch_df, load_id: None
    )
    with pytest.raises(StreamingQueryException):
        supervise_queries(
            healthy_query,
            run.stage("failing").write_batches(topic.stream(), fail_batch),
        )
    assert not healthy_query.isActive


def test_schema_evolution_populates_new_field_after_restart(workspace, topic, tmp_path):
    table = workspace.table("events", WAREHOUSE_EVENT)
    run = workspace.run()
    write_input_file(
        tmp_path,
        "topic_messages",
        [make_message(0, {"event_id": "before", "channel": "web"})],
    )
    ingest.start_ingest(topic.stream(), table, run).awaitTermination()
    for offset, key in ((1, "channel"), (2, "Channel")):
        write_input_file(
            tmp_path,
            "topic_messages",
            [make_message(offset, {"event_id": key, key: "in_app"})],
        )
        ingest.start_schema_evolution_ingest(
            topic.stream(), table, run, columns(channel=StringType())
        ).awaitTermination()
    expected = [("before", None), ("channel", "in_app"), ("Channel", None)]
    assert_same_rows(table.read().select("event_id", "channel"), expected)


def test_dead_letter_recovery_processes_each_message_once(workspace, topic, tmp_path):
    table = workspace.table("events", WAREHOUSE_EVENT)
    rejected, unrecoverable = (
        workspace.table(name, dead_letters.DEAD_LETTER)
        for name in ("rejected", "hopeless")
    )
    # Synthetic payloads: one recoverable and one unrecoverable.
    write_input_file(
        tmp_path,
        "topic_messages",
        [make_message(0, b'{"EVENT_ID":"saved"}'), make_message(1, b"\xff cut")],
    )
    dead_letters.start_validating_ingest(
        topic.stream(), table, rejected, workspace.run()
    ).awaitTermination()
    for _ in range(2):
        dead_letters.start_recovery(
            rejected.stream(), table, unrecoverable, workspace.run("recovery")
        ).awaitTermination()
    assert collect_tuples(table.read().select("event_id")) == [("saved",)]
    assert collect_tuples(unrecoverable.read().select("msg_offset", "msg_value")) == [
        (1, b"\xff cut")
    ]


def test_bounded_deduplication_evicts_expired_state(workspace, topic, tmp_path):
    table = workspace.table("events", WAREHOUSE_EVENT)
    for batch_index, event_id in enumerate("abca"):
        write_input_file(
            tmp_path,
            "topic_messages",
            [
                make_message(offset, {"event_id": event_id}, batch_index)
                for offset in range(3)
            ],
        )
        query = redeliveries.start_deduplicating_ingest(
            topic.stream(), table, workspace.run(), "1 millisecond"
        )
        query.awaitTermination()
    assert_same_rows(table.read().select("event_id"), [("a",), ("b",), ("c",), ("a",)])


def test_backlog_is_processed_in_bounded_batches(
    workspace, topic, tmp_path, monkeypatch
):
    monkeypatch.setattr("eventferry.sources.topics._BATCH_BYTES_PER_TASK", 1)
    for offset in range(3):
        write_input_file(tmp_path, "topic_messages", [make_message(offset, {})])
    table = workspace.table("events", WAREHOUSE_EVENT)
    ingest.start_ingest(topic.stream(), table, workspace.run()).awaitTermination()
    assert len(table.loads()) == table.read().count() == 3


def test_interrupted_poll_is_retried_with_original_range(spark, workspace):
    target = workspace.table("captured", "row_seq bigint, poll_no int").ensure()

    def poll(n_rows, write_batch=target.append):
        source = PolledFrame(spark.range(n_rows).toDF("row_seq"))
        return CursorCapture(spark, workspace.path("cursor")).poll(source, write_batch)

    def append_then_fail(batch_df, load_id):
        target.append(batch_df, load_id)
        raise Stop

    assert not poll(0)
    with pytest.raises(Stop):
        poll(2, append_then_fail)
    assert [poll(3), poll(3), poll(3)] == [True, True, False]
    assert_same_rows(target.read(), [(0, 2), (1, 2), (2, 3)])


def test_hold_back_captures_late_commit_and_flushes_when_source_is_idle(
    spark, workspace
):
    target = workspace.table("captured", "row_seq bigint").ensure()
    capture = CursorCapture(spark, workspace.path("cursor"), hold_back=1)
    for committed_seqs in ([7, 8, 10], [7, 8, 9, 10]):
        source = PolledFrame(
            spark.createDataFrame(committed_seqs, "long").toDF("row_seq")
        )
        capture.poll(source, target.append)
    assert_same_rows(target.read(), [(7,), (8,)])
    assert not capture.is_behind(source)
    resumed_capture = CursorCapture(
        spark, workspace.path("cursor"), hold_back=1, settle=0
    )
    assert (
        resumed_capture.is_behind(source)
        and resumed_capture.poll(source, target.append)
        and not resumed_capture.is_behind(source)
    )
    assert_same_rows(target.read(), [(7,), (8,), (9,), (10,)])


def test_history_handles_overlapping_change_batches(spark, workspace, awkward_dir):
    snapshot_df, changes_df = read_datasets(
        spark, awkward_dir, "source_events", "source_changes"
    )
    table = history.history_table(spark, workspace.name("history"))
    for batch_filter in (
        "change_id < 500000",
        "change_id BETWEEN 200000 AND 1200000",
        "true",
        "true",
    ):
        history.seed_history(table, snapshot_df)
        history.record_changes(table, changes_df.filter(batch_filter))
    assert_matches_sql(
        table.read().drop("change_id"),
        awkward_dir,
        get_reference_sql(history.build_row_history),
    )


def test_history_as_of_timestamp_matches_change_feed_replay(spark, sample_dir):
    snapshot_df, changes_df = read_datasets(
        spark, sample_dir, "source_events", "source_changes"
    )
    [(as_of_time,)] = query_rows(
        sample_dir, "SELECT quantile_disc(committed_at, 0.5) FROM source_changes"
    )
    replayed_df = apply_changes(
        snapshot_df,
        get_latest_changes(changes_df.filter(col("committed_at") <= lit(as_of_time))),
    )
    history_df = history.build_row_history(spark, sample_dir)
    assert_same_rows(
        history.as_of(history_df, as_of_time).drop("version_no"), replayed_df
    )


def test_archive_reload_restores_incomplete_day_partition(
    spark, workspace, topic, tmp_path
):
    table = workspace.table("events", WAREHOUSE_EVENT)
    archive_path = workspace.path("archive")
    messages = [
        make_message(
            n, {"event_id": f"e{n}", "event_time": f"2024-02-2{n % 3} 10:00:00"}
        )
        for n in range(9)
    ]
    write_input_file(tmp_path, "topic_messages", messages)
    archive.start_archive(
        topic.stream(), archive_path, workspace.run("archive")
    ).awaitTermination()
    ingest.start_ingest(
        topic.stream().filter("msg_offset <> 4"), table, workspace.run()
    ).awaitTermination()
    files_before = set(maintenance.compact_by_day(table).inputFiles())
    day = date(2024, 2, 21)
    run_with_interruptions(
        lambda: archive.reload_days(
            archive.read_archive(spark, archive_path), table, day, day
        ),
        max_stops=1,
    )
    assert_same_rows(
        spark.table(table.name).select("event_id"), [(f"e{n}",) for n in range(9)]
    )
    assert [
        str(day) in path for path in files_before - set(table.read().inputFiles())
    ] == [True]


def test_day_copy_rewrites_only_reported_partitions(spark, workspace, awkward_dir):
    snapshot_df, changes_df = read_datasets(
        spark, awkward_dir, "source_events", "source_changes"
    )
    table = day_copy.create_day_copy(workspace.name("by_day"), snapshot_df)
    before = table.day_folders()
    report = collect_tuples(day_copy.refresh_day_copy(table, changes_df))
    after = table.day_folders()
    assert {day: before.get(day) != after.get(day) for day in before | after} == {
        row[0]: row[4] for row in report
    }
    assert set(before) - set(after) == {"1969-12-31"}
    assert_same_rows(
        table.read().drop("day_key"),
        query_rows(awkward_dir, "FROM source_after_changes"),
    )

    reopened = day_copy.create_day_copy(table.name, snapshot_df)
    assert day_copy.refresh_day_copy(reopened, changes_df).filter("rewritten").isEmpty()
    assert reopened.day_folders() == after


def test_backfill_is_idempotent(spark, warehouse, awkward_dir):
    inputs = read_datasets(spark, awkward_dir, "source_events", "topic_messages")
    rows_before = collect_tuples(warehouse.read())
    appended = collect_tuples(maintenance.backfill(warehouse, *inputs).drop("row_seq"))
    assert appended and maintenance.backfill(warehouse, *inputs).isEmpty()
    assert_same_rows(warehouse.read(), rows_before + appended)


def test_repair_is_idempotent_and_preserves_schema(spark, warehouse, awkward_dir):
    source_df = read_dataset(spark, awkward_dir, "source_events")
    repaired_df = maintenance.repair_times(warehouse, source_df)
    assert not repaired_df.filter("repaired").isEmpty()
    assert maintenance.repair_times(warehouse, source_df).filter("repaired").isEmpty()
    spark.sql(f"DROP TABLE {warehouse.name}")
    assert_same_rows(warehouse.open().read(), repaired_df.drop("repaired"))


def test_compacted_table_supports_append_and_recompaction(
    spark, warehouse, awkward_dir
):
    compacted_df = maintenance.compact_by_day(warehouse)
    assert (
        len(compacted_df.inputFiles())
        == compacted_df.select("event_date").distinct().count()
    )
    warehouse.ensure().append(read_dataset(spark, awkward_dir, "warehouse_events"))
    assert_same_rows(
        maintenance.compact_by_day(warehouse),
        compacted_df.withColumn("n_copies", 2 * col("n_copies")),
    )


def test_date_filter_prunes_partitions_and_includes_later_appends(spark, warehouse):
    maintenance.compact_by_day(warehouse)
    spark.sql(f"DROP TABLE {warehouse.name}")
    new_rows_df = (
        warehouse.open()
        .read()
        .limit(3)
        .withColumn("event_time", lit(datetime(2031, 1, 1, 2, tzinfo=UTC)))
    )
    warehouse.append(new_rows_df)
    for df in (spark.table(warehouse.name), warehouse.read()):
        day_df = df.filter("event_date = '2031-01-01'")
        assert (
            day_df.count() == 3
            and "PartitionFilters: [isnotnull(event_date" in get_final_plan(day_df)
        )


def test_repair_preserves_files_in_unaffected_partitions(spark, workspace):
    times = {
        "cut": "2024-01-01 10:00:00.123456",
        "whole": "2024-01-02 10:00:00.5",
        "nulled": "2024-01-02 11:00:00",
    }
    source_df = spark.createDataFrame(
        list(times.items()), "event_id string, event_time string"
    )
    corrupted_df = source_df.replace(
        {times["cut"]: times["cut"][:-3], times["nulled"]: None}
    )
    table = workspace.table("events", "event_id string, event_time timestamp").ensure()
    table.replace(
        corrupted_df.withColumn(
            "event_time", concat("event_time", lit("Z")).cast("timestamp")
        ),
        by_day=True,
    )
    intact_files = [path for path in table.read().inputFiles() if "2024-01-02" in path]
    maintenance.repair_times(
        table,
        source_df.withColumn("event_time", col("event_time").cast("timestamp_ntz")),
    )
    expected = [
        (event_id, datetime.fromisoformat(f"{time}Z"), date.fromisoformat(time[:10]))
        for event_id, time in times.items()
    ]
    assert_same_rows(spark.table(table.name), expected)
    assert intact_files and set(intact_files) < set(table.read().inputFiles())


def test_repair_of_compacted_table_moves_rows_to_correct_date_partition(
    spark, warehouse, awkward_dir
):
    maintenance.compact_by_day(warehouse)
    repaired_df = maintenance.repair_times(
        warehouse, read_dataset(spark, awkward_dir, "source_events")
    )
    assert all(
        event_date == (event_time and event_time.date())
        for event_time, event_date in collect_tuples(
            repaired_df.select("event_time", "event_date")
        )
    )


def test_compaction_aborts_on_row_loss_and_preserves_original_table(
    warehouse, monkeypatch
):
    rows_before = collect_tuples(warehouse.read())
    original_replace = warehouse.replace
    is_after_cutoff = col("event_time") > lit(datetime(2024, 2, 1, tzinfo=UTC))
    monkeypatch.setattr(
        warehouse,
        "replace",
        lambda df, **options: original_replace(df.filter(is_after_cutoff), **options),
    )
    with pytest.raises(RuntimeError, match="accounts for"):
        maintenance.compact_by_day(warehouse)
    assert_same_rows(warehouse.read(), rows_before)


def test_compaction_aborts_on_concurrent_append_without_losing_rows(
    warehouse, monkeypatch
):
    original_read = warehouse.read
    rows_before = collect_tuples(warehouse.read())

    def read_then_append():
        df = original_read()
        warehouse.append(df)
        return df

    monkeypatch.setattr(warehouse, "read", read_then_append)
    with pytest.raises(RuntimeError, match="pause its writers"):
        maintenance.compact_by_day(warehouse)
    assert_same_rows(original_read().select(*WAREHOUSE_EVENT.names), rows_before * 2)
