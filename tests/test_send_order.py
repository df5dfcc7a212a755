"""Tests for jobs that process a topic in send-time order, regardless of its file and partition layout."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from eventferry.catalog import get_reference_sql
from eventferry.schemas import POSITIONED_EVENT
from eventferry.sources.topics import FolderTopic
from eventferry.streaming import activity, redeliveries
from tests.support import (
    assert_matches_sql,
    write_input_file,
    run_with_interruptions,
    make_message,
    query_rows,
    read_table_rows,
    collect_tuples,
)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path))


def carried(spark, run):
    return spark.read.parquet(run.store(spark, "carried").current_generation().path)


def test_bounded_batches_count_all_on_time_events_with_one_file_per_partition(
    spark, workspace, topic, sample_dir
):
    rows = read_table_rows(sample_dir, "topic_messages")
    for partition in {row["partition_id"] for row in rows}:
        write_input_file(
            topic.folder.path,
            "topic_messages",
            [row for row in rows if row["partition_id"] == partition],
        )
    table = workspace.table("windows", activity.CLOSED_WINDOW_SCHEMA)
    run = workspace.run()
    activity.start_closed_windows(
        topic, table, run, batch_size=len(rows) // 5
    ).awaitTermination()
    counts = {
        (start, category): n for start, category, n in collect_tuples(table.read())
    }
    bounds = query_rows(
        sample_dir,
        """SELECT time_bucket(INTERVAL 10 MINUTE, event_time) AS start, category,
            count(*) FILTER (is_punctual), count(*)
        FROM (SELECT *, event_time > max(event_time) OVER (ORDER BY msg_time) - INTERVAL 1 HOUR AS is_punctual,
            max(event_time) OVER () AS clock FROM topic_events)
        WHERE start + INTERVAL 70 MINUTE <= clock GROUP BY ALL""",
    )
    assert len(table.loads()) >= 5 and len(counts) == table.read().count()
    assert all(
        on_time <= counts.pop((start, category), 0) <= total
        for start, category, on_time, total in bounds
    )
    assert not counts
    assert (
        len(list(Path(urlparse(run.checkpoint).path).glob("carried/generation-*"))) == 1
    )


def test_closed_windows_are_final_and_open_windows_survive_restarts(
    spark, workspace, topic
):
    table = workspace.table("windows", activity.CLOSED_WINDOW_SCHEMA)
    for batch_index, times in enumerate(
        [["10:01", "11:09"], ["10:09", "11:10"], ["10:05", "10:15"], ["12:10"]]
    ):
        rows = [
            make_message(n, {"event_time": f"2024-03-01T{time}:00"}, batch_index)
            for n, time in enumerate(times)
        ]
        write_input_file(topic.folder.path, "topic_messages", rows)
        activity.start_closed_windows(topic, table, workspace.run()).awaitTermination()
    closed_windows = [
        (start.strftime("%H:%M"), n) for start, _, n in collect_tuples(table.read())
    ]
    assert sorted(closed_windows) == [("10:00", 2), ("10:10", 1), ("11:00", 1)]
    assert carried(spark, workspace.run()).count() == 2


def test_windowed_deduplication_tolerates_batching_and_restarts_and_evicts_state(
    spark, workspace, topic, sample_dir
):
    rows = read_table_rows(sample_dir, "topic_messages")
    write_input_file(topic.folder.path, "topic_messages", rows)
    table = workspace.table("events", POSITIONED_EVENT).ensure()
    run = workspace.run()

    def run_ingest():
        redeliveries.start_windowed_deduplication(
            topic, table, run, batch_size=len(rows) // 4
        ).awaitTermination()

    assert run_with_interruptions(run_ingest, max_stops=4) == 4
    assert_matches_sql(
        table.read(),
        sample_dir,
        get_reference_sql(redeliveries.ingest_with_bounded_deduplication),
    )
    assert carried(spark, run).count() < len(rows) / 100


def test_dropped_duplicate_extends_deduplication_window_across_batches(
    workspace, topic
):
    message = make_message(0, {"event_id": "e"})
    times = [
        message["msg_time"].replace(hour=hour, microsecond=micros)
        for hour, micros in ((0, 0), (1, 0), (2, 0), (3, 1_000))
    ]
    write_input_file(
        topic.folder.path,
        "topic_messages",
        [message | {"msg_offset": n, "msg_time": t} for n, t in enumerate(times)],
    )
    table = workspace.table("events", POSITIONED_EVENT)
    redeliveries.start_windowed_deduplication(
        topic, table, workspace.run(), batch_size=1
    ).awaitTermination()
    assert (
        len(table.loads()),
        sorted(collect_tuples(table.read().select("msg_offset"))),
    ) == (4, [(0,), (3,)])
