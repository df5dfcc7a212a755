"""Streaming job output is independent of batching, arrival order and interruptions after any write.

The unordered edge-case tables are fed in three batches, restarting the job for each one.
During the second batch the job is also interrupted after every durable write.
"""

from functools import partial
from types import SimpleNamespace

import pytest

from eventferry.catalog import get_reference_sql, jobs
from eventferry.schemas import CHANGE, EVENT_FIELDS, POSITIONED_EVENT, WAREHOUSE_EVENT
from eventferry.sources.datasets import read_dataset
from eventferry.sources.keyed_tables import KeyedTable
from eventferry.sources.topics import FolderTopic, stream_parquet
from eventferry.streaming import (
    activity,
    archive,
    dead_letters,
    health,
    ingest,
    ledger,
    purchases,
    redeliveries,
    replica,
    routing,
    shoppers,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    write_input_file,
    run_with_interruptions,
    query_rows,
    read_table_rows,
    collect_tuples,
)

FIELDS = ", ".join(EVENT_FIELDS)


@pytest.fixture
def case(spark, workspace, awkward_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    topic = FolderTopic(spark, str(input_dir))

    def feed_batches(start, name="topic_messages", rows=None, n_batches=3):
        rows = read_table_rows(awkward_dir, name) if rows is None else rows
        for i in range(n_batches):
            write_input_file(
                input_dir,
                name,
                rows[i * len(rows) // n_batches : (i + 1) * len(rows) // n_batches],
            )
            n_interruptions = run_with_interruptions(
                lambda: start().awaitTermination(), max_stops=4 if i == 1 else 0
            )
            assert n_interruptions > 0 or i != 1

    return SimpleNamespace(
        feed=feed_batches,
        topic=topic,
        run=workspace.run(),
        changes=lambda: stream_parquet(spark, str(input_dir), CHANGE),
        dataset=lambda name: read_dataset(spark, awkward_dir, name),
        check=lambda result, job: assert_matches_sql(
            result, awkward_dir, get_reference_sql(jobs()[job])
        ),
    )


@pytest.mark.parametrize(
    ("job", "start", "schema"),
    [
        ("ingest_topic_to_warehouse", ingest.start_ingest, WAREHOUSE_EVENT),
        (
            "ingest_without_redeliveries",
            redeliveries.start_deduplicating_ingest,
            WAREHOUSE_EVENT,
        ),
        (
            "ingest_without_redeliveries",
            partial(redeliveries.start_deduplicating_ingest, remember="1 hour"),
            WAREHOUSE_EVENT,
        ),
        (
            "stream_silent_partitions",
            health.start_silence_alerts,
            health.IDLE_PERIOD_SCHEMA,
        ),
    ],
    ids=["ingest", "deduplication", "bounded deduplication", "silences"],
)
def test_plain_table_jobs_match_reference_after_restarts(
    case, workspace, job, start, schema
):
    table = workspace.table("result", schema)
    case.feed(lambda: start(case.topic.stream(), table, case.run))
    case.check(table.read(), job)


KEYED_JOBS = {
    "stream_hourly_category_activity": (
        activity.start_hourly_activity,
        activity.hourly_activity_table,
    ),
    "stream_trending_items": (activity.start_trending, activity.trending_table),
    "stream_shopper_profiles": (shoppers.start_profiles, shoppers.profiles_table),
    "stream_shopper_sessions": (shoppers.start_sessions, shoppers.sessions_table),
    "stream_click_bursts": (shoppers.start_burst_alerts, shoppers.bursts_table),
    "stream_purchase_attribution": (
        purchases.start_attribution,
        purchases.attribution_table,
    ),
    "stream_abandoned_views": (purchases.start_reminders, purchases.reminders_table),
}


def enable_early_compaction(table: KeyedTable) -> KeyedTable:
    table.fold_every = 2
    return table


@pytest.mark.parametrize("job", KEYED_JOBS)
def test_keyed_table_jobs_match_reference_after_restarts(spark, case, workspace, job):
    start, make_table = KEYED_JOBS[job]
    table = enable_early_compaction(make_table(spark, workspace.name("result")))
    case.feed(lambda: start(case.topic.stream(), table, case.run))
    case.check(table.read(), job)


@pytest.mark.parametrize(
    "job",
    [
        "stream_shopper_sessions",
        "stream_purchase_attribution",
        "stream_abandoned_views",
    ],
)
@pytest.mark.parametrize("order", ["event_time", "event_time DESC", "event_name DESC"])
def test_related_events_are_matched_across_batches(
    spark, case, workspace, awkward_dir, job, order
):
    start, make_table = KEYED_JOBS[job]
    table = make_table(spark, workspace.name("result"))
    by_position = {
        (m["partition_id"], m["msg_offset"]): m
        for m in read_table_rows(awkward_dir, "topic_messages")
    }
    positions = query_rows(
        awkward_dir,
        f"SELECT partition_id, msg_offset FROM topic_events ORDER BY {order}, 1, 2",
    )
    case.feed(
        lambda: start(case.topic.stream(), table, case.run),
        rows=[by_position[p] for p in positions],
    )
    case.check(table.read(), job)


def test_resumed_ingest_preserves_existing_rows(case, workspace):
    table = workspace.table("events", WAREHOUSE_EVENT)

    def start_query():
        table.seed(case.dataset("warehouse_events"))
        commits = case.dataset("consumer_commits")
        messages = ingest.subscribe_at_commits(
            case.topic, case.run, commits, ingest.LOADER_GROUP
        )
        return ingest.start_ingest(messages, table, case.run)

    case.feed(start_query)
    case.check(table.read(), "resume_ingest_after_stop")


def test_every_message_is_written_to_warehouse_or_dead_letter_table(
    case, workspace, awkward_dir
):
    table = workspace.table("events", WAREHOUSE_EVENT)
    rejected = workspace.table("dead", dead_letters.DEAD_LETTER)
    case.feed(
        lambda: dead_letters.start_validating_ingest(
            case.topic.stream(), table, rejected, case.run
        )
    )
    assert_same_rows(
        table.read(),
        query_rows(
            awkward_dir, f"SELECT {FIELDS} FROM message_faults WHERE reason IS NULL"
        ),
    )
    assert_same_rows(
        rejected.read().drop("msg_key"),
        query_rows(
            awkward_dir,
            "SELECT partition_id, msg_offset, msg_time, msg_value, reason FROM message_faults WHERE reason NOT NULL",
        ),
    )


def test_ledger_records_each_batch_once(case, workspace, awkward_dir):
    table = workspace.table("events", WAREHOUSE_EVENT)
    ledger_table = workspace.table("ledger", ledger.LEDGER_SCHEMA)
    case.feed(
        lambda: ledger.start_ingest_with_ledger(
            case.topic.stream(), table, ledger_table, case.run
        )
    )
    case.check(table.read(), "ingest_topic_to_warehouse")
    sql = "SELECT partition_id, 3, min(msg_offset), max(msg_offset), count(*) FROM topic_messages GROUP BY 1"
    summary = ledger.summarize_ledger(ledger_table.read())
    assert_same_rows(
        summary.drop("n_all_null", "total_quantity"), query_rows(awkward_dir, sql)
    )


def test_routing_writes_remaining_tables_after_restart(case, workspace, awkward_dir):
    tables = {
        name: workspace.table(name, POSITIONED_EVENT) for name in routing.DESTINATIONS
    }
    case.feed(
        lambda: routing.start_event_routing(case.topic.stream(), tables, case.run)
    )
    routed = [
        (*row[:2], name, *row[2:])
        for name, table in tables.items()
        for row in collect_tuples(table.read())
    ]
    assert_same_rows(
        routed,
        query_rows(awkward_dir, get_reference_sql(routing.route_events_by_label)),
    )


def test_upsert_is_idempotent_when_old_messages_are_replayed(
    spark, case, workspace, awkward_dir, tmp_path
):
    initial_events = case.dataset("warehouse_events")
    table = enable_early_compaction(
        redeliveries.events_by_id(spark, workspace.name("events"))
    )
    case.feed(
        lambda: redeliveries.start_upsert(
            case.topic.stream(), table.seed(initial_events), case.run
        )
    )
    write_input_file(
        tmp_path / "replayed",
        "topic_messages",
        read_table_rows(awkward_dir, "topic_messages")[:200],
    )
    replayed = FolderTopic(spark, str(tmp_path / "replayed")).stream()
    redeliveries.start_upsert(
        replayed, table, workspace.run("replay")
    ).awaitTermination()
    case.check(
        redeliveries.label_merge_results(table.read(), initial_events),
        "upsert_topic_into_warehouse",
    )


def test_enrichment_reuses_initial_history_after_restart(case, workspace):
    table = workspace.table("purchases", purchases.ENRICHED_PURCHASE_SCHEMA)
    history = case.dataset("warehouse_events")
    histories = iter([history])

    def start_query():
        input_history = next(histories, history.limit(0))
        return purchases.start_purchase_enrichment(
            case.topic.stream(), input_history, table, case.run
        )

    case.feed(start_query)
    case.check(table.read(), "stream_purchases_with_history")


def test_totals_apply_each_change_exactly_once(spark, case, workspace):
    table = enable_early_compaction(
        replica.totals_table(spark, workspace.name("totals"))
    )
    snapshot = case.dataset("source_events")
    case.feed(
        lambda: replica.start_totals(snapshot, case.changes(), table, case.run),
        "source_changes",
    )
    case.check(table.read(), "maintain_totals_from_changes")


def test_archive_stores_each_raw_message_exactly_once(
    spark, case, workspace, awkward_dir
):
    rows = read_table_rows(awkward_dir, "topic_messages")
    archive_dir = workspace.path("archive")
    for batch in (rows[:300], rows[300:], []):
        write_input_file(case.topic.folder.path, "topic_messages", batch)
        archive.start_archive(
            case.topic.stream(), archive_dir, case.run
        ).awaitTermination()
    assert_same_rows(
        archive.read_archive(spark, archive_dir),
        [(*m.values(), m["msg_time"].date()) for m in rows],
    )
