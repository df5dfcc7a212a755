"""CLI command handlers. Each handler's docstring is used as its help text."""

import sys
from argparse import Namespace as Args
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from eventferry.catalog import jobs
from eventferry.operators.offsets import group_offsets
from eventferry.plans import (
    bootstrap,
    csv_export,
    csv_load,
    live,
    maintenance,
    replicate,
    topic_tools,
)
from eventferry.schemas import (
    CHANGE,
    COMMIT,
    EVENT,
    POSITIONED_EVENT,
    SOURCE_ROW,
    WAREHOUSE_EVENT,
)
from eventferry.sources.csv_files import read_lines, stream_lines
from eventferry.sources.tables import Table
from eventferry.sources.topics import FolderTopic, KafkaTopic, Topic, stream_parquet
from eventferry.streaming import (
    activity,
    archive,
    csv_watch,
    dead_letters,
    health,
    ingest,
    ledger,
    purchases,
    redeliveries,
    relay,
    replica,
    routing,
    shoppers,
)
from eventferry.streaming.runs import StreamRun, supervise_queries
from eventferry.workspace import discard_workspaces

EXIT_FILES_STOPPED = 3
PREVIEW_ROWS = 20

# Incrementally maintained views, each mapped to the functions that open its table and start its job.
TOPIC_VIEWS = {
    "latest-events": (redeliveries.events_by_id, redeliveries.start_upsert),
    "hourly-activity": (activity.hourly_activity_table, activity.start_hourly_activity),
    "trending": (activity.trending_table, activity.start_trending),
    "profiles": (shoppers.profiles_table, shoppers.start_profiles),
    "sessions": (shoppers.sessions_table, shoppers.start_sessions),
    "bursts": (shoppers.bursts_table, shoppers.start_burst_alerts),
    "attribution": (purchases.attribution_table, purchases.start_attribution),
    "reminders": (purchases.reminders_table, purchases.start_reminders),
    "silences": (
        partial(Table, schema=health.IDLE_PERIOD_SCHEMA),
        health.start_silence_alerts,
    ),
    "hot-values": (
        partial(Table, schema=health.HOT_VALUE_SCHEMA),
        health.start_hot_value_watch,
    ),
}
# These jobs split the topic into batches themselves, in send order.
ORDERED_VIEWS = {
    "closed-windows": (
        partial(Table, schema=activity.CLOSED_WINDOW_SCHEMA),
        activity.start_closed_windows,
    ),
    "first-deliveries": (
        partial(Table, schema=POSITIONED_EVENT),
        redeliveries.start_windowed_deduplication,
    ),
}
FEED_VIEWS = {
    "replica": (replica.replica_table, replica.start_replica),
    "totals": (replica.totals_table, replica.start_totals),
}


def seed_command(spark: SparkSession, args: Args) -> None:
    """Export synthetic events as CSV."""
    csv_export.seed_csv_folder(spark, args.output, args.rows, args.seed).show(
        5, truncate=False
    )
    print(f"exported {args.rows} rows of {len(EVENT)} columns to {args.output}")


def export_command(spark: SparkSession, args: Args) -> None:
    """Export an operational table as CSV, overwriting the folder's previous export."""
    export = csv_export.export_events(
        Table(spark, args.table, EVENT).open().read(), args.output
    )
    print(
        f"exported {export.n_rows} rows of {export.n_columns} columns to {export.path}"
    )


def load_command(spark: SparkSession, args: Args) -> int | None:
    """Recreate the operational table from a folder of CSV files."""
    if args.quarantine:
        tables = Table(spark, args.table, EVENT), csv_load.quarantine_table(
            spark, args.quarantine
        )
        return csv_load.load_lines_with_quarantine(
            read_lines(spark, args.input, args.multiline), *tables
        )
    return _report_stopped_files(
        csv_load.load_csv_folder(spark, args.input, args.table, args.multiline)
    )


def upload_command(spark: SparkSession, args: Args) -> int | None:
    """Like load, but write to the source database table named in a live configuration."""
    table = live.open_database_table(spark, live.read_config(args.config)["source"])
    return _report_stopped_files(
        csv_load.load_lines(read_lines(spark, args.input), table, args.report)
    )


def watch_command(spark: SparkSession, args: Args) -> None:
    """Append each CSV file to the operational table exactly once, as it arrives."""
    table = Table(spark, args.table, EVENT)
    manifest = csv_watch.manifest_table(spark, args.manifest)
    supervise_queries(
        csv_watch.start_csv_watch(
            stream_lines(spark, args.input), table, manifest, _build_stream_run(args)
        )
    )


def relay_command(spark: SparkSession, args: Args) -> None:
    """Publish the rows inserted into the operational table to the topic."""
    topic = _open_topic(spark, args.topic)
    if args.changes:
        changes = stream_parquet(spark, args.changes, CHANGE)
        supervise_queries(
            relay.start_change_relay(changes, topic, _build_stream_run(args), args.key)
        )
    else:
        supervise_queries(
            relay.start_table_relay(
                Table(spark, args.source, EVENT).open(),
                topic,
                _build_stream_run(args),
                args.key,
            )
        )


def ingest_command(spark: SparkSession, args: Args) -> None:
    """Stream the topic into the warehouse table."""
    topic = _open_topic(spark, args.topic)
    table = Table(spark, args.table, WAREHOUSE_EVENT)
    run = _build_stream_run(args)
    messages = (
        topic.stream()
        if args.start == "earliest"
        else ingest.subscribe_at_end(spark, topic, run)
    )
    if args.dead_letters:
        dead_letter_table = Table(spark, args.dead_letters, dead_letters.DEAD_LETTER)
        supervise_queries(
            dead_letters.start_validating_ingest(
                messages, table, dead_letter_table, run
            )
        )
    elif args.ledger:
        supervise_queries(
            ledger.start_ingest_with_ledger(
                messages, table, Table(spark, args.ledger, ledger.LEDGER_SCHEMA), run
            )
        )
    elif args.route:
        tables = {
            name: Table(spark, f"{args.table}_{name}", WAREHOUSE_EVENT)
            for name in routing.DESTINATIONS
        }
        supervise_queries(routing.start_event_routing(messages, tables, run))
    elif args.deduplicate or args.deduplicate_within:
        supervise_queries(
            redeliveries.start_deduplicating_ingest(
                messages, table, run, args.deduplicate_within
            )
        )
    else:
        supervise_queries(ingest.start_ingest(messages, table, run))


def bootstrap_command(spark: SparkSession, args: Args) -> None:
    """Load a new warehouse table from the operational table, then stream new messages from the topic."""
    snapshot = Table(spark, args.source, EVENT).open().read()
    supervise_queries(
        bootstrap.start_bootstrap(
            snapshot,
            _open_topic(spark, args.topic),
            args.table,
            _build_stream_run(args),
        )
    )


def recover_command(spark: SparkSession, args: Args) -> None:
    """Repair dead-letter messages and load them into the warehouse table."""
    dead_letter_stream = (
        Table(spark, args.dead_letters, dead_letters.DEAD_LETTER).open().stream()
    )
    unrecoverable = Table(spark, args.unrecoverable, dead_letters.DEAD_LETTER)
    table = Table(spark, args.table, WAREHOUSE_EVENT)
    supervise_queries(
        dead_letters.start_recovery(
            dead_letter_stream, table, unrecoverable, _build_stream_run(args)
        )
    )


def archive_command(spark: SparkSession, args: Args) -> None:
    """Archive the topic's raw messages, partitioned by day."""
    supervise_queries(
        archive.start_archive(
            _open_topic(spark, args.topic).stream(),
            args.output,
            _build_stream_run(args),
        )
    )


def track_command(spark: SparkSession, args: Args) -> None:
    """Incrementally update a table, such as sessions or alerts, from the topic."""
    (open_table, start_query), topic = (TOPIC_VIEWS | ORDERED_VIEWS)[
        args.view
    ], _open_topic(spark, args.topic)
    supervise_queries(
        start_query(
            topic if args.view in ORDERED_VIEWS else topic.stream(),
            open_table(spark, args.table),
            _build_stream_run(args),
        )
    )


def follow_command(spark: SparkSession, args: Args) -> None:
    """Incrementally update a replica or daily totals from the operational table's change feed."""
    open_table, start_query = FEED_VIEWS[args.view]
    snapshot = spark.read.schema(SOURCE_ROW).parquet(args.snapshot)
    supervise_queries(
        start_query(
            snapshot,
            stream_parquet(spark, args.changes, CHANGE),
            open_table(spark, args.table),
            _build_stream_run(args),
        )
    )


def replicate_command(spark: SparkSession, args: Args) -> int | None:
    """Run load, relay and ingest in sequence. Without --input, only finish relay and ingest."""
    topic = _open_topic(spark, args.topic)
    if args.input is None:
        source = Table(spark, args.source, EVENT).open()
        warehouse = Table(spark, args.table, WAREHOUSE_EVENT)
        return replicate.forward_inserts(source, topic, warehouse, args.checkpoint)
    stopped_files = replicate.replicate_csv_folder(
        spark, args.input, args.source, topic, args.table, args.checkpoint
    )
    return _report_stopped_files(stopped_files)


def replay_command(spark: SparkSession, args: Args) -> None:
    """Show the topic's messages as text, from a group's committed offsets or from the earliest."""
    start_offsets = None
    if args.commits:
        start_offsets = group_offsets(
            spark.read.schema(COMMIT).parquet(args.commits), args.group
        )
    _write_or_show(
        topic_tools.replay(_open_topic(spark, args.topic), start_offsets), args.output
    )


def live_command(spark: SparkSession, args: Args) -> None:
    """Run relay and ingest against configured endpoints until interrupted."""
    with live.replicating(spark, live.read_config(args.config)) as queries:
        supervise_queries(*queries)


def backfill_command(spark: SparkSession, args: Args) -> None:
    """Append the operational rows that never reached the warehouse table or the topic."""
    table = Table(spark, args.table, WAREHOUSE_EVENT).open()
    source = Table(spark, args.source, EVENT).open()
    appended = maintenance.backfill(
        table, source.read(), _open_topic(spark, args.topic).read()
    )
    print(f"appended {appended.count()} rows")


def repair_command(spark: SparkSession, args: Args) -> None:
    """Restore the warehouse table's corrupted event times from the operational table."""
    table = Table(spark, args.table, WAREHOUSE_EVENT).open()
    source = Table(spark, args.source, EVENT).open()
    print(
        f"repaired {maintenance.repair_times(table, source.read()).filter('repaired').count()} rows"
    )


def reload_command(spark: SparkSession, args: Args) -> None:
    """Rebuild a date range of a compacted warehouse table from the archive."""
    table = Table(spark, args.table, WAREHOUSE_EVENT).open()
    archive.reload_days(
        archive.read_archive(spark, args.archive), table, args.first, args.last
    )


def compact_command(spark: SparkSession, args: Args) -> None:
    """Rewrite the warehouse table partitioned by day, dropping duplicates and all-null rows."""
    compacted = maintenance.compact_by_day(
        Table(spark, args.table, WAREHOUSE_EVENT).open()
    )
    print(f"{compacted.count()} rows remain")


def run_command(spark: SparkSession, args: Args) -> None:
    """Run one job over a data folder."""
    try:
        _write_or_show(jobs()[args.job](spark, args.data), args.output)
    finally:
        discard_workspaces(spark)


def _build_stream_run(args: Args) -> StreamRun:
    return StreamRun(args.checkpoint, args.every)


def _open_topic(spark: SparkSession, address: str) -> Topic:
    if not address.startswith("kafka://"):
        return FolderTopic(spark, address)
    servers, name, *partitions = address.removeprefix("kafka://").split("/")
    return KafkaTopic(spark, servers, name, int(partitions[0]) if partitions else None)


def _report_stopped_files(stopped_files: DataFrame) -> int | None:
    exit_code = None
    for file in stopped_files.toLocalIterator():
        print(
            f"{file.file_id}:{file.line_no}: stopped at bad {file.reason}: {file.line_text}",
            file=sys.stderr,
        )
        exit_code = EXIT_FILES_STOPPED
    return exit_code


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(PREVIEW_ROWS, truncate=False)
