"""Run the relay and ingest streams concurrently against configured endpoints.

A configuration has the sections ``run``, ``source``, ``topic`` and ``warehouse``; see the README for
their keys. ``${NAME}`` placeholders are expanded from environment variables, which keeps secrets
out of the file.
"""

import os
import re
import tomllib
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventferry.functions.times import SECOND
from eventferry.operators.messages import to_messages
from eventferry.plans.capture import CursorCapture, PolledSource
from eventferry.schemas import CHANGE, EVENT, WAREHOUSE_EVENT
from eventferry.sources.connectors import CatalogTable, ConnectorTable, JdbcTable
from eventferry.sources.datasets import dataset_path, read_dataset
from eventferry.sources.tables import Table
from eventferry.sources.topics import FolderTopic, KafkaTopic, Topic, stream_parquet
from eventferry.streaming.ingest import start_ingest, subscribe_at_end
from eventferry.streaming.relay import start_change_relay
from eventferry.streaming.runs import StreamRun
from eventferry.workspace import Workspace

Config = Mapping[str, Any]


def read_config(path: str) -> Config:
    """Read a TOML configuration, expanding ``${NAME}`` from environment variables."""
    return _expand_env_vars(tomllib.loads(Path(path).read_text(encoding="utf-8")))


def _expand_env_vars(value: Any) -> Any:
    def resolve_env_var(match: re.Match[str]) -> str:
        if match[1] not in os.environ:
            raise ValueError(
                f"the configuration needs the environment variable {match[1]}"
            )
        return os.environ[match[1]]

    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    return (
        re.sub(r"\$\{(\w+)\}", resolve_env_var, value)
        if isinstance(value, str)
        else value
    )


def open_database_table(spark: SparkSession, section: Config) -> JdbcTable:
    """Return the JDBC table to poll. A reset truncates it instead of dropping it, to preserve its cursor column."""
    match section:
        case {"kind": "jdbc", "url": url, "table": table}:
            options = {"truncate": "true", **section.get("options", {})}
            return JdbcTable(
                spark, url, table, EVENT, section.get("connections", 8), options
            )
    raise ValueError("a database table is a source of kind 'jdbc' with url and table")


def open_topic(spark: SparkSession, section: Config) -> Topic:
    match section:
        case {"kind": "kafka", "servers": servers, "name": name}:
            return KafkaTopic(
                spark, servers, name, section.get("partitions"), section.get("options")
            )
        case {"kind": "folder", "path": path}:
            return FolderTopic(spark, path, section.get("options"))
    raise ValueError(
        "a topic is of kind 'kafka' with servers and name, or of kind 'folder' with a path"
    )


def open_warehouse(
    spark: SparkSession, section: Config
) -> Table | CatalogTable | ConnectorTable:
    match section:
        case {"kind": "table", "name": name}:
            return Table(spark, name, WAREHOUSE_EVENT)
        case {"kind": "catalog", "name": name}:
            return CatalogTable(spark, name, WAREHOUSE_EVENT)
        case {"kind": "connector", "format": source_format, "options": options}:
            return ConnectorTable(spark, source_format, WAREHOUSE_EVENT, options)
    raise ValueError(
        "a warehouse is a 'table' or 'catalog' with a name, or a 'connector' with format and options"
    )


def start_polling_relay(
    source: PolledSource,
    capture: CursorCapture,
    topic: Topic,
    run: StreamRun,
    key: str | None = None,
) -> StreamingQuery:
    """Poll a table and publish its new rows on each trigger of ``run``, as Spark has no streaming JDBC source."""

    def publish(df: DataFrame, load_id: str) -> None:
        topic.publish(to_messages(df, key=key), load_id)

    def poll() -> None:
        while capture.is_behind(source):
            capture.poll(source, publish)
            if run.every:
                break

    return run.repeat(capture.spark, poll)


def start_configured_relay(
    spark: SparkSession, section: Config, topic: Topic, run: StreamRun
) -> StreamingQuery:
    key = section.get("key")
    options = section.get("options")
    match section:
        case {"kind": "jdbc", "cursor": cursor}:
            delay_settings = (
                section.get("hold_back", 0),
                section.get("settle_seconds", 300) * SECOND,
            )
            capture = CursorCapture(
                spark, run.store(spark, "polls").path, cursor, *delay_settings
            )
            return start_polling_relay(
                open_database_table(spark, section), capture, topic, run, key
            )
        case {"kind": "change_feed", "path": path}:
            return start_change_relay(
                stream_parquet(spark, path, CHANGE, options), topic, run, key
            )
    raise ValueError(
        "a source is of kind 'jdbc' with url, table and cursor, or of kind 'change_feed' with a path"
    )


@contextmanager
def replicating(
    spark: SparkSession, config: Config
) -> Iterator[tuple[StreamingQuery, StreamingQuery]]:
    """Start the streaming queries, yield them as ``(relay, ingest)``, and stop both on exit."""
    run = StreamRun(
        config["run"]["checkpoint"], config["run"].get("every", "5 seconds")
    )
    topic = open_topic(spark, config["topic"]).ensure()
    ingest_run = run.stage("ingest")
    starting_offsets = config["topic"].get("start", "latest")
    if starting_offsets not in ("earliest", "latest"):
        raise ValueError("a topic's start is 'earliest' or 'latest'")
    messages = (
        topic.stream()
        if starting_offsets == "earliest"
        else subscribe_at_end(spark, topic, ingest_run)
    )

    with ExitStack() as stack:
        ingest = start_ingest(
            messages, open_warehouse(spark, config["warehouse"]), ingest_run
        )
        stack.callback(ingest.stop)
        if starting_offsets == "latest":
            _await_subscription(ingest)
        relay = start_configured_relay(
            spark, config["source"], topic, run.stage("relay")
        )
        stack.callback(relay.stop)
        yield relay, ingest


def _await_subscription(ingest: StreamingQuery) -> None:
    """Wait for the ingest to resolve its "latest" offsets, which must happen before the relay publishes."""
    while ingest.lastProgress is None and not ingest.awaitTermination(1):
        pass


def replicate_live_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the relay and ingest concurrently on a topic with a backlog until both have caught up."""
    workspace = Workspace(spark)
    config = {
        "run": {
            "checkpoint": workspace.path("checkpoints"),
            "every": "200 milliseconds",
        },
        "source": {
            "kind": "change_feed",
            "path": dataset_path(data_dir, "source_changes"),
        },
        "topic": {
            "kind": "folder",
            "path": workspace.path("topic"),
            "start": "earliest",
        },
        "warehouse": {"kind": "table", "name": workspace.name("events")},
    }
    backlog = read_dataset(spark, data_dir, "topic_messages")
    open_topic(spark, config["topic"]).publish(backlog.select("msg_key", "msg_value"))
    with replicating(spark, config) as queries:
        for query in queries:
            query.processAllAvailable()
    return open_warehouse(spark, config["warehouse"]).read()
