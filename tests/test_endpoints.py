"""Test configured endpoints in process, using embedded Derby and a Python data source that fakes Kafka."""

import json
import time
import uuid
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from eventferry.cli import main
from eventferry.operators.messages import read_events, to_messages, to_warehouse_form
from eventferry.plans import live
from eventferry.plans.capture import CursorCapture
from eventferry.plans.csv_load import load_lines
from eventferry.plans.topic_tools import publish_snapshot, replay
from eventferry.schemas import EVENT, MESSAGE, SOURCE_ROW, TEXT_FIELDS, WAREHOUSE_EVENT
from eventferry.sources.connectors import CatalogTable, JdbcTable
from eventferry.sources.datasets import read_dataset
from eventferry.sources.generator import generate_events
from eventferry.sources.topics import KafkaTopic
from eventferry.streaming.ingest import start_ingest
from tests.support import (
    assert_same_rows,
    write_input_file,
    frame,
    make_message,
    query_rows,
    collect_tuples,
)


@pytest.fixture
def database():
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def wait_for_rows(table, n_rows):
    deadline = time.monotonic() + 60
    while table.read().count() < n_rows and time.monotonic() < deadline:
        time.sleep(0.2)


def test_csv_load_recreates_jdbc_table(spark, namespace, database, awkward_dir):
    table = JdbcTable(spark, database, "events", EVENT, connections=2)
    for _ in range(2):
        load_lines(
            read_dataset(spark, awkward_dir, "export_lines"),
            table,
            f"{namespace}.stopped_files",
        )
    assert_same_rows(
        table.ensure().read(), query_rows(awkward_dir, "FROM loaded_records")
    )


def test_polling_relay_publishes_each_jdbc_row_once(
    spark, workspace, database, awkward_dir
):
    events_df = read_dataset(spark, awkward_dir, "source_events")
    source = JdbcTable(spark, database, "events", SOURCE_ROW, connections=3).ensure()
    topic = workspace.topic()
    for batch_filter in ("row_seq < 100", "row_seq >= 100", "false"):
        source.append(events_df.filter(batch_filter))
        capture = CursorCapture(spark, workspace.path("polls"))
        live.start_polling_relay(
            source, capture, topic, workspace.run()
        ).awaitTermination()
    assert_same_rows(
        read_events(topic.read()), to_warehouse_form(events_df).drop("row_seq")
    )
    assert source.rows_between("row_seq", 0, 90_000).rdd.getNumPartitions() == 3


def test_live_replication_from_jdbc_to_connector_skips_topic_backlog(
    spark, database, tmp_path, monkeypatch
):
    monkeypatch.setenv("SHOP_DATABASE", database)
    (tmp_path / "live.toml").write_text(f"""
        run = {{ checkpoint = "{tmp_path}/checkpoints", every = "200 milliseconds" }}
        source = {{ kind = "jdbc", url = "${{SHOP_DATABASE}}", table = "events", cursor = "row_seq" }}
        topic = {{ kind = "folder", path = "{tmp_path}/topic" }}
        warehouse = {{ kind = "connector", format = "orc", options = {{ path = "{tmp_path}/warehouse" }} }}
        """)
    config = live.read_config(str(tmp_path / "live.toml"))
    write_input_file(
        tmp_path / "topic", "topic_messages", [make_message(5, {"event_id": "backlog"})]
    )
    source = JdbcTable(spark, database, "events", SOURCE_ROW)
    warehouse = live.open_warehouse(spark, config["warehouse"])
    source.append(
        frame(spark, "source_events", [{"row_seq": 1, "event_id": "before the start"}])
    )

    with live.replicating(spark, config) as queries:
        source.append(
            frame(spark, "source_events", [{"row_seq": 2, "event_id": "while running"}])
        )
        wait_for_rows(warehouse, 2)
    assert not any(query.isActive for query in queries)
    assert warehouse.read().schema == WAREHOUSE_EVENT
    assert_same_rows(
        warehouse.read().select("event_id"), [("before the start",), ("while running",)]
    )


def test_uploaded_files_replicate_to_warehouse_with_identity_column_cursor(
    spark, namespace, database, tmp_path
):
    text_columns_ddl = ", ".join(f'"{name}" CLOB' for name in TEXT_FIELDS)
    connection = spark._jvm.java.sql.DriverManager.getConnection(database)
    connection.createStatement().execute(
        f'CREATE TABLE events ("row_seq" BIGINT GENERATED ALWAYS AS IDENTITY, {text_columns_ddl}, '
        '"item_quantity" INTEGER, "event_time" TIMESTAMP)'
    )
    connection.close()
    (tmp_path / "live.toml").write_text(f"""
        run = {{ checkpoint = "{tmp_path}/checkpoints", every = "200 milliseconds" }}
        source = {{ kind = "jdbc", url = "{database}", table = "events", cursor = "row_seq", connections = 1 }}
        topic = {{ kind = "folder", path = "{tmp_path}/topic" }}
        warehouse = {{ kind = "table", name = "{namespace}.events" }}
        """)
    main(f"seed --rows 50 --output {tmp_path}/csv".split(), spark)
    for _ in range(2):
        main(
            f"upload --input {tmp_path}/csv --config {tmp_path}/live.toml --report {namespace}.stops".split(),
            spark,
        )

    config = live.read_config(str(tmp_path / "live.toml"))
    warehouse = live.open_warehouse(spark, config["warehouse"])
    with live.replicating(spark, config):
        wait_for_rows(warehouse, 50)
    assert_same_rows(
        warehouse.read(), to_warehouse_form(generate_events(spark, 50)).drop("row_no")
    )


def test_config_errors_report_missing_settings(spark, tmp_path):
    (tmp_path / "live.toml").write_text('source = { url = "${SURELY_UNSET_VARIABLE}" }')
    with pytest.raises(ValueError, match="SURELY_UNSET_VARIABLE"):
        live.read_config(str(tmp_path / "live.toml"))
    with pytest.raises(ValueError, match="servers and name"):
        live.open_topic(spark, {"kind": "kafka", "name": "events"})


@pytest.fixture
def kafka(spark, tmp_path):
    """Return a Kafka topic whose fake connector echoes its options on read and logs written records to files."""

    class FakeKafkaReader(DataSourceReader):
        def __init__(self, options):
            self.options = dict(options)

        def read(self, partition):
            yield b"key", json.dumps(self.options).encode(), 3, 2**33, datetime(
                2024, 3, 1, tzinfo=UTC
            )

    class FakeKafkaStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.record = (
                b"key",
                json.dumps({"name": options["startingOffsets"]}).encode(),
                0,
                0,
                None,
            )

        def initialOffset(self):
            return {"sent": 0}

        def read(self, start):
            return iter([self.record][start["sent"] :]), {"sent": 1}

        def readBetweenOffsets(self, start, end):
            return self.read(start)[0]

    class FakeKafkaWriter(DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def write(self, records):
            for record in records:
                entry = [
                    self.options["topic"],
                    record.key.decode(),
                    json.loads(record.value)["name"],
                ]
                (
                    Path(self.options["notes"])
                    / f"{time.monotonic_ns():020}-{uuid.uuid4()}"
                ).write_text(json.dumps(entry))
            return WriterCommitMessage()

    class StandIn(DataSource):
        def schema(self):
            return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

        def reader(self, schema):
            return FakeKafkaReader(self.options)

        def simpleStreamReader(self, schema):
            return FakeKafkaStreamReader(self.options)

        def writer(self, schema, overwrite):
            return FakeKafkaWriter(self.options)

    spark.dataSource.register(StandIn)
    # The broker address is a placeholder and is never contacted.
    return KafkaTopic(
        spark,
        "broker.invalid:9092",
        "events",
        3,
        {"notes": str(tmp_path)},
        source_format="StandIn",
    )


def test_kafka_read_maps_records_to_message_schema(kafka):
    messages_df = kafka.read()
    assert messages_df.schema == MESSAGE
    [(partition, offset, _, key, value)] = collect_tuples(messages_df)
    assert (partition, offset, key) == (3, 2**33, b"key")
    expected = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "events",
        "startingoffsets": "earliest",
    }
    assert expected.items() <= json.loads(value).items()


def test_publish_writes_messages_as_kafka_records(spark, kafka, tmp_path):
    events_df = frame(
        spark, "source_events", [{"event_id": "e1", "name": "Ann"}, {"name": "Bo"}]
    )
    kafka.publish(to_messages(events_df, key="event_id"))
    published = sorted(json.loads(path.read_text()) for path in tmp_path.iterdir())
    assert published == [["events", "e1", "Ann"], ["events", "key", "Bo"]]


def test_replay_starts_from_committed_offsets_or_earliest(kafka):
    [(_, _, options)] = collect_tuples(replay(kafka, {1: 2**33, 9: 5}))
    assert json.loads(json.loads(options)["startingoffsets"]) == {
        "events": {"0": -2, "1": 2**33, "2": -2}
    }


def test_bounded_read_assigns_partitions_with_start_and_end_offsets(kafka):
    options = json.loads(kafka.read({1: 4}, {1: 6, 2: 9}).first().msg_value)
    requested = [
        json.loads(options[name])["events"]
        for name in ("assign", "startingoffsets", "endingoffsets")
    ]
    assert (
        requested == [[1, 2], {"1": 4, "2": -2}, {"1": 6, "2": 9}]
        and "subscribe" not in options
    )


def test_kafka_ingest_creates_and_populates_catalog_table(
    spark, kafka, workspace, namespace
):
    table = CatalogTable(spark, f"spark_catalog.{namespace}.events", WAREHOUSE_EVENT)
    for i, stream_df in enumerate(
        [kafka.stream(), kafka.stream_new(workspace.folder), kafka.stream({0: 7})]
    ):
        start_ingest(stream_df, table, workspace.run(str(i))).awaitTermination()
    starting_offsets = ["earliest", "latest", '{"events": {"0": 7, "1": -2, "2": -2}}']
    assert_same_rows(
        table.read().select("name"), [(start,) for start in starting_offsets]
    )


def test_kafka_snapshot_preserves_per_key_order(spark, kafka, tmp_path):
    rows = [
        {"row_seq": 5_000 * i, "event_id": f"e{i % 2}", "name": f"{i:03}"}
        for i in range(200)
    ]
    publish_snapshot(frame(spark, "source_events", rows[::-1]), kafka, partitions=3)
    published = [json.loads(path.read_text()) for path in sorted(tmp_path.iterdir())]
    for key in ("e0", "e1"):
        published_names = [
            name for _, record_key, name in published if record_key == key
        ]
        assert published_names == [
            row["name"] for row in rows if row["event_id"] == key
        ]
