"""Test exporting, reading, loading and watching CSV files on disk. All data is synthetic."""

import csv
import os
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from eventferry.functions.csv_text import split_fields
from eventferry.plans.csv_export import export_events
from eventferry.plans.csv_load import (
    load_csv_folder,
    load_lines_with_quarantine,
    quarantine_table,
)
from eventferry.schemas import EVENT, EVENT_FIELDS, TEXT_FIELDS
from eventferry.sources.csv_files import (
    read_csv,
    read_export_text,
    read_lines,
    stream_lines,
)
from eventferry.sources.tables import Table
from eventferry.streaming.csv_watch import manifest_table, start_csv_watch
from tests import plain_python
from tests.awkward_data import CSV_FILES, VALID_CSV_LINE, HEADER
from tests.support import (
    assert_same_rows,
    run_with_interruptions,
    frame,
    query_rows,
    settings,
    collect_tuples,
)

OLD_TIMESTAMP = datetime(2001, 1, 1).timestamp()
TRICKY_TEXT = st.none() | st.text(',"\\\r\n\t #aé\x00\ufeff', max_size=5)


@given(st.lists(st.text(',"a \\\r😀', max_size=8), min_size=150, max_size=200))
def test_split_fields_matches_reference_parser(spark, lines):
    lines_df = spark.createDataFrame([(line,) for line in lines], "line string")
    assert collect_tuples(lines_df.select(split_fields(col("line")))) == [
        (plain_python.parse_csv_line(line),) for line in lines
    ]


@given(
    st.lists(
        st.fixed_dictionaries(dict.fromkeys(TEXT_FIELDS, TRICKY_TEXT)),
        min_size=40,
        max_size=60,
    )
)
def test_export_round_trips_special_characters(spark, tmp_path_factory, events):
    export_dir = str(tmp_path_factory.mktemp("export"))
    export = export_events(frame(spark, "source_events", events), export_dir)
    expected = [
        (*(event[field] or None for field in TEXT_FIELDS), None, None)
        for event in events
    ]
    assert (export.n_rows, export.n_columns) == (len(events), 7)

    records = []
    for path in Path(export.path).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *body = csv.reader(file)
        assert tuple(header) == EVENT_FIELDS
        records += [tuple(field or None for field in record) for record in body]
    assert_same_rows(records, expected)
    assert_same_rows(read_export_text(spark, export_dir, EVENT_FIELDS), expected)
    assert_same_rows(read_csv(spark, export_dir, EVENT), expected)


def test_second_export_overwrites_first_for_all_readers(spark, workspace, tmp_path):
    second_event = {
        "event_id": "second",
        "item_quantity": -1,
        "event_time": datetime(2024, 3, 10, 2, 30, 0, 1),
    }
    for event in ({"event_id": "first"}, second_event):
        export_events(frame(spark, "source_events", [event]), str(tmp_path))
    expected = [tuple(second_event.get(field) for field in EVENT_FIELDS)]
    table = workspace.table("source", EVENT)
    lines_df = stream_lines(spark, str(tmp_path))
    manifest = manifest_table(spark, workspace.name("files"))
    start_csv_watch(lines_df, table, manifest, workspace.run()).awaitTermination()
    assert_same_rows(table.read(), expected)
    assert_same_rows(read_csv(spark, str(tmp_path), EVENT), expected)
    assert load_csv_folder(spark, str(tmp_path), table.name).isEmpty()
    assert_same_rows(table.read(), expected)


def test_multiline_load_spans_file_splits_and_reports_bad_records(
    spark, namespace, tmp_path
):
    names = [f'line\r\n\n"{i}"\n' if i % 3 else "plain" for i in range(600)]
    with (tmp_path / "a.csv").open("w", newline="") as file:
        csv.writer(file).writerows(
            [
                ["name", "item_quantity"],
                *zip(names, range(600)),
                ["x\ny", "two"],
                ["after", 1],
            ]
        )
    (tmp_path / "b.csv").write_text('name,item_quantity\n"never closed,1\nafter,2\n')
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        errors_df = load_csv_folder(
            spark, str(tmp_path), f"{namespace}.source", multiline=True
        )
    assert_same_rows(
        spark.table(f"{namespace}.source").select("name", "item_quantity"),
        list(zip(names, range(600))),
    )
    assert_same_rows(
        errors_df.drop("file_id"),
        [(1802, "quantity", '"x\ny",two'), (2, "shape", '"never closed,1')],
    )


def test_read_csv_resolves_columns_by_name_or_infers_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'item_quantity,name\r\n,NA\r\n2,"x ""q"", y"\r\n')
    schema = EVENT[1:2].add(EVENT["item_quantity"])
    assert collect_tuples(read_csv(spark, str(tmp_path), schema)) == [
        ("NA", None),
        ('x "q", y', 2),
    ]
    assert read_csv(spark, str(tmp_path)).dtypes == [
        ("item_quantity", "int"),
        ("name", "string"),
    ]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_bytes(
        "\ufeff".encode() + b"".join(b"%d\r\n" % n for n in range(1, 3001))
    )
    (tmp_path / "short.csv").write_text("1\n\n3")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = collect_tuples(read_lines(spark, str(tmp_path)))
    assert len(lines) == 3003
    assert [(line_no, text) for _, line_no, text in lines if text != str(line_no)] == [
        (2, "")
    ]


@pytest.fixture
def exports(tmp_path):
    for file_index, lines in enumerate(CSV_FILES):
        (tmp_path / f"export-{file_index:02d}.csv").write_text(
            "\n".join(lines) + "\n", encoding="utf-8"
        )
    return str(tmp_path)


def test_folder_load_does_full_refresh_and_reports_failed_files(
    spark, namespace, exports, awkward_dir
):
    for _ in range(2):
        errors_df = load_csv_folder(spark, exports, f"{namespace}.source")
    assert_same_rows(
        spark.table(f"{namespace}.source"),
        query_rows(awkward_dir, "FROM loaded_records"),
    )
    errors_by_file = {
        Path(path).name: details for path, *details in collect_tuples(errors_df)
    }
    assert errors_by_file["export-02.csv"] == [4, "time", "x,Cy,1"]
    assert errors_by_file["export-05.csv"][:2] == [2, "header"]
    assert len(errors_by_file) == len(
        query_rows(
            awkward_dir,
            "SELECT DISTINCT file_id FROM export_records WHERE reason NOT NULL",
        )
    )


def test_rerun_with_quarantine_overwrites_both_tables(
    spark, namespace, exports, awkward_dir
):
    table = Table(spark, f"{namespace}.source", EVENT)
    quarantine = quarantine_table(spark, f"{namespace}.bad")
    for _ in range(2):
        load_lines_with_quarantine(read_lines(spark, exports), table, quarantine)
    bad_records = query_rows(
        awkward_dir,
        "SELECT reason, line_text FROM export_records WHERE reason IS NOT NULL",
    )
    assert_same_rows(quarantine.read().select("reason", "raw_line"), bad_records)
    assert [(table.read().count() + len(bad_records),)] == query_rows(
        awkward_dir, "SELECT count(*) FROM export_records"
    )


def test_watch_loads_files_once_and_detects_duplicates_across_restarts(
    spark, workspace, tmp_path
):
    table = workspace.table("source", EVENT).ensure()
    manifest = manifest_table(spark, workspace.name("files")).ensure()
    original = [HEADER, VALID_CSV_LINE, "bad", VALID_CSV_LINE]
    batches = [
        {"m": original, "n": original},
        {"a": original, "z": [HEADER, "bad", VALID_CSV_LINE, VALID_CSV_LINE]},
        {},
    ]

    def run_watch():
        start_csv_watch(
            stream_lines(spark, str(tmp_path)), table, manifest, workspace.run()
        ).awaitTermination()

    for batch in batches:
        for file_name, lines in batch.items():
            (tmp_path / file_name).write_text("\n".join(lines))
        if "z" in batch:
            os.utime(tmp_path / "z", (OLD_TIMESTAMP, OLD_TIMESTAMP))
        run_with_interruptions(run_watch)
    manifest_rows = [
        (os.path.basename(row[0]), row[1] and row[1][-1], *row[2:5])
        for row in collect_tuples(manifest.read())
    ]
    assert sorted(manifest_rows) == [
        ("a", "m", 3, 1, 0),
        ("m", None, 3, 1, 2),
        ("n", "m", 3, 1, 0),
        ("z", None, 3, 1, 2),
    ]
    assert table.read().count() == 4
