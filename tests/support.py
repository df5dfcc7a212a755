"""Test helpers for building inputs, simulating crashes, and comparing results with SQL or plain Python values."""

import json
import math
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException

from eventferry.catalog import with_shared_relations
from eventferry.sources.datasets import SCHEMAS
from eventferry.sources.folders import Folder
from tests.awkward_data import ARROW_SCHEMAS


def run_sql(data_dir, sql):
    """Run self-contained SQL in DuckDB against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def query_rows(data_dir, sql):
    """Run SQL that may reference the library's shared relations and return the rows as tuples."""
    return collect_tuples(run_sql(data_dir, with_shared_relations(sql)))


def read_table_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def collect_tuples(result):
    """Collect a DataFrame or Arrow table as tuples. Timezone-aware timestamps are in UTC, not the local zone."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected):
    """Assert that two multisets of rows are equal, comparing floats with a relative tolerance."""
    actual, expected = (
        rows if isinstance(rows, list) else collect_tuples(rows)
        for rows in (actual, expected)
    )

    def mask_floats(row):
        return tuple(
            float if isinstance(v, float) else tuple(v) if isinstance(v, list) else v
            for v in row
        )

    def get_floats(row):
        return [value for value in row if isinstance(value, float)]

    actual_counts = Counter(map(mask_floats, actual))
    expected_counts = Counter(map(mask_floats, expected))
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}, missing: {list(expected_counts - actual_counts)[:3]}"

    def sort_float_rows(rows):
        return sorted(
            (row for row in rows if get_floats(row)),
            key=lambda row: (hash(mask_floats(row)), get_floats(row)),
        )

    for actual_row, expected_row in zip(
        sort_float_rows(actual), sort_float_rows(expected)
    ):
        for a, b in zip(get_floats(actual_row), get_floats(expected_row)):
            assert math.isclose(a, b, rel_tol=1e-9) or (
                math.isnan(a) and math.isnan(b)
            ), (actual_row, expected_row)


def assert_matches_sql(result_df, data_dir, sql):
    """Assert that a DataFrame has the same column names, column types and rows as the SQL result."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)

    def get_dtypes(table):
        return [(field.name, field.type) for field in table.schema]

    assert get_dtypes(actual) == get_dtypes(expected)
    assert_same_rows(actual, expected)


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class Stop(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_after_each_write():
    """Simulate a crash immediately after each successful durable write."""
    write_once = Folder.write_once

    def write_and_crash(folder, write):
        if write_once(folder, write):
            raise Stop(folder.path)
        return False

    with patch.object(Folder, "write_once", write_and_crash):
        yield


def run_with_interruptions(job, max_stops=5):
    """Rerun ``job`` until it completes, crashing it after up to ``max_stops`` durable writes; return the crash count."""
    for n_crashes in range(max_stops):
        try:
            with stopping_after_each_write():
                job()
            return n_crashes
        except Stop:
            pass
        except StreamingQueryException as error:
            if "support.Stop" not in str(error):
                raise
    job()
    return max_stops


def write_input_file(input_dir, table_name, rows):
    """Write ``rows`` to a new Parquet file in ``input_dir``, using the schema of ``table_name``."""
    input_dir = Path(input_dir)
    input_dir.mkdir(exist_ok=True)
    file_index = len(list(input_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(rows, ARROW_SCHEMAS[table_name]),
        input_dir / f"arrival-{file_index}.parquet",
    )


def make_message(offset, value, partition=0, sent=datetime(2024, 3, 1, tzinfo=UTC)):
    """Build a topic message row. A dict value is serialized as JSON."""
    payload = json.dumps(value).encode() if isinstance(value, dict) else value
    return {
        "partition_id": partition,
        "msg_offset": offset,
        "msg_time": sent,
        "msg_key": None,
        "msg_value": payload,
    }


def frame(spark, table_name, rows):
    """Create a DataFrame with the schema of ``table_name``. Omitted fields are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, ARROW_SCHEMAS[table_name]), SCHEMAS[table_name]
    )
