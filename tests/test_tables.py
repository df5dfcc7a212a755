"""Provisioning, exactly-once appends and atomic rewrites of plain, keyed and day-partitioned tables."""

from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import coalesce, concat, lit, raise_error

from eventferry.sources.day_tables import DayTable
from eventferry.sources.keyed_tables import KeyedTable
from eventferry.sources.tables import Table, ensure_namespace
from tests.support import Stop, assert_same_rows, stopping_after_each_write

SCHEMA = "id bigint, text string"
ROWS = [(1, "a"), (1, "a"), (None, None)]


@pytest.fixture
def table(spark, namespace):
    return Table(spark, f"{namespace}.rows", SCHEMA).seed(
        spark.createDataFrame(ROWS, SCHEMA)
    )


def read_via_sql(spark, table_name):
    return spark.sql(f"SELECT * FROM {table_name}")


def failing(df):
    """Return ``df`` with a ``text`` column that raises an error during task execution."""
    return df.withColumn(
        "text",
        raise_error(concat(lit("no "), coalesce("text", lit("")))).cast("string"),
    )


def test_provisioning_creates_namespace_and_table_once(spark, namespace, table):
    assert spark.catalog.databaseExists(namespace)
    table.ensure().seed(spark.createDataFrame([(9, "again")], SCHEMA))
    assert read_via_sql(spark, table.name).columns == ["id", "text"]
    assert_same_rows(read_via_sql(spark, table.name), ROWS)


def test_location_supports_spaces_and_quotes(spark, namespace, tmp_path):
    ensure_namespace(spark, namespace, str(tmp_path / "the shop's data"))
    table = Table(spark, f"{namespace}.rows", SCHEMA).seed(
        spark.createDataFrame(ROWS, SCHEMA)
    )
    table.replace(table.read().distinct())
    assert read_via_sql(spark, table.name).count() == 2
    assert [path.name for path in tmp_path.iterdir()] == ["the shop's data"]


def test_append_resolves_columns_by_name_and_widens_types(spark, table):
    assert read_via_sql(spark, table.name).count() == 3
    table.append(
        spark.createDataFrame(
            [("b", "ignored", 2)], "text string, extra string, id int"
        )
    )
    assert_same_rows(read_via_sql(spark, table.name), [*ROWS, (2, "b")])


def test_load_is_applied_once_even_after_a_rewrite(spark, table):
    new_rows = spark.createDataFrame([(2, "b")], SCHEMA)
    assert table.append(new_rows, "load-1")
    assert not table.append(new_rows, "load-1")
    table.replace(table.read())
    assert not table.append(new_rows, "load-1")
    assert_same_rows(table.read(), [*ROWS, (2, "b")])


def test_failed_writes_leave_table_unchanged(spark, table):
    with pytest.raises(PySparkException):
        table.append(failing(table.read()), "load-1")
    with pytest.raises(PySparkException):
        table.replace(failing(table.read()))
    assert not table.has_load("load-1")
    assert_same_rows(read_via_sql(spark, table.name), ROWS)


def test_uncommitted_files_from_crashed_writer_are_ignored(spark, namespace):
    table = Table(spark, f"{namespace}.rows", SCHEMA).ensure()

    def write_and_crash(staging_dir):
        spark.createDataFrame(ROWS, SCHEMA).write.parquet(staging_dir.path)
        raise Stop

    with pytest.raises(Stop):
        (table.folder / "load-1").write_once(write_and_crash)
    spark.sql(f"DROP TABLE {table.name}")
    assert table.ensure().read().count() == read_via_sql(spark, table.name).count() == 0


def test_reset_empties_the_table(spark, table):
    assert table.reset().read().count() == read_via_sql(spark, table.name).count() == 0


def test_rewrite_aborts_on_concurrent_append(spark, table):
    def append_concurrently(written_df):
        table.append(spark.createDataFrame([(2, "b")], SCHEMA))

    with pytest.raises(RuntimeError, match="appended"):
        table.replace(table.read(), loads_read=table.loads(), check=append_concurrently)
    assert_same_rows(table.read(), [*ROWS, (2, "b")])


def test_append_aborts_on_concurrent_rewrite(spark, table, monkeypatch):
    def rewrite_concurrently(df, schema):
        table.replace(table.read())
        return df

    new_rows = spark.createDataFrame([(2, "b")], SCHEMA)
    with monkeypatch.context() as patched, pytest.raises(
        RuntimeError, match="repeat the append"
    ):
        patched.setattr("eventferry.sources.tables.conform", rewrite_concurrently)
        table.append(new_rows, "load-1")
    assert table.append(new_rows, "load-1")
    assert_same_rows(table.read(), [*ROWS, (2, "b")])


def test_restart_completes_rewrite_interrupted_before_catalog_update(spark, table):
    with pytest.raises(Stop), stopping_after_each_write():
        table.replace(table.read().distinct())
    assert read_via_sql(spark, table.name).count() == 3
    assert read_via_sql(spark, table.ensure().name).count() == 2


def test_schema_evolution_preserves_rows_and_survives_lost_catalog_entry(spark, table):
    evolved_table = table.widen("channel string").widen("channel string")
    evolved_table.append(spark.createDataFrame([(2, "b", "app")], evolved_table.schema))
    spark.sql(f"DROP TABLE {table.name}")
    assert_same_rows(
        table.open().read(), [*((*row, None) for row in ROWS), (2, "b", "app")]
    )


def test_schema_mismatches_and_bad_table_names_are_rejected(spark, namespace, table):
    with pytest.raises(ValueError, match="id:bigint where id:string"):
        Table(spark, table.name, "id string").ensure()
    with pytest.raises(ValueError, match="lacks the columns"):
        Table(spark, table.name, "other int").ensure()
    with pytest.raises(LookupError):
        Table(spark, f"{namespace}.mistyped", SCHEMA).open()
    with pytest.raises(ValueError, match="plain table"):
        Table(spark, "rows; DROP TABLE rows", SCHEMA)


def test_externally_created_table_is_never_dropped(spark, namespace, table):
    spark.range(3).write.saveAsTable(f"{namespace}.theirs")
    with pytest.raises(ValueError, match="other means"):
        Table(spark, f"{namespace}.theirs", "id bigint").reset()
    assert spark.table(f"{namespace}.theirs").count() == 3


@pytest.mark.parametrize("fold_every", [1, 2, 32])
def test_merge_applies_upserts_and_deletes_in_load_order(spark, namespace, fold_every):
    keyed_table = KeyedTable(
        spark, f"{namespace}.keyed", SCHEMA, ["id"], fold_every=fold_every
    )
    keyed_table.seed(
        spark.createDataFrame([*ROWS, (2, "b"), (2, "b"), (3, "c")], SCHEMA)
    )
    batches = [
        [(1, "x", False), (None, "null key", False)],
        [(3, None, True), (4, "d", False)],
        [(1, "y", False)],
    ]
    for batch_id, changes in enumerate(batches):
        assert keyed_table.merge(
            spark.createDataFrame(changes, f"{SCHEMA}, is_deleted boolean"),
            f"load-{batch_id}",
        )
    assert not keyed_table.merge(
        spark.createDataFrame([(1, "retried")], SCHEMA), "load-0"
    )
    expected = [(1, "y"), (None, "null key"), (2, "b"), (2, "b"), (4, "d")]
    assert_same_rows(keyed_table.read(), expected)
    assert_same_rows(read_via_sql(spark, keyed_table.name), expected)
    assert_same_rows(keyed_table.read(lambda df: df.filter("id IN (1, 3)")), [(1, "y")])


@pytest.mark.parametrize("fold_every", [1, 32])
def test_merge_keeps_highest_version_regardless_of_arrival_order(
    spark, namespace, fold_every
):
    schema = f"{SCHEMA}, version int"
    keyed_table = KeyedTable(
        spark, f"{namespace}.keyed", schema, ["id"], ["version"], "id", fold_every
    ).ensure()
    for changes in (
        [(1, "new", 5, False), (2, None, 5, True)],
        [(1, "old", 4, False), (2, "revived", 4, False)],
    ):
        keyed_table.merge(
            spark.createDataFrame(changes, f"{schema}, is_deleted boolean")
        )
    assert_same_rows(keyed_table.read(), [(1, "new", 5)])
    assert_same_rows(read_via_sql(spark, keyed_table.name), [(1, "new", 5)])


@pytest.fixture
def days(spark, namespace):
    table = DayTable(spark, f"{namespace}.days", "id bigint").ensure()
    table.replace_days(
        make_day_partitioned_df(
            spark, (1, "2024-01-01"), (2, "2024-01-02"), (3, "unknown")
        )
    )
    return table


def make_day_partitioned_df(spark, *rows):
    return spark.createDataFrame(rows, "id bigint, day_key string")


def get_partition_file_mtimes(table, day):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(urlparse(table.day_folders()[day]).path).iterdir()
    }


def test_replacing_adding_and_dropping_partitions_leaves_others_untouched(spark, days):
    original_mtimes = get_partition_file_mtimes(days, "2024-01-01")
    days.replace_days(
        make_day_partitioned_df(spark, (4, "2024-01-02"), (5, "2024-01-03")),
        days=["unknown"],
    )
    expected = [(1, "2024-01-01"), (4, "2024-01-02"), (5, "2024-01-03")]
    assert_same_rows(days.read(), expected)
    assert get_partition_file_mtimes(days, "2024-01-01") == original_mtimes
    assert spark.sql(f"SHOW PARTITIONS {days.name}").count() == 3
    spark.sql(f"DROP TABLE {days.name}")
    assert_same_rows(days.ensure().read(), expected)


def test_restart_completes_interrupted_partition_replacement(spark, days):
    with pytest.raises(Stop), patch.object(
        DayTable, "_update_catalog", side_effect=Stop
    ):
        days.replace_days(make_day_partitioned_df(spark, (4, "2024-01-02")))
    assert_same_rows(days.read().select("id"), [(1,), (2,), (3,)])
    assert_same_rows(days.ensure().read().select("id"), [(1,), (4,), (3,)])
