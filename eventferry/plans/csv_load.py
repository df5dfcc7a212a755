"""Load CSV exports into the operational table. Every load is a full refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventferry.operators.csv_records import (
    infer_column_types,
    first_bad_records,
    lines_before,
    materialize_records,
)
from eventferry.schemas import EVENT, EVENT_FIELDS, EXPORT_LINE, joined
from eventferry.sources.connectors import JdbcTable
from eventferry.sources.csv_files import read_lines
from eventferry.sources.datasets import read_dataset
from eventferry.sources.tables import Table
from eventferry.workspace import Workspace


def load_lines(
    lines: DataFrame, table: Table | JdbcTable, report_name: str
) -> DataFrame:
    """Recreate ``table`` and load each file up to its first bad record.

    Returns an error report with the ``line_no, reason, line_text`` of each failed file's first bad
    record. The report is also saved as the catalog table ``report_name``.
    """
    records = materialize_records(lines, table.schema)
    first_errors = first_bad_records(records)
    error_report = (
        Table(table.spark, report_name, first_errors.schema)
        .ensure()
        .replace(first_errors)
    )
    table.reset().append(lines_before(records, error_report))
    return error_report


def load_catalog_table(lines: DataFrame, table: Table) -> DataFrame:
    """Run :func:`load_lines`, saving the error report as ``<table>_stopped_files``."""
    return load_lines(lines, table, f"{table.name}_stopped_files")


def load_csv_folder(
    spark: SparkSession, input_dir: str, table_name: str, multiline: bool | None = None
) -> DataFrame:
    """Load the CSV files in ``input_dir`` with :func:`load_catalog_table`. See :func:`read_lines` for ``multiline``."""
    return load_catalog_table(
        read_lines(spark, input_dir, multiline), Table(spark, table_name, EVENT)
    )


def quarantine_table(spark: SparkSession, name: str, id_type: str = "string") -> Table:
    """Define a table with one row per bad record. ``id_type`` is the type of ``file_id``, a path by default."""
    return Table(
        spark,
        name,
        f"file_id {id_type}, line_no bigint, reason string, raw_line string",
    )


def load_lines_with_quarantine(
    lines: DataFrame, table: Table | JdbcTable, quarantine: Table
) -> None:
    """Recreate both tables, then write valid records to ``table`` and bad records to ``quarantine``."""
    records = materialize_records(lines)
    is_valid = col("reason").isNull()
    table.reset().append(records.filter(is_valid))
    quarantine.reset().append(
        records.filter(~is_valid).withColumnRenamed("line_text", "raw_line")
    )


def load_csv_into_source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending exports into a new operational table, stopping at each file's first bad record."""
    table = Workspace(spark).table("source_events", EVENT)
    load_catalog_table(read_dataset(spark, data_dir, "export_lines"), table)
    return table.read()


def load_csv_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending exports, quarantining bad records, and return both the loaded and quarantined records."""
    workspace = Workspace(spark)
    table = workspace.table("source_events", joined(EXPORT_LINE[:2], EVENT))
    quarantine = quarantine_table(spark, workspace.name("quarantine"), id_type="bigint")
    load_lines_with_quarantine(
        read_dataset(spark, data_dir, "export_lines"), table, quarantine
    )
    all_records = quarantine.read().unionByName(table.read(), allowMissingColumns=True)
    return all_records.select(*quarantine.schema.names, *EVENT_FIELDS)


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's column types from all its values, to detect type mismatches before loading."""
    return infer_column_types(read_dataset(spark, data_dir, "export_lines"))
