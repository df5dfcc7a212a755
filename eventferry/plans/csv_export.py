"""CSV export jobs for existing event tables and for synthetic events that seed a new environment."""

import logging

from pyspark.sql import DataFrame, SparkSession

from eventferry.schemas import EVENT_FIELDS
from eventferry.sources.csv_files import Export, read_export_text, write_csv
from eventferry.sources.datasets import read_dataset
from eventferry.sources.generator import generate_events
from eventferry.workspace import Workspace

logger = logging.getLogger(__name__)


def export_events(events: DataFrame, output_dir: str) -> Export:
    """Write the seven event fields in the loader's CSV format, overwriting any previous export in ``output_dir``."""
    export = write_csv(events.select(*EVENT_FIELDS), output_dir)
    logger.info(
        "exported %d rows of %d columns to %s",
        export.n_rows,
        export.n_columns,
        export.path,
    )
    return export


def seed_csv_folder(
    spark: SparkSession, output_dir: str, n_rows: int, seed: int = 42
) -> DataFrame:
    """Generate, export and return ``n_rows`` synthetic events. The output is deterministic for a given seed."""
    events = generate_events(spark, n_rows, seed)
    export_events(events, output_dir)
    return events


def export_events_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the operational table to CSV and return the written records as text."""
    output_dir = Workspace(spark).path("export")
    export_events(read_dataset(spark, data_dir, "source_events"), output_dir)
    return read_export_text(spark, output_dir, EVENT_FIELDS)


def seed_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and export a synthetic dataset with the same row count as the operational table."""
    n_rows = read_dataset(spark, data_dir, "source_events").count()
    return seed_csv_folder(spark, Workspace(spark).path("export"), n_rows)
