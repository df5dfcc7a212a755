"""Read a data directory holding a snapshot of each pipeline stage as a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from eventferry import schemas
from eventferry.sources.topics import FolderTopic, stream_parquet

SCHEMAS = {
    "export_lines": schemas.EXPORT_LINE,
    "source_events": schemas.SOURCE_ROW,
    "source_changes": schemas.CHANGE,
    "topic_messages": schemas.MESSAGE,
    "consumer_commits": schemas.COMMIT,
    "warehouse_events": schemas.WAREHOUSE_EVENT,
}


def dataset_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one dataset. The schema is inferred for external datasets not listed in ``SCHEMAS``."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(dataset_path(data_dir, name))


def read_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_dataset(spark, data_dir, name) for name in names]


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet(spark, dataset_path(data_dir, name), SCHEMAS[name])


def dataset_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    return FolderTopic(spark, dataset_path(data_dir, "topic_messages"))
