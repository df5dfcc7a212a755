"""Temporary storage for the tables, topics and checkpoints of one run over a data directory."""

from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from eventferry.scratch import scratch_folder
from eventferry.sources.tables import Table, ensure_namespace
from eventferry.sources.topics import FolderTopic
from eventferry.streaming.runs import StreamRun

_created_namespaces: list[str] = []


class Workspace:
    """Unique table names and paths in scratch storage that isolate each run's state."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = scratch_folder(spark)

    @cached_property
    def namespace(self) -> str:
        name = f"scratch_{self.folder.name}"
        ensure_namespace(self.spark, name, self.path("tables"))
        _created_namespaces.append(name)
        return name

    def name(self, table_name: str) -> str:
        return f"{self.namespace}.{table_name}"

    def path(self, name: str) -> str:
        return (self.folder / name).path

    def table(self, name: str, schema: StructType | str) -> Table:
        return Table(self.spark, self.name(name), schema)

    def topic(self) -> FolderTopic:
        return FolderTopic(self.spark, self.path("topic"))

    def run(self, job_name: str = "job") -> StreamRun:
        """Return a run that drains its input and stops. Reusing ``job_name`` resumes from its checkpoint."""
        return StreamRun(self.path(f"checkpoints/{job_name}"))


def discard_workspaces(spark: SparkSession) -> None:
    """Drop the workspace namespaces created by this process. Call only after consuming their results."""
    while _created_namespaces:
        spark.sql(f"DROP DATABASE IF EXISTS {_created_namespaces.pop()} CASCADE")
