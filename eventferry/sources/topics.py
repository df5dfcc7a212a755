"""Message topics backed by Kafka, or by a directory of Parquet files when no broker is available.

Both return the columns of :data:`eventferry.schemas.MESSAGE` and accept ``msg_key`` and ``msg_value``.
Partitions missing from ``start`` are read from their earliest offset. If ``end`` is given, partitions
missing from it are skipped.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from typing import Protocol, Self

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from eventferry.operators.offsets import Offsets, end_offsets, is_between
from eventferry.schemas import MESSAGE
from eventferry.session import shuffle_partitions
from eventferry.sources.folders import Folder

_OFFSET_BITS_PER_LOAD = 40
_ROW_IN_TASK_MASK = (1 << 33) - 1
_KAFKA_EARLIEST = -2
# JSON compresses well and is slow to parse, so use small row groups to split a file across more tasks.
_ROW_GROUP_BYTES = 8 << 20
# Per-task micro-batch limits, so that a failure while processing a backlog loses little progress.
_BATCH_BYTES_PER_TASK = 512 << 20
_BATCH_MESSAGES_PER_TASK = 5_000_000


class Topic(Protocol):
    spark: SparkSession

    def ensure(self) -> Self:
        """Make the topic readable before anything is published to it."""

    def read(
        self, start: Offsets | None = None, end: Offsets | None = None
    ) -> DataFrame:
        """Read messages from ``start`` up to ``end``, by default all that are currently available."""

    def stream(self, start: Offsets | None = None) -> DataFrame:
        """Stream messages from the ``start`` offsets."""

    def stream_new(self, offset_store: Folder) -> DataFrame:
        """Stream messages published after the first start of the job that owns ``offset_store``."""

    def publish(self, messages: DataFrame, load_id: str | None = None) -> bool:
        """Publish messages unless the topic recognises ``load_id`` as a retry. Return whether they were sent."""


def _tasks_per_batch(spark: SparkSession) -> int:
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))


def messages_per_batch(spark: SparkSession) -> int:
    return _BATCH_MESSAGES_PER_TASK * _tasks_per_batch(spark)


def with_batch_limit(
    spark: SparkSession, options: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return file stream options with a default micro-batch size limit, unless one is already set."""
    if "maxFilesPerTrigger" in (options or {}):
        return dict(options)
    return {
        "maxBytesPerTrigger": str(_BATCH_BYTES_PER_TASK * _tasks_per_batch(spark)),
        **(options or {}),
    }


def get_or_init_offsets(
    store: Folder, compute_offsets: Callable[[], Offsets]
) -> Offsets:
    """Return the offsets in ``store``, computing and persisting them on the first call."""
    return dict(store.store_json_once(lambda: list(compute_offsets().items())))


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream the Parquet files under ``path``, which may also be a single file."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"there is nothing to stream at {path}")
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", **with_batch_limit(spark, options)
    )
    # The file stream source rejects a path to a single file, but accepts a glob matching only that file.
    return reader.parquet(f"{parent}{separator}{{{name}}}")


class FolderTopic:
    """A topic backed by Parquet files, with exactly-once publishing.

    ``options`` are passed to the file stream; ``maxFilesPerTrigger`` or ``maxBytesPerTrigger`` limits the batch size.
    """

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.options = dict(options or {})

    def ensure(self) -> Self:
        if not self.folder.exists():
            self.folder.create()
        return self

    def read(
        self,
        start: Offsets | None = None,
        end: Offsets | None = None,
        schema: StructType = MESSAGE,
    ) -> DataFrame:
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", "true")
        return reader.parquet(self.folder.path).filter(is_between(start, end))

    def stream(self, start: Offsets | None = None) -> DataFrame:
        return stream_parquet(
            self.spark, self.folder.path, MESSAGE, self.options
        ).filter(is_between(start))

    def stream_new(self, offset_store: Folder) -> DataFrame:
        return self.ensure().stream(
            get_or_init_offsets(offset_store, lambda: end_offsets(self.read()))
        )

    def publish(self, messages: DataFrame, load_id: str | None = None) -> bool:
        """Write the messages, including any extra columns.

        Each load gets a new offset range. Messages without offsets are assigned them without a
        shuffle: each write task becomes a topic partition, so a constant key cannot skew all the
        data onto one task. Partition-offset pairs are unique as long as one job publishes at a time.
        """
        if "msg_offset" not in messages.columns:
            row_in_task = monotonically_increasing_id().bitwiseAND(_ROW_IN_TASK_MASK)
            messages = messages.withColumns(
                {
                    "partition_id": spark_partition_id().cast("long"),
                    "msg_offset": row_in_task,
                }
            )
        offset = col("msg_offset") + (self.folder.count() << _OFFSET_BITS_PER_LOAD)
        output_df = messages.withColumns(
            {"msg_offset": offset, "msg_time": current_timestamp()}
        )
        writer = output_df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        load_dir = self.folder / (load_id or uuid.uuid4().hex)
        return load_dir.write_once(lambda staging_dir: writer.parquet(staging_dir.path))


class KafkaTopic:
    """A Kafka topic accessed through the ``spark-sql-kafka`` connector. Publishing is at-least-once.

    The source requires offsets for all partitions or none, so streaming from specific offsets needs
    ``partitions``, the partition count. Without it, a batch read with only ``start`` scans the topic and filters.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        partitions: int | None = None,
        options: Mapping[str, str] | None = None,
        source_format: str = "kafka",
    ):
        self.spark = spark
        self.name = name
        self.partitions = partitions
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}
        self.source_format = source_format

    def ensure(self) -> Self:
        """No-op: topic creation is left to the broker and its administrators."""
        return self

    def read(
        self, start: Offsets | None = None, end: Offsets | None = None
    ) -> DataFrame:
        if end:
            assign_options = {
                "assign": json.dumps({self.name: list(end)}),
                "endingOffsets": json.dumps({self.name: end}),
            }
            return self._load(
                self.spark.read, self.starting_offsets(start, end), assign_options
            )
        pushdown_start = start if self.partitions else None
        return self._load(
            self.spark.read, self.starting_offsets(pushdown_start)
        ).filter(is_between(start, end))

    def stream(self, start: Offsets | None = None) -> DataFrame:
        return self._load(self.spark.readStream, self.starting_offsets(start))

    def stream_new(self, offset_store: Folder) -> DataFrame:
        """Stream from "latest". ``offset_store`` is unused, as the Kafka source checkpoints its initial offsets."""
        return self._load(self.spark.readStream, "latest")

    def publish(self, messages: DataFrame, load_id: str | None = None) -> bool:
        """Publish messages, ordered per key by ``msg_offset`` if present. The broker assigns new offsets."""
        if "msg_offset" in messages.columns:
            messages = messages.repartition("msg_key").sortWithinPartitions(
                "msg_offset"
            )
        record_columns = [col("msg_key").alias("key"), col("msg_value").alias("value")]
        if "partition_id" in messages.columns:
            record_columns.append(col("partition_id").cast("int").alias("partition"))
        writer = messages.select(*record_columns).write.format(self.source_format)
        writer.options(**self.options, topic=self.name).mode("append").save()
        return True

    def starting_offsets(
        self, start: Offsets | None, partitions: Iterable[int] | None = None
    ) -> str:
        """Format ``start`` as the ``startingOffsets`` option for the given partitions, by default all."""
        if not start:
            return "earliest"
        if partitions is None and self.partitions is None:
            raise ValueError(
                f"starting {self.name} at given offsets needs its number of partitions"
            )
        return json.dumps(
            {
                self.name: {
                    p: start.get(p, _KAFKA_EARLIEST)
                    for p in partitions or range(self.partitions)
                }
            }
        )

    def _load(
        self,
        reader: DataFrameReader | DataStreamReader,
        starting_offsets: str,
        assign_options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        options = {
            # Otherwise each Kafka partition is read by a single task, regardless of its size.
            "minPartitions": str(_tasks_per_batch(self.spark)),
            "maxOffsetsPerTrigger": str(messages_per_batch(self.spark)),
            **self.options,
            **(assign_options or {"subscribe": self.name}),
            "startingOffsets": starting_offsets,
        }
        records = reader.format(self.source_format).options(**options).load()
        return records.select(
            col("partition").cast("long").alias("partition_id"),
            col("offset").alias("msg_offset"),
            col("timestamp").alias("msg_time"),
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
        )
