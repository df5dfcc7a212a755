"""Streaming query setup: checkpoint locations, triggers and per-batch load ids."""

from __future__ import annotations

import signal
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventferry.jvm import estimated_bytes, task_count
from eventferry.scratch import scratch_scope
from eventferry.session import is_local, shuffle_partitions
from eventferry.sources.folders import Folder

# Streaming defaults, unless overridden in the session: RocksDB keeps state off the heap, changelog
# checkpointing uploads changes instead of snapshots, and microsecond timestamps allow data skipping.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
_STREAM_START_LOCK = threading.Lock()

# Each task writes a file, so limit repartitioning to avoid producing many small files.
_MIN_BYTES_PER_TASK = 256 << 10
_MAX_FAN_OUT = 8

BatchWriter = Callable[[DataFrame, str], bool | None]


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming job.

    If ``every`` is set to a trigger interval, such as ``"10 seconds"``, the job runs until stopped.
    Otherwise, it processes all available data and terminates. In both cases, restarting with the same
    ``checkpoint`` resumes where the previous run left off.
    """

    checkpoint: str
    every: str | None = None

    def stage(self, name: str) -> StreamRun:
        """Return a run for one stream of a multi-stream job, with the same trigger and a checkpoint subfolder."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def store(self, spark: SparkSession, name: str) -> Folder:
        """Return a location under the checkpoint for state that the job initialises on its first start."""
        return Folder(spark, self.checkpoint) / name

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        with_trigger = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        with _apply_stream_defaults(spark):
            return with_trigger.option("checkpointLocation", self.checkpoint).start()

    def write_batches(
        self, stream: DataFrame, write: BatchWriter, mode: str = "append"
    ) -> StreamingQuery:
        """Call ``write(batch, load_id)`` for every micro-batch.

        The load id is stable across retries and unique across batches and streams, which lets tables
        apply each batch exactly once. ``write`` must return ``False`` if it skipped a retried batch
        without reading it.
        """
        spark = stream.sparkSession

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = self.store(spark, "metadata").read_json()["id"]
            with scratch_scope():
                was_read = write(batch, f"{query_id}-{batch_id:010d}") is not False
            if not was_read:
                # Force evaluation, because streaming state is only updated when the batch is computed.
                batch.write.format("noop").mode("append").save()

        return self.start(
            spark, stream.writeStream.outputMode(mode).foreachBatch(write_batch)
        )

    def repeat(
        self, spark: SparkSession, callback: Callable[[], None]
    ) -> StreamingQuery:
        """Start a query that calls ``callback`` on every trigger, or once if no trigger interval is set."""
        rate_reader = spark.readStream.format("rate-micro-batch").options(
            rowsPerBatch=1, numPartitions=1
        )
        return self.write_batches(rate_reader.load(), lambda batch, load_id: callback())

    def convert_batches(
        self,
        stream: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        write: BatchWriter,
    ) -> StreamingQuery:
        """Like :meth:`write_batches`, but first apply an expensive stateless ``transform``, such as parsing.

        Spark cannot prune columns across ``foreachBatch``, so ``stream`` should contain only the required ones.
        """
        return self.write_batches(
            stream, lambda batch, load_id: write(transform(spread(batch)), load_id)
        )


def spread(batch: DataFrame) -> DataFrame:
    """Repartition a batch only if it has so few input partitions that most cores would be idle."""
    n_input_tasks = task_count(batch)
    n_cores = batch.sparkSession.sparkContext.defaultParallelism
    n_target_tasks = min(
        n_cores,
        _MAX_FAN_OUT * n_input_tasks,
        estimated_bytes(batch) // _MIN_BYTES_PER_TASK,
    )
    return (
        batch.repartition(n_target_tasks)
        if n_target_tasks > 2 * n_input_tasks
        else batch
    )


def supervise_queries(*queries: StreamingQuery) -> None:
    """Block until any query terminates or fails, or SIGINT or SIGTERM is received, then stop all queries.

    Must be called from the main thread. PySpark's interrupt handler is temporarily replaced, because
    it calls the JVM over the same connection that is blocked waiting for the query.
    """
    received_signals: list[int] = []
    original_handlers = {
        signum: signal.signal(signum, lambda signum, _: received_signals.append(signum))
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not received_signals and not any(
            query.awaitTermination(1) for query in queries
        ):
            pass
    finally:
        for query in queries:
            query.stop()
        for signum, handler in original_handlers.items():
            signal.signal(signum, handler)


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the streaming defaults. A query copies the session config at startup and retains them."""
    # Adaptive query execution cannot resize a stateful shuffle, so base the partition count on the cores.
    # A cluster may still be scaling up, so use at least Spark's default there.
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        1 if is_local(spark) else shuffle_partitions(spark),
    )
    defaults = {**_STREAM_DEFAULTS, "spark.sql.shuffle.partitions": str(n_partitions)}
    with _STREAM_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
