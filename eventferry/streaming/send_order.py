"""Run jobs that must process a topic's messages in send-time order.

Spark splits a backlog into batches by file or offset, so one partition may run days ahead of another,
and a watermark would then drop on-time events. This module scans the backlog first, then processes it
in bounded batches ordered by ``msg_time``.
"""

import math
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    percentile_approx,
    size,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from eventferry.operators.offsets import Offsets
from eventferry.scratch import scratch_scope
from eventferry.sources.folders import RollingFolder, generation_number
from eventferry.sources.topics import Topic, messages_per_batch
from eventferry.streaming.runs import StreamRun

# Takes a batch, the previous state (None for the first batch) and a load id; returns the next state.
BatchProcessor = Callable[[DataFrame, DataFrame | None, str], DataFrame]

_BACKLOG_FILE = "backlog.json"


def start_in_send_order(
    topic: Topic,
    run: StreamRun,
    process_batch: BatchProcessor,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` on batches of about ``batch_size`` messages, in send-time order.

    Messages with the same timestamp stay in one batch. The batch plan is persisted before processing
    starts, so after a restart a batch is replayed with the same messages, state and load id.
    """
    spark = topic.spark
    backlog_store, state_store = (
        RollingFolder(spark, run.store(spark, name).path)
        for name in ("backlog", "carried")
    )

    def process_pending_batches() -> Offsets:
        """Process the remaining batches of the latest backlog and return its end offsets."""
        if backlog_store.current_generation() is None:
            return {}
        backlog = (backlog_store.current_generation() / _BACKLOG_FILE).read_json()
        for batch in backlog["batches"][
            generation_number(state_store.current_generation()) - backlog["n_earlier"] :
        ]:
            state_dir = state_store.current_generation()
            messages = topic.read(dict(batch["start"]), dict(batch["end"]))
            in_time_range = col("msg_time").between(
                *(timestamp_micros(lit(micros)) for micros in batch["times"])
            )
            with scratch_scope():
                next_state = process_batch(
                    messages.filter(in_time_range),
                    spark.read.parquet(state_dir.path) if state_dir else None,
                    batch["id"],
                )
                state_store.add_generation(
                    lambda staging_dir: next_state.write.parquet(staging_dir.path)
                )
        return dict(backlog["end"])

    def drain_topic() -> None:
        start_offsets = process_pending_batches()
        if batches := _plan_batches(
            topic.read(start_offsets), batch_size or messages_per_batch(spark)
        ):
            end_offsets = start_offsets | dict(
                sorted(pair for batch in batches for pair in batch["end"])
            )
            n_completed_batches = generation_number(state_store.current_generation())
            backlog = {
                "batches": batches,
                "n_earlier": n_completed_batches,
                "end": list(end_offsets.items()),
            }
            backlog_store.add_generation(
                lambda staging_dir: (staging_dir / _BACKLOG_FILE).write_json(backlog)
            )
            process_pending_batches()

    return run.repeat(spark, drain_topic)


def _plan_batches(backlog: DataFrame, batch_size: int) -> list[dict[str, Any]]:
    """Split the backlog into batches, each with an id, a time range and an offset range per partition."""
    send_micros = unix_micros("msg_time")

    def collect_partition_stats(boundaries: list[int]) -> list[Any]:
        batch_index = size(
            F.filter(
                lit(boundaries).cast("array<long>"),
                lambda boundary: boundary < send_micros,
            )
        )
        time_range, offset_range = (
            array(F.min(column), F.max(column))
            for column in (send_micros, "msg_offset")
        )
        by_batch = backlog.groupBy(batch_index.alias("number"), "partition_id")
        return by_batch.agg(
            time_range.alias("times"),
            offset_range.alias("offsets"),
            count("*").alias("n"),
        ).collect()

    stats = collect_partition_stats([])
    if (n_batches := math.ceil(sum(row.n for row in stats) / batch_size)) > 1:
        quantiles = [index / n_batches for index in range(1, n_batches)]
        stats = collect_partition_stats(
            backlog.agg(
                percentile_approx(send_micros, quantiles, 100 * n_batches)
            ).first()[0]
        )
    batches = [
        [row for row in stats if row.number == index]
        for index in sorted({row.number for row in stats})
    ]
    return [
        {
            "id": uuid.uuid4().hex,
            "times": [
                min(row.times[0] for row in batch),
                max(row.times[1] for row in batch),
            ],
            "start": [(row.partition_id, row.offsets[0]) for row in batch],
            "end": [(row.partition_id, row.offsets[1] + 1) for row in batch],
        }
        for batch in batches
    ]
