"""Bootstrap a warehouse table from a snapshot of the operational table, then switch to streaming ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType

from eventferry.operators.messages import to_warehouse_form
from eventferry.operators.offsets import Offsets, end_offsets
from eventferry.schemas import WAREHOUSE_EVENT, columns, joined
from eventferry.sources.tables import Table
from eventferry.sources.topics import Topic, get_or_init_offsets
from eventferry.streaming.ingest import start_ingest
from eventferry.streaming.runs import StreamRun

BOOTSTRAPPED_EVENT = joined(WAREHOUSE_EVENT, columns(origin=StringType()))


def copy_snapshot(
    source: DataFrame, topic: Topic, table: Table, run: StreamRun
) -> Offsets:
    """Record the topic's end offsets, then create ``table`` and copy ``source`` into it. Both steps are idempotent.

    Returns the recorded offsets. Pause inserts during the first call, or a concurrently inserted row
    is loaded from both the snapshot and the stream.
    """
    offsets = get_or_init_offsets(
        run.store(table.spark, "snapshot_offsets"),
        lambda: end_offsets(topic.ensure().read()),
    )
    table.ensure().append(
        to_warehouse_form(source).withColumn("origin", lit("snapshot")), "snapshot"
    )
    return offsets


def start_bootstrap(
    source: DataFrame, topic: Topic, table_name: str, run: StreamRun
) -> StreamingQuery:
    """Backfill ``[catalog.]namespace.table`` with :func:`copy_snapshot`, then ingest subsequent messages.

    Each row's ``origin`` is ``snapshot`` or ``stream``. A restart resumes the stream without recopying the snapshot.
    """
    table = Table(source.sparkSession, table_name, BOOTSTRAPPED_EVENT)
    messages = topic.stream(copy_snapshot(source, topic, table, run))
    return start_ingest(
        messages.withColumn("origin", lit("stream")), table, run, keep=["origin"]
    )
