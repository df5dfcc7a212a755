"""Ingest with an audit ledger of each batch's offset ranges, to verify that nothing was lost or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from eventferry.functions.record import is_all_null, total
from eventferry.operators.messages import read_events
from eventferry.schemas import POSITION_FIELDS
from eventferry.scratch import cached
from eventferry.sources.tables import Sink
from eventferry.streaming.runs import StreamRun

LEDGER_SCHEMA = (
    "load_id string, partition_id bigint, first_offset bigint, last_offset bigint, "
    "n_rows bigint, n_all_null bigint, total_quantity bigint"
)


def start_ingest_with_ledger(
    messages: DataFrame, table: Sink, ledger: Sink, run: StreamRun
) -> StreamingQuery:
    """Append events to ``table``, then one row per batch and partition to ``ledger``.

    Both appends are idempotent by load id, so if the job stops between them, a retry writes only the ledger.
    """
    table.ensure()
    ledger.ensure()

    def write_batch(batch: DataFrame, load_id: str) -> None:
        with cached(batch):
            table.append(batch, load_id)
            entries = batch.groupBy("partition_id").agg(
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
                count("*").alias("n_rows"),
                count_if(is_all_null()).alias("n_all_null"),
                total("item_quantity").alias("total_quantity"),
            )
            ledger.append(entries.withColumn("load_id", lit(load_id)), load_id)

    values = messages.select(*POSITION_FIELDS, "msg_value")
    return run.convert_batches(
        values, lambda batch: read_events(batch, keep=POSITION_FIELDS), write_batch
    )


def summarize_ledger(entries: DataFrame) -> DataFrame:
    """Aggregate ledger entries by partition for reconciliation against the topic's counts."""
    return entries.groupBy("partition_id").agg(
        count("*").alias("n_batches"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        *(
            F.sum(name).alias(name)
            for name in ("n_rows", "n_all_null", "total_quantity")
        ),
    )
