"""Track the delivery status of operational rows by event id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, when

from eventferry.functions.record import has_event_id
from eventferry.operators.joins import lookup
from eventferry.operators.messages import read_events
from eventferry.scratch import materialize

UNTRACEABLE = "untraceable"
DELIVERED = "delivered"
PENDING = "pending"
LOST = "lost"


def undelivered_ids(
    source: DataFrame, warehouse: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return the ids missing from the warehouse, with ``delivery`` set to ``pending`` (in the topic) or ``lost``.

    A single aggregation over just the ids of all three stages replaces two joins and deduplicates
    ids before the shuffle. In a healthy pipeline the result is small.
    """
    stages = [source, read_events(messages, "event_id"), warehouse]
    source_ids_df, topic_ids_df, warehouse_ids_df = (
        df.filter(has_event_id()).select("event_id", lit(stage).alias("stage"))
        for stage, df in enumerate(stages)
    )
    max_stage_df = (
        source_ids_df.union(topic_ids_df)
        .union(warehouse_ids_df)
        .groupBy("event_id")
        .agg(F.max("stage").alias("stage"))
    )
    status = get(lit([LOST, PENDING, DELIVERED]), col("stage")).alias("delivery")
    return max_stage_df.select("event_id", status).filter(col("delivery") != DELIVERED)


def with_delivery(
    source: DataFrame, warehouse: DataFrame, messages: DataFrame
) -> DataFrame:
    """Add a ``delivery`` status to operational rows: ``untraceable``, ``delivered``, ``pending`` or ``lost``."""
    joined_df = lookup(
        source,
        materialize(undelivered_ids(source, warehouse, messages)),
        ["event_id"],
        "left",
    )
    status = when(has_event_id(), coalesce("delivery", lit(DELIVERED))).otherwise(
        UNTRACEABLE
    )
    return joined_df.withColumn("delivery", status)


def lost_rows(
    source: DataFrame, warehouse: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return the operational rows whose id is neither in the warehouse nor pending in the topic."""
    lost_ids_df = undelivered_ids(source, warehouse, messages).filter(
        col("delivery") == LOST
    )
    return lookup(source, materialize(lost_ids_df), ["event_id"], "left_semi")
