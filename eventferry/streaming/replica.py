"""Change data capture (CDC) jobs that apply inserts, updates and deletes to a replica and to aggregate totals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from eventferry.functions.record import (
    SOURCE_PURCHASE,
    activity_aggregates,
    activity_merge_aggregates,
)
from eventferry.operators.changes import get_latest_changes
from eventferry.operators.joins import matching
from eventferry.operators.messages import to_warehouse_form
from eventferry.operators.ranges import within_ranges_of
from eventferry.schemas import SOURCE_ROW, columns, joined, warehouse_schema
from eventferry.scratch import cached
from eventferry.sources.datasets import read_dataset, stream_dataset
from eventferry.sources.keyed_tables import KeyedTable
from eventferry.streaming.runs import StreamRun
from eventferry.workspace import Workspace

_GROUP_KEYS = ["event_date", "category"]
_AGGREGATE_INPUT_COLUMNS = [*_GROUP_KEYS, "event_name", "item_quantity"]


def replica_table(spark: SparkSession, name: str) -> KeyedTable:
    """Return a warehouse-schema replica table. Versioned tombstones stop stale changes from restoring deleted rows."""
    schema = joined(warehouse_schema(SOURCE_ROW), columns(change_id=LongType()))
    return KeyedTable(spark, name, schema, keys=["row_seq"], version=["change_id"])


def start_replica(
    snapshot: DataFrame, changes: DataFrame, replica: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Seed a new replica from ``snapshot``, then merge the stream of subsequent changes."""
    replica.seed(to_warehouse_form(snapshot))

    def apply_changes(batch: DataFrame, load_id: str) -> None:
        replica.merge(to_warehouse_form(get_latest_changes(batch)), load_id)

    return run.write_batches(changes, apply_changes)


def totals_table(spark: SparkSession, name: str) -> KeyedTable:
    schema = "event_date date, category string, n_events bigint, n_purchases bigint, units bigint"
    return KeyedTable(spark, name, schema, keys=_GROUP_KEYS)


def start_totals(
    snapshot: DataFrame, changes: DataFrame, totals: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Incrementally maintain daily category totals for the operational table.

    The change feed has no before images, so a state table stores each row's last aggregated values.
    Each batch subtracts the old contributions of the changed rows and adds their new ones.
    """
    schema = "row_seq bigint, change_id bigint, event_date date, category string, event_name string, item_quantity int"
    state_table = KeyedTable(
        totals.spark,
        f"{totals.name}_rows",
        schema,
        ["row_seq"],
        ["change_id"],
        "row_seq",
    )
    state_table.seed(_with_event_date(snapshot))
    totals.seed(
        _weighted_totals(_with_event_date(snapshot).withColumn("weight", lit(1)))
    )

    def apply_changes(batch: DataFrame, load_id: str) -> None:
        with cached(get_latest_changes(batch)) as latest_changes:
            range_filter = within_ranges_of(latest_changes, "row_seq")
            before_images = state_table.entries(
                lambda df: matching(
                    df.filter(range_filter), latest_changes, ["row_seq"]
                )
            )
            with cached(
                _weighted_totals(_weighted_deltas(latest_changes, before_images))
            ) as deltas:
                current = totals.read(lambda df: matching(df, deltas, _GROUP_KEYS))
                updated = (
                    deltas.unionByName(current)
                    .groupBy(*_GROUP_KEYS)
                    .agg(*activity_merge_aggregates())
                )
                # Merge the totals first: the deltas cannot be recomputed once the state table is updated.
                totals.merge(
                    updated.withColumn("is_deleted", col("n_events") == 0), load_id
                )
            state_table.merge(latest_changes, load_id)

    return run.write_batches(
        _with_event_date(changes).select(
            "row_seq", "change_id", "change_type", *_AGGREGATE_INPUT_COLUMNS
        ),
        apply_changes,
    )


def _with_event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", col("event_time").cast("date"))


def _weighted_totals(df: DataFrame) -> DataFrame:
    dated_rows = df.filter(col("event_date").isNotNull())
    return dated_rows.groupBy(*_GROUP_KEYS).agg(
        *activity_aggregates(SOURCE_PURCHASE, col("weight"))
    )


def _weighted_deltas(latest_changes: DataFrame, before_images: DataFrame) -> DataFrame:
    """Return the before image (weight -1) and after image (weight 1) of each change newer than the stored row."""

    def build_image(weight: int) -> Column:
        return when(
            ~col("is_deleted"),
            struct(*_AGGREGATE_INPUT_COLUMNS, lit(weight).alias("weight")),
        )

    old_rows = before_images.select(
        "row_seq",
        col("change_id").alias("counted_change"),
        build_image(-1).alias("old"),
    )
    pairs = latest_changes.select(
        "row_seq", "change_id", build_image(1).alias("new")
    ).join(old_rows, "row_seq", "left")
    is_newer = col("counted_change").isNull() | (
        col("change_id") > col("counted_change")
    )
    return pairs.filter(is_newer).select(inline(array_compact(array("old", "new"))))


def apply_changes_to_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring a replica of the operational table up to date with its change feed."""
    workspace = Workspace(spark)
    replica = replica_table(spark, workspace.name("replica"))
    snapshot = read_dataset(spark, data_dir, "source_events")
    changes = stream_dataset(spark, data_dir, "source_changes")
    start_replica(snapshot, changes, replica, workspace.run()).awaitTermination()
    return replica.read().drop("change_id")


def maintain_totals_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed's inserts, updates and deletes to the daily category totals."""
    workspace = Workspace(spark)
    totals = totals_table(spark, workspace.name("daily_totals"))
    snapshot = read_dataset(spark, data_dir, "source_events")
    changes = stream_dataset(spark, data_dir, "source_changes")
    start_totals(snapshot, changes, totals, workspace.run()).awaitTermination()
    return totals.read()
