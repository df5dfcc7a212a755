"""A day-partitioned replica of the operational table, refreshed by overwriting only the changed partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from eventferry.functions.record import total
from eventferry.operators.changes import apply_changes, get_latest_changes
from eventferry.schemas import SOURCE_ROW
from eventferry.scratch import materialize
from eventferry.sources.datasets import read_dataset
from eventferry.sources.day_tables import DayTable, day_key
from eventferry.workspace import Workspace


def create_day_copy(name: str, snapshot: DataFrame) -> DayTable:
    """Open the replica, initializing it from ``snapshot`` if it has never been written."""
    replica = DayTable(snapshot.sparkSession, name, SOURCE_ROW).ensure()
    if replica.root.current_generation() is None:
        replica.replace_days(_with_day_key(snapshot))
    return replica


def refresh_day_copy(replica: DayTable, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` and report each day partition's row counts before and after, and whether it was rewritten.

    A row that moves between days rewrites both partitions. Changes with no net effect rewrite nothing.
    """
    latest_changes = materialize(_with_day_key(get_latest_changes(changes)))
    changed_days = materialize(
        _row_deltas_by_changed_day(replica.read(), latest_changes)
    )
    days = [row.day_key for row in changed_days.select("day_key").collect()]
    if days:
        partition_filter = col("day_key").isin(days)
        replica.replace_days(
            apply_changes(replica.read(), latest_changes).filter(partition_filter), days
        )

    daily_totals = (
        replica.read()
        .groupBy("day_key")
        .agg(
            count("*").alias("n_after"), total("item_quantity").alias("quantity_after")
        )
    )
    report = daily_totals.join(changed_days, "day_key", "full").fillna(
        0, ["n_after", "quantity_after"]
    )
    return report.select(
        "day_key",
        (col("n_after") - coalesce("growth", lit(0))).alias("n_before"),
        "n_after",
        "quantity_after",
        col("growth").isNotNull().alias("rewritten"),
    )


def _with_day_key(df: DataFrame) -> DataFrame:
    return df.withColumn("day_key", day_key(col("event_time").cast("date")))


def _row_deltas_by_changed_day(
    existing: DataFrame, latest_changes: DataFrame
) -> DataFrame:
    """Return the days whose contents change, each with its net change in row count (``growth``)."""
    old_rows = existing.join(latest_changes, "row_seq", "left_semi").withColumn(
        "growth", lit(-1)
    )
    new_rows = latest_changes.filter(~col("is_deleted")).select(
        *existing.columns, lit(1).alias("growth")
    )
    deltas = (
        old_rows.unionByName(new_rows)
        .groupBy(*existing.columns)
        .agg(F.sum("growth").alias("growth"))
    )
    return (
        deltas.filter(col("growth") != 0)
        .groupBy("day_key")
        .agg(F.sum("growth").alias("growth"))
    )


def rebuild_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the operational table by day, apply the change feed, and report which partitions were rewritten."""
    snapshot = read_dataset(spark, data_dir, "source_events")
    replica = create_day_copy(Workspace(spark).name("events_by_day"), snapshot)
    return refresh_day_copy(replica, read_dataset(spark, data_dir, "source_changes"))
