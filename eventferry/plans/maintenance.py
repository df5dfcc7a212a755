"""Warehouse table maintenance: backfill, timestamp repair and compaction.

Readers see the old data until a rewrite is complete and validated. Pause the ingest during a
full-table rewrite, or the rewrite will fail to commit.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from eventferry.functions.record import has_event_id, is_all_null, total
from eventferry.functions.times import (
    MILLISECOND,
    as_instant,
    time_bucket_start,
    utc_date,
)
from eventferry.operators.delivery import lost_rows
from eventferry.operators.joins import lookup
from eventferry.operators.messages import to_warehouse_form
from eventferry.schemas import EVENT_FIELDS, WAREHOUSE_EVENT
from eventferry.scratch import materialize
from eventferry.sources.datasets import read_dataset
from eventferry.sources.tables import DAY_COLUMN, Table
from eventferry.workspace import Workspace


def backfill(table: Table, source: DataFrame, messages: DataFrame) -> DataFrame:
    """Append and return the operational rows missing from both the table and the topic."""
    missing_df = materialize(
        to_warehouse_form(lost_rows(source, table.read(), messages))
    )
    table.append(missing_df)
    return missing_df


def repair_times(table: Table, source: DataFrame) -> DataFrame:
    """Repair null or millisecond-truncated event times and return the table with a ``repaired`` flag.

    Only ids with exactly one distinct timestamp in ``source`` can be repaired. If the table is
    partitioned by day, only the affected partitions are rewritten.
    """
    loads, df = table.loads(), table.read()
    source_times = _lookup_source_times(df, source)
    if not table.is_by_day:
        validate = partial(_validate_row_count, counted=count("*"), expected=df.count())
        written = table.replace(
            _apply_time_repairs(df, source_times), loads_read=loads, check=validate
        )
        return written.withColumnRenamed("_repaired", "repaired")
    days = [
        day
        for (day,) in _apply_time_repairs(df, source_times)
        .filter("_repaired")
        .select(DAY_COLUMN)
        .distinct()
        .collect()
    ]
    partition_filter = coalesce(
        col(DAY_COLUMN).isin([day for day in days if day]), lit(False)
    )
    if None in days:
        partition_filter |= col(DAY_COLUMN).isNull()
    repaired_df = materialize(
        _apply_time_repairs(df.filter(partition_filter), source_times).withColumn(
            DAY_COLUMN, utc_date("event_time")
        )
    )
    _validate_row_count(repaired_df, count("*"), df.filter(partition_filter).count())
    if days:
        table.replace_days(repaired_df.drop("_repaired"), days, loads)
    unchanged_df = df.filter(~partition_filter).withColumn("_repaired", lit(False))
    return unchanged_df.unionByName(repaired_df).withColumnRenamed(
        "_repaired", "repaired"
    )


def _apply_time_repairs(df: DataFrame, source_times: DataFrame) -> DataFrame:
    stored_time = col("event_time")
    source_time = col("true_time")
    is_truncated = (stored_time != source_time) & (
        stored_time == time_bucket_start(source_time, MILLISECOND)
    )
    should_repair = source_time.isNotNull() & (stored_time.isNull() | is_truncated)
    updates = {
        "event_time": when(should_repair, source_time).otherwise(stored_time),
        "_repaired": should_repair,
    }
    return (
        lookup(df, source_times, ["event_id"], "left")
        .withColumns(updates)
        .drop("true_time")
    )


def _lookup_source_times(df: DataFrame, source: DataFrame) -> DataFrame:
    """Return the source timestamp, if unambiguous, for each id with a null or whole-millisecond event time."""
    stored_time = col("event_time")
    candidates = df.filter(
        stored_time.isNull()
        | (stored_time == time_bucket_start(stored_time, MILLISECOND))
    )
    combined_df = candidates.select(
        "event_id", lit(None).alias("time"), lit(True).alias("is_suspect")
    ).union(source.select("event_id", "event_time", lit(False)))
    times_by_id = (
        combined_df.filter(has_event_id())
        .groupBy("event_id")
        .agg(
            F.min("time").alias("time"),
            (F.max("is_suspect") & (F.min("time") == F.max("time"))).alias(
                "is_repairable"
            ),
        )
    )
    return materialize(
        times_by_id.filter("is_repairable").select(
            "event_id", as_instant(col("time")).alias("true_time")
        )
    )


def compact_by_day(table: Table) -> DataFrame:
    """Rewrite the table partitioned by day, deduplicating events and dropping all-null rows.

    Adds the ``event_date`` and ``n_copies`` columns. The ingest can keep appending afterwards: its
    rows are also partitioned by day, and the next compaction counts each as one copy.
    """
    loads = table.loads()
    df = table.read().filter(~is_all_null())
    copy_count = coalesce("n_copies", lit(1)) if "n_copies" in df.columns else lit(1)
    fields = [name for name in df.columns if name not in (DAY_COLUMN, "n_copies")]
    deduplicated_df = df.groupBy(*fields).agg(F.sum(copy_count).alias("n_copies"))

    def prepare_commit(written: DataFrame) -> None:
        _validate_row_count(
            written,
            counted=total("n_copies"),
            expected=df.agg(total(copy_count)).first()[0],
        )
        table.widen("n_copies bigint")

    table.replace(deduplicated_df, loads_read=loads, by_day=True, check=prepare_commit)
    return table.read().select(*fields, DAY_COLUMN, "n_copies")


def _validate_row_count(written: DataFrame, counted: Column, expected: int) -> None:
    actual = written.agg(counted).first()[0]
    if actual != expected:
        raise RuntimeError(
            f"the rewrite accounts for {actual} of {expected} rows; the table is unchanged"
        )


def backfill_lost_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the warehouse with operational rows that were never forwarded, and return them."""
    source = read_dataset(spark, data_dir, "source_events")
    return backfill(
        _create_working_copy(spark, data_dir),
        source,
        read_dataset(spark, data_dir, "topic_messages"),
    )


def repair_warehouse_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the warehouse's null or truncated event times from the operational table."""
    table = Workspace(spark).table("events", WAREHOUSE_EVENT).ensure()
    table.replace(read_dataset(spark, data_dir, "warehouse_events"), by_day=True)
    return repair_times(table, read_dataset(spark, data_dir, "source_events")).select(
        *EVENT_FIELDS, "repaired"
    )


def compact_warehouse_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the warehouse table into daily partitions, dropping duplicates and all-null rows."""
    return compact_by_day(_create_working_copy(spark, data_dir))


def _create_working_copy(spark: SparkSession, data_dir: str) -> Table:
    table = Workspace(spark).table("events", WAREHOUSE_EVENT)
    return table.seed(read_dataset(spark, data_dir, "warehouse_events"))
