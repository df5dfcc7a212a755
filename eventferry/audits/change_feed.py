"""Audit the change feed for changes that cursor polling or insert-only capture would miss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, struct

from eventferry.functions.times import utc_date
from eventferry.operators.changes import (
    BEFORE_ANY_CHANGE,
    DELETE,
    INSERT,
    UPDATE,
    inserted_rows,
)
from eventferry.operators.keys import is_hot_key
from eventferry.operators.running import max_before, with_running_aggregates
from eventferry.schemas import EVENT_FIELDS
from eventferry.scratch import materialize
from eventferry.sources.datasets import read_dataset, read_datasets


def late_commits(changes: DataFrame) -> DataFrame:
    """Return inserts that follow one with a higher ``row_seq`` in the feed, with the lag in ``behind``.

    A cursor poll between the two commits would skip the row permanently, unless ``hold_back`` is at least that lag.
    """
    inserts = inserted_rows(changes).select("change_id", "row_seq", "committed_at")
    with_cursor = with_running_aggregates(
        inserts, [], col("change_id"), {"cursor": max_before(col("row_seq"))}
    )
    late_inserts = with_cursor.filter(col("cursor") > col("row_seq"))
    return late_inserts.select(
        *inserts.columns, (col("cursor") - col("row_seq")).alias("behind")
    )


def unrelayed_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Count deletes and updates per commit date, including how many updates changed each field."""
    valid_changes = changes.filter(col("change_type").isin(INSERT, UPDATE, DELETE))
    baseline = materialize(
        snapshot.join(
            valid_changes.select("row_seq").distinct(), "row_seq", "left_semi"
        )
    )
    history = valid_changes.unionByName(
        baseline.withColumn("change_id", lit(BEFORE_ANY_CHANGE)),
        allowMissingColumns=True,
    )
    aggregates = {"previous": max_before(struct("change_id", *EVENT_FIELDS))}
    with_previous = with_running_aggregates(
        history,
        ["row_seq"],
        col("change_id"),
        aggregates,
        is_hot=is_hot_key(valid_changes, ["row_seq"]),
    )

    change_type = col("change_type")
    field_counts = [
        count_if(
            (change_type == UPDATE) & ~col(field).eqNullSafe(col("previous")[field])
        ).alias(f"n_{field}")
        for field in EVENT_FIELDS
    ]
    by_day = with_previous.filter(change_type.isin(UPDATE, DELETE)).groupBy(
        utc_date("committed_at").alias("commit_date")
    )
    return by_day.agg(
        count_if(change_type == DELETE).alias("n_deletes"),
        count_if(change_type == UPDATE).alias("n_updates"),
        *field_counts,
    )


def find_late_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inserts committed out of cursor order, to help tune a polling relay's ``hold_back``."""
    return late_commits(read_dataset(spark, data_dir, "source_changes"))


def report_unrelayed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift between an insert-only warehouse and the operational table, by day and field."""
    return unrelayed_changes(
        *read_datasets(spark, data_dir, "source_events", "source_changes")
    )
