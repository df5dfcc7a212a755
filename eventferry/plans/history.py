"""SCD Type 2 history of the operational table, for audits and point-in-time queries."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import BooleanType, IntegerType, LongType, TimestampType

from eventferry.operators.changes import BEFORE_ANY_CHANGE, normalize_changes
from eventferry.operators.joins import lookup, matching
from eventferry.operators.keys import is_hot_key, latest_per_key
from eventferry.operators.ranges import within_ranges_of
from eventferry.operators.running import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from eventferry.schemas import EVENT, EVENT_FIELDS, columns, joined
from eventferry.scratch import materialize
from eventferry.sources.datasets import read_dataset
from eventferry.sources.keyed_tables import KeyedTable
from eventferry.sources.tables import Table
from eventferry.workspace import Workspace

RESTORE_TIMESTAMP = datetime(2024, 3, 14, 12, tzinfo=UTC)
ROW_VERSION = joined(
    columns(
        row_seq=LongType(),
        version_no=IntegerType(),
        valid_from=TimestampType(),
        valid_to=TimestampType(),
        is_current=BooleanType(),
    ),
    EVENT,
)


def history_table(spark: SparkSession, name: str) -> KeyedTable:
    """Return the table of row versions, each with the ``change_id`` that last opened or closed it."""
    schema = joined(ROW_VERSION, columns(change_id=LongType()))
    return KeyedTable(
        spark, name, schema, keys=["row_seq", "version_no"], cluster_by="row_seq"
    )


def seed_history(history: KeyedTable, snapshot: DataFrame) -> None:
    """Initialize the history with each row of ``snapshot`` as version 1, with a null (unknown) ``valid_from``."""
    null_columns = dict.fromkeys(["valid_from", "valid_to", "change_id"], lit(None))
    history.seed(
        snapshot.withColumns(
            {"version_no": lit(1), "is_current": lit(True), **null_columns}
        )
    )


def record_changes(history: KeyedTable, changes: DataFrame) -> None:
    """Merge ``changes`` into the history, closing and opening versions. Only affected rows are shuffled.

    Changes at or below a row's last recorded ``change_id`` are ignored, which makes the merge
    idempotent. It also means that a row's changes must be applied in order across calls.
    """
    changes = normalize_changes(changes)
    changed_keys = changes.select("row_seq").distinct()
    range_filter = within_ranges_of(changes, "row_seq")
    stored_versions = history.read(
        lambda df: matching(df.filter(range_filter), changed_keys, ["row_seq"])
    )
    latest_versions = materialize(
        latest_per_key(stored_versions, ["row_seq"], ["version_no"])
    )
    is_hot = is_hot_key(changes, ["row_seq"])
    history.merge(
        _build_versions(
            materialize(_state_transitions(latest_versions, changes, is_hot)), is_hot
        )
    )


def _state_transitions(
    latest_versions: DataFrame, changes: DataFrame, is_hot: Column
) -> DataFrame:
    """Return each row's stored state and the new changes that alter it. ``state`` is null for a deleted row."""
    event_struct = struct(*EVENT_FIELDS)
    last_change_ids = latest_versions.select(
        "row_seq", col("change_id").alias("recorded")
    )
    is_unrecorded = col("recorded").isNull() | (col("change_id") > col("recorded"))
    new_changes = lookup(changes, last_change_ids, ["row_seq"], "left").filter(
        is_unrecorded
    )
    timeline = latest_versions.select(
        "row_seq",
        lit(BEFORE_ANY_CHANGE).alias("change_id"),
        col("valid_from").alias("committed_at"),
        when(col("is_current"), event_struct).alias("state"),
        col("version_no").alias("stored_version"),
    ).unionByName(
        new_changes.select(
            "row_seq",
            "change_id",
            "committed_at",
            when(~col("is_deleted"), event_struct).alias("state"),
        ),
        allowMissingColumns=True,
    )
    aggregates = {"previous": max_before(struct("change_id", "state"))}
    with_previous = with_running_aggregates(
        timeline, ["row_seq"], col("change_id"), aggregates, is_hot=is_hot
    )
    state_changed = ~col("state").eqNullSafe(col("previous.state"))
    return with_previous.filter(_is_stored() | state_changed).drop("previous")


def _build_versions(transitions: DataFrame, is_hot: Column) -> DataFrame:
    """Build one version per non-null state, valid until the next transition. Omit stored versions that stay open."""
    version_increment = coalesce("stored_version", col("state").isNotNull().cast("int"))
    aggregates = {
        "opened_before": sum_before(version_increment),
        "following": min_after(struct("change_id", "committed_at")),
    }
    with_next = with_running_aggregates(
        transitions, ["row_seq"], col("change_id"), aggregates, is_hot=is_hot
    )
    is_current = col("following").isNull()
    return with_next.filter(
        col("state").isNotNull() & ~(_is_stored() & is_current)
    ).select(
        "row_seq",
        (coalesce("opened_before", lit(0)) + version_increment).alias("version_no"),
        col("committed_at").alias("valid_from"),
        col("following.committed_at").alias("valid_to"),
        is_current.alias("is_current"),
        "state.*",
        coalesce("following.change_id", "change_id").alias("change_id"),
    )


def _is_stored() -> Column:
    return col("stored_version").isNotNull()


def as_of(versions: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the operational table as of ``timestamp`` by filtering the history, without replaying changes.

    Out-of-order commit times can make a row's validity intervals overlap; the latest valid version is used.
    """
    has_started = col("valid_from").isNull() | (col("valid_from") <= lit(timestamp))
    has_ended = col("valid_to").isNotNull() & (col("valid_to") <= lit(timestamp))
    valid_versions = versions.filter(has_started & ~has_ended).select(
        "row_seq", "version_no", *EVENT_FIELDS
    )
    return latest_per_key(valid_versions, ["row_seq"], ["version_no"])


def restore(history: KeyedTable, timestamp: datetime, target_name: str) -> DataFrame:
    """Overwrite the table ``target_name`` with the :func:`as_of` snapshot at ``timestamp`` and return its rows."""
    snapshot = as_of(history.read(), timestamp)
    return Table(history.spark, target_name, snapshot.schema).ensure().replace(snapshot)


def build_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of the operational table from its snapshot and change feed."""
    return _build_history(Workspace(spark), data_dir).read().drop("change_id")


def restore_table_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the operational table from its history as of 2024-03-14 12:00 UTC."""
    workspace = Workspace(spark)
    return restore(
        _build_history(workspace, data_dir),
        RESTORE_TIMESTAMP,
        workspace.name("restored"),
    )


def _build_history(workspace: Workspace, data_dir: str) -> KeyedTable:
    history = history_table(workspace.spark, workspace.name("row_history"))
    seed_history(history, read_dataset(workspace.spark, data_dir, "source_events"))
    record_changes(history, read_dataset(workspace.spark, data_dir, "source_changes"))
    return history
