"""Derive a change feed by diffing two full snapshots, so a reloaded table can be replicated incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when

from eventferry.operators.changes import DELETE, INSERT, UPDATE
from eventferry.operators.inspection import fingerprint
from eventferry.sources.tables import Table


def snapshot_changes(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return one change record per row that differs between the snapshots. ``key`` must be unique in each.

    Each record has the ``change_type``, the comma-separated ``changed_fields`` (updates only) and
    the new field values (null for deletes). Comparisons are null-safe.
    """
    fields = [name for name in old_df.columns if name != key]
    before, after = col("before"), col("after")
    snapshots = (
        df.select(key, struct(*fields).alias(alias))
        for df, alias in ((old_df, "before"), (new_df, "after"))
    )
    diff_df = (
        next(snapshots)
        .join(next(snapshots), key, "full")
        .filter(~before.eqNullSafe(after))
    )
    change_type = (
        when(before.isNull(), INSERT).when(after.isNull(), DELETE).otherwise(UPDATE)
    )
    changed_names = concat_ws(
        ",", *(when(~before[name].eqNullSafe(after[name]), name) for name in fields)
    )
    changed_fields = when(change_type == UPDATE, changed_names).alias("changed_fields")
    return diff_df.select(
        key, change_type.alias("change_type"), changed_fields, "after.*"
    )


def record_snapshot_changes(
    old_df: DataFrame,
    new_df: DataFrame,
    key: str,
    table_name: str,
    load_id: str | None = None,
) -> Table:
    """Append :func:`snapshot_changes` to a table, once per ``load_id``, and return the table.

    The default id is built from the fingerprints of both snapshots, so reruns are idempotent.
    Pass an explicit id, such as a date, if the same pair of snapshots can occur more than once.
    """
    changes = snapshot_changes(old_df, new_df, key)
    table = Table(old_df.sparkSession, table_name, changes.schema).ensure()
    table.append(
        changes, load_id or f"from-{fingerprint(old_df)}-to-{fingerprint(new_df)}"
    )
    return table
