"""Change data capture (CDC) for the operational table. Inserts and updates carry the full new row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eventferry.operators.keys import latest_per_key

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"
# Sentinel change id that sorts a row's initial state before all of its changes.
BEFORE_ANY_CHANGE = -(2**63)


def inserted_rows(changes: DataFrame) -> DataFrame:
    """Return only the inserts, ignoring updates and deletes as an insert trigger would."""
    return changes.filter(col("change_type") == INSERT)


def normalize_changes(changes: DataFrame) -> DataFrame:
    """Keep inserts, updates and deletes, replacing ``change_type`` with an ``is_deleted`` flag."""
    valid_df = changes.filter(col("change_type").isin(INSERT, UPDATE, DELETE))
    return valid_df.withColumn("is_deleted", col("change_type") == DELETE).drop(
        "change_type"
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each ``row_seq``."""
    return latest_per_key(normalize_changes(changes), ["row_seq"], ["change_id"])


def apply_changes(snapshot: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from :func:`get_latest_changes` to ``snapshot``."""
    unchanged_df = snapshot.join(
        latest_changes.select("row_seq"), "row_seq", "left_anti"
    )
    return unchanged_df.unionByName(
        latest_changes.filter(~col("is_deleted")).select(*snapshot.columns)
    )
