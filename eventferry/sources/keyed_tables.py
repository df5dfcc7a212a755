"""Merge-on-read tables that support upserts and deletes by key.

Parquet has no MERGE, and rewriting a large table for every micro-batch does not scale. Instead, a
merge appends only the changed rows to a log table, and reads return the latest row per key. Once
the changes reach a set fraction of the base size, they are compacted into the base.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, IntegerType, StructType

from eventferry.operators.joins import lookup, matching, not_matching
from eventferry.operators.keys import latest_per_key
from eventferry.schemas import as_schema, columns, joined
from eventferry.sources.tables import REWRITE_LOAD, SEED_LOAD, Table

_METADATA_SCHEMA = columns(is_deleted=BooleanType(), merge_no=IntegerType())
_COMPACTION_THRESHOLD = 0.2
_MERGE_PREFIX = "merge-"


class KeyedTable:
    """A table of the latest row per ``keys``, exposed to SQL as the view ``name`` over ``name_log``.

    For rows with the same key, the highest ``version`` takes precedence regardless of merge order;
    without version columns, the latest merge does. Key comparison is null-safe. Files are sorted
    by ``cluster_by`` to enable data skipping on that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        version: Sequence[str] = (),
        cluster_by: str | None = None,
        fold_every: int = 32,
    ):
        self.spark = spark
        self.name = name
        self.schema = as_schema(schema)
        self.keys = list(keys)
        self.version = list(version)
        self.cluster_by = cluster_by
        self.fold_every = fold_every
        self._log = Table(spark, f"{name}_log", joined(self.schema, _METADATA_SCHEMA))

    def ensure(self) -> Self:
        self._log.ensure()
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.name} AS {self._view()}")
        return self

    def seed(self, df: DataFrame) -> Self:
        """Load a new table's initial rows. Duplicate keys are allowed, and merged rows always take precedence."""
        null_versions = {column: lit(None) for column in self.version}
        self.ensure()._log.seed(
            df.withColumns(
                {**null_versions, "is_deleted": lit(False), "merge_no": lit(0)}
            )
        )
        return self

    def merge(self, changes_df: DataFrame, load_id: str | None = None) -> bool:
        """Upsert changes idempotently per ``load_id`` and return whether they were applied.

        Expects at most one change per key. A row whose optional ``is_deleted`` column is true deletes its key.
        """
        load_id = _MERGE_PREFIX + (load_id or uuid.uuid4().hex)
        if self._log.has_load(load_id):
            return False
        self._fold_if_due()
        if "is_deleted" not in changes_df.columns:
            changes_df = changes_df.withColumn("is_deleted", lit(False))
        if self.cluster_by:
            changes_df = changes_df.sortWithinPartitions(self.cluster_by)
        return self._log.append(
            changes_df.withColumn("merge_no", lit(self._log.folder.count() + 1)),
            load_id,
        )

    def is_new(self) -> bool:
        """Return whether the table has no seed or merge loads yet."""
        return not self._log.folder.count()

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the current rows, excluding tombstones. See :meth:`entries` for ``prefilter``."""
        return (
            self.entries(prefilter)
            .filter(~col("is_deleted"))
            .select(*self.schema.names)
        )

    def entries(
        self, prefilter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the latest log entry per key with its ``is_deleted`` flag, including tombstones.

        ``prefilter`` is applied before deduplication, so looking up a few keys shuffles only their
        entries. If it keeps an entry, it must also keep all newer entries for that key.
        """

        def scan(load_ids: list[str]) -> DataFrame:
            df = self._log.read_loads(load_ids)
            return prefilter(df) if prefilter and load_ids else df

        base_loads, n_merges = self._loads()
        if not n_merges:
            return scan(base_loads)
        base_df = scan(base_loads)
        changes_df = scan([f"{_MERGE_PREFIX}*"])
        base_has_versions = bool(self.version) and REWRITE_LOAD in base_loads
        latest_df = (
            changes_df.unionByName(matching(base_df, changes_df, self.keys))
            if base_has_versions
            else changes_df
        )
        if base_has_versions or n_merges > 1:
            latest_df = latest_per_key(
                latest_df, self.keys, [*self.version, "merge_no"]
            )
        if not base_loads:
            return latest_df
        if prefilter:
            return not_matching(base_df, changes_df, self.keys).unionByName(latest_df)
        changed_keys_df = changes_df.select(*self.keys)
        return lookup(
            base_df, changed_keys_df, self.keys, "left_anti", nulls_match=True
        ).unionByName(latest_df)

    def fold(self) -> None:
        """Compact the log to its latest entries. Versioned tables keep tombstones to suppress stale changes."""
        loads = self._log.loads()
        entries_df = self.entries()
        if not self.version:
            entries_df = entries_df.filter(~col("is_deleted"))
        if self.cluster_by:
            entries_df = entries_df.orderBy(self.cluster_by)
        self._log.replace(entries_df.withColumn("merge_no", lit(0)), loads_read=loads)

    def _fold_if_due(self) -> None:
        base_loads, n_merges = self._loads()
        if not n_merges or n_merges % self.fold_every:
            return
        folder = self._log.folder
        base_bytes = sum((folder / load_id).size_in_bytes() for load_id in base_loads)
        if folder.size_in_bytes() - base_bytes >= _COMPACTION_THRESHOLD * base_bytes:
            self.fold()

    def _loads(self) -> tuple[list[str], int]:
        """Return the base load IDs and the number of subsequent merges, without fetching the merge IDs."""
        folder = self._log.folder
        return [
            load for load in (SEED_LOAD, REWRITE_LOAD) if (folder / load).exists()
        ], folder.count(f"{_MERGE_PREFIX}*")

    def _view(self) -> str:
        """Build the view SQL: unchanged base rows plus the latest entry for each changed key.

        Rows whose key columns are all null bypass the joins.
        """
        log_table = self._log.name
        select_list = ", ".join(self.schema.names)
        keys = ", ".join(self.keys)
        null_key = " AND ".join(f"{key} IS NULL" for key in self.keys)
        join_condition = " AND ".join(
            f"entry.{key} <=> changed.{key}" for key in self.keys
        )
        return f"""
            WITH changed AS (SELECT {keys} FROM {log_table} WHERE merge_no > 0),
                keyed AS (SELECT * FROM {log_table} WHERE NOT ({null_key})),
                keyless AS (
                    SELECT *, EXISTS (SELECT 1 FROM changed WHERE {null_key}) AS is_changed FROM {log_table} WHERE {null_key}
                ),
                rivals AS (
                    SELECT * FROM keyed entry SEMI JOIN changed ON {join_condition}
                    UNION ALL SELECT * EXCEPT (is_changed) FROM keyless WHERE is_changed
                )
            SELECT {select_list} FROM (
                SELECT * FROM keyed entry ANTI JOIN changed ON {join_condition} WHERE merge_no = 0
                UNION ALL SELECT * EXCEPT (is_changed) FROM keyless WHERE NOT is_changed
                UNION ALL SELECT newest.* FROM (
                    SELECT max_by(struct(*), struct({", ".join([*self.version, "merge_no"])})) AS newest
                    FROM rivals GROUP BY {keys}
                )
            ) WHERE NOT is_deleted
        """
