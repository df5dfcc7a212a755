"""Parquet catalog tables with exactly-once appends and atomic rewrites.

    <namespace location>/<table>/generation-00000001/<load id>/part-*.parquet

An append adds one load directory, named by the caller so that retries are idempotent. A rewrite writes
a new generation and then points the catalog at it. Spark's streaming file sink is unsuitable here:
it hides rows added by any other writer, such as a backfill or an earlier loader.

In a table partitioned by day, every load has a directory per ``event_date``. This enables partition
pruning on date filters and allows individual days to be overwritten.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import cached_property
from typing import Protocol, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract
from pyspark.sql.types import StructType

from eventferry.functions.times import utc_date
from eventferry.jvm import invalidate_file_listing
from eventferry.schemas import as_schema, joined
from eventferry.sources.folders import (
    GENERATION_PREFIX,
    VISIBLE_GLOB,
    Folder,
    RollingFolder,
)
from eventferry.sources.topics import with_batch_limit

SEED_LOAD = "seed"
REWRITE_LOAD = "rewrite"
DAY_COLUMN = "event_date"
_FOLDER_KEY = "period"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BY_DAY = "_by_day"
_NEW_DAYS = "_new_days"
_OLD_DAYS_FILE = "_old_days.json"


class Sink(Protocol):
    """Interface for a table that a job appends to."""

    def ensure(self) -> Self: ...

    def append(self, rows: DataFrame, load_id: str | None = None) -> bool: ...


def ensure_namespace(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a namespace unless it exists; by default under ``spark.sql.warehouse.dir``."""
    location_clause = f"LOCATION {sql_string_literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {validate_name(name)} {location_clause}")


def table_root(spark: SparkSession, name: str) -> Folder:
    """Return the root directory of ``[catalog.]namespace.table``, creating the namespace if missing."""
    namespace, _, table = validate_name(name).rpartition(".")
    namespace = namespace or spark.catalog.currentDatabase()
    ensure_namespace(spark, namespace)
    return (
        Folder(spark, unquote(spark.catalog.getDatabase(namespace).locationUri))
        / table.lower()
    )


def validate_name(name: str) -> str:
    """Return ``name``, or raise if it is unsafe to use unescaped in SQL or in a path."""
    if not re.fullmatch(r"\w+(\.\w+){0,2}", name, re.ASCII):
        raise ValueError(f"{name!r} is not a plain table or namespace name")
    return name


def sql_string_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column_ddl(schema: StructType) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognises as an empty relation."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def conform(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` by name and cast them to its types."""
    return rows.select(*(col(field.name).cast(field.dataType) for field in schema))


def _write(rows: DataFrame, folder: Folder, folders_by: Column | None = None) -> None:
    if folders_by is None:
        rows.write.parquet(folder.path)
    else:
        rows.withColumn(_FOLDER_KEY, folders_by).write.partitionBy(_FOLDER_KEY).parquet(
            folder.path
        )


def _write_day_partitions(rows: DataFrame, folder: Folder) -> None:
    # Rebalancing coalesces a small date partition into one file and splits a skewed one across tasks.
    rows.withColumn(DAY_COLUMN, utc_date("event_time")).hint(
        "rebalance", DAY_COLUMN
    ).write.partitionBy(DAY_COLUMN).parquet(folder.path)


def _file_listing_options(by_day: bool) -> dict[str, str]:
    """Return reader options that list the files of all loads, with partition discovery if ``by_day``."""
    return {
        "recursiveFileLookup": str(not by_day).lower(),
        "ignoreInvalidPartitionPaths": "true",
    }


def _options_to_sql(options: dict[str, str]) -> str:
    return ", ".join(
        f"{sql_string_literal(name)} = {sql_string_literal(value)}"
        for name, value in options.items()
    )


class Table:
    """An append-only table with at least the columns of ``schema``."""

    def __init__(self, spark: SparkSession, name: str, schema: StructType | str):
        self.spark = spark
        self.name = validate_name(name)
        self.schema = as_schema(schema)

    @cached_property
    def root(self) -> Folder:
        return table_root(self.spark, self.name)

    @property
    def folder(self) -> Folder:
        """The directory of the current generation."""
        generation = self.root.current_generation()
        if generation is None:
            raise LookupError(f"table {self.name} has not been created")
        return generation

    @property
    def is_by_day(self) -> bool:
        return (self.folder / _BY_DAY).exists()

    def ensure(self) -> Self:
        """Create the namespace and the table if they are missing. Existing rows are kept."""
        if generation := self.root.current_generation():
            self._switch_days(generation)
        if not self.spark.catalog.tableExists(self.name):
            self._register(generation or self.root.add_generation(Folder.create))
            return self
        self._refuse_foreign_table()
        stored_schema = self._stored_schema()
        if missing_fields := self._absent_from(stored_schema):
            raise ValueError(
                f"table {self.name} lacks the columns {missing_fields.names}; widen it first"
            )
        self._point_at(self.folder)
        return self

    def open(self) -> Self:
        """Like :meth:`ensure`, but raise if the table is missing, so a typo does not create an empty table."""
        if self.root.current_generation() is None:
            raise LookupError(f"there is no table {self.name} in {self.root.path}")
        return self.ensure()

    def reset(self) -> Self:
        """Drop the table and recreate it empty."""
        if self.spark.catalog.tableExists(self.name):
            self._refuse_foreign_table()
            self.spark.sql(f"DROP TABLE {self.name}")
        self._register(self.root.add_generation(Folder.create))
        return self

    def widen(self, extra_columns: StructType | str) -> Table:
        """Add nullable columns and return the table with the evolved schema. Idempotent; rewrites no data."""
        new_fields = StructType(
            [
                field
                for field in as_schema(extra_columns)
                if field.name not in self.schema.names
            ]
        )
        evolved_table = Table(self.spark, self.name, joined(self.schema, new_fields))
        if missing_fields := evolved_table._absent_from(self._stored_schema()):
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({column_ddl(missing_fields)})"
            )
        return evolved_table

    def rolling(self, keep: int = 10) -> Table:
        """Return a handle that retains only the last ``keep`` rewrites, for streams that overwrite on every batch."""
        table = Table(self.spark, self.name, self.schema)
        table.root = RollingFolder(self.spark, self.root.path, keep)
        return table

    def append(
        self,
        rows: DataFrame,
        load_id: str | None = None,
        *,
        folders_by: Column | None = None,
    ) -> bool:
        """Append ``rows`` atomically unless ``load_id`` is already committed. Return whether they were written.

        ``folders_by`` partitions the load, so that :meth:`read_folders` can read selected partitions.
        """
        if load_id is not None and self.has_load(load_id):
            return False
        return self._add_load(rows, load_id or uuid.uuid4().hex, folders_by)

    def seed(self, rows: DataFrame) -> Self:
        """Write ``rows`` as the initial load, unless the table has already been loaded."""
        if not self.ensure().folder.count():
            self._add_load(rows, SEED_LOAD)
        return self

    def replace(
        self,
        rows: DataFrame,
        *,
        loads_read: Sequence[str] | None = None,
        by_day: bool = False,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Atomically overwrite the table with ``rows`` and return them as stored.

        If ``rows`` derives from this table, pass its :meth:`loads` from before the read as ``loads_read``;
        the overwrite then fails on a concurrent append. ``check`` receives the written rows and may raise
        to abort the commit. Columns whose names start with an underscore are stored and returned, but
        never added to the table schema. With ``by_day``, the table becomes partitioned by the UTC date
        of ``event_time``.
        """

        def write(staging_dir: Folder) -> None:
            (_write_day_partitions if by_day else _write)(
                rows, staging_dir / REWRITE_LOAD
            )
            if check:
                check(self._scan(rows.schema, staging_dir))
            if loads_read is not None and self.loads() != list(loads_read):
                raise RuntimeError(
                    f"rows were appended to {self.name} during its rewrite; pause its writers"
                )
            if by_day:
                (staging_dir / _BY_DAY).write_json(True)
                self.widen(f"{DAY_COLUMN} date")

        generation = self.root.add_generation(write)
        self._point_at(generation)
        return self._scan(rows.schema, generation)

    def replace_days(
        self, rows: DataFrame, days: Collection[date | None], loads_read: Sequence[str]
    ) -> None:
        """Replace the ``days`` partitions of the loads in ``loads_read`` with ``rows``. Other files are untouched.

        The new partitions are fully staged before any old one is moved out. If the job stops in
        between, the next :meth:`read` or :meth:`ensure` completes the swap. A DataFrame created
        before the swap can afterwards read only the unaffected partitions.
        """
        if not self.ensure().is_by_day:
            raise ValueError(f"table {self.name} is not filed by day; compact it first")
        generation = self.folder
        load_ids = set(loads_read)
        partition_values = ",".join(str(day or _NULL_PARTITION) for day in days)
        partition_dirs = generation.find(
            f"{VISIBLE_GLOB}/{DAY_COLUMN}={{{partition_values}}}"
        )
        old_partitions = [
            parts
            for folder in partition_dirs
            if (parts := folder.path.split("/")[-2:])[0] in load_ids
        ]

        def write(staging_dir: Folder) -> None:
            _write_day_partitions(rows, staging_dir)
            (staging_dir / _OLD_DAYS_FILE).write_json(old_partitions)

        (generation / _NEW_DAYS).write_once(write)
        self._switch_days(generation)

    def loads(self) -> list[str]:
        return self.folder.names()

    def has_load(self, load_id: str) -> bool:
        """Return whether the load was ever committed, even if the table has since been rewritten."""
        return self.root.any_generation_holds(load_id)

    def read(self) -> DataFrame:
        """Return a snapshot of all rows and columns, unaffected by later appends and rewrites."""
        generation = self.folder
        self._switch_days(generation)
        return self._scan(
            self._stored_schema(), generation, by_day=(generation / _BY_DAY).exists()
        )

    def read_loads(self, load_ids: Sequence[str]) -> DataFrame:
        """Read the given loads. The ids may be glob patterns."""
        folder = self.folder
        return self._scan(self.schema, *(folder / load_id for load_id in load_ids))

    def read_folders(self, values: Collection[object]) -> DataFrame:
        """Read only the partitions written for these values of ``folders_by``."""
        pattern = f"*/{_FOLDER_KEY}={{{','.join(map(str, values))}}}"
        folder = self.folder
        return self._scan(
            self.schema,
            *([folder / pattern] if values and folder.count(pattern) else []),
        )

    def stream(self, origin_store: Folder | None = None) -> DataFrame:
        """Stream every appended row exactly once, even if the table has since been reset or rewritten.

        If ``origin_store`` is given, the starting generation is persisted there and the stream begins
        with a snapshot of the table as of its first start.
        """
        reader = self.spark.readStream.schema(self.schema).options(
            **_file_listing_options(False), **with_batch_limit(self.spark)
        )
        path = col("_metadata.file_path")
        path_pattern = rf".*/({GENERATION_PREFIX}\d+)/([^/]+)/"
        generation, load_id = (
            regexp_extract(path, path_pattern, group) for group in (1, 2)
        )
        start_generation = (
            origin_store.store_json_once(lambda: self.folder.name)
            if origin_store
            else ""
        )
        is_insert = (generation > start_generation) & ~load_id.startswith(REWRITE_LOAD)
        return reader.parquet((self.root / f"{GENERATION_PREFIX}*").path).filter(
            (generation == start_generation) | is_insert
        )

    def _switch_days(self, generation: Folder) -> None:
        staging_dir = generation / _NEW_DAYS
        if staging_dir.exists():
            for load_id, partition in (staging_dir / _OLD_DAYS_FILE).read_json():
                if (generation / load_id / partition).exists():
                    (generation / load_id / partition).move_to(
                        generation / "_superseded" / load_id / partition
                    )
            staging_dir.move_to(generation / f"{REWRITE_LOAD}-{uuid.uuid4().hex}")
            invalidate_file_listing(self.spark, self.name)

    def _add_load(
        self, rows: DataFrame, load_id: str, folders_by: Column | None = None
    ) -> bool:
        generation = self.folder

        def write(staging_dir: Folder) -> None:
            if (generation / _BY_DAY).exists():
                _write_day_partitions(conform(rows, self.schema), staging_dir)
            else:
                _write(conform(rows, self.schema), staging_dir, folders_by)
            if self.folder.name != generation.name:
                raise RuntimeError(
                    f"{self.name} was rewritten during an append; repeat the append"
                )

        was_added = (generation / load_id).write_once(write)
        invalidate_file_listing(self.spark, self.name)
        return was_added

    def _scan(
        self, schema: StructType, *folders: Folder, by_day: bool = False
    ) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).options(**_file_listing_options(by_day))
        return reader.parquet(*(folder.path for folder in folders))

    def _register(self, generation: Folder) -> None:
        schema = self.schema
        listing_options = _file_listing_options((generation / _BY_DAY).exists())
        if generation.count(f"{VISIBLE_GLOB}/{VISIBLE_GLOB}"):
            # Without a metastore the catalog is not persistent, so recover added columns from the files.
            reader = self.spark.read.options(**listing_options, mergeSchema="true")
            stored_schema = StructType(
                [f for f in reader.parquet(generation.path).schema if f.name[0] != "_"]
            )
            schema = joined(stored_schema, self._absent_from(stored_schema))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({column_ddl(schema)}) USING parquet "
            f"OPTIONS ({_options_to_sql(listing_options)}) LOCATION {sql_string_literal(generation.path)}"
        )

    def _point_at(self, generation: Folder) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {sql_string_literal(generation.path)}"
        )
        listing_options = _file_listing_options((generation / _BY_DAY).exists())
        self.spark.sql(
            f"ALTER TABLE {self.name} SET SERDEPROPERTIES ({_options_to_sql(listing_options)})"
        )

    def _stored_schema(self) -> StructType:
        return self.spark.table(self.name).schema

    def _absent_from(self, stored_schema: StructType) -> StructType:
        """Return the declared columns missing from ``stored_schema``. Raise on a type mismatch."""
        for field in self.schema:
            if (
                field.name in stored_schema.names
                and stored_schema[field.name].simpleString() != field.simpleString()
            ):
                actual = stored_schema[field.name].simpleString()
                raise ValueError(
                    f"table {self.name} has {actual} where {field.simpleString()} is expected"
                )
        return StructType(
            [field for field in self.schema if field.name not in stored_schema.names]
        )

    def _refuse_foreign_table(self) -> None:
        if self.root.current_generation() is None:
            raise ValueError(
                f"table {self.name} was made by other means; address it as a ConnectorTable"
            )
