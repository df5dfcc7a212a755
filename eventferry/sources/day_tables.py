"""Catalog tables partitioned by day, with support for replacing individual partitions.

Overwriting a partition in place loses its data if the job fails midway. Instead, new partitions are
written alongside the old ones with a manifest of all partition locations, and the catalog is updated last.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from eventferry.schemas import as_schema
from eventferry.sources.folders import Folder
from eventferry.sources.tables import (
    validate_name,
    column_ddl,
    sql_string_literal,
    table_root,
)

UNKNOWN_DAY = "unknown"
_DAY_MANIFEST_FILE = "_days.json"
_REGISTERED_GENERATION = "registered_generation"


def day_key(date: Column) -> Column:
    """Return the partition value for a date: ``yyyy-MM-dd``, or ``unknown`` for null."""
    return coalesce(date.cast("string"), lit(UNKNOWN_DAY))


class DayTable:
    """A table with the columns of ``schema``, partitioned by the string column ``day_key``."""

    def __init__(self, spark: SparkSession, name: str, schema: StructType | str):
        self.spark = spark
        self.name = validate_name(name)
        self.schema = as_schema(schema)

    @cached_property
    def root(self) -> Folder:
        return table_root(self.spark, self.name)

    def ensure(self) -> Self:
        """Create the table if it does not exist, and finish any interrupted catalog update."""
        location = sql_string_literal(self.root.path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({column_ddl(self.schema)}, day_key string) "
            f"USING parquet PARTITIONED BY (day_key) LOCATION {location}"
        )
        self._update_catalog()
        return self

    def replace_days(self, df: DataFrame, days: Collection[str] = ()) -> None:
        """Replace the partitions present in ``df``, and drop any in ``days`` that are absent from it."""
        retained = {
            day: gen
            for day, gen in self._homes(self.root.current_generation()).items()
            if day not in days
        }

        def write_partitions(staging: Folder) -> None:
            # Rebalancing coalesces each small partition into one file and splits those too large for one task.
            rebalanced_df = df.select(*self.schema.names, "day_key").hint(
                "rebalance", "day_key"
            )
            rebalanced_df.write.partitionBy("day_key").parquet(staging.path)
            written_days = [name.removeprefix("day_key=") for name in staging.names()]
            (staging / _DAY_MANIFEST_FILE).write_json(
                {"kept": retained, "written": written_days}
            )

        self.root.add_generation(write_partitions)
        self._update_catalog()

    def day_folders(self) -> dict[str, str]:
        """Map each day to its partition path."""
        generation_by_day = self._homes(self.root.current_generation())
        return {
            day: self._day_folder(day, gen) for day, gen in generation_by_day.items()
        }

    def read(self) -> DataFrame:
        """Read the table. Filters on ``day_key`` use partition pruning."""
        return self.spark.table(self.name)

    def _homes(self, generation: Folder | None) -> dict[str, str]:
        """Map each day in the table as of ``generation`` to the name of the generation that wrote it."""
        if generation is None:
            return {}
        manifest = (generation / _DAY_MANIFEST_FILE).read_json()
        return manifest["kept"] | dict.fromkeys(manifest["written"], generation.name)

    def _day_folder(self, day: str, generation_name: str) -> str:
        return (self.root / generation_name / f"day_key={day}").path

    def _update_catalog(self) -> None:
        current = self.root.current_generation()
        registered = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
        ).get(_REGISTERED_GENERATION)
        if current is None or current.name == registered:
            return
        old = self._homes(self.root / registered if registered else None)
        new = self._homes(current)

        def partition_ddl(day: str) -> str:
            return f"PARTITION (day_key = {sql_string_literal(day)})"

        def location_ddl(day: str) -> str:
            return f"LOCATION {sql_string_literal(self._day_folder(day, new[day]))}"

        clauses = [
            f"DROP IF EXISTS {partition_ddl(day)}" for day in old.keys() - new.keys()
        ]
        clauses += [
            f"{partition_ddl(day)} SET {location_ddl(day)}"
            for day in new
            if old.get(day, new[day]) != new[day]
        ]
        if added := new.keys() - old.keys():
            clauses.append(
                "ADD IF NOT EXISTS "
                + " ".join(f"{partition_ddl(day)} {location_ddl(day)}" for day in added)
            )
        clauses.append(
            f"SET TBLPROPERTIES ({_REGISTERED_GENERATION} = {sql_string_literal(current.name)})"
        )
        for clause in clauses:
            self.spark.sql(f"ALTER TABLE {self.name} {clause}")
