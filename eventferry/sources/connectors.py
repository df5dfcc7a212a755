"""Tables in external systems: relational databases over JDBC and warehouses with a Spark connector.

These sinks cannot detect a retried load, so appends are at-least-once.
"""

from collections.abc import Mapping
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventferry.sources.tables import (
    validate_name,
    column_ddl,
    conform,
    ensure_namespace,
    empty_dataframe,
)


class JdbcTable:
    """An operational database table, accessed over at most ``connections`` concurrent JDBC connections."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        schema: StructType,
        connections: int = 8,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.schema = schema
        self.options = {
            "url": url,
            "dbtable": name,
            "numPartitions": str(connections),
            "batchsize": "10000",
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **(options or {}),
        }

    def ensure(self) -> Self:
        self._write(empty_dataframe(self.spark, self.schema), "ignore")
        return self

    def reset(self) -> Self:
        """Drop and recreate the table, or truncate it if the ``truncate`` option is set."""
        self._write(empty_dataframe(self.spark, self.schema), "overwrite")
        return self

    def append(self, df: DataFrame, load_id: str | None = None) -> bool:
        """Insert rows in batches, with one transaction per task."""
        self._write(conform(df, self.schema), "append")
        return True

    def read(self) -> DataFrame:
        """Read the table over a single connection. Use :meth:`rows_between` for large tables."""
        return self.spark.read.format("jdbc").options(**self.options).load()

    def cursor_bounds(
        self, cursor: str, after: int | None
    ) -> tuple[int | None, int | None]:
        """Return the min and max ``cursor`` above ``after``, pushed down so the database can use its index."""
        column = f'"{cursor}"'
        where = "" if after is None else f" WHERE {column} > {int(after)}"
        query = f"(SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {self.name}{where}) bounds"
        return tuple(
            self.spark.read.format("jdbc")
            .options(**{**self.options, "dbtable": query})
            .load()
            .first()
        )

    def rows_between(
        self, cursor: str, lower_bound: int, upper_bound: int
    ) -> DataFrame:
        """Read rows with ``cursor`` within the inclusive bounds, using one range partition per connection."""
        partition_options = {
            "partitionColumn": cursor,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
        }
        df = (
            self.spark.read.format("jdbc")
            .options(**self.options, **partition_options)
            .load()
        )
        return df.filter(df[cursor].between(lower_bound, upper_bound))

    def _write(self, df: DataFrame, mode: str) -> None:
        df.write.format("jdbc").options(**self.options).mode(mode).save()


class CatalogTable:
    """A table named ``catalog.namespace.table`` in any ``spark.sql.catalog`` catalog, such as a cloud warehouse."""

    def __init__(self, spark: SparkSession, name: str, schema: StructType):
        self.spark = spark
        self.name = validate_name(name)
        self.schema = schema

    def ensure(self) -> Self:
        """Create the namespace (a dataset in some warehouses) and the table if they do not exist."""
        ensure_namespace(self.spark, self.name.rpartition(".")[0])
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({column_ddl(self.schema)})"
        )
        return self

    def append(self, df: DataFrame, load_id: str | None = None) -> bool:
        df.sparkSession.sql(
            f"INSERT INTO {self.name} BY NAME SELECT * FROM {{rows}}",
            rows=conform(df, self.schema),
        )
        return True

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)


class ConnectorTable:
    """A table accessed through any Spark data source, such as ``bigquery`` with the ``table`` option."""

    def __init__(
        self,
        spark: SparkSession,
        source_format: str,
        schema: StructType,
        options: Mapping[str, str],
    ):
        self.spark = spark
        self.source_format = source_format
        self.schema = schema
        self.options = dict(options)

    def ensure(self) -> Self:
        """Create the table if it is missing by appending an empty DataFrame. An existing table is unchanged."""
        self.append(empty_dataframe(self.spark, self.schema))
        return self

    def append(self, df: DataFrame, load_id: str | None = None) -> bool:
        conform(df, self.schema).write.format(self.source_format).options(
            **self.options
        ).mode("append").save()
        return True

    def read(self) -> DataFrame:
        return self.spark.read.format(self.source_format).options(**self.options).load()
