"""Event table profiling and data quality checks for rules that the tables do not enforce."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    coalesce,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    trim,
    when,
)

from eventferry.functions.csv_text import format_field
from eventferry.functions.record import (
    CATEGORIES,
    SOURCE_LABELS,
    has_label,
    purchase_quantity,
    total,
)
from eventferry.functions.times import as_instant
from eventferry.operators.inspection import preview, table_shape
from eventferry.schemas import EVENT_FIELDS
from eventferry.sources.datasets import dataset_path, read_dataset

_UUID4_PATTERN = (
    r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\z"
)
_ITEM_ID_PATTERN = r"^[0-9a-f]{40}\z"


def validation_rules() -> dict[str, Column]:
    """Return the predicate that each field of a valid operational row must satisfy."""
    return {
        "event_id": F.col("event_id").rlike(_UUID4_PATTERN),
        "name": trim("name") != "",
        "event_name": has_label(*SOURCE_LABELS),
        "category": F.col("category").isin(*CATEGORIES),
        "item_id": F.col("item_id").rlike(_ITEM_ID_PATTERN),
        "item_quantity": F.col("item_quantity")
        == purchase_quantity(F.col("event_name"), F.col("item_quantity")),
        "event_time": F.col("event_time").isNotNull(),
    }


def daily_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return the row count, failure count and first failing row per event date and rule. Null results fail."""

    def build_rule_stats(name: str, rule: Column) -> Column:
        is_violation = ~coalesce(rule, lit(False))
        return struct(
            lit(name).alias("rule_name"),
            count("*").alias("n_rows"),
            count_if(is_violation).alias("n_failed"),
            F.min(when(is_violation, F.col("row_seq"))).alias("first_row_seq"),
        )

    rule_stats = array(
        *(build_rule_stats(name, rule) for name, rule in rules.items())
    ).alias("tallies")
    daily_stats = df.groupBy(F.col("event_time").cast("date").alias("event_date")).agg(
        rule_stats
    )
    return daily_stats.select("event_date", inline("tallies"))


def apply_quantity_rule(df: DataFrame) -> DataFrame:
    """Apply the quantity rule and flag modified rows as ``changed``."""
    original = F.col("item_quantity")
    corrected = purchase_quantity(F.col("event_name"), original)
    return df.withColumns(
        {"item_quantity": corrected, "changed": ~corrected.eqNullSafe(original)}
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column as strings: null, empty and exact distinct counts, maximum length and mode.

    Counts are pre-aggregated by value, so a frequent value is a single row and does not skew the
    per-column aggregation.
    """

    def unpivot(cols: list[Column], weight: int) -> list[Column]:
        structs = [
            struct(lit(name).alias("column_name"), col.alias("value"))
            for name, col in zip(df.columns, cols)
        ]
        return [inline(array(*structs)), lit(weight).alias("weight")]

    unpivoted = df.select(
        *unpivot([format_field(F.col(f.name), f.dataType) for f in df.schema], weight=1)
    )
    # A zero-weight placeholder row ensures every column is profiled even if the table is empty.
    placeholders = df.sparkSession.range(1).select(
        *unpivot([lit(None).cast("string")] * len(df.columns), weight=0)
    )
    value_counts = (
        unpivoted.union(placeholders)
        .groupBy("column_name", "value")
        .agg(F.sum("weight").alias("n"))
    )

    value, n = F.col("value"), F.col("n")
    most_frequent = F.min(when(value.isNotNull(), struct((-n).alias("rarity"), value)))
    return value_counts.groupBy("column_name").agg(
        total(when(value.isNull(), n)).alias("n_null"),
        total(when(value == "", n)).alias("n_empty"),
        count(value).alias("n_distinct"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        coalesce(-most_frequent["rarity"], lit(0)).alias("top_count"),
    )


def check_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation rule violations in the operational table per day."""
    return daily_violations(
        read_dataset(spark, data_dir, "source_events"), validation_rules()
    )


def enforce_purchase_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operational row's corrected quantity: one to five for a purchase, otherwise zero."""
    corrected = apply_quantity_rule(read_dataset(spark, data_dir, "source_events"))
    return corrected.select("row_seq", "event_name", "item_quantity", "changed")


def profile_event_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the seven event fields in the operational and warehouse tables."""

    def profile_table(name: str) -> DataFrame:
        events = read_dataset(spark, data_dir, name).select(*EVENT_FIELDS)
        return profile_columns(events).select(lit(name).alias("table_name"), "*")

    return profile_table("source_events").union(profile_table("warehouse_events"))


def report_table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size and the newest time of every stage of the chain."""
    latest_times = {
        "source_events": as_instant(F.max("event_time")),
        "source_changes": F.max("committed_at"),
        "topic_messages": F.max("msg_time"),
        "warehouse_events": F.max("event_time"),
    }

    def summarize_table(name: str) -> DataFrame:
        df = spark.read.parquet(dataset_path(data_dir, name))
        return table_shape(df, latest_times[name].alias("newest")).select(
            lit(name).alias("table_name"), "*"
        )

    return reduce(DataFrame.union, map(summarize_table, latest_times))


def preview_first_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest events in the operational table."""
    return preview(
        read_dataset(spark, data_dir, "source_events"),
        [asc_nulls_last("event_time"), asc("row_seq")],
    )
