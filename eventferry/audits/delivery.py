"""Check that every operational row reached the warehouse exactly once and unchanged."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    dense_rank,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from eventferry.functions.record import has_event_id, row_hash
from eventferry.functions.times import HOUR, as_wall_clock, time_bucket_start, utc_date
from eventferry.operators.delivery import (
    DELIVERED,
    LOST,
    PENDING,
    UNTRACEABLE,
    with_delivery,
)
from eventferry.operators.joins import lookup
from eventferry.operators.keys import is_hot_key, latest_per_key
from eventferry.operators.messages import to_warehouse_form
from eventferry.operators.running import max_before, with_running_aggregates
from eventferry.schemas import EVENT_FIELDS
from eventferry.scratch import materialize
from eventferry.sources.datasets import read_dataset, read_datasets

LOAD_CUTOFF = datetime(2024, 2, 12, tzinfo=UTC)
_COMPARED_FIELDS = [field for field in EVENT_FIELDS if field != "event_id"]


def _union_before_cutoff(
    source: DataFrame, warehouse: DataFrame, cutoff: datetime
) -> DataFrame:
    """Union both sides in the warehouse schema with an ``in_source`` flag, excluding events at or after ``cutoff``."""

    def filter_before(df: DataFrame, upper_bound: Column) -> DataFrame:
        return df.filter(col("event_time").isNull() | (col("event_time") < upper_bound))

    # Filter each side on its stored column so the cutoff predicate is pushed down to both scans.
    source_rows = to_warehouse_form(filter_before(source, as_wall_clock(lit(cutoff))))
    warehouse_rows = filter_before(warehouse, lit(cutoff))
    return source_rows.select(*EVENT_FIELDS, lit(True).alias("in_source")).union(
        warehouse_rows.select(*EVENT_FIELDS, lit(False))
    )


def hourly_checksums(
    source: DataFrame, warehouse: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return source and warehouse row counts per event hour, and whether their checksums ``agree``.

    Only sums of row hashes are shuffled, making this a cheap first pass to identify the hours
    that need :func:`reconcile`.
    """
    in_source = col("in_source")
    signed_hash = row_hash(EVENT_FIELDS).cast("decimal(20, 0)") * when(
        in_source, 1
    ).otherwise(-1)
    by_hour = _union_before_cutoff(source, warehouse, cutoff).groupBy(
        time_bucket_start("event_time", HOUR).alias("hour_start")
    )
    return by_hour.agg(
        count_if(in_source).alias("n_source"),
        count_if(~in_source).alias("n_warehouse"),
        (F.sum(signed_hash) == 0).alias("agree"),
    )


def reconcile(source: DataFrame, warehouse: DataFrame, cutoff: datetime) -> DataFrame:
    """Compare both sides as multisets, excluding events at or after ``cutoff``, which are not yet due to load.

    Returns one row per record whose counts differ, with a ``finding`` of ``missing``, ``unexpected``,
    ``too_few`` or ``too_many``. Uses a single aggregation over both sides instead of a join.
    """
    combined = _union_before_cutoff(source, warehouse, cutoff)
    counts = combined.groupBy(*EVENT_FIELDS).agg(
        count_if("in_source").alias("n_source"),
        count_if(~col("in_source")).alias("n_warehouse"),
    )
    n_source = col("n_source")
    n_warehouse = col("n_warehouse")
    finding = (
        when(n_warehouse == 0, "missing")
        .when(n_source == 0, "unexpected")
        .when(n_warehouse < n_source, "too_few")
        .otherwise("too_many")
    )
    return counts.filter(n_source != n_warehouse).withColumn("finding", finding)


def daily_delivery_stats(delivery_status: DataFrame) -> DataFrame:
    """Compute row counts by delivery state and the loss rate per event date from ``with_delivery`` output."""
    states = (UNTRACEABLE, DELIVERED, PENDING, LOST)
    daily_counts = delivery_status.groupBy(
        col("event_time").cast("date").alias("event_date")
    ).agg(
        count("*").alias("n_source"),
        *(count_if(col("delivery") == state).alias(f"n_{state}") for state in states),
    )
    return daily_counts.withColumn(
        "loss_rate", try_divide("n_lost", col("n_source") - col("n_untraceable"))
    )


def detect_outages(delivery_status: DataFrame, min_rows: int = 3) -> DataFrame:
    """Find runs of at least ``min_rows`` consecutive lost rows in ``with_delivery`` output.

    Lost rows are grouped by the last forwarded row before them. A sliced running maximum finds
    that row without sorting the whole table in a single task.
    """
    is_lost = (col("delivery") == LOST).alias("is_lost")
    traceable = materialize(
        delivery_status.filter(has_event_id()).select("row_seq", "event_time", is_lost)
    )
    last_forwarded = max_before(when(~col("is_lost"), col("row_seq")))
    lost = with_running_aggregates(
        traceable, [], col("row_seq"), {"last_forwarded": last_forwarded}
    ).filter("is_lost")
    runs = lost.groupBy("last_forwarded").agg(
        F.min("row_seq").alias("first_row_seq"),
        F.max("row_seq").alias("last_row_seq"),
        count("*").alias("n_lost"),
        F.min("event_time").alias("earliest"),
        F.max("event_time").alias("latest"),
    )
    return runs.filter(col("n_lost") >= min_rows).drop("last_forwarded")


def field_mismatches(source: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Count, per day and field, the event ids whose latest source value matches none of their warehouse rows.

    ``n_nulled`` counts the mismatches where all warehouse values are null.
    """
    latest = to_warehouse_form(
        latest_per_key(source.filter(has_event_id()), ["event_id"], ["row_seq"])
    )
    expected = latest.select(
        "event_id", "row_seq", struct(*_COMPARED_FIELDS).alias("expected")
    )

    def compare_field(field: str) -> list[Column]:
        is_mismatched = ~bool_or(col(field).eqNullSafe(col("expected")[field]))
        return [
            is_mismatched.alias(f"{field}_mismatched"),
            (count(field) == 0).alias(f"{field}_null"),
        ]

    def count_mismatches(field: str) -> Column:
        is_mismatched = col(f"{field}_mismatched")
        return struct(
            lit(field).alias("field_name"),
            count("*").alias("n_compared"),
            count_if(is_mismatched).alias("n_mismatched"),
            count_if(is_mismatched & col(f"{field}_null")).alias("n_nulled"),
        )

    per_id = (
        lookup(
            warehouse.filter(has_event_id()),
            expected,
            ["event_id"],
            answers_grouped=True,
        )
        .groupBy("row_seq", utc_date(col("expected.event_time")).alias("event_date"))
        .agg(*(column for field in _COMPARED_FIELDS for column in compare_field(field)))
    )
    per_day = per_id.groupBy("event_date").agg(
        array(*map(count_mismatches, _COMPARED_FIELDS)).alias("fields")
    )
    return per_day.select("event_date", inline("fields"))


def summarize_duplicate_ids(events: DataFrame) -> DataFrame:
    """Return the row count, distinct version count and differing fields for each duplicate event id.

    Rows are shuffled once, by id. Only hot ids are pre-aggregated to one row per version, to avoid task skew.
    """

    def name_if_differing(field: str) -> Column:
        is_partly_null = count(field).between(1, count("*") - 1)
        return when(is_partly_null | (F.min(field) != F.max(field)), field)

    def summarize_by_id(df: DataFrame, n_rows: Column, n_versions: Column) -> DataFrame:
        return df.groupBy("event_id").agg(
            n_rows.alias("n_rows"),
            n_versions.alias("n_versions"),
            concat_ws(",", *map(name_if_differing, _COMPARED_FIELDS)).alias(
                "differing_fields"
            ),
        )

    traceable = events.filter(has_event_id())
    is_hot = is_hot_key(traceable, ["event_id"])
    is_duplicate = col("n_rows") > 1
    version_window = Window.partitionBy("event_id").orderBy(*_COMPARED_FIELDS)
    id_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = traceable.filter(~is_hot).withColumns(
        {
            "version_no": dense_rank().over(version_window).cast("long"),
            "n_rows": count("*").over(id_window),
        }
    )
    regular_summary = summarize_by_id(
        ranked.filter(is_duplicate), n_rows=count("*"), n_versions=F.max("version_no")
    )
    hot_versions = (
        traceable.filter(is_hot).groupBy(*EVENT_FIELDS).agg(count("*").alias("n_rows"))
    )
    hot_summary = summarize_by_id(
        hot_versions, n_rows=F.sum("n_rows"), n_versions=count("*")
    ).filter(is_duplicate)
    return regular_summary.unionByName(hot_summary)


def reconcile_source_with_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records that are missing, unexpected or duplicated in the warehouse, up to its last load."""
    return reconcile(
        *read_datasets(spark, data_dir, "source_events", "warehouse_events"),
        LOAD_CUTOFF,
    )


def compare_hourly_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly checksums of the warehouse and the operational table without shuffling raw rows."""
    return hourly_checksums(
        *read_datasets(spark, data_dir, "source_events", "warehouse_events"),
        LOAD_CUTOFF,
    )


def trace_daily_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of rows delivered to the warehouse, pending in the topic, or lost."""
    return daily_delivery_stats(_load_delivery_status(spark, data_dir))


def find_relay_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect relay outages from consecutive inserts that were never forwarded."""
    return detect_outages(_load_delivery_status(spark, data_dir))


def compare_fields_by_event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily field-level mismatches between the source and the warehouse."""
    return field_mismatches(
        *read_datasets(spark, data_dir, "source_events", "warehouse_events")
    )


def report_repeated_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate event ids in the warehouse, distinguishing harmless redeliveries from conflicting versions."""
    return summarize_duplicate_ids(read_dataset(spark, data_dir, "warehouse_events"))


def _load_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_delivery(
        *read_datasets(
            spark, data_dir, "source_events", "warehouse_events", "topic_messages"
        )
    )
