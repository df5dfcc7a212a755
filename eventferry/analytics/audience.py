"""Active shopper counts and cohort retention."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
    xxhash64,
)

from eventferry.functions.record import all_not_null
from eventferry.functions.times import utc_date, utc_week
from eventferry.sources.datasets import read_dataset
from eventferry.sources.keyed_tables import KeyedTable
from eventferry.workspace import Workspace

ACTIVE_SPANS_DAYS = (1, 7, 28)
# 2**15 registers: at most 33 kB per sketch, with a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention, with shoppers grouped into cohorts by their first active week."""
    valid_events = events.filter(all_not_null("name", "event_time"))
    active_weeks = valid_events.select(
        "name", utc_week("event_time").alias("week")
    ).distinct()
    # There is now one row per shopper and week, so window partitions stay small even for hot keys.
    with_cohort = active_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("name"))
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    activity = with_cohort.groupBy("cohort_week", weeks_later).agg(
        count("*").alias("n_active")
    )
    with_size = activity.withColumn(
        "cohort_size", F.max("n_active").over(Window.partitionBy("cohort_week"))
    )
    return with_size.withColumn("retention", col("n_active") / col("cohort_size"))


def daily_sketch_table(spark: SparkSession, name: str) -> KeyedTable:
    return KeyedTable(
        spark,
        name,
        "event_date date, n_events bigint, shoppers binary",
        keys=["event_date"],
    )


def store_daily_sketches(events: DataFrame, sketch_table: KeyedTable) -> None:
    """Upsert a HyperLogLog sketch of shoppers for each day in ``events``, leaving other days unchanged."""
    valid_events = events.filter(all_not_null("name", "event_time"))
    # Hash the names first: the sketch ignores empty strings, which are valid names.
    shopper_sketch = hll_sketch_agg(xxhash64("name"), _HLL_LG_CONFIG_K)
    by_day = valid_events.groupBy(utc_date("event_time").alias("event_date"))
    sketch_table.ensure().merge(
        by_day.agg(count("*").alias("n_events"), shopper_sketch.alias("shoppers"))
    )


def estimate_active_shoppers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct shoppers over the rolling 1-, 7- and 28-day windows ending on each stored day."""
    age = col("age")

    def estimate_distinct(days: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg(when(age < days, col("shoppers")))
        ).alias(f"est_{days}d")

    exploded = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(max(ACTIVE_SPANS_DAYS) - 1)))
    )
    estimates = exploded.groupBy(date_add("event_date", age).alias("event_date")).agg(
        F.max(when(age == 0, col("n_events"))).alias("n_events"),
        *map(estimate_distinct, ACTIVE_SPANS_DAYS),
    )
    return estimates.filter(all_not_null("n_events"))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each week's new shoppers who return in later weeks."""
    return cohort_retention(read_dataset(spark, data_dir, "warehouse_events"))


def approx_active_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily HyperLogLog sketches and use them to estimate 1-, 7- and 28-day active shoppers."""
    sketch_table = daily_sketch_table(spark, Workspace(spark).name("daily_shoppers"))
    store_daily_sketches(
        read_dataset(spark, data_dir, "warehouse_events"), sketch_table
    )
    return estimate_active_shoppers(sketch_table.read())
