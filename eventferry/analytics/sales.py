"""Sales reports by date and category. Redelivered rows are deduplicated."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc,
    col,
    count_distinct,
    count_if,
    desc,
    get,
    grouping_id,
    lag,
    lit,
    row_number,
    when,
)

from eventferry.functions.record import (
    PURCHASE,
    activity_aggregates,
    all_not_null,
    has_label,
    activity_merge_aggregates,
    total,
)
from eventferry.functions.times import utc_date, utc_week
from eventferry.operators.keys import is_hot_key, top_per_key
from eventferry.schemas import EVENT_FIELDS
from eventferry.sources.datasets import read_dataset
from eventferry.sources.tables import Table
from eventferry.workspace import Workspace

# Indexed by grouping_id(event_date, category).
_GRAINS = ["day_category", "day", "category", "all"]


def activity_rollup(events: DataFrame) -> DataFrame:
    """Aggregate events, shoppers, purchases and units by day and category, with all subtotals.

    Hot ``name`` keys are aggregated separately to avoid task skew. The hot and regular keys are
    disjoint, so their distinct shopper counts can be summed like the other totals.
    """
    valid_events = events.filter(all_not_null("event_time")).select(*EVENT_FIELDS)
    is_hot = is_hot_key(valid_events, ["name"])
    partials = _rollup_regular_keys(valid_events.filter(~is_hot)).unionByName(
        _rollup_hot_keys(valid_events.filter(is_hot))
    )
    summary = partials.groupBy("grain", "event_date", "category").agg(
        total("n_shoppers").alias("n_shoppers"), *activity_merge_aggregates()
    )
    return summary.select(
        "grain",
        "event_date",
        "category",
        "n_events",
        "n_shoppers",
        "n_purchases",
        "units",
    )


def _rollup_regular_keys(events: DataFrame) -> DataFrame:
    """Aggregate regular keys, using one shuffle by name for both deduplication and shopper counts.

    Sorting each shopper's rows by day, category and the remaining fields makes duplicates adjacent,
    and the shopper is counted on their first row in each group. Only the category grain needs a
    distinct count, because categories repeat across days.
    """
    other_fields = [
        field for field in EVENT_FIELDS if field not in ("name", "category")
    ]
    window = Window.partitionBy("name").orderBy("event_date", "category", *other_fields)

    def is_first_of_day(*columns: str) -> Column:
        # event_date is never null, so a shopper's first row always differs from the nulls returned by lag().
        unchanged = (
            col(column).eqNullSafe(lag(column).over(window))
            for column in ("event_date", *columns)
        )
        return ~reduce(and_, unchanged)

    def count_shoppers(flag_column: str) -> Column:
        return count_if(col(flag_column) & all_not_null("name"))

    # Derive event_date after repartitioning to reduce shuffle size.
    with_date = events.repartition("name").withColumn(
        "event_date", utc_date("event_time")
    )
    flagged = with_date.withColumns(
        {
            "is_first_copy": is_first_of_day("category", *other_fields),
            "is_first_of_day_category": is_first_of_day("category"),
            "is_first_of_day": is_first_of_day(),
            "is_first_of_all": row_number().over(window) == 1,
        }
    )
    grain = _grain()
    n_shoppers = (
        when(grain == "day_category", count_shoppers("is_first_of_day_category"))
        .when(grain == "day", count_shoppers("is_first_of_day"))
        .when(grain == "all", count_shoppers("is_first_of_all"))
        .otherwise(count_distinct(when(grain == "category", col("name"))))
    )
    cube = flagged.filter("is_first_copy").cube("event_date", "category")
    return cube.agg(
        grain.alias("grain"), n_shoppers.alias("n_shoppers"), *activity_aggregates()
    )


def _rollup_hot_keys(events: DataFrame) -> DataFrame:
    """Spread hot-key rows across all tasks and pre-aggregate by day, category and shopper before the cube."""
    deduplicated = events.distinct()
    per_shopper = deduplicated.groupBy(
        utc_date("event_time").alias("event_date"), "category", "name"
    ).agg(*activity_aggregates())
    return per_shopper.cube("event_date", "category").agg(
        _grain().alias("grain"),
        count_distinct("name").alias("n_shoppers"),
        *activity_merge_aggregates()
    )


def _grain() -> Column:
    return get(lit(_GRAINS), grouping_id().cast("int"))


def publish_activity_rollup(events: DataFrame, table_name: str) -> DataFrame:
    """Overwrite ``table_name`` with the result of :func:`activity_rollup` and return it."""
    summary = activity_rollup(events)
    return (
        Table(events.sparkSession, table_name, summary.schema).ensure().replace(summary)
    )


def weekly_best_sellers(events: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the ``top_k`` items by units sold per week and category, with distinct buyer counts."""
    purchases = (
        events.filter(has_label(PURCHASE) & all_not_null("item_id", "event_time"))
        .select(*EVENT_FIELDS)
        .distinct()
    )
    sales = purchases.groupBy(
        utc_week("event_time").alias("week_start"), "category", "item_id"
    ).agg(
        total("item_quantity").alias("units"), count_distinct("name").alias("n_buyers")
    )
    top_items = top_per_key(
        sales,
        ["week_start", "category"],
        [desc("units"), asc("item_id")],
        top_k,
        "item_rank",
    )
    return top_items.select(
        "week_start", "category", "item_rank", "item_id", "units", "n_buyers"
    )


def rollup_daily_category_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse's summary table by day and category."""
    events = read_dataset(spark, data_dir, "warehouse_events")
    return publish_activity_rollup(events, Workspace(spark).name("daily_activity"))


def top_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling items per week and category."""
    return weekly_best_sellers(read_dataset(spark, data_dir, "warehouse_events"))
