"""Shopper journey analysis: purchase funnels, event transitions and verified reviews."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from eventferry.functions.record import (
    CLICK,
    DESCRIPTION,
    PURCHASE,
    REVIEW,
    VISIT_GAP,
    all_not_null,
    has_label,
)
from eventferry.functions.times import SECOND
from eventferry.operators.joins import lookup
from eventferry.operators.timeline import consecutive_transitions, count_earlier
from eventferry.scratch import materialize
from eventferry.sources.datasets import read_dataset

_JOURNEY_KEYS = ["name", "item_id", "category"]


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Count shopper-item journeys per category that reach each stage: click, description, purchase, review.

    Uses a single join instead of one per stage: a journey is complete if and only if the first
    description at or after the first click is no later than the last purchase at or before the
    last review.
    """
    event_time = col("event_time")

    def stage_time(label: str, condition: Column | bool = True) -> Column:
        return when(has_label(label) & condition, event_time)

    steps = events.filter(all_not_null("name", "item_id", "event_time")).select(
        *_JOURNEY_KEYS, "event_name", event_time
    )
    bounds = materialize(
        steps.filter(has_label(CLICK, REVIEW))
        .groupBy(*_JOURNEY_KEYS)
        .agg(
            F.min(stage_time(CLICK)).alias("first_click"),
            F.max(stage_time(REVIEW)).alias("last_review"),
        )
        .filter(all_not_null("first_click"))
    )
    mid_funnel = (
        lookup(
            steps.filter(has_label(DESCRIPTION, PURCHASE)),
            bounds,
            _JOURNEY_KEYS,
            nulls_match=True,
        )
        .groupBy(*_JOURNEY_KEYS)
        .agg(
            F.min(stage_time(DESCRIPTION, event_time >= col("first_click"))).alias(
                "described"
            ),
            F.max(stage_time(PURCHASE)).alias("purchased"),
            F.max(stage_time(PURCHASE, event_time <= col("last_review"))).alias(
                "purchased_before_review"
            ),
        )
    )
    funnel = (
        bounds.unionByName(mid_funnel, allowMissingColumns=True)
        .groupBy("category")
        .agg(
            count("first_click").alias("n_clicked"),
            count("described").alias("n_described"),
            count_if(col("described") <= col("purchased")).alias("n_purchased"),
            count_if(col("described") <= col("purchased_before_review")).alias(
                "n_reviewed"
            ),
        )
    )
    return funnel.withColumn("purchase_rate", col("n_purchased") / col("n_clicked"))


def label_transitions(events: DataFrame, max_gap: int = VISIT_GAP) -> DataFrame:
    """Compute the count, share and mean time gap of each label-to-label transition within a visit."""
    valid_events = events.filter(all_not_null("name", "event_time", "event_name"))
    transitions = consecutive_transitions(valid_events, ["name"], "event_name", max_gap)
    stats = transitions.groupBy(
        col("from_value").alias("from_event"), col("to_value").alias("to_event")
    ).agg(
        count("*").alias("n_transitions"), (avg("gap") / SECOND).alias("mean_seconds")
    )
    share = col("n_transitions") / F.sum("n_transitions").over(
        Window.partitionBy("from_event")
    )
    return stats.select(
        "from_event", "to_event", "n_transitions", share.alias("share"), "mean_seconds"
    )


def verified_reviews(events: DataFrame) -> DataFrame:
    """Match each distinct review to the shopper's latest purchase of the item as of the review time, if any."""
    valid_events = events.filter(all_not_null("name", "item_id", "event_time"))
    reviews = valid_events.filter(has_label(REVIEW))
    purchases = valid_events.filter(has_label(PURCHASE))
    return count_earlier(
        reviews, purchases, ["name", "item_id"], inclusive=True
    ).select(
        "name",
        "item_id",
        col("event_time").alias("review_time"),
        col("last_match").alias("purchase_time"),
        col("last_match").isNotNull().alias("verified"),
    )


def purchase_funnel_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ordered click -> description -> purchase -> review funnel for each category."""
    return purchase_funnel(read_dataset(spark, data_dir, "warehouse_events"))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and mean time gap of event transitions within a shopper's visit."""
    return label_transitions(read_dataset(spark, data_dir, "warehouse_events"))


def verify_reviews_against_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each review as verified if the shopper had bought the item."""
    return verified_reviews(read_dataset(spark, data_dir, "warehouse_events"))
