"""Forecast hourly event volume per category for stream capacity planning."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    median,
    percentile,
    try_divide,
    unix_micros,
    when,
)

from eventferry.functions.record import CATEGORIES
from eventferry.functions.times import HOUR, add_duration
from eventferry.sources.datasets import read_dataset

HISTORY_START = datetime(2024, 1, 1, tzinfo=UTC)
# Shrinks the weekday factor towards 1, since a few weeks of history give few samples per weekday.
_WEEKDAY_WEIGHT = 0.6


def hourly_forecast(
    events: DataFrame,
    start: datetime,
    history_days: int = 35,
    horizon_days: int = 7,
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Fit on ``history_days`` from ``start``; return ``forecast`` and ``actual`` for the next ``horizon_days``.

    The forecast is the category mean multiplied by hour-of-day and weekday seasonal factors, both
    pooled across categories. Outlier hours are capped and the weekday factor uses a median, so
    one-off spikes from replays or sales do not carry into the forecast. After the first aggregation,
    all steps operate on one row per category and hour.
    """
    is_history = col("hour") < 24 * history_days
    hourly_p99 = percentile(when(is_history, col("actual")), 0.99).over(
        Window.partitionBy("category")
    )
    capped_count = when(is_history, least("actual", 2 * hourly_p99 + 1))
    counts = _hourly_counts(events, start, history_days + horizon_days, categories)
    hourly = counts.withColumns({"day": floor(col("hour") / 24), "seen": capped_count})
    with_means = hourly.withColumns(
        {
            "category_mean": avg("seen").over(Window.partitionBy("category")),
            "hour_mean": avg("seen").over(Window.partitionBy(col("hour") % 24)),
            "day_mean": avg("seen").over(Window.partitionBy("day")),
        }
    )
    weekday_window = Window.partitionBy(col("day") % 7)
    overall_mean = avg("category_mean").over(weekday_window)
    hour_factor = coalesce(try_divide("hour_mean", overall_mean), lit(1.0))
    weekday_factor = coalesce(
        try_divide(median("day_mean").over(weekday_window), overall_mean), lit(1.0)
    )
    forecast = (
        col("category_mean")
        * hour_factor
        * (1 + _WEEKDAY_WEIGHT * (weekday_factor - 1))
    )
    hour_start = add_duration(lit(start), col("hour") * HOUR).alias("hour_start")
    predictions = with_means.withColumn("forecast", forecast).filter(
        col("seen").isNull()
    )
    return predictions.select("category", hour_start, "actual", "forecast")


def _hourly_counts(
    events: DataFrame, start: datetime, days: int, categories: Sequence[str]
) -> DataFrame:
    """Return the ``actual`` event count per category and ``hour`` since ``start``, zero-filling empty hours."""
    event_time = col("event_time")
    in_period = (event_time >= lit(start)) & (
        event_time < lit(start + timedelta(days=days))
    )
    hour = floor((unix_micros(event_time) - unix_micros(lit(start))) / HOUR)
    observed = events.filter(in_period & col("category").isin(*categories)).select(
        "category", hour.alias("hour"), lit(1).alias("n")
    )
    hour_spine = events.sparkSession.range(24 * days).select(
        explode(lit(list(categories))), "id", lit(0)
    )
    return (
        observed.union(hour_spine)
        .groupBy("category", "hour")
        .agg(F.sum("n").alias("actual"))
    )


def forecast_hourly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the week starting 5 February 2024 from the previous five weeks, alongside the actual counts."""
    return hourly_forecast(
        read_dataset(spark, data_dir, "warehouse_events"), HISTORY_START
    )
