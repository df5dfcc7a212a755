"""Topic health monitoring: idle partitions and hot values that would cause skew as message keys."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    inline,
    lead,
    lit,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from eventferry.functions.times import HOUR
from eventferry.operators.messages import read_events
from eventferry.operators.timeline import aggregate_bucket_spans
from eventferry.scratch import cached
from eventferry.sources.datasets import dataset_topic
from eventferry.sources.tables import Table
from eventferry.streaming.runs import StreamRun
from eventferry.workspace import Workspace

IDLE_PERIOD_SCHEMA = (
    "partition_id bigint, silent_from timestamp, silent_until timestamp"
)
HOT_VALUE_SCHEMA = (
    "field_name string, field_value string, est_events bigint, n_total bigint"
)
KEY_CANDIDATES = ("name", "item_id", "category")

# Tracking 2,000 values bounds the count error at 0.1% of the total. A 0.75% reporting threshold
# therefore includes every value with a share of at least 1% and excludes those below 0.5%.
_MAX_TRACKED_VALUES = 2_000
_MIN_REPORTED_SHARE = 0.0075
_MAX_HOT_VALUES = 200


def start_silence_alerts(
    messages: DataFrame, alerts: Table, run: StreamRun, max_gap: int = HOUR
) -> StreamingQuery:
    """Maintain a table of periods in which a partition was idle for longer than ``max_gap``.

    State holds only the first and last message time per partition and ``max_gap`` time bucket, regardless
    of volume. Alerts are recomputed from it every batch, so a late message can shorten or retract one.
    """
    alerts = alerts.ensure().rolling()

    def write_alerts(spans: DataFrame, load_id: str) -> None:
        with cached(spans):
            max_msg_micros = spans.agg(F.max(unix_micros("span_end"))).first()[0]
            gap_end = lead("span_start").over(
                Window.partitionBy("partition_id").orderBy("span_start")
            )
            gaps = spans.select(
                "partition_id",
                col("span_end").alias("silent_from"),
                gap_end.alias("silent_until"),
            )
            gap_end_micros = coalesce(unix_micros("silent_until"), lit(max_msg_micros))
            alerts.replace(
                gaps.filter(gap_end_micros - unix_micros("silent_from") > max_gap)
            )

    return run.write_batches(
        aggregate_bucket_spans(messages, ["partition_id"], "msg_time", max_gap),
        write_alerts,
        "complete",
    )


def start_hot_value_watch(
    messages: DataFrame, table: Table, run: StreamRun
) -> StreamingQuery:
    """Maintain a table of values that account for about 1% or more of events, per candidate key field.

    State is one fixed-size frequent-items sketch per field. Each task builds a partial sketch, so
    only the sketches are shuffled.
    """
    values = read_events(messages, *KEY_CANDIDATES).unpivot(
        [], list(KEY_CANDIDATES), "field_name", "value"
    )
    top_k = call_function(
        "approx_top_k", col("value"), lit(_MAX_HOT_VALUES), lit(_MAX_TRACKED_VALUES)
    )
    summaries = (
        values.filter(col("value").isNotNull())
        .groupBy("field_name")
        .agg(top_k.alias("frequent"), count("*").alias("n_total"))
    )
    table = table.ensure().rolling()

    def write_hot_values(batch: DataFrame, load_id: str) -> None:
        counts = batch.select(
            "field_name",
            inline("frequent").alias("field_value", "est_events"),
            "n_total",
        )
        table.replace(
            counts.filter(col("est_events") >= _MIN_REPORTED_SHARE * col("n_total"))
        )

    return run.write_batches(summaries, write_hot_values, "complete")


def stream_silent_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods in which a partition was idle for over an hour, which may indicate a stalled relay."""
    workspace = Workspace(spark)
    alerts = workspace.table("silences", IDLE_PERIOD_SCHEMA)
    start_silence_alerts(
        dataset_topic(spark, data_dir).stream(), alerts, workspace.run()
    ).awaitTermination()
    return alerts.read()


def approx_hot_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shoppers, items and categories that would cause partition skew if used as message keys."""
    workspace = Workspace(spark)
    table = workspace.table("hot_values", HOT_VALUE_SCHEMA)
    start_hot_value_watch(
        dataset_topic(spark, data_dir).stream(), table, workspace.run()
    ).awaitTermination()
    return table.read()
