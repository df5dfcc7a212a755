"""Per-key operations on ``event_time``: as-of lookups, rolling counts, transitions and sessionization.

These avoid pairwise joins and split hot keys into time slices, so the work for a key is proportional
to its row count and is spread across tasks. Keys and timestamps must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from eventferry.functions.times import add_duration, time_bucket
from eventferry.operators.keys import is_hot_key
from eventferry.operators.running import (
    TIME_SLICE_BITS,
    max_before,
    sum_before,
    with_running_aggregates,
)


def count_earlier(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], *, inclusive: bool
) -> DataFrame:
    """Count the earlier events for each distinct key and timestamp in ``probes``.

    Returns the count as ``n_matches`` and the latest matching event time as ``last_match``.
    If ``inclusive`` is set, events at the probe's own timestamp also count.
    """
    return _count_active_events(probes, events, keys, from_delay=0 if inclusive else 1)


def count_recent(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], lookback: int
) -> DataFrame:
    """Like :func:`count_earlier`, but count events in ``[t - lookback, t]`` for a probe at time ``t``."""
    return _count_active_events(
        probes, events, keys, from_delay=0, until_delay=lookback + 1
    )


def count_upcoming(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], lookahead: int
) -> DataFrame:
    """Like :func:`count_earlier`, but count events in ``[t, t + lookahead]`` for a probe at time ``t``."""
    return _count_active_events(
        probes, events, keys, from_delay=-lookahead, until_delay=1
    )


def _count_active_events(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    from_delay: int,
    until_delay: int | None = None,
) -> DataFrame:
    """Count the events active at each probe. An event at ``t`` is active in ``[t + from_delay, t + until_delay)``.

    Uses a sweep line instead of a range join: each event increments a running count at the start
    of its interval and decrements it at the end.
    """

    def make_delta(delay: int, change: int) -> Column:
        return struct(
            add_duration("event_time", delay).alias("event_time"),
            lit(change).alias("change"),
        )

    endpoints = (
        [make_delta(from_delay, 1)]
        if until_delay is None
        else [make_delta(from_delay, 1), make_delta(until_delay, -1)]
    )
    deltas = events.select(*keys, inline(array(*endpoints))).union(
        probes.select(*keys, "event_time", lit(0))
    )
    change = col("change")
    timeline = deltas.groupBy(*keys, "event_time").agg(
        F.sum(change).alias("net"),
        bool_or(change == 0).alias("is_probe"),
        bool_or(change == 1).alias("adds"),
    )
    match_time = when(col("adds"), add_duration("event_time", -from_delay))
    aggs = {"n_before": sum_before(col("net")), "added_before": max_before(match_time)}
    accumulated = with_running_aggregates(
        timeline,
        keys,
        unix_micros("event_time"),
        aggs,
        slice_bits=TIME_SLICE_BITS,
        is_hot=is_hot_key(deltas, keys),
    )
    n_matches = coalesce("n_before", lit(0)) + col("net")
    last_match = when(n_matches > 0, coalesce(match_time, "added_before"))
    probe_rows = accumulated.filter("is_probe")
    return probe_rows.select(
        *keys,
        "event_time",
        n_matches.alias("n_matches"),
        last_match.alias("last_match")
    )


def consecutive_transitions(
    events: DataFrame, keys: Sequence[str], column: str, max_gap: int
) -> DataFrame:
    """Return ``from_value, to_value, gap`` for consecutive events of a key at most ``max_gap`` apart.

    Events are deduplicated on key, time and ``column``, then ordered by time and ``column``.
    """
    micros = unix_micros("event_time")
    lagged = with_running_aggregates(
        events.select(*keys, "event_time", column).distinct(),
        keys,
        micros,
        {"previous": max_before(struct("event_time", column))},
        slice_bits=TIME_SLICE_BITS,
        then_by=[column],
        is_hot=is_hot_key(events, keys),
    )
    gap = (micros - unix_micros("previous.event_time")).alias("gap")
    pairs = lagged.select(
        *keys,
        col("previous")[column].alias("from_value"),
        col(column).alias("to_value"),
        gap
    )
    return pairs.filter(col("gap") <= max_gap)


def aggregate_bucket_spans(
    events: DataFrame, keys: Sequence[str], time_col: str, max_gap: int, *aggs: Column
) -> DataFrame:
    """Aggregate events to ``span_start``, ``span_end`` and ``aggs`` per key and time bucket of size ``max_gap``.

    No gap within a bucket can exceed ``max_gap``, so :func:`with_session_start` still finds the same sessions.
    """
    by_bucket = events.groupBy(*keys, time_bucket(time_col, max_gap).alias("slot"))
    return by_bucket.agg(
        F.min(time_col).alias("span_start"), F.max(time_col).alias("span_end"), *aggs
    ).drop("slot")


def with_session_start(
    spans: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Add the session start time ``run_start``, shared by a key's spans that overlap or are at most ``max_gap`` apart.

    A key has at most one span per time bucket, so its window partition is bounded by the time range covered.
    """
    window = Window.partitionBy(*keys).orderBy("span_start", "span_end")
    prev_max_end = F.max(unix_micros("span_end")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(
        unix_micros("span_start") - prev_max_end > max_gap, lit(True)
    )
    marked = spans.withColumn("run_start", when(is_new_session, col("span_start")))
    return marked.withColumn("run_start", F.max("run_start").over(window))
