"""Tests that operators optimized with bucketing and filtering match brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros

from eventferry.operators import pairs
from eventferry.operators.graphs import connected_components
from eventferry.operators.ranges import value_ranges
from eventferry.operators.running import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from eventferry.operators.timeline import (
    consecutive_transitions,
    count_earlier,
    count_recent,
    count_upcoming,
    aggregate_bucket_spans,
    with_session_start,
)
from tests.support import assert_same_rows, collect_tuples

TICKS = st.integers(-70, 70)
# One hot key with enough rows to be split into buckets, and one key below that threshold.
KEYED_TICKS = st.builds(
    lambda hot_ticks, cold_ticks: [("busy", tick) for tick in hot_ticks]
    + [("quiet", tick) for tick in cold_ticks],
    st.lists(TICKS, min_size=35, max_size=60),
    st.lists(TICKS, min_size=5, max_size=10),
)
# Microseconds per tick, chosen so rows fit in one bucket, span several buckets, or span higher-level buckets.
SCALE = st.sampled_from([1, 2**22, 2**34])


def make_timestamped_df(spark, rows, scale=1, names=("key", "tick")):
    df = spark.createDataFrame(pa.table(dict(zip(names, zip(*rows)))))
    return df.withColumn("event_time", timestamp_micros(col("tick") * scale))


def convert_to_ticks(counted, scale=1):
    event_time, last_match = (
        (unix_micros(name) / scale).cast("long")
        for name in ("event_time", "last_match")
    )
    return counted.select("key", event_time, "n_matches", last_match)


def brute_force_matches(probes, events, is_match):
    matches = {
        (key, probe_tick): [
            t for k, t in events if k == key and is_match(t, probe_tick)
        ]
        for key, probe_tick in probes
    }
    return [
        (key, probe_tick, len(ticks), max(ticks, default=None))
        for (key, probe_tick), ticks in matches.items()
    ]


@given(
    st.dictionaries(
        st.tuples(
            st.sampled_from(["a", None]),
            st.integers(-60, 60) | st.sampled_from([-(2**63), 2**63 - 1]),
        ),
        st.none() | st.integers(-9, 9),
        min_size=30,
    )
)
def test_running_aggregates_span_buckets_and_levels(spark, values):
    df = spark.createDataFrame(
        [(*row_key, v) for row_key, v in values.items()],
        "key string, at long, value int",
    )
    value = col("value")
    aggregates = {
        "sum": sum_before(value),
        "max": max_before(value),
        "min": min_after(value),
    }
    expected = []
    for (key, position), row_value in values.items():
        key_rows = [
            (pos, v) for (k, pos), v in values.items() if k == key and v is not None
        ]
        preceding = [v for pos, v in key_rows if pos < position]
        following = [v for pos, v in key_rows if pos > position]
        total = sum(preceding) if preceding else None
        expected.append(
            (
                key,
                position,
                row_value,
                total,
                max(preceding, default=None),
                min(following, default=None),
            )
        )
    assert_same_rows(
        with_running_aggregates(df, ["key"], col("at"), aggregates, slice_bits=(2, 2)),
        expected,
    )


@given(KEYED_TICKS, KEYED_TICKS, SCALE, st.booleans())
def test_count_earlier(spark, probes, events, scale, inclusive):
    counts_df = count_earlier(
        make_timestamped_df(spark, probes, scale),
        make_timestamped_df(spark, events, scale),
        ["key"],
        inclusive=inclusive,
    )
    assert_same_rows(
        convert_to_ticks(counts_df, scale),
        brute_force_matches(
            probes, events, lambda t, probe_tick: t < probe_tick + inclusive
        ),
    )


@given(KEYED_TICKS, KEYED_TICKS, SCALE, st.integers(1, 12))
def test_count_recent(spark, probes, events, scale, span):
    counts_df = count_recent(
        make_timestamped_df(spark, probes, scale),
        make_timestamped_df(spark, events, scale),
        ["key"],
        span * scale,
    )
    assert_same_rows(
        convert_to_ticks(counts_df, scale),
        brute_force_matches(
            probes, events, lambda t, probe_tick: probe_tick - span <= t <= probe_tick
        ),
    )


@given(KEYED_TICKS, KEYED_TICKS, SCALE, st.integers(1, 12))
def test_count_upcoming(spark, probes, events, scale, span):
    counts_df = count_upcoming(
        make_timestamped_df(spark, probes, scale),
        make_timestamped_df(spark, events, scale),
        ["key"],
        span * scale,
    )
    assert_same_rows(
        convert_to_ticks(counts_df, scale),
        brute_force_matches(
            probes, events, lambda t, probe_tick: probe_tick <= t <= probe_tick + span
        ),
    )


@given(KEYED_TICKS, SCALE, st.integers(1, 4))
def test_consecutive_transitions(spark, keyed_ticks, scale, max_gap):
    events = [
        (key, tick * scale, "xy"[index % 2])
        for index, (key, tick) in enumerate(keyed_ticks)
    ]
    ordered = sorted(set(events))
    transitions = [
        (a[0], a[2], b[2], b[1] - a[1])
        for a, b in zip(ordered, ordered[1:])
        if a[0] == b[0]
    ]
    events_df = make_timestamped_df(spark, events, names=("key", "tick", "value"))
    actual_df = consecutive_transitions(events_df, ["key"], "value", max_gap * scale)
    assert_same_rows(
        actual_df,
        [transition for transition in transitions if transition[3] <= max_gap * scale],
    )


@given(KEYED_TICKS, st.integers(1, 9))
def test_sessionizes_bucket_spans(spark, keyed_ticks, max_gap):
    expected = Counter()
    previous = None
    session_start = None
    for key, tick in sorted(keyed_ticks):
        if previous is None or previous[0] != key or tick - previous[1] > max_gap:
            session_start = tick
        expected[key, session_start] += 1
        previous = key, tick
    spans_df = aggregate_bucket_spans(
        make_timestamped_df(spark, keyed_ticks),
        ["key"],
        "event_time",
        max_gap,
        count("*").alias("n"),
    )
    sessions_df = (
        with_session_start(spans_df, ["key"], max_gap)
        .groupBy("key", unix_micros("run_start"))
        .sum("n")
    )
    assert_same_rows(sessions_df, [(*session, n) for session, n in expected.items()])


@pytest.mark.parametrize("min_buyers", [2, 3, 4])
def test_shared_buyer_pairs_with_several_large_baskets(spark, monkeypatch, min_buyers):
    monkeypatch.setattr(pairs, "_ITEMS_PER_BLOCK", 7)
    rng = random.Random(min_buyers)
    sizes = [60, 45, 45, 30, 20] + [rng.randint(1, 6) for _ in range(80)]
    baskets = {
        f"buyer {n}": sorted(map(str, rng.sample(range(60), size)))
        for n, size in enumerate(sizes)
    }
    expected = Counter(
        pair for basket in baskets.values() for pair in combinations(basket, 2)
    )
    rows = [(name, item) for name, basket in baskets.items() for item in basket]
    actual_df = pairs.shared_buyer_pairs(
        spark.createDataFrame(rows, "name string, item_id string"), min_buyers
    )
    assert_same_rows(
        actual_df, [(*pair, n) for pair, n in expected.items() if n >= min_buyers]
    )


def test_single_large_basket_does_not_cause_pair_explosion(spark):
    large_basket_df = spark.range(300_000).select(
        lit("Guest").alias("name"), col("id").cast("string").alias("item_id")
    )
    small_baskets_df = spark.createDataFrame(
        [("Ann", "1"), ("Ann", "2"), ("Bo", "2"), ("Bo", "x")], large_basket_df.schema
    )
    assert collect_tuples(
        pairs.shared_buyer_pairs(large_basket_df.union(small_baskets_df), 2)
    ) == [("1", "2", 2)]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1_000), 200)
    edges = (
        list(zip(chain, chain[1:]))
        + [(2_050, leaf) for leaf in range(2_000, 2_040)]
        + [(2_001, 2_050)]
    )
    edges += [tuple(rng.sample(range(3_000, 3_100), 2)) for _ in range(60)]
    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )


def test_value_ranges_skip_gaps_or_fall_back_to_single_range(spark):
    clustered_df = spark.createDataFrame(
        [(-5,), (None,), (1_000,), (1_007,)], "id long"
    )
    assert sorted(value_ranges(clustered_df, col("id"), width=10)) == [
        (-5, -5),
        (1_000, 1_007),
    ]
    assert value_ranges(spark.range(1_000), col("id"), width=10) == [(0, 999)]
    assert value_ranges(spark.range(0), col("id"), width=10) == []
