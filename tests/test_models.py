"""Tests that the models beat their baselines on holdout data, avoid data leakage and handle edge cases."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, format_string, lit, when

from eventferry.analytics import forecast, propensity, recommendations, segments
from eventferry.analytics.propensity import TRAINING_CUTOFF
from eventferry.sources.datasets import read_dataset
from tests.support import assert_same_rows, frame, query_rows, collect_tuples

NON_NULL_KEYS_FILTER = "name IS NOT NULL AND item_id IS NOT NULL"
HOLDOUT_FILTER = "event_time >= '2024-01-29 00:00:00+00'"


def test_every_holdout_click_is_scored_and_labeled(spark, data_dir):
    sql = f"""SELECT DISTINCT name, item_id, event_time, EXISTS (
            FROM warehouse_events p WHERE p.event_name = 'Purchase item' AND p.name = c.name AND p.item_id = c.item_id
            AND p.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 1 HOUR)
        FROM warehouse_events c WHERE event_name = 'Click item' AND {NON_NULL_KEYS_FILTER} AND {HOLDOUT_FILTER}"""
    scored = collect_tuples(propensity.predict_purchase_after_click(spark, data_dir))
    assert_same_rows([row[:4] for row in scored], query_rows(data_dir, sql))
    assert all(0 < row[4] < 1 for row in scored)


def test_purchase_probability_meets_auc_and_calibration_thresholds(spark, sample_dir):
    scored = collect_tuples(propensity.predict_purchase_after_click(spark, sample_dir))
    *_, purchased, probability = map(pd.Series, zip(*scored))
    positives = purchased.sum()
    negatives = (~purchased).sum()
    auc = (probability.rank()[purchased].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )
    assert auc >= 0.7
    assert abs(probability.mean() - purchased.mean()) < 0.05


def test_holdout_purchases_do_not_leak_into_purchase_probability(spark, awkward_dir):
    events_df = read_dataset(spark, awkward_dir, "warehouse_events")
    filtered_df = events_df.where(
        (col("event_time") < lit(TRAINING_CUTOFF)) | (col("event_name") == "Click item")
    )
    full_scores_df, filtered_scores_df = (
        propensity.score_holdout_clicks(df, TRAINING_CUTOFF)
        for df in (events_df, filtered_df)
    )
    assert_same_rows(
        full_scores_df.drop("purchased"), filtered_scores_df.drop("purchased")
    )


def get_items_by_name(data_dir, condition):
    sql = f"SELECT name, list(DISTINCT item_id) FROM warehouse_events WHERE {NON_NULL_KEYS_FILTER} AND {condition} GROUP BY 1"
    return {name: set(items) for name, items in query_rows(data_dir, sql)}


def collect_recommendations(spark, data_dir):
    recs_by_name = defaultdict(list)
    for name, *entry in sorted(
        collect_tuples(recommendations.recommend_items(spark, data_dir))
    ):
        recs_by_name[name].append(entry)
    return recs_by_name


def test_every_known_shopper_gets_up_to_ten_unseen_items(spark, data_dir):
    history = get_items_by_name(data_dir, f"NOT {HOLDOUT_FILTER}")
    recs_by_name = collect_recommendations(spark, data_dir)
    all_items = set().union(*history.values())
    assert set(recs_by_name) <= set(history)
    for name, seen in history.items():
        ranks, items, scores = (
            zip(*recs_by_name[name]) if recs_by_name[name] else ((), (), ())
        )
        assert ranks == tuple(range(1, min(10, len(all_items - seen)) + 1))
        assert len(set(items) & (all_items - seen)) == len(items)
        assert list(scores) == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )


def test_recommendation_hit_rate_beats_popularity_baseline(spark, sample_dir):
    history = get_items_by_name(sample_dir, f"NOT {HOLDOUT_FILTER}")
    holdout = get_items_by_name(sample_dir, HOLDOUT_FILTER)
    shoppers_per_item = Counter(item for items in history.values() for item in items)
    popular_items = sorted(
        shoppers_per_item, key=lambda item: (-shoppers_per_item[item], item)
    )
    recs_by_name = collect_recommendations(spark, sample_dir)

    def count_hits(recommend):
        return sum(
            bool(holdout.get(name, set()) & set(recommend(name))) for name in history
        )

    baseline = count_hits(
        lambda name: [item for item in popular_items if item not in history[name]][:10]
    )
    assert (
        count_hits(lambda name: [item for _, item, _ in recs_by_name[name]])
        > 1.5 * baseline
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(1)
    items = [f"{number:04}" for number in range(1_100)]
    histories = {"Guest": rng.sample(items, 1_000)}
    histories |= {
        f"shopper {n}": ["0000", *rng.sample(items[1:], rng.randint(1, 30))]
        for n in range(80)
    }
    cooccurrence = defaultdict(Counter)
    item_counts = Counter(item for history in histories.values() for item in history)
    for history in histories.values():
        for index, item in enumerate(history):
            for neighbor in (
                history[max(index - 4, 0) : index] + history[index + 1 : index + 5]
            ):
                cooccurrence[item][neighbor] += len(history) ** -0.5
    assert len(cooccurrence["0000"]) > 200
    totals = {item: weights.total() for item, weights in cooccurrence.items()}
    n_interactions = item_counts.total()
    expected = []
    for name, history in histories.items():
        affinities = {
            item: max(cooccurrence[seen][item] / totals[seen] for seen in history)
            for item in item_counts.keys() - history
        }
        ranked = sorted(
            (-round(affinity + item_counts[item] / n_interactions, 12), item)
            for item, affinity in affinities.items()
        )
        expected += [
            (name, rank, item, -score)
            for rank, (score, item) in enumerate(ranked[:10], 1)
        ]
    start = TRAINING_CUTOFF - timedelta(days=20)
    events = [
        (name, item, start + timedelta(minutes=n))
        for name, history in histories.items()
        for n, item in enumerate(history)
    ]
    events = spark.createDataFrame(
        events, "name string, item_id string, event_time timestamp"
    )
    assert_same_rows(
        recommendations.recommend(events, TRAINING_CUTOFF, succession=4), expected
    )


def test_recommends_remaining_items_when_shopper_has_seen_almost_all(spark):
    before_cutoff = lit(TRAINING_CUTOFF) - expr("INTERVAL 1 DAY")
    name = when(col("id") < 3_000, "Guest").otherwise("Ann").alias("name")
    events_df = spark.range(3_003).select(
        name,
        format_string("%04d", "id").alias("item_id"),
        before_cutoff.alias("event_time"),
    )
    guest_recs_df = recommendations.recommend(events_df, TRAINING_CUTOFF).where(
        "name = 'Guest'"
    )
    assert_same_rows(guest_recs_df.select("item_id"), [("3000",), ("3001",), ("3002",)])


def test_every_shopper_has_event_counts_and_a_segment(spark, data_dir):
    count_exprs = ", ".join(
        f"count(*) FILTER (event_name = '{label}')" for label in segments.LABELS
    )
    sql = f"""SELECT name, {count_exprs} FROM (SELECT DISTINCT * FROM warehouse_events)
        WHERE name IS NOT NULL AND event_name IN {segments.LABELS} GROUP BY 1"""
    shoppers = collect_tuples(segments.segment_shoppers(spark, data_dir))
    assert_same_rows([row[:5] for row in shoppers], query_rows(data_dir, sql))
    assert {row[5] for row in shoppers} <= {0, 1, 2, 3}


def test_segments_are_compact_and_assign_shoppers_to_nearest_centroid(
    spark, sample_dir
):
    shoppers = np.array(
        [
            row[1:]
            for row in collect_tuples(segments.segment_shoppers(spark, sample_dir))
        ]
    )
    points = np.log1p(shoppers[:, :4])
    segment_ids = shoppers[:, 4]
    assert set(segment_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segment_ids == segment_id].mean(axis=0) for segment_id in range(4)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), segment_ids]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert (
        assigned_sq_distances.sum() <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_fewer_distinct_shoppers_than_segments(spark):
    events_df = frame(
        spark,
        "warehouse_events",
        [{"name": name, "event_name": "Click item"} for name in "ab"],
    )
    assert_same_rows(
        segments.behaviour_segments(events_df),
        [("a", 1, 0, 0, 0, 0), ("b", 1, 0, 0, 0, 0)],
    )


def test_forecast_covers_every_category_and_hour(spark, data_dir):
    sql = f"""SELECT category, date_trunc('hour', event_time), count(*) FROM warehouse_events
        WHERE category IN {forecast.CATEGORIES} AND event_time::DATE BETWEEN '2024-02-05' AND '2024-02-11'
        GROUP BY ALL"""
    forecast_rows = collect_tuples(forecast.forecast_hourly_events(spark, data_dir))
    assert len(forecast_rows) == len({row[:2] for row in forecast_rows}) == 672
    assert_same_rows(
        [row[:3] for row in forecast_rows if row[2]], query_rows(data_dir, sql)
    )
    assert all(0 <= row[3] < math.inf for row in forecast_rows)


def test_forecast_beats_mean_baseline_without_holdout_leakage(spark, sample_dir):
    sql = """SELECT category, count(*) / 840 FROM warehouse_events
        WHERE event_time::DATE BETWEEN '2024-01-01' AND '2024-02-04' GROUP BY 1"""
    means = dict(query_rows(sample_dir, sql))
    events_df = read_dataset(spark, sample_dir, "warehouse_events")
    forecast_rows = collect_tuples(
        forecast.hourly_forecast(events_df, forecast.HISTORY_START)
    )
    squared_error = sum(
        (actual - predicted) ** 2 for _, _, actual, predicted in forecast_rows
    )
    assert squared_error < 0.95 * sum(
        (actual - means[category]) ** 2 for category, _, actual, _ in forecast_rows
    )
    train_only_forecast_df = forecast.hourly_forecast(
        events_df.where("event_time < '2024-02-05 00:00:00Z'"), forecast.HISTORY_START
    )
    assert_same_rows(
        train_only_forecast_df.drop("actual"),
        [(*row[:2], row[3]) for row in forecast_rows],
    )


def test_forecast_is_robust_to_single_hour_spike(spark, sample_dir):
    events_df = read_dataset(spark, sample_dir, "warehouse_events").select(
        "category", "event_time"
    )
    spike_df = spark.range(50_000).select(lit("Food"), lit(TRAINING_CUTOFF))
    baseline_total, total_with_spike = (
        forecast.hourly_forecast(df, forecast.HISTORY_START)
        .agg(F.sum("forecast"))
        .first()[0]
        for df in (events_df, events_df.union(spike_df))
    )
    assert baseline_total <= total_with_spike < 1.02 * baseline_total
