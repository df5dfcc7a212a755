"""Test jobs that have no reference SQL, checking error bounds for sketches and invariants for the rest."""

import math
import re
import zlib
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql.functions import col, md5

from eventferry.analytics import audience
from eventferry.analytics.items import navigation_pagerank, rank_items_by_navigation
from eventferry.audits import screening
from eventferry.audits.topic_health import approx_delivery_latency
from eventferry.plans.csv_export import seed_csv_folder, seed_event_table
from eventferry.plans.topic_tools import publish_table_snapshot
from eventferry.schemas import EVENT
from eventferry.sources.csv_files import read_csv
from eventferry.sources.datasets import read_dataset
from eventferry.sources.generator import generate_events
from eventferry.sources.topics import FolderTopic
from eventferry.streaming import health
from eventferry.streaming.archive import archive_raw_topic
from tests.support import (
    assert_same_rows,
    write_input_file,
    make_message,
    query_rows,
    settings,
    read_table_rows,
    collect_tuples,
)


def test_latency_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = """SELECT msg_time::DATE, list_sort(list(epoch_us(msg_time) - epoch_us(event_time)))
        FROM topic_events WHERE event_time IS NOT NULL GROUP BY 1"""
    latencies = dict(query_rows(data_dir, sql))
    daily_stats = collect_tuples(approx_delivery_latency(spark, data_dir))
    assert len(daily_stats) == len(latencies)
    for day, n, *estimates, max_latency in daily_stats:
        assert (n, max_latency) == (len(latencies[day]), latencies[day][-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n), n)
            assert (
                latencies[day][min_rank - 1] <= estimate <= latencies[day][max_rank - 1]
            )


def assert_heavy_hitters_found(heavy_hitters, exact_counts):
    totals = Counter()
    for (field, _), n in exact_counts.items():
        totals[field] += n
    assert {key for key, n in exact_counts.items() if n >= 0.01 * totals[key[0]]} <= {
        row[:2] for row in heavy_hitters
    }
    for field, value, estimate, total in heavy_hitters:
        assert total == totals[field]
        assert exact_counts[field, value] >= 0.005 * total
        assert abs(estimate - exact_counts[field, value]) <= 0.005 * total


def test_hot_key_candidates_include_all_heavy_hitters(spark, data_dir):
    exact_counts = Counter(
        (field, value)
        for row in query_rows(
            data_dir, "SELECT name, item_id, category FROM topic_events"
        )
        for field, value in zip(health.KEY_CANDIDATES, row)
        if value is not None
    )
    assert_heavy_hitters_found(
        collect_tuples(health.approx_hot_key_candidates(spark, data_dir)), exact_counts
    )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, workspace, tmp_path
):
    table = workspace.table("hot", health.HOT_VALUE_SCHEMA)
    exact_counts = Counter()
    for batch in range(3):
        names = (
            [f"once {batch} {n}" for n in range(20_000)]
            + [""] * 220
            + [f"burst {batch}"] * 320 * batch
        )
        exact_counts.update(("name", name) for name in names)
        write_input_file(
            tmp_path,
            "topic_messages",
            [make_message(n, {"name": name}, batch) for n, name in enumerate(names)],
        )
        query = health.start_hot_value_watch(
            FolderTopic(spark, str(tmp_path)).stream(), table, workspace.run()
        )
        query.awaitTermination()
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
        assert_heavy_hitters_found(collect_tuples(table.read()), exact_counts)


def test_screening_has_no_false_negatives(spark, data_dir):
    sql = """SELECT partition_id, msg_offset, event_id, (event_id IN (SELECT event_id FROM warehouse_events)) IS TRUE
        FROM topic_events WHERE event_id <> ''"""
    is_loaded = {row[:3]: row[3] for row in query_rows(data_dir, sql)}
    screened = collect_tuples(screening.approx_screen_loaded_events(spark, data_dir))
    assert sorted(row[:3] for row in screened) == sorted(is_loaded)
    assert all(row[3] for row in screened if is_loaded[row[:3]])
    is_false_positive = {row[2]: row[3] for row in screened if not is_loaded[row[:3]]}
    assert sum(is_false_positive.values()) <= 0.02 * len(is_false_positive) + 5


def test_bloom_filter_size_and_false_positive_rate_are_bounded_at_capacity(
    spark, workspace
):
    def generate_ids(start):
        return spark.range(start, start + 500_000).select(
            md5(col("id").cast("string")).alias("event_id")
        )

    bloom_table = workspace.table("summary", screening.BLOOM_FILTER_SCHEMA)
    screening.store_id_bloom_filter(generate_ids(0), bloom_table)
    assert bloom_table.folder.size_in_bytes() <= 4 * 500_000
    assert (
        screening.probe_id_bloom_filter(generate_ids(0), bloom_table)
        .filter("NOT maybe_loaded")
        .isEmpty()
    )
    assert (
        screening.probe_id_bloom_filter(generate_ids(500_000), bloom_table)
        .filter("maybe_loaded")
        .count()
        <= 0.015 * 500_000
    )


def test_active_shopper_estimates_are_within_five_percent(spark, data_dir):
    sql = """SELECT event_time::DATE, count(*), list(DISTINCT name) FROM warehouse_events
        WHERE name IS NOT NULL AND event_time IS NOT NULL GROUP BY 1"""
    exact_rows = query_rows(data_dir, sql)
    approx_rows = collect_tuples(audience.approx_active_shoppers(spark, data_dir))
    assert sorted(row[:2] for row in approx_rows) == sorted(
        row[:2] for row in exact_rows
    )
    for day, _, *estimates in approx_rows:
        for window_days, estimate in zip((1, 7, 28), estimates):
            exact = len(
                {
                    name
                    for event_day, _, names in exact_rows
                    if 0 <= (day - event_day).days < window_days
                    for name in names
                }
            )
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_daily_sketches_can_be_stored_incrementally(spark, workspace, awkward_dir):
    events_df = read_dataset(spark, awkward_dir, "warehouse_events")
    sketches = audience.daily_sketch_table(spark, workspace.name("sketches"))
    for time_filter in (
        "event_time < '2024-02-12 00:00:00Z'",
        "event_time >= '2024-01-28 00:00:00Z'",
    ):
        audience.store_daily_sketches(events_df.filter(time_filter), sketches)
    assert_same_rows(
        audience.estimate_active_shoppers(sketches.read()),
        audience.approx_active_shoppers(spark, awkward_dir),
    )


def test_navigation_pagerank_matches_reference_power_iteration(spark, data_dir):
    sql = """SELECT DISTINCT name, event_time, item_id FROM warehouse_events WHERE event_name = 'Click item'
        AND name IS NOT NULL AND event_time IS NOT NULL AND item_id IS NOT NULL ORDER BY ALL"""
    clicks = query_rows(data_dir, sql)
    edges = [
        (prev[2], curr[2])
        for prev, curr in zip(clicks, clicks[1:])
        if prev[0] == curr[0]
        and prev[2] != curr[2]
        and (curr[1] - prev[1]).total_seconds() <= 1_800
    ]
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    items = {item for _, _, item in clicks}
    scores = {item: 1 / len(items) for item in items}
    for _ in range(20):
        dangling_mass = sum(scores[item] for item in items if not out_degree[item])
        contributions = {item: dangling_mass / len(items) for item in items}
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            item: 0.15 / len(items) + 0.85 * contributions[item] for item in items
        }
    assert_same_rows(
        rank_items_by_navigation(spark, data_dir),
        [(i, scores[i], in_degree[i]) for i in items],
    )


def test_archive_manifest(spark, data_dir):
    groups = defaultdict(list)
    for row in read_table_rows(data_dir, "topic_messages"):
        groups[row["msg_time"].date(), row["partition_id"]].append(
            (row["msg_offset"], row["msg_value"])
        )
    expected = []
    for group_key, messages in groups.items():
        offsets, values = zip(*messages)
        non_null_values = [value for value in values if value is not None]
        size_and_checksum = sum(map(len, non_null_values)), sum(
            map(zlib.crc32, non_null_values)
        )
        expected.append(
            (
                *group_key,
                len(values),
                values.count(None),
                min(offsets),
                max(offsets),
                *size_and_checksum,
            )
        )
    assert_same_rows(archive_raw_topic(spark, data_dir), expected)


def test_snapshot_has_contiguous_offsets_in_row_order_and_one_partition_per_key(
    spark, data_dir
):
    published = sorted(collect_tuples(publish_table_snapshot(spark, data_dir)))
    sql = "SELECT row_seq, coalesce(event_id, 'key'), payload FROM source_json WHERE change_type = 'SNAPSHOT'"
    assert_same_rows(
        [(row_seq, key, value) for row_seq, _, _, key, value in published],
        query_rows(data_dir, sql),
    )
    next_offset, partition_by_key = Counter(), {}
    for _, partition, offset, key, _ in published:
        assert partition == partition_by_key.setdefault(key, partition)
        assert offset == next_offset[partition]
        next_offset[partition] += 1
    assert set(next_offset) == (set(range(16)) if published else set())


def test_seeded_table_matches_source_row_count(spark, data_dir):
    row_numbers = sorted(
        row_no
        for (row_no,) in collect_tuples(
            seed_event_table(spark, data_dir).select("row_no")
        )
    )
    assert row_numbers == list(range(len(read_table_rows(data_dir, "source_events"))))


def test_generated_events_are_valid_and_uniformly_distributed(spark):
    n = 40_000
    _, ids, names, labels, categories, items, quantities, times = zip(
        *sorted(collect_tuples(generate_events(spark, n)))
    )
    assert len(set(ids)) == len(set(items)) == n
    assert all(
        re.fullmatch(
            "[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", i
        )
        for i in ids
    )
    assert all(re.fullmatch("[0-9a-f]{40}", item) for item in items)
    assert all(re.fullmatch("[A-Z][a-z]+ [A-Z][a-z]+", name) for name in names)
    assert times[0] == datetime(2024, 1, 1) and list(times) == sorted(times)
    assert all(
        (quantity > 0) == (label == "Purchase_item")
        for label, quantity in zip(labels, quantities)
    )

    def approx_count(probability):
        return pytest.approx(
            n * probability, abs=5 * math.sqrt(n * probability * (1 - probability))
        )

    assert (
        list(Counter(zip(labels, categories)).values()) == [approx_count(1 / 16)] * 16
    )
    assert (
        list(Counter(filter(None, quantities)).values()) == [approx_count(1 / 20)] * 5
    )


def test_same_seed_generates_same_events_regardless_of_partitioning(spark, tmp_path):
    exported_df = seed_csv_folder(spark, str(tmp_path), 500, seed=5)
    assert_same_rows(
        exported_df, generate_events(spark, 5_000, seed=5).filter("row_no < 500")
    )
    assert_same_rows(read_csv(spark, str(tmp_path), EVENT), exported_df.drop("row_no"))
    assert exported_df.join(generate_events(spark, 500, seed=6), "event_id").isEmpty()


def test_navigation_pagerank_is_unchanged_by_edge_salting(
    spark, awkward_dir, monkeypatch
):
    events_df = read_dataset(spark, awkward_dir, "warehouse_events")
    unsalted = collect_tuples(navigation_pagerank(events_df, iterations=3))
    monkeypatch.setattr("eventferry.operators.graphs._EDGES_PER_SALT", 1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(navigation_pagerank(events_df, iterations=3), unsalted)
