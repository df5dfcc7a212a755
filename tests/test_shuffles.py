"""Full-table reports shuffle each row once, distribute hot keys, and handle edge cases as specified.

All names and IDs are synthetic test data.
"""

from datetime import UTC, date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, length, unix_seconds, when

from eventferry.analytics.sales import activity_rollup
from eventferry.audits.delivery import field_mismatches, summarize_duplicate_ids
from eventferry.functions.times import as_wall_clock
from eventferry.operators.keys import latest_per_key
from eventferry.schemas import EVENT_FIELDS
from tests.support import assert_same_rows, frame, settings

N_ROWS = 24_000
NOON = datetime(2024, 3, 10, 12, tzinfo=UTC)
HOT_KEY_EVENT = {
    "event_id": "hot",
    "name": "Guest",
    "category": "Food",
    "item_id": "0",
    "event_time": NOON,
}


@pytest.fixture(autouse=True)
def unaided(spark):
    """Disable automatic broadcast joins and AQE so that small tables are planned like large ones."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, conf):
        yield


def measure_shuffles(df):
    """Execute ``df`` and return its shuffle metrics.

    ``n_rows`` is the total number of shuffle records written. ``busiest_share`` is the largest
    partition's share of the bytes in the largest shuffle.
    """
    df.collect()
    tracker = df.sparkSession.sparkContext._jsc.sc().env().mapOutputTracker()
    stack = [df._jdf.queryExecution().executedPlan()]
    n_rows = 0
    shuffle_sizes = []
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            n_rows += node.metrics().apply("shuffleRecordsWritten").value()
            shuffle_sizes.append(
                list(
                    tracker.getStatistics(node.shuffleDependency()).bytesByPartitionId()
                )
            )
    largest_shuffle = max(shuffle_sizes, key=sum)
    return SimpleNamespace(
        n_rows=n_rows, busiest_share=max(largest_shuffle) / sum(largest_shuffle)
    )


def purchases(spark, **hot_values):
    """Generate purchases ten seconds apart, cycling through 1,200 shoppers. Apply ``hot_values`` to every third row."""
    df = spark.range(N_ROWS, numPartitions=16).selectExpr(
        "id",
        "md5(string(id)) AS event_id",
        "concat('Shopper ', id % 1200) AS name",
        "'Purchase item' AS event_name",
        "if(id % 2 = 0, 'Food', 'Game') AS category",
        "string(id % 50) AS item_id",
        "2L AS item_quantity",
        "timestamp_seconds(id * 10) AS event_time",
    )
    is_hot = col("id") % 3 == 0
    return df.withColumns(
        {
            name: when(is_hot, hot_values[name]).otherwise(col(name))
            for name in hot_values
        }
    ).drop("id")


def to_source_form(events):
    return events.withColumns(
        {
            "row_seq": unix_seconds("event_time"),
            "event_time": as_wall_clock(col("event_time")),
        }
    )


def test_latest_per_key_ranks_nulls_lowest_and_removes_duplicates(spark):
    rows = [
        ("a", None, 9),
        ("a", -1, None),
        ("a", -1, 0),
        ("b", None, None),
        (None, 1, 5),
        (None, 2, 1),
        (None, 2, 1),
    ]
    latest = latest_per_key(
        spark.createDataFrame(rows, "key string, x int, y int"), ["key"], ["x", "y"]
    )
    assert_same_rows(latest, [("a", -1, 0), ("b", None, None), (None, 2, 1)])


def test_field_comparison_shuffles_each_side_once(spark):
    events = purchases(spark)
    # The limit covers the rows of both sides, one comparison result per ID, and partial daily counts.
    assert (
        measure_shuffles(field_mismatches(to_source_form(events), events)).n_rows
        < 3.1 * N_ROWS
    )


def test_field_comparison_distributes_hot_id(spark):
    events = purchases(spark, event_id="hot").filter(length("event_id") == 3)
    assert (
        measure_shuffles(field_mismatches(to_source_form(events), events)).busiest_share
        < 1 / 4
    )


@pytest.mark.parametrize("n_copies", [1, 40])
def test_field_comparison_handles_nulls_and_duplicates_regardless_of_skew(
    spark, n_copies
):
    noon = NOON.replace(tzinfo=None)
    source_rows = [
        {
            "row_seq": 2,
            "event_id": "a",
            "name": "Ann",
            "event_name": "a_b",
            "category": "Food",
            "event_time": noon,
        },
        {"row_seq": 1, "event_id": "a", "name": "Bo", "item_id": "old"},
        {"row_seq": 3, "event_id": "timeless", "name": ""},
        {"row_seq": 4, "event_id": "unsent"},
        {"row_seq": 5, "event_id": ""},
        {"row_seq": 6},
    ]
    warehouse_rows = [{"event_id": "timeless"}, {"event_id": "unknown"}] + n_copies * [
        {"event_id": "a", "name": "Ann", "item_id": "old"},
        {
            "event_id": "a",
            "name": "Bo",
            "event_name": "a b",
            "item_id": "old",
            "event_time": NOON,
        },
        {"event_id": ""},
        {},
    ]
    day = date(2024, 3, 10)
    mismatches = {
        (day, "category"): (1, 1),
        (day, "item_id"): (1, 0),
        (None, "name"): (1, 1),
    }
    assert_same_rows(
        field_mismatches(
            frame(spark, "source_events", source_rows),
            frame(spark, "warehouse_events", warehouse_rows),
        ),
        [
            (dt, field, 1, *mismatches.get((dt, field), (0, 0)))
            for dt in (day, None)
            for field in EVENT_FIELDS[1:]
        ],
    )


def test_duplicate_id_summary_shuffles_once(spark):
    assert measure_shuffles(summarize_duplicate_ids(purchases(spark))).n_rows <= N_ROWS


def test_duplicate_id_summary_preaggregates_duplicates_and_distributes_hot_id_versions(
    spark,
):
    assert (
        measure_shuffles(
            summarize_duplicate_ids(purchases(spark, **HOT_KEY_EVENT))
        ).n_rows
        < 0.7 * N_ROWS
    )
    assert (
        measure_shuffles(
            summarize_duplicate_ids(purchases(spark, event_id="hot"))
        ).busiest_share
        < 1 / 12
    )


@pytest.mark.parametrize("n_copies", [1, 40])
def test_duplicate_id_summary_handles_nulls_and_duplicates_regardless_of_skew(
    spark, n_copies
):
    rows = [{"event_id": "single"}, {"event_id": "A"}] + n_copies * [
        {"event_id": "a", "name": "Ann", "category": "", "event_time": NOON},
        {"event_id": "a", "name": "Ann", "item_id": "", "event_time": NOON},
        {"event_id": "a", "name": "Ann", "category": "", "event_time": NOON},
        {
            "event_id": "a",
            "name": "Ann",
            "category": "",
            "event_time": NOON.replace(microsecond=1),
        },
        *(2 * [{"event_id": "bare"}, {"event_id": ""}, {}]),
    ]
    assert_same_rows(
        summarize_duplicate_ids(frame(spark, "warehouse_events", rows)),
        [
            ("a", 4 * n_copies, 3, "category,item_id,event_time"),
            ("bare", 2 * n_copies, 1, ""),
        ],
    )


def test_rollup_shuffles_each_event_once(spark):
    # The limit covers the events, one row per shopper and category, and partial totals.
    assert measure_shuffles(activity_rollup(purchases(spark))).n_rows < 1.1 * N_ROWS


def test_rollup_preaggregates_duplicates_and_distributes_hot_name_events(spark):
    assert (
        measure_shuffles(activity_rollup(purchases(spark, **HOT_KEY_EVENT))).n_rows
        < 0.8 * N_ROWS
    )
    skewed_events = purchases(spark, name="Guest", category="Food", event_time=NOON)
    assert measure_shuffles(activity_rollup(skewed_events)).busiest_share < 1 / 12


@pytest.mark.parametrize("hot_names", [[], ["Ann"], [None], ["Ann", "", None]])
def test_rollup_handles_nulls_and_duplicates_regardless_of_skew(spark, hot_names):
    next_noon = NOON.replace(day=11)
    purchase = {"event_name": "Purchase item", "category": "Food", "event_time": NOON}
    events = [
        {**purchase, "name": "Ann", "event_id": "a", "item_quantity": 3},
        {**purchase, "name": "Ann", "event_id": "a", "item_quantity": -1},
        {**purchase, "name": "Ann", "event_id": "a"},
        {**purchase, "name": "Ann", "item_id": "a"},
        {**purchase, "name": "Ann", "event_time": next_noon},
        {"name": "Ann", "event_time": NOON},
        {"name": "", "event_time": NOON},
        {"category": "", "event_time": next_noon},
        {"name": "Timeless"},
        {},
    ]
    rows = [
        event
        for event in events
        for _ in range(40 if event.get("name") in hot_names else 2)
    ]
    assert_same_rows(
        activity_rollup(frame(spark, "warehouse_events", rows)),
        [
            ("day_category", NOON.date(), "Food", 4, 1, 4, 2),
            ("day_category", NOON.date(), None, 2, 2, 0, 0),
            ("day_category", next_noon.date(), "Food", 1, 1, 1, 0),
            ("day_category", next_noon.date(), "", 1, 0, 0, 0),
            ("day", NOON.date(), None, 6, 2, 4, 2),
            ("day", next_noon.date(), None, 2, 1, 1, 0),
            ("category", None, "Food", 5, 1, 5, 2),
            ("category", None, None, 2, 2, 0, 0),
            ("category", None, "", 1, 0, 0, 0),
            ("all", None, None, 8, 2, 5, 2),
        ],
    )
