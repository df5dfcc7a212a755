"""Test reports and audits against hand-computed results on a small synthetic dataset."""

from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventferry.catalog import jobs
from tests.awkward_data import ARROW_SCHEMAS
from tests.support import assert_same_rows, make_message

MONDAY = date(2024, 1, 1)
NEXT_MONDAY = date(2024, 1, 8)
MINUTES_PER_WEEK = 7 * 24 * 60


def at(minute):
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(minutes=minute)


def clock(minute):
    return at(minute).replace(tzinfo=None)


# Ann completes the funnel. Bo purchases without viewing the description and reviews a different item a week later.
WAREHOUSE_ROWS = [
    ("a1", "Ann", "Click item", "Food", "tea", 0, at(0)),
    ("a2", "Ann", "Click item description", "Food", "tea", 0, at(1)),
    ("a3", "Ann", "Purchase item", "Food", "tea", 2, at(3)),
    ("a3", "Ann", "Purchase item", "Food", "tea", 2, at(3)),
    ("a4", "Ann", "Review item", "Food", "tea", 0, at(60)),
    ("b1", "Bo", "Click item", "Food", "jam", 0, at(10)),
    ("b2", "Bo", "Purchase item", "Food", "jam", 5, at(15)),
    ("b3", "Bo", "Review item", "Game", "top", 0, at(MINUTES_PER_WEEK)),
]
# The deduplicated warehouse rows, followed by three lost rows, one pending in the topic and one with a null ID.
SOURCE_ROWS = [
    (*row[:6], row[6].replace(tzinfo=None)) for row in dict.fromkeys(WAREHOUSE_ROWS)
] + [
    (event_id, "Cy", None, None, None, None, clock(minute))
    for minute, event_id in enumerate(["c1", "c2", "c3", "c4", None], 100)
]
MESSAGES = [
    make_message(10, b"{}", sent=at(0)),
    make_message(11, b'{"event_id":"c4"}', sent=at(1)),
]
MESSAGES += [
    make_message(15, None, sent=at(2)),
    make_message(7, b"x", partition=1, sent=at(3)) | {"msg_key": b"k"},
]
COMMITS = [
    (1, "loader", 0, 15, at(5)),
    (2, "loader", 0, 11, at(6)),
    (3, "loader", 1, 2, at(7)),
]

EXPECTED = {
    "purchase_funnel_by_category": [("Food", 2, 1, 1, 1, 0.5)],
    "weekly_cohort_retention": [(MONDAY, 0, 2, 2, 1.0), (MONDAY, 1, 1, 2, 0.5)],
    "rollup_daily_category_activity": [
        ("day_category", MONDAY, "Food", 6, 2, 2, 7),
        ("day_category", NEXT_MONDAY, "Game", 1, 1, 0, 0),
        ("day", MONDAY, None, 6, 2, 2, 7),
        ("day", NEXT_MONDAY, None, 1, 1, 0, 0),
        ("category", None, "Food", 6, 2, 2, 7),
        ("category", None, "Game", 1, 1, 0, 0),
        ("all", None, None, 7, 2, 2, 7),
    ],
    "top_items_per_category": [
        (MONDAY, "Food", 1, "jam", 5, 1),
        (MONDAY, "Food", 2, "tea", 2, 1),
    ],
    "event_transitions": [
        ("Click item", "Click item description", 1, 0.5, 60.0),
        ("Click item", "Purchase item", 1, 0.5, 300.0),
        ("Click item description", "Purchase item", 1, 1.0, 120.0),
    ],
    "verify_reviews_against_purchases": [
        ("Ann", "tea", at(60), at(3), True),
        ("Bo", "top", at(MINUTES_PER_WEEK), None, False),
    ],
    "report_repeated_event_ids": [("a3", 2, 1, "")],
    "reconcile_source_with_warehouse": [
        (*WAREHOUSE_ROWS[2], 1, 2, "too_many"),
        *(
            (*row[:6], row[6].replace(tzinfo=UTC), 1, 0, "missing")
            for row in SOURCE_ROWS[-5:]
        ),
    ],
    "compare_hourly_checksums": [
        (at(0), 5, 6, False),
        (at(60), 6, 1, False),
        (at(MINUTES_PER_WEEK), 1, 1, True),
    ],
    "trace_daily_delivery": [
        (MONDAY, 11, 1, 6, 1, 3, 0.3),
        (NEXT_MONDAY, 1, 0, 1, 0, 0, 0.0),
    ],
    "find_relay_outages": [(7, 9, 3, clock(100), clock(102))],
    "find_offset_gaps": [(0, 12, 14, 3, at(1), at(2))],
    "measure_consumer_lag": [
        ("loader", 0, 11, 2, 17, at(1), False),
        ("loader", 1, 2, 1, 1, at(3), True),
    ],
    "report_partition_skew": [
        (0, 3, 19, 1.5, 0, 3, None, 0),
        (1, 1, 1, 0.5, 1, 0, "k", 1),
    ],
}


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by_hand")
    tables = {
        "warehouse_events": WAREHOUSE_ROWS,
        "source_events": [(row_seq, *row) for row_seq, row in enumerate(SOURCE_ROWS)],
        "topic_messages": [row.values() for row in MESSAGES],
        "consumer_commits": COMMITS,
    }
    for name, rows in tables.items():
        records = [dict(zip(ARROW_SCHEMAS[name].names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, ARROW_SCHEMAS[name]),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_computed_rows(spark, small_dir, name):
    assert_same_rows(jobs()[name](spark, small_dir), EXPECTED[name])
