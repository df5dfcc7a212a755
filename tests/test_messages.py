"""Tests for message serialization and deserialization. The corrupted payloads are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from eventferry.functions import times
from eventferry.functions.record import normalize_label, purchase_quantity
from eventferry.operators.messages import (
    parse_messages,
    read_events,
    to_messages,
    to_warehouse_form,
)
from eventferry.schemas import EVENT_FIELDS, TEXT_FIELDS
from eventferry.streaming.dead_letters import recover_dead_letters
from tests import plain_python
from tests.awkward_data import EDGE_CASE_PAYLOADS
from tests.support import (
    assert_same_rows,
    frame,
    make_message,
    read_table_rows,
    collect_tuples,
)

EVENTS = st.fixed_dictionaries(
    {
        **dict.fromkeys(TEXT_FIELDS, st.none() | st.text()),
        "item_quantity": st.none() | st.integers(-(2**31), 2**31 - 1),
        "event_time": st.none() | st.datetimes(),
    }
)
VALID_PAYLOAD = b'{"event_id":"e1","name":"A\\n\xc3\xa9","item_quantity":12,"event_time":"2024-03-10T02:30:00.5","x":[{}]}'
EDITS = st.tuples(
    st.integers(0, len(VALID_PAYLOAD)),
    st.integers(0, 2),
    st.sampled_from([b"", *(bytes([b]) for b in b'"\\{}[],: -0.\t\xff')]),
)


def parse_payloads(spark, payloads):
    messages_df = frame(
        spark,
        "topic_messages",
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
    )
    return collect_tuples(
        read_events(messages_df, keep=["msg_offset"])
        .orderBy("msg_offset")
        .drop("msg_offset")
    )


def test_message_is_compact_json_with_constant_key(spark):
    event_time = datetime(2024, 1, 2, 3, 4, 50, 120000)
    row = {
        "event_id": "e/1",
        "name": 'Zoë "Z"\t\\',
        "item_quantity": 3,
        "event_time": event_time,
    }
    expected = (
        '{"event_id":"e/1","name":"Zoë \\"Z\\"\\t\\\\","event_name":null,"category":null,"item_id":null,'
        '"item_quantity":3,"event_time":"2024-01-02T03:04:50.12"}'
    )
    assert collect_tuples(to_messages(frame(spark, "source_events", [row]))) == [
        (b"key", expected.encode())
    ]


@given(st.lists(EVENTS, min_size=20, max_size=40))
def test_events_round_trip_through_messages(spark, events):
    events_df = frame(spark, "source_events", events).select(*EVENT_FIELDS)
    messages_df = to_messages(events_df)
    assert_same_rows(read_events(messages_df), to_warehouse_form(events_df))
    assert_same_rows(
        read_events(messages_df),
        [
            plain_python.parse_event(payload)
            for _, payload in collect_tuples(messages_df)
        ],
    )


def test_other_column_types_round_trip_through_messages(spark):
    schema = "a bigint, b decimal(38, 30), c date, d boolean, e binary, f timestamp, g array<string>, h float"
    rows = [
        (
            -(2**63),
            Decimal("1.234567890123456789012E-7"),
            date(1, 1, 1),
            True,
            b"\xff",
            None,
            ["x", None],
            0.1,
        ),
        (
            None,
            None,
            None,
            None,
            None,
            datetime(2024, 11, 3, 5, 30, 0, 1, tzinfo=UTC),
            None,
            float("-inf"),
        ),
    ]
    df = spark.createDataFrame(rows, schema)
    assert_same_rows(parse_messages(to_messages(df, df.schema), df.schema), df)


def test_edge_case_payloads_match_strict_parser(spark):
    assert parse_payloads(spark, EDGE_CASE_PAYLOADS) == [
        plain_python.parse_event(payload) for payload in EDGE_CASE_PAYLOADS
    ]


@given(st.lists(st.lists(EDITS, min_size=1, max_size=2), min_size=150, max_size=200))
def test_corrupted_payloads_match_strict_parser(spark, edit_lists):
    payloads = []
    for edits in edit_lists:
        payload = VALID_PAYLOAD
        for position, length, replacement in edits:
            payload = payload[:position] + replacement + payload[position + length :]
        payloads.append(payload)
    assert parse_payloads(spark, payloads) == [
        plain_python.parse_event(payload) for payload in payloads
    ]


def test_truncated_payloads_parse_to_null_rows(spark):
    assert set(
        parse_payloads(
            spark, [VALID_PAYLOAD[:length] for length in range(len(VALID_PAYLOAD))]
        )
    ) == {plain_python.NULL_EVENT}


def test_dead_letter_recovery_matches_python_reference(spark, data_dir):
    expected = []
    for row in read_table_rows(data_dir, "topic_messages"):
        if not plain_python.is_valid_payload(row["msg_value"]):
            event = plain_python.repair_event(row["msg_value"])
            expected.append(
                (
                    row["partition_id"],
                    row["msg_offset"],
                    bool(event),
                    *(event or plain_python.NULL_EVENT),
                )
            )
    assert_same_rows(recover_dead_letters(spark, data_dir), expected)


@given(st.lists(st.datetimes(min_value=datetime(1, 1, 8)), min_size=20, max_size=40))
def test_time_functions_ignore_session_time_zone(spark, naive_times):
    naive_times += [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59, 1),
    ]
    event_time = col("event_time")
    instant = times.as_instant(event_time)
    actual_df = frame(
        spark, "source_events", [{"event_time": value} for value in naive_times]
    ).select(
        instant,
        times.as_wall_clock(instant),
        times.format_event_time(event_time),
        times.time_bucket_start(instant, times.HOUR),
        times.utc_date(instant),
        times.utc_week(instant),
    )
    expected = [
        (
            value.replace(tzinfo=UTC),
            value,
            value.isoformat(" ", "microseconds"),
            value.replace(minute=0, second=0, microsecond=0, tzinfo=UTC),
            value.date(),
            date.fromordinal(value.toordinal() - value.weekday()),
        )
        for value in naive_times
    ]
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize(
    ("label", "quantity", "expected"),
    [
        ("Purchase_item", 5, ("Purchase item", 5)),
        ("Purchase_item", 0, ("Purchase item", None)),
        ("purchase__item", 3, ("purchase  item", 0)),
        ("", None, ("", 0)),
        (None, 3, (None, 0)),
    ],
)
def test_label_and_quantity_rules(spark, label, quantity, expected):
    df = spark.createDataFrame([(label, quantity)], "label string, quantity int")
    normalized_quantity = purchase_quantity(df.label, df.quantity)
    assert collect_tuples(
        df.select(normalize_label(df.label), normalized_quantity)
    ) == [expected]
    assert collect_tuples(
        df.select(purchase_quantity(df.label, normalized_quantity))
    ) == [expected[1:]]
