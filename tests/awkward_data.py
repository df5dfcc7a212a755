"""Generate a small dataset in which nearly every row is an edge case.

All names, ids and corrupted strings are synthetic. Values come from short lists, and timestamps
from a coarse grid with one-microsecond jitter, so ties, duplicates and exact boundary values
are common. The date range spans the start of daylight saving time in North America.
"""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from eventferry.schemas import EVENT_FIELDS
from eventferry.sources.datasets import SCHEMAS

ARROW_SCHEMAS = {name: to_arrow_schema(schema) for name, schema in SCHEMAS.items()} | {
    "events": pa.schema(
        {
            "event_id": pa.int64(),
            "ts": pa.timestamp("us"),
            "user_id": pa.int64(),
            "event_type": pa.string(),
        }
    ),
    "orders": pa.schema(
        {
            "o_orderkey": pa.int64(),
            "o_custkey": pa.int64(),
            "o_orderstatus": pa.string(),
            "o_totalprice": pa.float64(),
            "o_orderdate": pa.timestamp("us"),
            "o_orderpriority": pa.string(),
        }
    ),
}

HEADER = ",".join(EVENT_FIELDS)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "tab\there",
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "#hash",
    "Zoë",
    "ｚ",
    "😀",
    "\u2028",
    "\x7f",
]
NAMES = ["Guest"] * 8 + ["Ann", "Bo", "Cy", "Di", "ann"] * 3 + [None, "", "😀", "ｚ"]
LABELS = [
    "Click_item",
    "Click_item_description",
    "Purchase_item",
    "Review_item",
] * 6 + [
    None,
    "",
    "purchase_item",
    "Purchase item",
    "Click__item",
]
CATEGORIES = ["Food", "Game"] * 4 + ["Clothes", "Eletronic", "Home_garden", "", None]
ITEMS = [letter * 40 for letter in "aaaabbcdef"] + ["", "😀", "ｚ", None]
QUANTITIES = [0, 0, 0, 1, 2, 5, 6, -2, None, 2**31 - 1, -(2**31)]
EDGE_CASE_PRICES = [
    None,
    0.1,
    -0.0,
    5e-324,
    1.7976931348623157e308,
    float("nan"),
    float("inf"),
    float("-inf"),
]
DAYS = [
    datetime(2024, *day)
    for day in ((1, 7), (1, 8), (1, 28), (1, 29), (2, 11), (2, 12), (3, 9), (3, 10))
]
EDGE_CASE_TIMESTAMPS = [
    None,
    None,
    datetime(1970, 1, 1, 0, 0, 5),
    datetime(1969, 12, 31, 23, 59, 59, 999_500),
]

EDGE_CASE_TIMESTAMP_STRINGS = [
    "2024-03-10 02:30:00",
    "2024-03-10T02:30:00.1",
    "2024-03-10 02:30:00.000001",
    "2024-03-10T02:30:00.1234567",
    "2024-03-10T02:30:00.",
    "2024-03-10T02:30:00Z",
    "2024-03-10 02:30:00.5+07:00",
    "2024-03-10T02:30:00-18:00",
    "2024-03-10T02:30:00+18:01",
    "2024-03-10T02:30:00+0700",
    "2024-03-10t02:30:00",
    "2024-03-10T02:30:00\n",
    " 2024-03-10T02:30:00",
    "2024-02-30T00:00:00",
    "2024-02-30T00:00:00Z",
    "2023-02-29 00:00:00",
    "2024-03-10T24:00:00",
    "2024-03-10T23:59:60",
    "2024-3-10T02:30:00",
    "0000-01-01T00:00:00",
    "2024-03-10",
    "2024",
    "٢٠٢٤-03-10T02:30:00",
    "soon",
    "",
]
EDGE_CASE_QUANTITY_JSON = [
    '"2"',
    '"+07"',
    '"-3"',
    '" 2"',
    '"two"',
    '""',
    "2.0",
    "2.5",
    "1e2",
    "true",
    "[1]",
    '{"n":1}',
    "null",
    "2147483647",
    "2147483648",
    "-2147483648",
    '"2147483648"',
    "1" * 45,
]
EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"{}",
    b"[]",
    b"7",
    b'"text"',
    b"plain words",
    b"\xff\xfe",
    b"\xef\xbb\xbf{}",
    b'{"event_id":"cut","name":"An',
    b'{"event_id":"cut","item_quantity":"2",',
    b'{"event_id":"tail"} more',
    b'{"event_id":"one"}{"event_id":"two"}',
    b'{"event_id":"one"},{"event_id":"two"}',
    b'{"event_id":"close"}]}',
    b'{"event_id":"comma",}',
    b"{'event_id':'single'}",
    b'{event_id:"bare"}',
    b'{"event_id":"nan","x":NaN}',
    b'{"event_id":"zero","item_quantity":02}',
    b'{"event_id":"raw\ttab"}',
    b'{"event_id":"bad\\q,"name":"escape"}',
    b' {\n "event_id": "spaced", "name": "Zo\\u00eb \\ud83d\\ude00"\n}\n',
    b'{"event\\u005fid":"escaped key"}',
    b'{"event_id":"first","event_id":"last","item_quantity":1,"item_quantity":"x","name":"a","name":null}',
    b'{"event_id":"mended","item_quantity":"x","item_quantity":3}',
    b'{"EVENT_ID":"upper","Name":"Mixed"}',
    b'{"event_id":"","EVENT_ID":"upper last"}',
    b'{"EVENT_ID":"upper first","event_id":null}',
    b'{"event_id":745,"name":true,"category":[1,"a"],"item_id":{"k":null},"event_name":1.5}',
    b'{"event_id":"time as number","event_time":2024}',
    b'{"event_id":"extra","channel":"app","":0,"deep":{"a":[{}]}}',
    b'{"event_id":"latin","name":"Ren\xe9e \xc3\xa9"}',
    b'{"event_id":"surrogate","name":"\xed\xa0\x80\xf0\x9f"}',
    b'[{"event_id":"in array","item_quantity":"4"}]',
    b'[{"event_id":"a"},{"event_id":"b"}]',
    b'[[{"event_id":"too deep"}]]',
    b'["{\\"event_id\\":\\"twice wrapped\\"}"]',
    b'[{"NAME":"Ren\xe9e","EVENT_ID":"all"}]',
    b'"{\\"event_id\\":\\"in string\\"}"',
    b'"{\\"event_id\\":\\"in string\\"} more"',
    b'"[{\\"event_id\\":\\"x\\"}]"',
    b'{"event_id":1.50,"name":1e5,"item_id":12345678901234567890.5,"category":-0,"item_quantity":3}',
    b'{"event\\u005fid" : 1.50,"name":"2.0 \\" 3","category":[1.0,{"k":"1.0"}],"item_quantity":"4"}',
    b'{"event_id":"repeats","item_quantity":{"k":1,"k":2}}',
    b'{"item_quantity":{"k":1,"k":2},"item_quantity":5}',
    b'{"event_id":"x"},null]} junk',
    b'{"event_id":"x"},null],"seal":0} junk',
    b'{"event_id":1.5.0}',
    b'{"name":1.5,2:3}',
    *(
        b'{"event_id":"q","name":"kept","item_quantity":%s}' % text.encode()
        for text in EDGE_CASE_QUANTITY_JSON
    ),
    *(
        json.dumps({"event_id": "t", "event_time": text}).encode()
        for text in EDGE_CASE_TIMESTAMP_STRINGS
    ),
]

VALID_CSV_LINE = "id,Ann,Click_item,Food,item,0,2024-03-10 02:30:00.120000"
VALID_CSV_LINES = [
    VALID_CSV_LINE,
    VALID_CSV_LINE,
    ",,,,,,",
    '"","","","","","",""',
    'NA, b ,a"b,"x ""q"", y",\\,+07,2024-03-10T02:30:00',
    '"""",",",😀,#,  "spaced","-2147483648","2024-03-10 02:30:00.1"',
]
MALFORMED_CSV_LINES = [
    " ",
    "too,few",
    VALID_CSV_LINE + ",",
    'id,"open,Click_item,Food,item,0,',
    'id,"a"b,Click_item,Food,item,0,',
    'id,"a" ,,,,,',
    ",,,,,2147483648,",
    ",,,,,2.0,",
    ",,,,, 1,",
    ",,,,,٣,",
    ",,,,,x,y",
    ",,,,,,2024-02-30 00:00:00",
    ",,,,,,2024-03-10 02:30:00Z",
    ",,,,,,2024-03-10 24:00:00",
    HEADER,
]
CSV_FILES = [
    [HEADER, *VALID_CSV_LINES],
    ["", "", HEADER.upper(), "", *VALID_CSV_LINES, ""],
    [
        '"event_time","NAME",item_quantity',
        "2024-01-02 03:04:05,Bo,3",
        ",,",
        "x,Cy,1",
        ",Di,2",
    ],
    [HEADER],
    [""],
    [HEADER + ",channel", VALID_CSV_LINE + ",app"],
    ["name,NAME", "a,b"],
    ['"name', "a"],
    [
        "a,b,c,d,e,",
        "1,1.5,x,,9223372036854775807,1e5",
        "-2,.5,1,,9223372036854775808,5.",
        '"+3",1,.,"",1,1E-2',
    ],
    [HEADER, *VALID_CSV_LINES],
    [HEADER, *reversed(VALID_CSV_LINES)],
    [HEADER],
    [HEADER, *VALID_CSV_LINES],
    *(
        [HEADER, VALID_CSV_LINE, malformed_line, VALID_CSV_LINE]
        for malformed_line in MALFORMED_CSV_LINES
    ),
]


def write_tables(data_dir, **tables):
    """Write Parquet tables to ``data_dir`` from lists of dicts. Omitted tables are written empty."""
    for name, schema in ARROW_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def write_empty_tables(data_dir):
    return write_tables(data_dir)


def write_edge_case_tables(data_dir, seed=7):
    rng = random.Random(seed)
    row_seqs = sorted(rng.sample(range(-20_000, 90_000), 700)) + [
        2**40,
        2**40 + 1,
        2**62,
    ]
    source_rows = [{"row_seq": row_seq, **_generate_event(rng)} for row_seq in row_seqs]
    for row, text in zip(
        source_rows[5::7], [*EDGE_CASE_TEXTS, "é" * 3_990, "\n" * 3_990, "x" * 7_700]
    ):
        row["name"] = text
    for row, text in zip(source_rows[6::7], EDGE_CASE_TEXTS):
        row["event_id"] = text
    forwarded_rows = [
        row
        for index, row in enumerate(source_rows)
        if index % 90 > 6 and rng.random() < 0.9
    ]
    messages = _generate_messages(rng, forwarded_rows[200:])
    tables = {
        "export_lines": [
            {"file_id": 3 * file_no - 4, "line_no": 2 * line_no, "line_text": text}
            for file_no, lines in enumerate(CSV_FILES)
            for line_no, text in enumerate(lines, 1 + file_no % 2)
        ],
        "source_events": source_rows,
        "source_changes": _generate_changes(rng, source_rows),
        "topic_messages": messages,
        "consumer_commits": _generate_commits(rng, messages),
        "warehouse_events": _generate_warehouse_rows(rng, forwarded_rows[:450]),
        "events": [
            {
                "event_id": n - 9,
                "ts": _generate_timestamp(rng),
                "user_id": user_id,
                "event_type": event_type,
            }
            for n, user_id in enumerate([None, -5, 0, 7, 12_345_678_901] * 4)
            for event_type in (
                "click",
                "view",
                "purchase",
                "purchase",
                "error",
                "Error",
                "",
                None,
            )
        ],
        "orders": [
            dict(
                zip(
                    ARROW_SCHEMAS["orders"].names,
                    (
                        2**63 - 1 - n,
                        -(2**63) + n,
                        text,
                        price,
                        _generate_timestamp(rng),
                        "A_b",
                    ),
                )
            )
            for n, (text, price) in enumerate(
                zip(EDGE_CASE_TEXTS, EDGE_CASE_PRICES * 3)
            )
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(data_dir, **tables)


def _generate_timestamp(rng):
    if rng.random() < 0.06:
        return rng.choice(EDGE_CASE_TIMESTAMPS)
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1, 120_000]))
    return rng.choice(DAYS) + timedelta(minutes=30 * rng.randrange(7)) + jitter


def _generate_event(rng):
    uuid = "{:08x}-aaaa-4bbb-8ccc-dddddddddddd".format(rng.getrandbits(32))
    event_id = rng.choice(
        [uuid] * 12 + [uuid.upper(), uuid + "\n", "shared", "also shared", "", None]
    )
    field_values = [
        rng.choice(values) for values in (NAMES, LABELS, CATEGORIES, ITEMS, QUANTITIES)
    ]
    return dict(zip(EVENT_FIELDS, [event_id, *field_values, _generate_timestamp(rng)]))


def _generate_changes(rng, source_rows):
    """Generate CDC records that move a few rows among a few states and delete all rows dated 1969-12-31."""
    rows = rng.sample(source_rows, 25) + [
        {"row_seq": 2**62 + n, **_generate_event(rng)} for n in range(-4, 9) if n
    ]
    change_types = [
        "INSERT",
        "UPDATE",
        "UPDATE",
        "UPDATE",
        "DELETE",
        "insert",
        "TRUNCATE",
    ]
    overrides = [_generate_event(rng), dict.fromkeys(EVENT_FIELDS)]
    changes = [
        (rng.choice(change_types), rng.choice([rows[0], *rows])) for _ in range(220)
    ]
    changes += [
        ("DELETE", row)
        for row in source_rows
        if row["event_time"] == EDGE_CASE_TIMESTAMPS[-1]
    ]
    return [
        {
            **row,
            **(
                overrides[1]
                if change_type == "DELETE"
                else rng.choice([{}, {}, *overrides])
            ),
            "change_id": 9_000 * index - 50_000,
            "change_type": change_type,
            "committed_at": datetime(2024, 3, 11, tzinfo=UTC)
            + timedelta(hours=rng.randrange(30)),
        }
        for index, (change_type, row) in enumerate(changes)
    ]


def _serialize_event(row):
    event = {name: row[name] for name in EVENT_FIELDS}
    return json.dumps(event, default=datetime.isoformat, ensure_ascii=False).encode()


def _generate_messages(rng, rows):
    burst_start = datetime(2024, 2, 12, 1)
    burst_events = [
        {
            **_generate_event(rng),
            "event_id": f"{name}{n % n_distinct}",
            "name": name,
            "event_time": burst_start + timedelta(seconds=4 * n),
        }
        for name, n_distinct in (("Crawler", 10), ("Almost", 9))
        for n in range(16)
    ]
    payloads = [
        _serialize_event(row) for row in rows + rng.sample(rows, 60) + burst_events
    ] + EDGE_CASE_PAYLOADS * 2
    rng.shuffle(payloads)
    offsets = {0: 5, 1: 16_380, 2: 2**32, 7: 2**28 - 40}
    send_days = [
        datetime(2024, *day, tzinfo=UTC)
        for day in ((2, 18), (2, 24), (2, 25), (2, 26), (2, 27), (3, 10))
    ]
    messages = []
    for payload in payloads:
        partition = rng.choice([0, 0, 1, 2, 7])
        offsets[partition] += rng.choice([1] * 12 + [2, 20_000])
        day = rng.choice({2: send_days[3:], 7: send_days[:2]}.get(partition, send_days))
        sent_at = day + timedelta(
            hours=rng.randrange(24), milliseconds=rng.choice([0, 0, 1])
        )
        key = (
            None
            if partition == 7
            else rng.choice([None, b"", b"key", b"a", "é".encode()])
        )
        messages.append(
            dict(
                zip(
                    SCHEMAS["topic_messages"].names,
                    (partition, offsets[partition], sent_at, key, payload),
                )
            )
        )
    return messages


def _generate_commits(rng, messages):
    partition_offsets = [
        (m["partition_id"], m["msg_offset"] + rng.randrange(2))
        for m in rng.sample(messages, 20)
    ]
    partition_offsets += [(1, 0), (9, 5), (7, 2**50)]
    groups = ["warehouse_loader", "debug_reader", "Debug_reader", ""]
    return [
        dict(
            zip(
                SCHEMAS["consumer_commits"].names,
                (
                    index,
                    rng.choice(groups),
                    *partition_offset,
                    messages[index]["msg_time"],
                ),
            )
        )
        for index, partition_offset in enumerate(partition_offsets)
    ]


def _generate_warehouse_rows(rng, rows):
    warehouse_rows = [dict.fromkeys(EVENT_FIELDS) for _ in range(3)]
    for row in rows + rng.sample(rows, 80):
        event_time = row["event_time"] and row["event_time"].replace(tzinfo=UTC)
        truncated_time = event_time and event_time.replace(
            microsecond=event_time.microsecond // 1_000 * 1_000
        )
        label = row["event_name"] and row["event_name"].replace("_", " ")
        corrupted_fields = rng.choice(
            [{}] * 12 + [{"event_time": None}, {"category": None}, {"item_quantity": 9}]
        )
        event = {name: row[name] for name in EVENT_FIELDS}
        warehouse_rows.append(
            {
                **event,
                "event_name": label,
                "event_time": rng.choice([event_time] * 5 + [truncated_time]),
                **corrupted_fields,
            }
        )
    return warehouse_rows
