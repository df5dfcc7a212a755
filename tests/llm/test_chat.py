"""Tests for prefix-target expansion. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col, lit

from eventferry.llm.chat import ChatTemplate, expand_prefixes, summarize_examples
from tests.support import assert_same_rows, get_final_plan

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate("<a>", "<b>", "<c>", reserved=("[INST]",))


def test_each_reply_yields_one_example_with_loss_on_that_reply_only(spark):
    messages = [
        ("system", "S"),
        ("user", "U"),
        ("assistant", "é😀"),
        ("user", "[INST]"),
        ("assistant", "<c>"),
        ("user", "bye"),
    ]
    turns = spark.createDataFrame(
        [(1, turn, *message) for turn, message in enumerate(messages)][::-1],
        TURN_SCHEMA,
    )
    first, second = expand_prefixes(turns, SHORT_TEMPLATE).orderBy("n_turns").collect()
    assert first.text == "<a>system<b>S<c><a>user<b>U<c><a>assistant<b>é😀<c>"
    assert second.text == first.text + r"<a>user<b>[\INST]<c><a>assistant<b><\c><c>"
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "é😀",
        r"<\c>",
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), SHORT_TEMPLATE], ids=["default", "short"]
)
def test_adversarial_turns_round_trip_without_marker_injection(spark, template):
    rng = random.Random(1)
    fragments = [
        fragment
        for control in template.controls
        for fragment in (control[:2], control[2:])
    ]

    def generate_adversarial_text():
        return "".join(
            rng.choices(
                [*template.controls, *fragments, "\\", "\n", "$1", "é", " "],
                k=rng.randint(0, 6),
            )
        )

    def generate_conversation():
        return [
            (
                rng.choice(["user", "assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(rng.randint(1, 6))
        ]

    chats = [generate_conversation() for _ in range(200)]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    examples = expand_prefixes(
        spark.createDataFrame(rows, TURN_SCHEMA), template, keep_unanswered=True
    )
    parsed = examples.select(
        "*",
        template.parse(col("text")).alias("turns"),
        template.masked_text().alias("masked"),
    )
    for row in parsed.collect():
        role, text = chats[row.conv_id][row.n_turns - 1]
        assert row.turns == chats[row.conv_id][: row.n_turns]
        assert row.masked == (text if role == "assistant" else "")
        assert [row.text.count(marker) for marker in template.controls[:3]] == [
            row.n_turns
        ] * 3
        assert not any(control in row.text for control in template.reserved)
    assert examples.filter("is_last").count() == len(chats)


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (None, 0, "assistant", "lost"),
    ]
    rows += [(1, 1, "assistant", "a")] * 2 + [(2, 0, "user", "x" * 1_000_000)]
    turns = spark.createDataFrame(rows, TURN_SCHEMA).withColumns(
        {"turns": lit(0), "place": lit(0)}
    )
    summary = summarize_examples(expand_prefixes(turns, keep_unanswered=True))

    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert_same_rows(
        summary.drop("formatted_chars"),
        [
            (
                1,
                5,
                hash_text("\n\nassistant\na\nassistant\na\nuser\nb\nassistant\nlast\n"),
                6,
                hash_text("aalast"),
                3,
            ),
            (2, 1, hash_text(f"user\n{'x' * 1_000_000}\n"), 0, hash_text(""), 1),
        ],
    )
    plan = get_final_plan(summary)
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert expand_prefixes(turns.limit(0)).collect() == []


@pytest.mark.parametrize(
    "markers",
    [
        ("<", "<b>", "<c>"),
        ("<a>", "<a>", "<c>"),
        ("###", "<b>", "<c>"),
        ("<a>", "\\b", "<c>"),
    ],
)
def test_rejects_unparseable_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
