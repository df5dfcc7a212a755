"""Tests for benchmark decontamination against a brute-force search of every item window at every position."""

import random
import re

import pytest

from eventferry.llm.decontamination import MatchConfig, find_contamination
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    apply_random_edits,
    fold,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import assert_same_rows, get_final_plan

ITEM_SCHEMA = "item_id long, text string"


def reference_tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text))


def brute_force_contamination(rows, items, config):
    def shingles(window):
        width = min(config.shingle, len(window))
        return {
            tuple(window[start : start + width])
            for start in range(len(window) - width + 1)
        }

    def is_match(target, window):
        if config.containment is None:
            return target == window
        return len(shingles(target) & shingles(window)) >= config.containment * len(
            shingles(target)
        )

    targets = []
    for item_id, text in items:
        tokens = reference_tokenize(text)
        size = min(config.window or len(tokens), len(tokens))
        targets += [
            (item_id, tokens[start : start + size])
            for start in range(len(tokens) - size + 1)
            if tokens
        ]
    for doc_id, text in rows:
        tokens, hit_positions, matched_ids = reference_tokenize(text), set(), set()
        for item_id, target in (pair for pair in targets if set(pair[1]) & set(tokens)):
            for start in range(len(tokens) - len(target) + 1):
                if is_match(target, tokens[start : start + len(target)]):
                    hit_positions.update(range(start, start + len(target)))
                    matched_ids.add(item_id)
        yield doc_id, len(tokens), sorted(hit_positions), len(hit_positions), sorted(
            matched_ids - {None}
        ), bool(hit_positions)


def generate_contaminated_corpus():
    rng = random.Random(1)
    texts = [generate_prose(rng, size) for size in (2, 3, 9, 10, 11, 16, 25)] + [
        "Zulo",
        "la " * 12,
    ]
    items = [
        *enumerate(texts),
        (0, texts[0]),
        (20, texts[5]),
        (21, None),
        (22, "?!"),
        (None, "字 😀"),
    ]
    rows = []
    for doc_id in range(60):
        leaked_texts = [
            apply_random_edits(rng, rng.choice(texts), rng.randint(0, 2))
            for _ in range(rng.randint(0, 2))
        ]
        text = " ".join(
            [
                generate_prose(rng, rng.randint(0, 9)),
                *leaked_texts,
                generate_prose(rng, rng.randint(0, 3)),
            ]
        )
        rows.append(
            (doc_id, rng.choice([text, text.upper(), text.replace(" ", "_-\n")]))
        )
    return rows + make_edge_case_documents(), items


def collect_contamination_results(result_df):
    rows = result_df.select(
        "doc_id", "n_words", "hits", "n_hit", "item_ids", "contaminated"
    ).collect()
    return [
        (*row[:2], [pos for hit in row.hits for pos in range(*hit)], *row[3:])
        for row in rows
    ]


@pytest.mark.parametrize(
    "matching",
    [
        MatchConfig(),
        MatchConfig(4, shingle=1),
        MatchConfig(None, 0.75),
        MatchConfig(8, 0.5, 2),
    ],
    ids=str,
)
def test_hits_match_brute_force_with_edge_cases(spark, matching):
    rows, items = generate_contaminated_corpus()
    result_df = find_contamination(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        spark.createDataFrame(items, ITEM_SCHEMA),
        matching,
    )
    assert_same_rows(
        collect_contamination_results(result_df),
        list(brute_force_contamination(rows, items, matching)),
    )


def test_multi_block_benchmark_matches_brute_force(spark):
    rows, items = generate_contaminated_corpus()
    result_df = find_contamination(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        spark.createDataFrame(items, ITEM_SCHEMA),
        block_bytes=300,
    )
    assert_same_rows(
        collect_contamination_results(result_df),
        list(brute_force_contamination(rows, items, MatchConfig())),
    )


def test_avoids_corpus_shuffle_and_preserves_input_columns(spark):
    docs_df = spark.createDataFrame(
        [(1, "say Hello, world", "mine", "old")],
        f"{DOCUMENT_SCHEMA}, item_id string, hits string",
    )
    result_df = find_contamination(
        docs_df,
        spark.createDataFrame(
            [("greeting", "hello world")], "item_id string, text string"
        ),
    )
    assert "Exchange" not in get_final_plan(result_df)
    assert result_df.select("item_id", "hits", "item_ids").first() == (
        "mine",
        [(1, 3)],
        ["greeting"],
    )


def test_empty_tables(spark):
    docs_df = spark.createDataFrame([(1, "a b")], DOCUMENT_SCHEMA)
    items_df = spark.createDataFrame([(1, "a b")], ITEM_SCHEMA)
    assert collect_contamination_results(
        find_contamination(docs_df, items_df.limit(0))
    ) == [(1, 2, [], 0, [], False)]
    assert (
        collect_contamination_results(find_contamination(docs_df.limit(0), items_df))
        == []
    )
