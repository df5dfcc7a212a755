"""Tests for substring deduplication against a brute-force reference that indexes every word window."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from eventferry.llm import census, repeats
from eventferry.llm.repeats import PhraseAutomaton, find_repeats, remove_repeats
from eventferry.llm.words import Words, mix64
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    apply_random_edits,
    make_edge_case_documents,
    generate_prose,
    words,
)
from tests.support import assert_same_rows


def brute_force_remove_repeats(rows, width):
    def get_windows(text):
        tokens = words(text)
        return [
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        ]

    first_id_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for window in get_windows(text):
            first_id_by_window.setdefault(window, doc_id)
    for doc_id, text in rows:
        starts = (
            []
            if doc_id is None
            else [
                pos
                for pos, window in enumerate(get_windows(text))
                if first_id_by_window[window] < doc_id
            ]
        )
        removed = {start + offset for start in starts for offset in range(width)}
        yield doc_id, len(words(text)), len(removed), [
            word for pos, word in enumerate(words(text)) if pos not in removed
        ]


def assert_matches_brute_force(spark, rows, width):
    results = remove_repeats(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), width
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, words(row.text)) for row in results
    ]
    assert_same_rows(actual, list(brute_force_remove_repeats(rows, width)))


def generate_overlapping_documents(seed):
    rng = random.Random(seed)
    passages = [generate_prose(rng, rng.randint(3, 60)) for _ in range(12)]

    def generate_text():
        parts = [
            apply_random_edits(rng, rng.choice(passages), rng.randint(0, 2))
            for _ in range(rng.randint(0, 3))
        ]
        return rng.choice([" ", "\n", " \t "]).join(
            f"{generate_prose(rng, 20)} {' '.join(parts)}".split()
        )

    return [(doc_id, generate_text()) for doc_id in rng.sample(range(-100, 1_000), 150)]


@pytest.mark.parametrize("width", [1, 4, 13])
def test_removal_matches_brute_force_with_edge_cases(spark, monkeypatch, width):
    monkeypatch.setattr(census, "_HOME_BYTES", 20_000)
    monkeypatch.setattr(repeats, "_CORPUS_BYTES_PER_SHARD", 10_000)
    assert_matches_brute_force(
        spark, generate_overlapping_documents(width) + make_edge_case_documents(), width
    )


def test_result_is_exact_despite_hash_collisions(spark, monkeypatch):
    def get_colliding_windows(texts, width):
        tokenized = Words(texts)
        windows = tokenized.windows(width)
        return tokenized, replace(
            windows, hashes=mix64(windows.hashes % np.uint64(500))
        )

    monkeypatch.setattr(repeats, "_windows", get_colliding_windows)
    monkeypatch.setattr(repeats, "_CORPUS_BYTES_PER_SHARD", 10_000)
    assert_matches_brute_force(spark, generate_overlapping_documents(7), 6)


def test_frequent_passage_is_spread_across_shards(spark):
    rng = random.Random(3)
    boilerplate = generate_prose(rng, 40)
    rows = [
        (doc_id, f"{generate_prose(rng, 15)} {boilerplate}") for doc_id in range(3_000)
    ]
    assert_matches_brute_force(spark, rows, 13)
    frequencies = census.DocumentFrequencies(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        lambda texts: repeats._windows(texts, 13),
        with_first_holders=True,
    )
    segments_df = frequencies.map_homes(
        lambda partition: repeats._repeated_segments(partition, 13),
        repeats._SEGMENTS_SCHEMA,
    )
    assert (
        max(
            row["count"]
            for row in segments_df.groupBy("source_id", "copy").count().collect()
        )
        < 300
    )


def test_finds_long_duplicate_across_multiple_automata(spark):
    rng = random.Random(4)
    long_text = generate_prose(rng, 90_000)
    assert_matches_brute_force(
        spark, [(1, long_text), (2, apply_random_edits(rng, long_text, 50))], 13
    )


def test_removal_preserves_line_breaks_and_unaffected_texts_and_columns(spark):
    rows = [
        (1, " a b  c\n"),
        (2, "x\ty a b c\n\nz"),
        (3, "a b c  p q a b c "),
        (4, "u  a b c v"),
        (5, None),
    ]
    docs_df = spark.createDataFrame(
        [(*row, "s", "k", "r") for row in rows],
        f"{DOCUMENT_SCHEMA}, spans string, text_key string, rest string",
    )
    result_df = remove_repeats(docs_df, 3).orderBy("doc_id")
    assert result_df.columns == [*docs_df.columns, "n_words", "n_removed"]
    assert [row.text for row in result_df.collect()] == [
        " a b  c\n",
        "x\ty\nz",
        "p q",
        "u v",
        None,
    ]
    assert result_df.select("spans", "text_key", "rest").distinct().collect() == [
        ("s", "k", "r")
    ]


def test_spans_reference_first_document_containing_phrase(spark):
    docs_df = spark.createDataFrame(
        [(5, "a b c d"), (7, "e f g"), (9, "x a b c d e f g"), (11, "d e f")],
        DOCUMENT_SCHEMA,
    )
    assert_same_rows(
        find_repeats(docs_df, 3).drop("text_key"),
        [(9, 1, 5, 5), (9, 5, 8, 7), (11, 0, 3, 9)],
    )


def test_automaton_matches_whole_words_within_one_text():
    automaton = PhraseAutomaton(pa.array(["a b c", "d a"]), 2)
    starts, passages = automaton.locate(Words(pa.array(["ab c a", "b c d a b"])))
    assert (starts.tolist(), passages.tolist()) == ([3, 5, 6], [0, 1, 0])


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], DOCUMENT_SCHEMA)).collect() == []
