"""Tests for tokenization, the word cache, batched column computation and document frequencies."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from eventferry.llm import census, memo
from eventferry.llm.arrays import bounded_slices, pack, unpack
from eventferry.llm.tasks import plain_text, with_computed_columns
from eventferry.llm.words import Words
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_prose, words

TEXTS = st.lists(st.none() | st.text("ab É字 \n\t\x0b\u00a0", max_size=20), max_size=6)


@settings(max_examples=300)
@given(TEXTS)
def test_tokenization_matches_reference_regex(texts):
    tokenized = Words(pa.array(["sliced off", *texts], pa.string())[1:])
    assert tokenized.counts.tolist() == [len(words(text)) for text in texts]
    assert tokenized.vocabulary.take(tokenized.codes).to_pylist() == [
        word for text in texts for word in words(text)
    ]


@settings(max_examples=200)
@given(TEXTS, st.integers(1, 4))
def test_window_hashes_match_iff_words_match(texts, width):
    expected = [
        tuple(tokens[i : i + width])
        for tokens in map(words, texts)
        for i in range(len(tokens) - width + 1)
    ]
    hashes = Words(pa.array(texts, pa.string())).windows(width).hashes.tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_pack_unpack_round_trip():
    values, offsets = unpack(
        pack(np.arange(5, dtype=np.uint32), np.array([0, 2, 2, 5]))[1:], np.uint32
    )
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4], [0, 0, 3])


def test_only_single_element_slices_exceed_limit():
    assert list(bounded_slices(np.array([2, 3, 9, 0, 5, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_word_cache_handles_slot_collisions_and_pool_overflow(monkeypatch):
    monkeypatch.setattr(memo, "_SLOTS", 16)
    monkeypatch.setattr(memo, "_POOL", 60)
    cache_misses = []

    def to_code_points(uncached_words):
        cache_misses.extend(uncached_words)
        return pa.array(
            [list(map(ord, word)) for word in uncached_words], pa.list_(pa.int32())
        )

    cache = memo.WordCache(to_code_points, np.int32)
    rng = random.Random(1)
    n_distinct = 0
    word_pool = generate_prose(rng, 30).split() + ["z" * 100]
    for _ in range(200):
        text = " ".join(rng.choices(word_pool, k=rng.randint(0, 6)))
        tokenized = Words(pa.array([text]))
        n_distinct += len(tokenized.vocabulary)
        assert cache(tokenized.vocabulary, tokenized.codes).to_pylist() == [
            list(map(ord, word)) for word in text.split()
        ]
    assert len(cache_misses) < n_distinct


def test_computed_columns_overwrite_same_name_and_preserve_others(spark):
    df = spark.createDataFrame(
        [(b"a\xffb", "old", "mine", 1)],
        "text binary, size string, computed string, `a.b` int",
    )
    result = with_computed_columns(
        df, lambda texts: {"size": [len(texts[0].as_py())]}, "size long", plain_text()
    )
    assert result.first().asDict() == {
        "text": b"a\xffb",
        "size": 3,
        "computed": "mine",
        "a.b": 1,
    }


def test_document_frequencies_across_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(census, "_HOME_BYTES", 2_000)
    rng = random.Random(2)
    rows = [
        (doc_id, "common " + generate_prose(rng, 30))
        for doc_id in rng.sample(range(-500, 500), 200)
    ]
    doc_ids_by_word = defaultdict(set)
    for doc_id, text in rows:
        for word in text.split():
            doc_ids_by_word[word].add(doc_id)

    def extract_unigrams(texts):
        tokenized = Words(texts)
        return tokenized, tokenized.windows(1)

    def get_word_stats(partition):
        return {
            "word": partition.words.vocabulary.take(partition.words.codes),
            "n": partition.holders,
            "first": partition.first_holders,
        }

    frequencies = census.DocumentFrequencies(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        extract_unigrams,
        with_first_holders=True,
    )
    word_stats = frequencies.map_homes(
        get_word_stats, "word string, n long, first long"
    )
    actual = (
        word_stats.select("word", "n", when(col("n") > 1, col("first")))
        .distinct()
        .collect()
    )
    assert set(actual) == {
        (word, len(ids), min(ids) if len(ids) > 1 else None)
        for word, ids in doc_ids_by_word.items()
    }


def test_frequency_levels_across_many_partitions_ignore_doc_ids(spark, monkeypatch):
    monkeypatch.setattr(census, "_HOME_BYTES", 2_000)
    rng = random.Random(3)
    rows = [
        (rng.choice([None, 1, 2]), "common " + generate_prose(rng, 30))
        for _ in range(200)
    ] + [(3, None)]
    doc_counts = Counter(word for _, text in rows for word in set(words(text)))

    def extract_unigrams(texts):
        tokenized = Words(texts)
        return tokenized, tokenized.windows(1)

    def get_word_levels(partition):
        tokenized = Words(partition.docs["text"])
        return {
            "word": tokenized.vocabulary.take(tokenized.codes),
            "level": partition.levels,
        }

    frequencies = census.DocumentFrequencies(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), extract_unigrams
    )
    actual = (
        frequencies.map_graded_homes(get_word_levels, "word string, level long")
        .distinct()
        .collect()
    )
    assert set(actual) == {
        (word, (n * n - 1).bit_length()) for word, n in doc_counts.items()
    }
