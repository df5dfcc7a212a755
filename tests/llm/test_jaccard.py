"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import GroupedData

from eventferry.llm import census, jaccard
from eventferry.llm.jaccard import (
    symmetric_difference_lower_bound,
    similar_pairs,
    similarity_groups,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    apply_random_edits,
    fold,
    make_edge_case_documents,
    generate_prose,
    words,
)
from tests.support import assert_same_rows


def shingles(text, width):
    tokens = words(fold(text))
    return frozenset(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def find_similar_pairs(shingle_sets, threshold):
    for (left_id, left_set), (right_id, right_set) in combinations(
        [(i, s) for i, s in shingle_sets if s and i is not None], 2
    ):
        if len(left_set & right_set) >= Fraction(str(threshold)) * len(
            left_set | right_set
        ):
            yield max(left_id, right_id), min(left_id, right_id), len(
                left_set & right_set
            ) / len(left_set | right_set)


def brute_force_groups(rows, width, threshold):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for left_id, right_id, _ in find_similar_pairs(shingle_sets, threshold):
        merged = components[left_id] | components[right_id]
        components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingle_set), min(components[doc_id]))
        for doc_id, shingle_set in shingle_sets
    ]


def generate_near_duplicate_clusters(seed):
    """Generate star- and chain-shaped clusters of edited copies, with many pairs near any similarity threshold."""
    rng, texts = random.Random(seed), []
    for _ in range(12):
        cluster = [generate_prose(rng, rng.choice([2, 8, 40, 150]))]
        for _ in range(rng.randint(0, 35)):
            cluster.append(
                apply_random_edits(
                    rng, rng.choice([cluster[0], cluster[-1]]), rng.randint(0, 3)
                )
            )
        texts += [text.upper() if rng.random() < 0.2 else text for text in cluster]
    return list(zip(rng.sample(range(-100, 5_000), len(texts)), texts))


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(census, "_HOME_BYTES", 20_000)
    monkeypatch.setattr(jaccard, "_TILE", 4)


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (5, 0.8), (1, 0.5), (2, 1.0)])
def test_groups_match_brute_force_with_edge_cases(spark, small_parts, width, threshold):
    rows = generate_near_duplicate_clusters(width) + make_edge_case_documents()
    groups_df = similarity_groups(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), width, threshold
    )
    assert_same_rows(groups_df, brute_force_groups(rows, width, threshold))


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, small_parts):
    rows = generate_near_duplicate_clusters(9)
    first_id_by_set = {}
    duplicate_pairs = []
    for doc_id, text in sorted(rows):
        if (
            shingles(text, 3)
            and first_id_by_set.setdefault(shingles(text, 3), doc_id) != doc_id
        ):
            duplicate_pairs.append((doc_id, first_id_by_set[shingles(text, 3)], 1.0))
    expected = duplicate_pairs + list(
        find_similar_pairs(
            [(doc_id, shingle_set) for shingle_set, doc_id in first_id_by_set.items()],
            0.7,
        )
    )
    assert_same_rows(
        similar_pairs(spark.createDataFrame(rows, DOCUMENT_SCHEMA), 3, 0.7), expected
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i", 0),
        (2, "a b c d e f g h i j", 0),
        (3, "b c d e f g h i k", 0),
    ]
    docs_df = spark.createDataFrame(rows, f"{DOCUMENT_SCHEMA}, component_id int")
    assert_same_rows(
        similarity_groups(docs_df, 1, 0.9), [(1, 9, 1), (2, 10, 1), (3, 9, 3)]
    )


def test_large_groups_need_about_one_verification_per_near_duplicate(
    spark, monkeypatch
):
    rng, verified_counts = random.Random(5), []
    original = generate_prose(rng, 150)
    other = generate_prose(rng, 150)
    texts = (
        [apply_random_edits(rng, original, 2) for _ in range(3_000)]
        + [original]
        + [other] * 3_000
    )
    original_links = jaccard._SimilarityJoin._links
    monkeypatch.setattr(
        jaccard._SimilarityJoin,
        "_links",
        lambda join, pairs_df: verified_counts.append(pairs_df.count())
        or original_links(join, pairs_df),
    )
    groups_df = similarity_groups(
        spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)
    )
    assert_same_rows(
        groups_df.groupBy("component_id").count(), [(0, 3_001), (3_001, 3_000)]
    )
    assert sum(verified_counts) <= 3_100


def generate_near_duplicate_pairs(n_pairs):
    """Generate 60-word texts with even IDs, each followed by a copy with one word appended."""
    rng = random.Random(6)
    texts = [generate_prose(rng, 60) for _ in range(n_pairs)]
    return list(enumerate(text + suffix for text in texts for suffix in ("", " more")))


def test_verification_joins_only_sets_referenced_by_candidate_pairs(spark, monkeypatch):
    join = jaccard._SimilarityJoin(
        spark.createDataFrame(generate_near_duplicate_pairs(100), DOCUMENT_SCHEMA),
        3,
        0.9,
    )
    joined_ids = set()
    original_lookup = jaccard.lookup

    def spy_lookup(pairs_df, sets_df, keys, **options):
        joined_ids.update(doc_id for (doc_id,) in sets_df.select(*keys).collect())
        return original_lookup(pairs_df, sets_df, keys, **options)

    monkeypatch.setattr(jaccard, "lookup", spy_lookup)
    links_df = join._links(
        spark.createDataFrame([(1, 0), (7, 4)], "doc_id long, other_id long")
    )
    assert_same_rows(links_df, [(1, 0, 58 / 59)])
    assert joined_ids == {0, 1, 4, 7}


def test_id_filter_collisions_do_not_change_links(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_ID_FILTER_WORDS", 1)
    pairs = [(doc_id + 1, doc_id) for doc_id in range(0, 1_000, 4)]
    join = jaccard._SimilarityJoin(
        spark.createDataFrame(generate_near_duplicate_pairs(500), DOCUMENT_SCHEMA),
        3,
        0.9,
    )
    assert_same_rows(
        join._links(spark.createDataFrame(pairs, "doc_id long, other_id long")).drop(
            "similarity"
        ),
        pairs,
    )


def test_frequencies_use_one_byte_per_shingle_even_when_all_repeat(
    spark, small_parts, monkeypatch
):
    rows = generate_near_duplicate_pairs(100)
    captured_dfs = []
    original_cogroup = GroupedData.cogroup
    monkeypatch.setattr(
        GroupedData,
        "cogroup",
        lambda grouped, other: captured_dfs.append(other._df)
        or original_cogroup(grouped, other),
    )
    jaccard._SimilarityJoin(spark.createDataFrame(rows, DOCUMENT_SCHEMA), 3, 0.9)
    n_bytes = sum(
        len(value)
        for row in captured_dfs[0].collect()
        for value in row
        if not isinstance(value, int)
    )
    assert 0 < n_bytes <= sum(len(shingles(text, 3)) for _, text in rows)


@settings(max_examples=300)
@given(st.sets(st.integers(0, 30)), st.sets(st.integers(0, 30)), st.integers(0, 6))
def test_suffix_filter_never_overestimates_symmetric_difference(left, right, depth):
    assert symmetric_difference_lower_bound(
        np.array(sorted(left)), np.array(sorted(right)), depth
    ) <= len(left ^ right)


def test_empty_table_and_invalid_threshold(spark):
    assert similarity_groups(spark.createDataFrame([], DOCUMENT_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        similarity_groups(spark.createDataFrame([], DOCUMENT_SCHEMA), threshold=0)
