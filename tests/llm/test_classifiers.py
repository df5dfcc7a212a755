"""Tests for the toxicity and quality classifiers. All insults and low-quality texts are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from eventferry.llm.phrases import candidate_phrases
from eventferry.llm.quality import (
    FtrlOptimizer,
    FeatureHasher,
    fit_quality,
    score_quality,
)
from eventferry.llm.string_kernel import Nystroem, SubsequenceKernel
from eventferry.llm.toxicity import (
    fit_svm,
    fit_toxicity,
    label_sentences,
    score_toxicity,
)
from eventferry.llm.training import Examples, sample_examples, sigmoid
from tests.llm.corpus import DOCUMENT_SCHEMA, make_edge_case_documents, generate_prose
from tests.support import get_final_plan

INSULTS = ["snorkwit", "blundrel", "gritchpate"]
STRINGS = ["snorkwit", "snorrkwit", "a", "aaaaaaa", "banana", "字é字é", "twikrons"]


def generate_toxic_text(rng, n_words):
    return f"{generate_prose(rng, n_words)} {rng.choice(INSULTS)} {generate_prose(rng, n_words)}"


def generate_low_quality_text(rng):
    words = generate_prose(rng, rng.randint(20, 200)).split()
    return rng.choice(
        [
            " | ".join(words),
            "!! ".join(words).upper(),
            " ".join(word for word in words for _ in range(5)),
        ]
    )


@pytest.fixture(scope="module")
def toxic_documents():
    rng = random.Random(1)
    texts = [generate_prose(rng, 120) for _ in range(300)] + [
        generate_toxic_text(rng, 60) for _ in range(60)
    ]
    return Examples.of(texts + texts[-1:] * 30, [0] * 300 + [1] * 90)


@pytest.fixture(scope="module")
def toxicity(toxic_documents):
    return fit_toxicity(label_sentences(toxic_documents), n_landmarks=128)


@pytest.fixture(scope="module")
def quality():
    rng = random.Random(2)
    texts = [generate_prose(rng, rng.randint(20, 200)) for _ in range(300)] + [
        generate_low_quality_text(rng) for _ in range(60)
    ]
    return fit_quality(Examples.of(texts, [1] * 300 + [0] * 60))


def test_kernel_matches_brute_force_subsequence_sum():
    kernel = SubsequenceKernel()

    def extract_features(text):
        weights = Counter()
        for length in kernel.lengths:
            for indices in combinations(range(len(text) + 2), length):
                if (gaps := indices[-1] - indices[0] + 1 - length) <= kernel.max_gaps:
                    weights[tuple(f" {text} "[index] for index in indices)] += (
                        kernel.decay**gaps
                    )
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    vectors = list(map(extract_features, STRINGS))
    expected = [
        [
            sum(weight * right.get(key, 0) for key, weight in left.items())
            for right in vectors
        ]
        for left in vectors
    ]
    assert np.allclose(Nystroem(STRINGS, kernel).similarities(STRINGS), expected)


def test_embedding_reproduces_kernel_at_landmarks_and_matches_linear_function():
    nystroem = Nystroem(STRINGS[:4], SubsequenceKernel())
    vectors = nystroem.embed(STRINGS)
    weights = np.arange(4.0)
    assert np.allclose(
        vectors @ vectors[:4].T, nystroem.similarities(STRINGS), atol=1e-6
    )
    assert np.allclose(
        nystroem.linear_function(weights)(STRINGS), vectors @ weights, atol=1e-6
    )


def test_svm_maximizes_margin():
    weights, bias = fit_svm(
        np.array([[0.0, 0], [1, 0], [3, 0], [9, 0]]),
        np.array([-1, -1, 1, 1]),
        np.full(4, 1e4),
    )
    assert [*weights, bias] == pytest.approx([1, 0, -2], abs=0.01)


def test_only_sentences_with_insults_are_labeled_toxic_despite_duplicates(
    toxic_documents,
):
    sentences = label_sentences(toxic_documents)
    toxic_sentences = sentences.texts.filter(sentences.labels == 1).to_pylist()
    assert len(toxic_sentences) == 90 and all(
        any(insult in sentence for insult in INSULTS) for sentence in toxic_sentences
    )


@pytest.mark.parametrize(
    "insult",
    [
        "SNORKWIT!",
        "s.n.o.r.k.w.i.t",
        "b l u n d r e l",
        "blun\u200bdrel",
        "snorrkwit",
        "gritchxpate",
        "you-blundrel",
    ],
)
def test_detects_single_obfuscated_insult_in_long_text(toxicity, insult):
    text = f"{generate_prose(random.Random(3), 10_000)} {insult} end"
    assert toxicity.judge(pa.array([text]))["score"][0] >= 0.5


@pytest.mark.parametrize(
    "insult", ["snor kwit", "blun drel", "gri tchp ate", "Sno - rkw it!"]
)
def test_detects_insult_split_by_spaces_as_one_term(toxicity, insult):
    predictions = toxicity.judge(
        pa.array([f"{generate_prose(random.Random(3), 1_000)} {insult} end"])
    )
    assert (
        predictions["score"][0] >= 0.5
        and predictions["worst_term"][0].as_py() in INSULTS
    )


def test_learns_toxic_bigram_of_benign_words():
    rng = random.Random(6)

    def generate_texts(n, *phrases):
        return [
            " ".join(
                f"{generate_prose(rng, 20)} {phrase} {generate_prose(rng, 20)}"
                for phrase in phrases
            )
            for _ in range(n)
        ]

    documents = Examples.of(
        generate_texts(200, "soggy", "turnip") + generate_texts(40, "soggy turnip"),
        [0] * 200 + [1] * 40,
    )
    model = fit_toxicity(label_sentences(documents), n_landmarks=128)
    assert (
        model.judge(pa.array(generate_texts(20, "soggy turnip")))["score"] >= 0.5
    ).all()
    assert (
        model.judge(
            pa.array([*generate_texts(20, "turnip", "soggy"), "soggy", "turnip"])
        )["score"]
        < 0.5
    ).all()


def test_pruning_keeps_all_phrases_at_or_above_threshold(toxicity):
    rng = random.Random(7)
    texts = pa.array(
        [
            *(generate_toxic_text(rng, 30) for _ in range(50)),
            "snor kwit 字é a a a",
            "blundrel" * 9,
        ]
    )
    ((_, all_phrases),) = candidate_phrases(texts, toxicity.margin, -np.inf)
    margins = toxicity.margin(all_phrases.to_pylist())
    for threshold in np.quantile(margins, [0.5, 0.9, 0.97, 0.99, 1]):
        ((_, candidates),) = candidate_phrases(texts, toxicity.margin, threshold)
        assert set(all_phrases.filter(margins >= threshold).to_pylist()) <= set(
            candidates.to_pylist()
        )


def test_training_continues_until_no_false_positives_remain():
    hard_negatives = [
        insult + "".join(suffix)
        for insult in INSULTS
        for suffix in product("aeiost", repeat=2)
    ]
    clean_terms = hard_negatives + generate_prose(random.Random(5), 2_000).split()
    sentences = Examples.of(
        clean_terms + INSULTS * 20, [0] * len(clean_terms) + [1] * 60
    )
    model = fit_toxicity(
        sentences,
        n_landmarks=64,
        witness_passes=1,
        n_random_negatives=5,
        n_hard_negatives=20,
    )
    assert (model.judge(pa.array(clean_terms))["score"] < 0.5).all()
    assert (model.judge(pa.array(INSULTS))["score"] >= 0.5).all()


def test_classifiers_generalize_to_unseen_texts(toxicity, quality):
    rng = random.Random(4)
    clean_texts = pa.array(
        [generate_prose(rng, rng.randint(20, 2_000)) for _ in range(100)]
    )
    assert (toxicity.judge(clean_texts)["score"] < 0.5).all() and (
        quality.scores(clean_texts) >= 0.3
    ).all()
    assert (
        toxicity.judge(pa.array([generate_toxic_text(rng, 300) for _ in range(100)]))[
            "score"
        ]
        >= 0.5
    ).all()
    assert (
        quality.scores(pa.array([generate_low_quality_text(rng) for _ in range(100)]))
        < 0.3
    ).all()


def test_quality_score_matches_dot_product_with_training_features(quality):
    texts = pa.array([text or "" for _, text in make_edge_case_documents()])
    dot_products = [
        quality.weights[indices] @ values
        for indices, values in quality.hashing.vectors(texts)
    ]
    assert np.allclose(
        quality.scores(texts), sigmoid(quality.bias + np.array(dot_products)), atol=1e-5
    )


def test_ftrl_takes_an_adaptive_first_step_and_keeps_weak_features_at_zero():
    optimizer = FtrlOptimizer(3, alpha=0.5, beta=1.0, l1=0.1, l2=0.0)
    optimizer.update(np.array([0, 1]), np.array([2.0, 0.1]), label=1)
    assert optimizer.weights().tolist() == pytest.approx(
        [(1 - 0.1) * 0.5 / (1 + 1), 0, 0]
    )


@pytest.mark.parametrize("name", ["toxicity", "quality"])
def test_scores_edge_case_rows_without_shuffle(spark, request, name):
    score_fn = {"toxicity": score_toxicity, "quality": score_quality}[name]
    model = request.getfixturevalue(name)
    docs = spark.createDataFrame(
        [(*row, "old") for row in make_edge_case_documents()],
        f"{DOCUMENT_SCHEMA}, score string",
    )
    scored = score_fn(docs, model)
    rows = scored.collect()
    assert len(rows) == len(make_edge_case_documents()) and all(
        0 <= row.score <= 1 and row.predicted in (0, 1) for row in rows
    )
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {row.text or "" for row in rows}
    )
    assert "Exchange" not in get_final_plan(scored)
    assert score_fn(docs.limit(0), model).collect() == []


@pytest.mark.parametrize(
    "texts, labels",
    [([], []), (["calm words"], [0]), (["snorkwit"], [1]), (["", "calm"], [1, 0])],
)
def test_models_handle_empty_or_single_class_training_data(texts, labels):
    examples = Examples.of(texts, labels)
    test_texts = pa.array(["snorkwit", ""])
    assert fit_toxicity(label_sentences(examples)).judge(test_texts)[
        "score"
    ].tolist() == [0, 0]
    assert np.isfinite(
        fit_quality(examples, FeatureHasher(bits=8)).scores(test_texts)
    ).all()


def test_sample_is_bounded_deterministic_and_reweighted(spark):
    docs = spark.createDataFrame(
        [(n, f"text {n:03}") for n in range(500)] + [(None, "x"), (1, "text 001")],
        DOCUMENT_SCHEMA,
    )
    labels = [(n, int(n < 50)) for n in range(500)] + [
        (None, 1),
        (1, 0),
        (60, None),
        (61, 7),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, good int")
    sample = sample_examples(docs, labels, "good", max_per_label=100)
    assert np.bincount(sample.labels).tolist() == [100, 50]
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(0.1)
    byte_limited_sample = sample_examples(
        docs.repartition(3), labels, "good", max_per_label=100, max_bytes=85
    )
    assert byte_limited_sample.texts == sample.texts[:10]
    assert len(sample_examples(docs.limit(0), labels, "good")) == 0
