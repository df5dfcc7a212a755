"""Toxicity classifier: an SVM with a subsequence string kernel, trained on labelled sentences.

A sentence is a bag of *terms* (words with case and punctuation removed). Scores are max-pooled from
terms to sentences and from sentences to documents, so document length does not dilute an insult.
Training uses a multiple-instance SVM (Andrews et al., 2002): every term of a clean sentence must be
classified as negative, and one term of each toxic sentence, its *witness*, as positive. No word list
is used. The kernel's gaps handle inserted letters (``idiiot``); inserted punctuation (``i.d.i.o.t``)
and spaces (``i d i o t``) are removed during tokenization.

Word bigrams and trigrams are also treated as single terms, called *phrases*, so that subsequences can
cross word boundaries. This detects split insults (``stu pid``) and those made of individually harmless words.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eventferry.llm.arrays import factorize, to_list_array, python_values
from eventferry.llm.memo import WordCache
from eventferry.llm.phrases import (
    count_candidate_phrases,
    attribute_toxicity_to_terms,
    find_phrases_by_hash,
    candidate_phrases,
    with_phrases,
)
from eventferry.llm.string_kernel import KernelSum, Nystroem, SubsequenceKernel
from eventferry.llm.tasks import Columns, plain_text, with_computed_columns
from eventferry.llm.terms import build_term_bags
from eventferry.llm.training import Examples, sigmoid

_SENTENCE_END = r"[.!?]+\s+|\n"
# Minimum attribution score at which a term labels its sentence as toxic.
_TOXIC_STEM_THRESHOLD = 0.25


@dataclass(frozen=True)
class ToxicityModel:
    """Scores a text's most toxic term as ``sigmoid(slope * margin + intercept)``. Size grows with landmark count."""

    margin: KernelSum
    slope: float
    intercept: float

    def __reduce__(self) -> tuple:
        return ToxicityModel, (self.margin, self.slope, self.intercept)

    def judge(self, texts: pa.Array, threshold: float = 0.5) -> Columns:
        bags = with_phrases(
            build_term_bags(texts),
            list(self._toxic_phrases(texts, min(threshold, 0.5))),
        )
        margins, codes = bags.worst(
            self._memo(bags.terms, np.arange(len(bags.terms))).values.to_numpy()
        )
        scores = np.zeros(len(texts))
        scores[codes >= 0] = sigmoid(self.slope * margins[codes >= 0] + self.intercept)
        return {
            "score": scores,
            "worst_term": bags.terms.take(pa.array(codes, mask=codes < 0)),
        }

    def _toxic_phrases(
        self, texts: pa.Array, threshold: float
    ) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield the row indices and text of all phrases that score at least ``threshold``."""
        if not self.slope:
            return
        min_margin = (
            (np.log(threshold / (1 - threshold)) - self.intercept) / self.slope
            if threshold > 0
            else -np.inf
        )
        for rows, phrases in candidate_phrases(texts, self.margin, min_margin):
            encoded = phrases.dictionary_encode()
            is_toxic = (
                self._memo(
                    encoded.dictionary, encoded.indices.to_numpy()
                ).values.to_numpy()
                >= min_margin
            )
            yield rows[is_toxic], phrases.filter(is_toxic)

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(
            lambda terms: to_list_array(
                self.margin(terms).astype(np.float32), np.arange(len(terms) + 1)
            ),
            np.float32,
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Score the full ``text``, adding ``score`` (0 to 1), ``predicted`` (1 if >= ``threshold``) and ``worst_term``.

    Rows are scored independently, without a shuffle. Text that is null or has no letters or digits
    scores 0 and has a null ``worst_term``. A phrase counts only if it reaches ``min(threshold, 0.5)``;
    any lower score comes from the highest-scoring single word.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scored_df = with_computed_columns(
        docs,
        lambda texts: broadcast_model.value.judge(texts, threshold),
        "score double, worst_term string",
        plain_text(),
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def label_sentences(documents: Examples) -> Examples:
    """Derive sentence-level labels from document-level labels.

    Every sentence of a clean document is labelled clean. In toxic documents, sentences containing the stems
    that best explain the document labels are labelled toxic; the rest are ambiguous and are dropped.
    """
    sentences_by_doc = pc.split_pattern_regex(documents.texts, _SENTENCE_END)
    sentences = sentences_by_doc.flatten()
    doc_indices = pc.list_parent_indices(sentences_by_doc).to_numpy()
    is_toxic = documents.labels[doc_indices] == 1
    doc_bags, term_scores, phrases = attribute_toxicity_to_terms(
        documents.texts, documents.labels
    )
    sentence_bags = with_phrases(
        build_term_bags(sentences.filter(is_toxic)),
        find_phrases_by_hash(sentences.filter(is_toxic), phrases),
    )
    term_indices = (
        pc.index_in(sentence_bags.terms, doc_bags.terms).fill_null(-1).to_numpy()
    )
    sentence_scores, _ = sentence_bags.worst(np.append(term_scores, 0.0)[term_indices])
    has_label = ~is_toxic
    has_label[is_toxic] = sentence_scores >= min(
        _TOXIC_STEM_THRESHOLD, sentence_scores.max(initial=0)
    )
    return Examples.of(sentences.filter(has_label), is_toxic[has_label])


def fit_toxicity(
    sentences: Examples,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    *,
    n_landmarks: int = 512,
    cost: float = 10.0,
    witness_passes: int = 3,
    n_random_negatives: int = 4_000,
    n_hard_negatives: int = 3_000,
    n_disguised: int = 3_000,
) -> ToxicityModel:
    """Train on labelled sentences (1 = toxic). If either class has no terms, the model scores every text 0.

    ``cost`` is the penalty on margin violations. The SVM is fitted on a working set seeded with
    ``n_random_negatives`` clean terms. Each pass mines up to ``n_hard_negatives`` more, the highest-scoring
    so far, until no clean term outside the set violates the margin, which is equivalent to training on all
    of them. The first ``witness_passes`` passes also reselect the witnesses, up to ``n_disguised`` obfuscated
    variants of them, and the landmarks (the most frequent witnesses and the hardest negatives). Phrases from
    clean sentences are added as well, until none outside the set is classified as toxic.
    """
    if min(witness_passes, n_hard_negatives, n_disguised) < 1:
        raise ValueError(
            "witness_passes, n_hard_negatives and n_disguised must be at least 1"
        )
    bags, margins, _ = attribute_toxicity_to_terms(sentences.texts, sentences.labels)
    terms = np.array(python_values(bags.terms), object)
    is_toxic = sentences.labels == 1
    clean_counts = np.bincount(bags.codes[~is_toxic[bags.rows]], minlength=len(terms))
    if not clean_counts.any() or not is_toxic[bags.rows].any():
        return ToxicityModel(
            KernelSum(kernel, pd.Index([], np.uint64), np.zeros(0)), 0.0, -np.inf
        )
    rng = np.random.default_rng(0)
    clean_terms = rng.permutation(np.flatnonzero(clean_counts))
    negatives = clean_terms[:n_random_negatives]
    priority_boost = np.where(margins >= _TOXIC_STEM_THRESHOLD, 1e6, 0)
    for _ in range(witness_passes):
        top_codes = bags.worst(priority_boost + margins)[1]
        witnesses, counts = np.unique(
            top_codes[is_toxic & (top_codes >= 0)], return_counts=True
        )
        hard_negatives = clean_terms[
            np.argsort(-margins[clean_terms], kind="stable")[:n_hard_negatives]
        ]
        negatives = np.union1d(negatives, hard_negatives)
        top_witnesses = witnesses[
            np.argsort(-counts, kind="stable")[: n_landmarks // 2]
        ]
        feature_map = Nystroem(
            terms[
                factorize(np.concatenate([top_witnesses, hard_negatives]))[1][
                    :n_landmarks
                ]
            ],
            kernel,
        )
        obfuscated, obfuscated_weight = _generate_obfuscated_terms(
            terms[witnesses], counts, n_disguised, rng
        )
        strings = [*terms[witnesses], *obfuscated, *terms[negatives]]
        signs = np.where(
            np.arange(len(strings)) < len(witnesses) + len(obfuscated), 1.0, -1.0
        )
        weights = [
            np.sqrt(counts),
            np.full(len(obfuscated), obfuscated_weight),
            np.sqrt(clean_counts[negatives]),
        ]
        svm = _IncrementalSvm(feature_map, cost)
        margin, bias = svm.learn(strings, signs, np.concatenate(weights))
        margins = margin(terms)
    clean_texts = sentences.texts.filter(~is_toxic)
    seen_terms = set(terms[clean_terms])
    while True:
        if len(
            violators := np.setdiff1d(
                clean_terms[margins[clean_terms] + bias > -1], negatives
            )
        ):
            hard_negatives = violators[
                np.argsort(-margins[violators], kind="stable")[:n_hard_negatives]
            ]
            negatives = np.union1d(negatives, hard_negatives)
            strings, counts = terms[hard_negatives], clean_counts[hard_negatives]
        else:
            phrase_counts = count_candidate_phrases(clean_texts, margin, -bias)
            phrases = np.array(
                [phrase for phrase in phrase_counts if phrase not in seen_terms], object
            )
            if not len(
                strings := phrases[margin(phrases) + bias >= 0][:n_hard_negatives]
            ):
                break
            seen_terms.update(strings)
            counts = [phrase_counts[phrase] for phrase in strings]
        margin, bias = svm.learn(strings, -np.ones(len(strings)), np.sqrt(counts))
        margins = margin(terms)
    max_margins, top_codes = bags.worst(margins)
    slope = _calibrate(max_margins[top_codes >= 0] + bias, is_toxic[top_codes >= 0])
    return ToxicityModel(margin, slope, slope * bias)


def fit_svm(
    features: np.ndarray,
    signs: np.ndarray,
    costs: np.ndarray,
    warm_start: tuple[np.ndarray, float] | None = None,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss by Newton's method (Chapelle, 2007). Return coefficients and bias."""

    def slack(solution: np.ndarray) -> np.ndarray:
        return np.maximum(
            1
            - signs * (features @ solution[:-1].astype(features.dtype) + solution[-1]),
            0,
        )

    def loss(solution: np.ndarray) -> float:
        return solution[:-1] @ solution[:-1] + costs @ slack(solution) ** 2

    solution = np.append(*warm_start) if warm_start else np.zeros(features.shape[1] + 1)
    penalty = np.diag(np.append(np.ones(features.shape[1]), 1e-9))
    while True:
        hessian = penalty.copy()
        rhs = np.zeros(len(solution))
        support = np.flatnonzero(slack(solution))
        for chunk in np.array_split(support, 1 + len(support) // 2_000):
            rows = np.column_stack([features[chunk], np.ones(len(chunk))]) * np.sqrt(
                costs[chunk, None]
            )
            hessian += rows.T @ rows
            rhs += rows.T @ (np.sqrt(costs[chunk]) * signs[chunk])
        step = np.linalg.solve(hessian, rhs) - solution
        candidate = min(
            (solution + step / 2**halvings for halvings in range(6)), key=loss
        )
        if loss(candidate) >= loss(solution) * (1 - 1e-4):
            return candidate[:-1], float(candidate[-1])
        solution = candidate


class _IncrementalSvm:
    """An SVM with a growing training set. Each fit is warm-started from the previous solution."""

    def __init__(self, feature_map: Nystroem, cost: float):
        self._space = feature_map
        self._cost = cost
        self._solution = None
        self._examples = [feature_map.embed([]), np.zeros(0), np.zeros(0)]

    def learn(
        self, strings: Sequence[str], signs: np.ndarray, weights: np.ndarray
    ) -> tuple[KernelSum, float]:
        """Add examples to the training set, refit, and return the margin function and bias."""
        new_examples = self._space.embed(strings), signs, self._cost * weights
        self._examples = list(map(np.concatenate, zip(self._examples, new_examples)))
        coefficients, bias = self._solution = fit_svm(*self._examples, self._solution)
        return self._space.linear_function(coefficients), bias


def _calibrate(margins: np.ndarray, is_toxic: np.ndarray) -> float:
    """Fit the Platt scaling slope. The sigmoid is centred so that the SVM's decision boundary scores 0.5."""
    targets = np.where(
        is_toxic,
        (is_toxic.sum() + 1) / (is_toxic.sum() + 2),
        1 / ((~is_toxic).sum() + 2),
    )

    def loss(slope: float) -> float:
        return (np.logaddexp(0, slope * margins) - targets * slope * margins).sum()

    return float(min(np.geomspace(0.5, 8, 25), key=loss))


def _generate_obfuscated_terms(
    terms: np.ndarray, counts: np.ndarray, limit: int, rng: np.random.Generator
) -> tuple[list[str], float]:
    """Augment witnesses by doubling or inserting a character.

    Return the variants and a sample weight that gives them the same total weight as the originals.
    """
    weights, obfuscated = np.sqrt(counts), []
    for term in rng.choice(
        terms, min(limit, 50 * len(terms)), p=weights / weights.sum()
    ):
        position = rng.integers(len(term))
        inserted = (
            term[position]
            if rng.random() < 0.3
            else chr(rng.integers(ord("a"), ord("z") + 1))
        )
        obfuscated.append(term[: position + 1] + inserted + term[position + 1 :])
    return obfuscated, weights.sum() / len(obfuscated)
