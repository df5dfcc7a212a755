"""Text quality filters based on tokenizer fertility, measured with public vocabularies.

Natural prose has a high character-to-token ratio, rarely needs byte fallback and uses diverse
tokens. Encoded data, symbol spam and mojibake produce many tokens, while machine-generated filler
repeats the same ones. Typical values vary by language, so each metric has an accepted range (a
*band*) per language, or per script if the language is unknown or rare. Texts outside a band are
rejected. Texts in a rare script, or without letters, are checked against fixed limits instead.

    metrics_df = measure_texts(docs, vocabularies)
    checked_df = apply_fertility_checks(metrics_df, fit_bands(metrics_df))
"""

import base64
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    forall,
    greatest,
    lit,
    map_filter,
    map_keys,
    map_values,
    percentile,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from eventferry.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    segment_sums,
)
from eventferry.llm.memo import WordCache
from eventferry.llm.tasks import (
    Columns,
    plain_text,
    unique_column_name,
    with_computed_columns,
)
from eventferry.llm.text_rules import (
    BASE_COUNTS_SCHEMA,
    compute_base_counts,
    fails_base_rules,
)
from eventferry.llm.words import ByteClass, Words, mix64
from eventferry.operators.joins import lookup
from eventferry.scratch import materialize

MEASURES = ("chars_per_token", "fallback_share", "entropy", "collision_entropy")

# The published pre-tokenization pattern for byte-level BPE. The whitespace lookahead is bounded
# here because a million consecutive spaces would overflow the regex engine's stack.
_SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,1000}(?!\S)|\s{1,1000}"""
_SCRIPTS = "None Latin Cyrillic Greek Arabic Hebrew Devanagari Thai Hangul Han Hiragana Katakana Other".split()
_ASCII_LETTERS = ByteClass(rb"[A-Za-z]")
# MinHash LSH: two texts share a key with probability 99.98% at 0.8 trigram Jaccard similarity, and 1% at 0.1.
_COPY_KEYS = 12
_HASHES_PER_KEY = 3
_SHINGLE_WIDTH = 3
# Limits for texts without a band, as (default, overrides by script). Vocabularies cover whole words in
# Latin script, single characters in the other named scripts, and possibly only bytes in the rest.
_FIXED_LIMITS = {
    "chars_per_token": (0.5, {"None": 2.0, "Latin": 1.4, "Other": 0.28}),
    "fallback_share": (0.5, {"None": 0.1, "Other": 1.0}),
    "collision_entropy": (2.0, {"None": 6.0, "Latin": 5.0}),
}


class Vocabulary(ABC):
    """A public tokenizer loaded from its file contents. ``name`` is the prefix for its metric names."""

    def __init__(self, name: str, contents: bytes):
        self.name, self._contents = name, contents
        self.measures = [f"{name}_{measure}" for measure in MEASURES]

    def __reduce__(self) -> tuple:
        return type(self), (self.name, self._contents)

    @abstractmethod
    def encode(self, words: list[str]) -> list[list[int]]:
        """Return the token IDs of each word, encoded with a leading space."""

    @property
    @abstractmethod
    def is_fallback(self) -> np.ndarray:
        """Boolean mask of byte-fallback tokens, indexed by token ID."""

    def measure(self, words: Words, word_chars: np.ndarray) -> dict[str, np.ndarray]:
        """Compute ``MEASURES`` per text, encoding each word with a leading space. Texts without words get 0."""
        word_tokens = self._memo(words.vocabulary, words.codes)
        token_ids = word_tokens.values.to_numpy()
        offsets = word_tokens.offsets.to_numpy()[words.offsets]
        n_tokens = np.maximum(np.diff(offsets), 1, dtype=np.int64)
        row_token_keys = np.sort(parent_indices(np.diff(offsets)) << 32 | token_ids)
        group_offsets = run_offsets(row_token_keys)
        rows = row_token_keys[group_offsets[:-1]] >> 32
        counts = np.diff(group_offsets)
        token_probs = counts / n_tokens[rows]
        n_collisions = np.bincount(rows, counts * (counts - 1), len(n_tokens))
        return {
            "chars_per_token": word_chars / n_tokens,
            "fallback_share": segment_sums(self.is_fallback[token_ids], offsets)
            / n_tokens,
            "entropy": np.bincount(
                rows, -token_probs * np.log2(token_probs), len(n_tokens)
            ),
            "collision_entropy": np.log2(
                (n_tokens * (n_tokens - 1) + 1) / (n_collisions + 1)
            ),
        }

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(
            lambda words: pa.array(self.encode(words), pa.list_(pa.int32())), np.int32
        )


class PieceVocabulary(Vocabulary):
    """A SentencePiece ``.model`` vocabulary. Byte pieces count as fallback tokens."""

    def encode(self, words: list[str]) -> list[list[int]]:
        return self._processor.encode(words, num_threads=1)

    @cached_property
    def is_fallback(self) -> np.ndarray:
        return np.array(
            [
                self._processor.is_byte(token_id)
                for token_id in range(len(self._processor))
            ]
        )

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._contents)


class RankVocabulary(Vocabulary):
    """A byte-level BPE ``.tiktoken`` vocabulary. Tokens that split a UTF-8 character count as fallback tokens."""

    def encode(self, words: list[str]) -> list[list[int]]:
        return [self._encoding.encode_ordinary(f" {word}") for word in words]

    @cached_property
    def is_fallback(self) -> np.ndarray:
        tokens = self._encoding.token_byte_values()
        invalid_utf8 = [
            token for token in tokens if token.decode(errors="ignore").encode() != token
        ]
        return np.isin(
            np.arange(self._encoding.n_vocab),
            list(map(self._encoding.encode_single_token, invalid_utf8)),
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self._contents.splitlines())
        }
        return tiktoken.Encoding(
            self.name, pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )


def measure_texts(docs: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Add base counts, the dominant ``script`` and ``fertility`` metrics, computed over each full ``text``.

    ``fertility`` maps ``<vocabulary>_<measure>`` to a value for each of the ``MEASURES``. Entropies are
    in bits. Shannon entropy grows with text length. Collision entropy, based on the probability that two
    tokens are equal, does not, so its band is tighter. Null texts and texts without words get 0 for all
    counts and metrics, and the script ``None``. ``text_hash`` and ``copy_keys`` let :func:`fit_bands`
    detect exact and near-duplicates without reading the text.
    """
    broadcast_vocabs = docs.sparkSession.sparkContext.broadcast(list(vocabularies))
    metric_names = [name for vocabulary in vocabularies for name in vocabulary.measures]

    def compute_metrics(texts: pa.Array) -> Columns:
        words = Words(texts)
        counts = compute_base_counts(texts, words)
        columns = [
            column
            for vocab in broadcast_vocabs.value
            for column in vocab.measure(words, counts["word_chars"]).values()
        ]
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(metric_names)
        fertility = pa.MapArray.from_arrays(
            offsets,
            pa.array(metric_names * len(texts)),
            np.column_stack(columns).ravel(),
        )
        return {
            **counts,
            "script": _dominant_scripts(words),
            "fertility": fertility,
            "copy_keys": _minhash_band_keys(words),
        }

    ddl = f"{BASE_COUNTS_SCHEMA}, script string, fertility map<string, double>, copy_keys array<long>"
    return with_computed_columns(docs, compute_metrics, ddl, plain_text()).withColumn(
        "text_hash", xxhash64(plain_text())
    )


def fit_bands(
    metrics_df: DataFrame, *, iqr_multiplier: float = 4.0, min_texts: int = 30
) -> DataFrame:
    """Return ``cohort, measure, low, high`` bands for each language and script with at least ``min_texts`` texts.

    Each band extends ``iqr_multiplier`` interquartile ranges beyond the exact quartiles of the cohort's
    texts that pass the base rules. Even for uniform cohorts, the margin is at least 20% of the median (10%
    for entropies) and at least 0.05. Fallback share has no lower bound and entropies have no upper bound.
    A cohort is ``<script>`` or ``<script>/<lang>``; the ``lang`` column is optional. Bands can also be
    defined manually, or saved and reused.

    Exact and near-duplicates count once per cohort, for both the quartiles and ``min_texts``, so heavily
    duplicated low-quality text cannot skew the bands. Texts without letters are always excluded.
    """
    eligible_df = metrics_df.filter(~fails_base_rules() & (col("script") != "None"))
    cohort_df = eligible_df.withColumn("cohort", explode(array(*_cohorts(metrics_df))))
    deduplicated_df = _drop_near_duplicates(cohort_df.dropna(subset="cohort"))
    values = deduplicated_df.select(
        "cohort", explode("fertility").alias("measure", "value")
    )
    # Round to limit cardinality, which bounds the data shuffled to a single task regardless of cohort size.
    histogram = values.groupBy(
        "cohort", "measure", F.round("value", 3).alias("value")
    ).count()
    quartiles = percentile("value", [0.25, 0.5, 0.75], col("count")).alias("quartiles")
    summary = histogram.groupBy("cohort", "measure").agg(
        quartiles, F.sum("count").alias("n_texts")
    )
    q1, median, q3 = (col("quartiles")[i] for i in range(3))
    is_share = col("measure").endswith("_fallback_share")
    is_entropy = col("measure").endswith("_entropy")
    margin = greatest(
        iqr_multiplier * (q3 - q1),
        median / when(is_entropy, 10).otherwise(5),
        lit(0.05),
    )
    low = when(~is_share, q1 - margin).alias("low")
    high = when(~is_entropy, q3 + margin).alias("high")
    return summary.filter(col("n_texts") >= min_texts).select(
        "cohort", "measure", low, high
    )


def apply_fertility_checks(metrics_df: DataFrame, bands: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``out_of_band`` (the failing metrics) and ``kept`` (true if all checks pass).

    A text fails the base rules if it has fewer than 50 words or more than half are repeats. Metrics are
    checked against the language's bands, falling back to the script's bands and then to lenient fixed
    limits. A fixed limit fails only if violated under every vocabulary. Bounds are inclusive, and null
    means unbounded.
    """
    limits = collect_list(struct("measure", "low", "high"))
    bands_by_cohort = materialize(bands.groupBy("cohort").agg(limits.alias("limits")))
    join_key = unique_column_name(metrics_df, "cohort")
    band_cols = [
        unique_column_name(metrics_df, name) for name in ("own_bands", "wide_bands")
    ]
    joined_df = metrics_df
    for cohort, name in zip(_cohorts(metrics_df), band_cols):
        keyed_df = joined_df.withColumn(join_key, coalesce(cohort, lit("")))
        joined_df = lookup(
            keyed_df, bands_by_cohort.toDF(join_key, name), [join_key], "left"
        ).drop(join_key)

    def is_out_of_band(band: Column) -> Column:
        value = try_element_at("fertility", band["measure"])
        return (value < band["low"]) | (value > band["high"])

    fixed_violations = concat(*map(_fixed_limit_violations, _FIXED_LIMITS))
    violations = array_sort(
        coalesce(
            F.filter(coalesce(*band_cols), is_out_of_band)["measure"], fixed_violations
        )
    )
    checked_df = joined_df.withColumns(
        {"base_failed": fails_base_rules(), "out_of_band": violations}
    ).drop(*band_cols)
    return checked_df.withColumn(
        "kept", ~col("base_failed") & (size("out_of_band") == 0)
    )


def _cohorts(metrics_df: DataFrame) -> tuple[Column, Column]:
    language = col("lang") if "lang" in metrics_df.columns else lit(None)
    return concat("script", lit("/"), language.cast("string")), col("script")


def _fixed_limit_violations(measure: str) -> Column:
    """Return the metric names for ``measure`` if all vocabularies violate the script's limit, else an empty array."""
    default, overrides = _FIXED_LIMITS[measure]
    limit = coalesce(
        *(
            when(col("script") == script, override)
            for script, override in overrides.items()
        ),
        lit(default),
    )
    values = map_filter("fertility", lambda name, _: name.endswith(f"_{measure}"))
    all_violate = forall(
        map_values(values),
        lambda x: x > limit if measure == "fallback_share" else x < limit,
    )
    return when(all_violate, map_keys(values)).otherwise(array())


def _drop_near_duplicates(cohort_df: DataFrame) -> DataFrame:
    """Keep one row for each text that has its cohort's minimum hash in all of its LSH buckets.

    Duplicates are aggregated before the join, so no single task receives an entire duplicate cluster.
    """
    keyed_df = cohort_df.select(
        "cohort", "text_hash", explode("copy_keys").alias("key")
    )
    min_hashes_df = keyed_df.groupBy("cohort", "key").agg(
        F.min("text_hash").alias("text_hash")
    )
    canonical_df = (
        min_hashes_df.groupBy("cohort", "text_hash")
        .count()
        .filter(col("count") == _COPY_KEYS)
    )
    distinct_df = cohort_df.select("cohort", "text_hash", "fertility").dropDuplicates(
        ["cohort", "text_hash"]
    )
    return distinct_df.join(canonical_df, ["cohort", "text_hash"], "left_semi")


def _minhash_band_keys(words: Words) -> pa.Array:
    """Compute MinHash LSH band keys from each text's word trigrams. Texts with no trigrams get no keys."""
    shingles = words.windows(_SHINGLE_WIDTH)
    starts = run_offsets(shingles.rows)[:-1]
    keys = np.zeros((len(starts), _COPY_KEYS), np.uint64)
    for factors in mix64(np.arange(_HASHES_PER_KEY * _COPY_KEYS)).reshape(
        -1, _COPY_KEYS
    ) | np.uint64(1):
        min_hashes = [
            np.minimum.reduceat(shingles.hashes * factor, starts) for factor in factors
        ]
        keys = mix64(keys ^ np.column_stack(min_hashes))
    return to_list_array(
        keys.view(np.int64).ravel(),
        lengths_to_offsets((words.counts >= _SHINGLE_WIDTH) * _COPY_KEYS),
    )


def _dominant_scripts(words: Words) -> pa.Array:
    """Return the most frequent Unicode script among each text's letters."""
    counts = np.zeros((len(words.counts), len(_SCRIPTS)), np.int64)
    counts[:, _SCRIPTS.index("Latin")] = segment_sums(
        _ASCII_LETTERS.marks(words.data), words.text_offsets
    )
    code_points = np.frombuffer(
        words.data[words.data >= 0x80].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    rows = (
        np.searchsorted(words.text_offsets, np.flatnonzero(words.data >= 0xC0), "right")
        - 1
    )
    encoded = pa.array(code_points).dictionary_encode()
    scripts = np.array(
        [_script_index(code_point) for code_point in encoded.dictionary.to_pylist()],
        np.int64,
    )
    np.add.at(counts, (rows, scripts[encoded.indices.to_numpy()]), 1)
    counts[:, _SCRIPTS.index("None")] = 0
    return pa.array(_SCRIPTS).take(counts.argmax(axis=1))


@lru_cache(1 << 16)
def _script_index(point: int) -> int:
    if not chr(point).isalpha():
        return _SCRIPTS.index("None")
    matching_scripts = (
        name
        for name in _SCRIPTS[1:-1]
        if regex.match(rf"\p{{Script={name}}}", chr(point))
    )
    return _SCRIPTS.index(next(matching_scripts, "Other"))
