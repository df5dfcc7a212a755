"""Tokenizer-free counts for detecting short, symbol-heavy and repetitive texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import col

from eventferry.llm.arrays import coverage_mask, factorize, segment_sums
from eventferry.llm.tasks import Columns
from eventferry.llm.words import ByteClass, Words, mix64

BASE_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

_SYMBOL_BYTES = ByteClass(rb"[#*$%&|<>]")
_NON_NEWLINE = ByteClass(rb"[^\n]")
_REPEAT_NGRAM_SIZE = 3


def compute_base_counts(texts: pa.Array, words: Words) -> Columns:
    """Compute the ``BASE_COUNTS_SCHEMA`` columns from the texts and their words.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts the characters ``#*$%&|<>``.
    ``n_dup_lines`` counts the non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts the words covered by trigrams that occur more than once in the text.
    """
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes], words.offsets
        ),
        "n_symbols": np.diff(
            np.searchsorted(
                np.flatnonzero(_SYMBOL_BYTES.marks(words.data)), words.text_offsets
            )
        ),
        "n_dup_lines": _count_duplicate_lines(texts, words),
        "n_repeat_words": _count_repeated_words(words),
    }


def fails_base_rules(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    return (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )


def _count_duplicate_lines(texts: pa.Array, words: Words) -> np.ndarray:
    lines = Words(texts, _NON_NEWLINE)
    has_word = words.byte_starts.searchsorted(
        lines.byte_ends
    ) > words.byte_starts.searchsorted(lines.byte_starts)
    rows = lines.rows[has_word]
    distinct_lines = factorize(rows << 32 | lines.codes[has_word])[1]
    return np.bincount(rows, minlength=len(texts)) - np.bincount(
        distinct_lines >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    ngrams = words.windows(_REPEAT_NGRAM_SIZE, mix64(words.rows << 32 | words.codes))
    ngram_codes, _ = factorize(ngrams.hashes)
    starts = ngrams.starts[np.bincount(ngram_codes)[ngram_codes] > 1]
    return segment_sums(
        coverage_mask(len(words), starts, starts + _REPEAT_NGRAM_SIZE), words.offsets
    )
