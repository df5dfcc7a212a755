"""Phrase extraction: overlapping word bigrams and trigrams, each concatenated into one term without spaces."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventferry.llm.arrays import factorize, lengths_to_offsets, concat_ranges, unpack
from eventferry.llm.string_kernel import KernelSum
from eventferry.llm.tasks import value_slices
from eventferry.llm.terms import (
    MAX_TERM_LENGTH,
    NON_ALNUM_PATTERN,
    TermBags,
    build_term_bags,
    estimate_term_toxicity,
)
from eventferry.llm.words import Words, mix64, window_hashes

_PHRASE_WIDTHS = (2, 3)
# Minimum toxicity score at which a single word explains a text's label.
_EXPLAINED_THRESHOLD = 0.5


class _Phrases:
    """Phrase spans over concatenated texts. Phrase ``i`` is in text ``rows[i]``, between two offsets in ``cuts``."""

    def __init__(self, texts: pa.Array, row_offset: int):
        words = Words(texts)
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), NON_ALNUM_PATTERN, ""
        )
        self.letters = unpack(normalized.take(words.codes))[0].tobytes().decode()
        lengths = pc.utf8_length(normalized).to_numpy()[words.codes]
        # Split words longer than MAX_TERM_LENGTH into chunks that count as separate words.
        n_chunks = -(-lengths // MAX_TERM_LENGTH)
        starts = np.repeat(
            lengths_to_offsets(lengths)[:-1], n_chunks
        ) + MAX_TERM_LENGTH * concat_ranges(0, n_chunks)
        self.cuts = np.append(starts, len(self.letters))
        rows = np.repeat(words.rows, n_chunks)
        self._by_width = {
            width: np.flatnonzero(rows[: 1 - width] == rows[width - 1 :])
            for width in _PHRASE_WIDTHS
        }
        self.firsts = np.concatenate(list(self._by_width.values()))
        self.lasts = np.concatenate(
            [phrase_starts + width for width, phrase_starts in self._by_width.items()]
        )
        self.rows = rows[self.firsts] + row_offset

    def hashes(self) -> np.ndarray:
        code_points = np.frombuffer(self.letters.encode("utf-32-le"), np.uint32)
        word_hashes = np.add.reduceat(
            mix64(concat_ranges(0, np.diff(self.cuts)) << 32 | code_points),
            self.cuts[:-1],
        )
        return np.concatenate(
            [
                window_hashes(word_hashes, starts, width)
                for width, starts in self._by_width.items()
            ]
        )

    def spelt(self, mask: np.ndarray) -> pa.Array:
        spans = zip(
            self.cuts[self.firsts[mask]].tolist(), self.cuts[self.lasts[mask]].tolist()
        )
        return pa.array([self.letters[start:end] for start, end in spans], pa.string())


def candidate_phrases(
    texts: pa.Array, margin: KernelSum, min_margin: float
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield row indices and phrases per batch, pruning phrases whose margin is provably below ``min_margin``."""
    for phrases in _iter_phrase_batches(texts):
        is_candidate = (
            margin.ceilings(
                phrases.letters, phrases.cuts, phrases.firsts, phrases.lasts
            )
            >= min_margin
        )
        yield phrases.rows[is_candidate], phrases.spelt(is_candidate)


def count_candidate_phrases(
    texts: pa.Array, margin: KernelSum, min_margin: float
) -> Counter[str]:
    return Counter(
        phrase
        for _, batch in candidate_phrases(texts, margin, min_margin)
        for phrase in batch.to_pylist()
    )


def attribute_toxicity_to_terms(
    texts: pa.Array, labels: np.ndarray
) -> tuple[TermBags, np.ndarray, pa.Array]:
    """Return the term bags, each term's toxicity score, and the hashes of the phrases included as terms.

    A phrase is included if it occurs in multiple toxic texts whose labels no single word explains.
    """
    bags = build_term_bags(texts)
    term_scores = estimate_term_toxicity(bags, labels)
    unexplained = texts.filter(
        (labels == 1) & (bags.worst(term_scores)[0] < _EXPLAINED_THRESHOLD)
    ).unique()
    doc_freqs: Counter[int] = Counter()
    for phrases in _iter_phrase_batches(unexplained):
        doc_freqs.update(
            key for key, _ in set(zip(phrases.hashes().tolist(), phrases.rows.tolist()))
        )
    shared_hashes = pa.array(
        [key for key, count in doc_freqs.items() if count > 1], pa.uint64()
    )
    if not len(shared_hashes):
        return bags, term_scores, shared_hashes
    bags = with_phrases(bags, find_phrases_by_hash(texts, shared_hashes))
    return bags, estimate_term_toxicity(bags, labels), shared_hashes


def find_phrases_by_hash(
    texts: pa.Array, hashes: pa.Array
) -> list[tuple[np.ndarray, pa.Array]]:
    """Return the row indices and strings of the phrases whose hash is in ``hashes``, one tuple per batch."""
    matches = []
    for phrases in _iter_phrase_batches(texts):
        is_match = pc.is_in(pa.array(phrases.hashes()), hashes).to_numpy(
            zero_copy_only=False
        )
        matches.append((phrases.rows[is_match], phrases.spelt(is_match)))
    return matches


def with_phrases(
    bags: TermBags, matches: list[tuple[np.ndarray, pa.Array]]
) -> TermBags:
    """Return the term bags extended with phrase occurrences, given as row indices and phrase strings."""
    encoded = pa.concat_arrays(
        [bags.terms, *(phrases for _, phrases in matches)]
    ).dictionary_encode()
    rows = np.concatenate([np.zeros(0, np.int64), *(rows for rows, _ in matches)])
    entries = factorize(rows << 32 | encoded.indices.to_numpy()[len(bags.terms) :])[1]
    is_matched = np.isin(bags.codes, entries.astype(np.int32))
    entries = np.setdiff1d(
        entries, bags.rows[is_matched].astype(np.int64) << 32 | bags.codes[is_matched]
    )
    rows, codes = (entries >> 32).astype(np.int32), entries.astype(np.int32)
    return TermBags(
        bags.n_texts,
        encoded.dictionary,
        np.append(bags.rows, rows),
        np.append(bags.codes, codes),
    )


def _iter_phrase_batches(texts: pa.Array) -> Iterator[_Phrases]:
    return (
        _Phrases(texts[batch_slice], batch_slice.start)
        for batch_slice in value_slices(texts)
    )
