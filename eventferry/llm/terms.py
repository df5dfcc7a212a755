"""Extract terms (lowercased words without punctuation or inserted spaces) and estimate which ones explain a label."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventferry.llm.arrays import (
    factorize,
    to_list_array,
    lengths_to_offsets,
    python_values,
    concat_ranges,
    run_offsets,
)
from eventferry.llm.tasks import value_slices
from eventferry.llm.words import Words

NON_ALNUM_PATTERN = r"[^\pL\pM\pN]+"
# Longer words, such as URLs or text in scripts without spaces, are split into chunks that overlap by half.
MAX_TERM_LENGTH = 20
_MIN_SPACED_WORD_LENGTH = 3
_STEM_LENGTHS = range(3, 9)
# The pseudocount of clean texts added to each stem, and the probability that a text is toxic regardless of its terms.
_SMOOTHING_COUNT = 2
_LEAK_PROBABILITY = 0.002
# A stem's probability is set to zero unless more than this many toxic texts are attributed to it.
_MIN_ATTRIBUTION = 0.2
_ATTRIBUTION_STEPS = 100


@dataclass(frozen=True)
class TermBags:
    """The distinct terms of each text, in sparse form: entry ``i`` means that text ``rows[i]`` contains term ``codes[i]``."""

    n_texts: int
    terms: pa.Array
    rows: np.ndarray
    codes: np.ndarray

    def worst(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum term score and the code of a term with that score, or ``-inf`` and -1 if it has no terms."""
        max_scores = np.full(self.n_texts, -np.inf)
        codes = np.full(self.n_texts, -1)
        entry_scores = scores[self.codes]
        np.maximum.at(max_scores, self.rows, entry_scores)
        max_entries = np.flatnonzero(entry_scores == max_scores[self.rows])
        max_entries = max_entries[
            pc.array_sort_indices(self.terms.take(self.codes[max_entries])).to_numpy()
        ]
        rows, alphabetically_first = np.unique(
            self.rows[max_entries], return_index=True
        )
        codes[rows] = self.codes[max_entries[alphabetically_first]]
        return max_scores, codes


def build_term_bags(texts: pa.Array) -> TermBags:
    """Extract terms from the texts one slice at a time, then merge them into a single vocabulary."""
    vocabularies = []
    rows = [np.zeros(0, np.int32)]
    codes = [np.zeros(0, np.int32)]
    code_offset = 0
    for row_slice in value_slices(texts):
        terms, local_rows, local_codes = _extract_terms(Words(texts[row_slice]))
        entries = factorize(local_rows << 32 | local_codes)[1]
        vocabularies.append(terms)
        rows.append((entries >> 32).astype(np.int32) + row_slice.start)
        codes.append(entries.astype(np.int32) + code_offset)
        code_offset += len(terms)
    encoded = (
        pa.chunked_array(vocabularies, pa.string()).combine_chunks().dictionary_encode()
    )
    global_codes = encoded.indices.to_numpy()[np.concatenate(codes)]
    return TermBags(len(texts), encoded.dictionary, np.concatenate(rows), global_codes)


def estimate_term_toxicity(bags: TermBags, labels: np.ndarray) -> np.ndarray:
    """Estimate the probability that each term, or one of its stems, makes a text toxic, using a noisy-OR model fitted by EM.

    Stems pool evidence across inflections. A label is attributed only to the terms needed to explain
    it, so rare harmless words in a heavily duplicated toxic text receive no attribution.
    """
    n_terms = len(bags.terms)
    lengths = pc.utf8_length(bags.terms).to_numpy()
    in_toxic = labels[bags.rows] == 1
    rows = bags.rows[in_toxic]
    codes = bags.codes[in_toxic]
    toxic_counts = np.bincount(codes, minlength=n_terms)
    clean_counts = np.bincount(bags.codes[~in_toxic], minlength=n_terms)
    stems_by_length = [np.arange(n_terms)]
    for length in _STEM_LENGTHS:
        prefix_codes = (
            pc.utf8_slice_codeunits(bags.terms, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        stems_by_length.append(
            np.where(
                lengths > length,
                prefix_codes + len(stems_by_length) * n_terms,
                stems_by_length[0],
            )
        )
    stem_clean_counts = np.zeros(len(stems_by_length) * n_terms)
    occurrences = []
    for stems in stems_by_length:
        stem_clean_counts[stems] = np.bincount(stems, clean_counts)[stems]
        mostly_toxic = (
            np.bincount(stems, toxic_counts)[stems] > stem_clean_counts[stems]
        )[codes]
        occurrences.append(stems[codes[mostly_toxic]] << 32 | rows[mostly_toxic])
    occurrences = factorize(np.concatenate(occurrences))[1]
    (candidates, stems), rows = factorize(occurrences >> 32), occurrences & 0xFFFFFFFF
    n_texts = np.bincount(candidates) + stem_clean_counts[stems] + _SMOOTHING_COUNT
    stem_probs = np.bincount(candidates) / n_texts
    for _ in range(_ATTRIBUTION_STEPS):
        text_probs = 1 - (1 - _LEAK_PROBABILITY) * np.exp(
            np.bincount(rows, np.log1p(-stem_probs)[candidates])
        )
        attributions = stem_probs * np.bincount(candidates, 1 / text_probs[rows])
        stem_probs = np.maximum(attributions - _MIN_ATTRIBUTION, 0) / n_texts
    nontoxic_probs = np.ones(len(stem_clean_counts))
    nontoxic_probs[stems] -= stem_probs
    # Break ties among zero-probability terms: those seen least in clean texts rank highest.
    residual = (
        _LEAK_PROBABILITY
        * toxic_counts
        / (toxic_counts + clean_counts + _SMOOTHING_COUNT)
    )
    return 1 - reduce(
        np.multiply, (nontoxic_probs[stems] for stems in stems_by_length), 1 - residual
    )


def _extract_terms(words: Words) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms, and the row index and term code of every occurrence."""
    lowercased = pc.utf8_lower(words.vocabulary)
    normalised = pc.utf8_trim(
        pc.replace_substring_regex(lowercased, NON_ALNUM_PATTERN, " "), " "
    )
    spaced_rows, spaced_words = _find_spaced_words(words, normalised)
    spellings = pa.concat_arrays([normalised, spaced_words])
    rows = np.concatenate([words.rows, spaced_rows])
    codes = np.concatenate(
        [words.codes, len(normalised) + np.arange(len(spaced_words))]
    )

    lengths = pc.utf8_length(spellings).to_numpy()
    is_compound = (lengths > MAX_TERM_LENGTH) | pc.match_substring(
        spellings, " "
    ).to_numpy(zero_copy_only=False)
    is_simple = (lengths > 0) & ~is_compound
    variants = [
        _spelling_variants(spelling)
        for spelling in python_values(spellings.filter(is_compound))
    ]
    counts = is_simple.astype(np.int64)
    starts = np.cumsum(is_simple) - 1
    counts[is_compound] = [len(terms) for terms in variants]
    starts[is_compound] = is_simple.sum() + lengths_to_offsets(counts[is_compound])[:-1]
    variant_terms = pa.array(
        [term for terms in variants for term in terms], pa.string()
    )
    terms = pa.concat_arrays(
        [spellings.filter(is_simple), variant_terms]
    ).dictionary_encode()
    occurrence_codes = terms.indices.to_numpy()[
        concat_ranges(starts[codes], counts[codes])
    ]
    return terms.dictionary, np.repeat(rows, counts[codes]), occurrence_codes


def _find_spaced_words(
    words: Words, spellings: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Return the row index and the concatenated letters of each run of single-letter words."""
    letter_indices = np.flatnonzero(
        (pc.utf8_length(spellings).to_numpy() == 1)[words.codes]
    )
    offsets = run_offsets(
        letter_indices - np.arange(len(letter_indices)), words.rows[letter_indices]
    )
    joined = pc.binary_join(
        to_list_array(spellings.take(words.codes[letter_indices]), offsets), ""
    )
    long_enough = np.diff(offsets) >= _MIN_SPACED_WORD_LENGTH
    return words.rows[letter_indices[offsets[:-1]]][long_enough], joined.filter(
        long_enough
    )


def _spelling_variants(spelling: str) -> list[str]:
    """Return the word without separators and each of its parts, splitting long variants into overlapping chunks."""
    stride = MAX_TERM_LENGTH // 2
    variants = dict.fromkeys([spelling.replace(" ", ""), *spelling.split(" ")])
    return [
        variant[start : start + MAX_TERM_LENGTH]
        for variant in variants
        for start in range(0, max(len(variant) - stride, 1), stride)
    ]
