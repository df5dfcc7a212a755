"""Vectorized word tokenization and n-gram hashing for batches of texts."""

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from eventferry.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    pack,
    python_values,
    concat_ranges,
    unpack,
)

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C13)


class ByteClass:
    """The set of byte values that a regular expression matches."""

    def __init__(self, pattern: bytes):
        self.members = np.array(
            [bool(re.fullmatch(pattern, bytes([value]))) for value in range(256)]
        )

    def marks(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of matching bytes. ``translate`` is several times faster than indexing ``members``."""
        return np.frombuffer(data.tobytes().translate(self.members.tobytes()), bool)

    def only(self, data: np.ndarray) -> np.ndarray:
        excluded_bytes = bytes(np.flatnonzero(~self.members).tolist())
        return np.frombuffer(data.tobytes().translate(None, excluded_bytes), np.uint8)


NON_SPACE = ByteClass(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = ByteClass(rb"[0-9A-Za-z\x80-\xFF]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects all output bits."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Combine the ``width`` consecutive hashes at each start index into a single hash."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = np.full(n_windows, width, np.uint64)
    for offset in range(width):
        combined *= _MULTIPLIER
        combined += hashes[offset : offset + n_windows]
    return mix64(combined[starts])


@dataclass(frozen=True)
class Windows:
    """Word n-grams in text order, each with its row index, first word index and hash."""

    rows: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray


class Words:
    """A tokenized batch of texts. Words are maximal runs of ``word_bytes``, indexed across the whole batch.

    Words are dictionary-encoded: ``vocabulary`` holds the distinct words and ``codes`` each word's index
    into it, so that expensive work runs once per distinct word. ``fold_case`` lowercases ASCII letters only.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        word_bytes: ByteClass = NON_SPACE,
        fold_case: bool = False,
    ):
        self.data, self.text_offsets = unpack(
            pc.ascii_lower(texts) if fold_case else texts
        )
        is_word_byte = word_bytes.marks(self.data)
        is_continuation = np.zeros(len(is_word_byte) + 1, bool)
        is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        is_continuation[self.text_offsets] = False
        self.byte_starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
        self.byte_ends = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1
        self.offsets = np.searchsorted(self.byte_starts, self.text_offsets)
        self.counts = np.diff(self.offsets)
        encoded = pack(
            word_bytes.only(self.data),
            lengths_to_offsets(self.byte_ends - self.byte_starts),
        ).dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary.view(pa.string())

    def __len__(self) -> int:
        return len(self.codes)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        tokens = python_values(self.vocabulary.view(pa.binary()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens)
        )[self.codes]

    def windows(self, width: int, hashes: np.ndarray | None = None) -> Windows:
        """Return all n-grams of ``width`` words within each text. ``hashes`` overrides the default word hashes."""
        counts = np.maximum(self.counts - width + 1, 0)
        starts = concat_ranges(self.offsets[:-1], counts)
        hashes = self.hashes if hashes is None else hashes
        return Windows(
            parent_indices(counts), starts, window_hashes(hashes, starts, width)
        )

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the text of each half-open, non-empty span of words."""
        lengths = self.byte_ends[ends - 1] - self.byte_starts[starts]
        spans = zip(
            self.byte_starts[starts].tolist(), self.byte_ends[ends - 1].tolist()
        )
        joined = b"".join(self.data.data[start:end] for start, end in spans)
        return pack(np.frombuffer(joined, np.uint8), lengths_to_offsets(lengths)).view(
            pa.string()
        )

    def joined(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Join the words of each half-open span with single spaces."""
        tokens = self.vocabulary.take(self.codes[concat_ranges(starts, ends - starts)])
        return pc.binary_join(
            to_list_array(tokens, lengths_to_offsets(ends - starts)), " "
        )
