"""Compute the corpus-wide document frequency of each document's word windows (n-grams).

One row per window would make this by far the largest shuffle of a corpus, and joining the counts back
would be skewed, sending every occurrence of a common phrase to one task. Instead:

1. Documents are hashed into *partitions* of bounded size (the ``home`` column). Each partition counts its
   own windows and sends the packed counts to *buckets* (the ``tally`` column) chosen by window hash.
2. Each bucket sums the partial counts and sends each partition the totals for windows found in multiple documents.
3. Each partition's documents are cogrouped with their totals and passed to the operator.

A window costs one entry per partition no matter how often it occurs, and partitions and buckets grow in
number with the corpus, not in size. Within a bucket, a window's key is only 32 bits, so about one in
5,000 collides with another and shares its count. Counts are therefore never underestimated, and identical
windows get the same count everywhere, which is all the operators need for exact results.

The fraction of repeated windows rises with corpus size, so the full totals grow faster than the corpus.
Operators that only rank windows by frequency request quantized *levels* instead: one byte per entry.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from eventferry.llm.arrays import (
    factorize,
    lengths_to_offsets,
    parent_indices,
    pack,
    run_offsets,
    segment_sums,
    unpack,
)
from eventferry.llm.tasks import Columns, arrow_schema, plain_text, ship_library
from eventferry.llm.words import Windows, Words
from eventferry.session import shuffle_partitions

_HOME_BYTES = 4 << 20
_MIN_DOC_PARTITION_BYTES = 128 << 10
# Per-row overhead added to the text size, so that partitions of empty texts are also bounded.
_ROW_BYTES = 32
_COUNTS_SCHEMA = (
    "home long, tally long, keys binary, holders binary, first_holders binary"
)
_LEVELS_SCHEMA = "home long, tally long, levels binary"
LEVEL_BITS = 6

WindowFinder = Callable[[pa.ChunkedArray], tuple[Words, Windows]]


@dataclass(frozen=True)
class CountedPartition:
    """A partition of documents with the corpus-wide document frequency (``holders``) of each window.

    ``first_holders`` is the smallest id of a document containing the window, if requested and the frequency exceeds 1.
    """

    docs: pa.Table
    words: Words
    windows: Windows
    holders: np.ndarray
    first_holders: np.ndarray


@dataclass(frozen=True)
class QuantizedPartition:
    """A partition of documents with each window's frequency level: 0 for one document, plus 2 per doubling."""

    docs: pa.Table
    windows: Windows
    levels: np.ndarray


class DocumentFrequencies:
    """Window document frequencies for ``doc_id, text`` rows. Partitions also include ``text_key``, the text's hash."""

    def __init__(
        self,
        docs: DataFrame,
        find_windows: WindowFinder,
        *,
        with_first_holders: bool = False
    ):
        ship_library(docs.sparkSession)
        row_bytes = (
            coalesce(octet_length(col("text").cast("string")), lit(0)).cast("long")
            + _ROW_BYTES
        )
        self.corpus_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 1
        min_partitions = min(
            shuffle_partitions(docs.sparkSession),
            math.ceil(self.corpus_bytes / _MIN_DOC_PARTITION_BYTES),
        )
        n_partitions = max(min_partitions, math.ceil(self.corpus_bytes / _HOME_BYTES))
        keyed_df = docs.select(
            col("doc_id").cast("long"),
            plain_text().alias("text"),
            text_key().alias("text_key"),
        )
        self._homes = keyed_df.withColumn(
            "home", pmod(xxhash64("doc_id", "text_key"), lit(n_partitions))
        )
        self._counter = _WindowCounter(find_windows, n_partitions, with_first_holders)

    def map_homes(
        self, func: Callable[[CountedPartition], Columns], ddl: str
    ) -> DataFrame:
        """Apply ``func`` to each document partition with its document frequencies."""
        totals_df = (
            self._counts().groupBy("tally").applyInArrow(_merge_counts, _COUNTS_SCHEMA)
        )
        return self._meet(totals_df, self._counter.answered, func, ddl)

    def map_graded_homes(
        self, func: Callable[[QuantizedPartition], Columns], ddl: str
    ) -> DataFrame:
        """Apply ``func`` to each document partition with only its quantized frequency levels."""
        levels_df = (
            self._counts()
            .drop("first_holders")
            .groupBy("tally")
            .applyInArrow(_quantize_counts, _LEVELS_SCHEMA)
        )
        return self._meet(levels_df, self._counter.graded, func, ddl)

    def _counts(self) -> DataFrame:
        counter = self._counter

        def count_windows(docs: pa.Table) -> pa.Table:
            return counter.count(docs)

        return self._homes.groupBy("home").applyInArrow(count_windows, _COUNTS_SCHEMA)

    def _meet(
        self,
        frequencies_df: DataFrame,
        build_partition: Callable,
        func: Callable[..., Columns],
        ddl: str,
    ) -> DataFrame:
        schema = arrow_schema(ddl)

        def process_partition(docs: pa.Table, frequencies: pa.Table) -> pa.Table:
            return pa.table(dict(func(build_partition(docs, frequencies))), schema)

        return (
            self._homes.groupBy("home")
            .cogroup(frequencies_df.groupBy("home"))
            .applyInArrow(process_partition, ddl)
        )


def text_key() -> Column:
    """Hash the text to distinguish different texts that share a ``doc_id``."""
    return xxhash64(col("text").cast("string"))


@dataclass(frozen=True)
class _WindowCounter:
    find_windows: WindowFinder
    n_tallies: int
    with_first_holders: bool

    def count(self, docs: pa.Table) -> pa.Table:
        """Return one row per bucket, with each key's document count and smallest ``doc_id`` in this partition."""
        docs = docs.sort_by("doc_id")
        _, windows = self.find_windows(docs["text"])
        codes, bucketed_keys = factorize(self._cells(windows))
        first_rows = np.full(len(bucketed_keys), len(docs))
        np.minimum.at(first_rows, codes, windows.rows)
        in_later_doc = windows.rows != first_rows[codes]
        later_doc_codes = (
            factorize(codes[in_later_doc] << 32 | windows.rows[in_later_doc])[1] >> 32
        )
        doc_counts = 1 + np.bincount(later_doc_codes, minlength=len(bucketed_keys))
        # Keep keys in document order within each bucket so that their smallest doc ids compress well.
        order = (
            np.sort(bucketed_keys >> 32 << 32 | np.arange(len(bucketed_keys)))
            & 0xFFFFFFFF
        )
        bucketed_keys = bucketed_keys[order]
        offsets = run_offsets(bucketed_keys >> 32)
        doc_ids = docs["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        min_doc_ids = (
            doc_ids[first_rows[order]]
            if self.with_first_holders
            else np.zeros(len(bucketed_keys), np.int64)
        )
        return pa.table(
            {
                "home": pa.repeat(docs["home"][0], len(offsets) - 1),
                "tally": bucketed_keys[offsets[:-1]] >> 32,
                "keys": pack(bucketed_keys.astype(np.uint32), offsets),
                "holders": pack(doc_counts[order].astype(np.uint32), offsets),
                "first_holders": pack(min_doc_ids, offsets),
            }
        )

    def answered(self, docs: pa.Table, frequencies: pa.Table) -> CountedPartition:
        words, windows = self.find_windows(docs["text"])
        keys, offsets = unpack(frequencies["keys"], np.uint32)
        shared_keys = (
            np.repeat(frequencies["tally"].to_numpy(), np.diff(offsets)) << 32 | keys
        )
        indices = (
            pc.index_in(self._cells(windows), pa.array(shared_keys))
            .fill_null(len(shared_keys))
            .to_numpy()
        )
        doc_counts = np.append(unpack(frequencies["holders"], np.uint32)[0], 1)
        min_doc_ids = np.append(unpack(frequencies["first_holders"], np.int64)[0], 0)
        return CountedPartition(
            docs, words, windows, doc_counts[indices], min_doc_ids[indices]
        )

    def graded(self, docs: pa.Table, frequencies: pa.Table) -> QuantizedPartition:
        _, windows = self.find_windows(docs["text"])
        bucketed_keys, indices = np.unique(self._cells(windows), return_inverse=True)
        levels, _ = unpack(frequencies.sort_by("tally")["levels"])
        if len(levels) != len(bucketed_keys):
            raise ValueError("the documents changed while their windows were counted")
        return QuantizedPartition(docs, windows, levels[indices])

    def _cells(self, windows: Windows) -> np.ndarray:
        """Encode each window with its bucket in the upper 32 bits and its key within the bucket in the lower 32."""
        buckets = (windows.hashes >> 32) * np.uint64(self.n_tallies) >> 32
        return (buckets << 32 | windows.hashes & 0xFFFFFFFF).view(np.int64)


def _merge_counts(counts: pa.Table) -> pa.Table:
    """Replace per-partition counts with corpus-wide totals, keeping only keys found in multiple documents."""
    keys, offsets = unpack(counts["keys"], np.uint32)
    codes, distinct_keys = factorize(keys)
    totals = np.bincount(codes, unpack(counts["holders"], np.uint32)[0])
    doc_counts = np.minimum(totals, np.iinfo(np.uint32).max).astype(np.uint32)
    min_doc_ids = np.full(len(distinct_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, unpack(counts["first_holders"], np.int64)[0])
    is_shared = doc_counts[codes] > 1
    lengths = segment_sums(is_shared, offsets)
    codes = codes[is_shared]
    merged = {
        "keys": keys[is_shared],
        "holders": doc_counts[codes],
        "first_holders": min_doc_ids[codes],
    }
    packed = {
        name: pack(values, lengths_to_offsets(lengths))
        for name, values in merged.items()
    }
    return pa.table(
        {"home": counts["home"], "tally": counts["tally"], **packed}
    ).filter(lengths > 0)


def _quantize_counts(counts: pa.Table) -> pa.Table:
    """Return each partition's levels in key order. Keys are omitted because the partition can recompute them."""
    keys, offsets = unpack(counts["keys"], np.uint32)
    codes, _ = factorize(keys)
    totals = np.bincount(codes, unpack(counts["holders"], np.uint32)[0])
    max_level = (1 << LEVEL_BITS) - 1
    levels = np.minimum(
        np.ceil(2 * np.log2(totals, dtype=np.float32)), max_level
    ).astype(np.uint8)
    entries = np.sort(
        (parent_indices(np.diff(offsets)) << 32 | keys) << LEVEL_BITS | levels[codes]
    )
    packed = pack((entries & max_level).astype(np.uint8), offsets)
    return pa.table(
        {"home": counts["home"], "tally": counts["tally"], "levels": packed}
    )
