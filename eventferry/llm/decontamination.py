"""Benchmark decontamination using a prefix-filtered set containment join.

A *target* is a benchmark item, or a sliding window over one, represented as a set of word shingles.
The first pass counts these shingles in the corpus to rank them by frequency. Any document span that
meets the containment threshold must include one of the target's rarest shingles (its *prefix*), so
the second pass joins document shingles against prefixes only. Length and positional filters produce
target-sized candidate windows around each match, and containment is verified exactly for each one.

The join runs map-side against a broadcast index of a size-bounded benchmark block, which avoids
shuffling the corpus and prevents skew from common phrases. Larger benchmarks are split into
multiple blocks, each requiring its own passes over the corpus.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from eventferry.llm.arrays import (
    bounded_slices,
    coverage_mask,
    factorize,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from eventferry.llm.tasks import (
    Columns,
    plain_text,
    ship_library,
    unique_column_name,
    value_slices,
    with_computed_columns,
)
from eventferry.llm.words import ALPHANUMERIC, Words, mix64
from eventferry.operators.joins import lookup
from eventferry.scratch import materialize

_MAX_CELLS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching document text against the benchmark.

    Each sequence of ``window`` consecutive words in an item is a target. If the item is shorter, or
    ``window`` is None, the whole item is a single target. A document window of the same length
    matches if it contains at least a ``containment`` fraction of the target's distinct
    ``shingle``-word shingles, in any order, which also detects near-duplicates. If ``containment``
    is None, an exact word-for-word match is required.
    """

    window: int | None = 10
    containment: float | None = None
    shingle: int = 3

    def __post_init__(self) -> None:
        if self.containment is not None and not 0 < self.containment <= 1:
            raise ValueError("containment must be above 0 and at most 1")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Find the spans of each ``text`` that match a ``benchmark`` of ``item_id, text`` rows.

    Adds ``n_words``, ``hits`` (disjoint, zero-based, half-open spans of matched words), ``n_hit``
    (the number of matched words), ``item_ids`` (sorted IDs of matched items) and ``contaminated``.

    Words are runs of digits, letters and non-ASCII characters, with only A-Z lowercased. Null texts
    and texts without words never match, on either side. Duplicate items count once. Items with a null
    ID contribute to ``hits`` but are omitted from ``item_ids``. The benchmark is indexed in blocks
    of about ``block_bytes`` of text.
    """
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    ddl = f"n_words long, hits array<struct<start: long, end: long>>, item_ids array<{id_type}>"

    def search_block(df: DataFrame, block: DataFrame) -> DataFrame:
        targets = Targets(block.toArrow(), config)
        index = df.sparkSession.sparkContext.broadcast(
            PrefixIndex(targets, _count_corpus_shingles(docs, targets))
        )
        return with_computed_columns(
            df, lambda texts: index.value.search(texts), ddl, plain_text()
        )

    first_block, *other_blocks = _split_benchmark(benchmark, block_bytes)
    matches_df = search_block(docs, first_block)
    if other_blocks:
        matches_df = _merge_block_matches(
            matches_df,
            (search_block(docs.select("text"), block) for block in other_blocks),
        )
    n_hit = aggregate(
        "hits",
        lit(0).cast("long"),
        lambda total, hit: total + hit["end"] - hit["start"],
    )
    item_ids = array_sort(array_distinct(array_compact("item_ids")))
    return matches_df.withColumns(
        {"item_ids": item_ids, "n_hit": n_hit, "contaminated": F.size("hits") > 0}
    )


class Targets:
    """Deduplicated targets built from benchmark items. Target ``t`` is ``codes[starts[t]:][:lengths[t]]``."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        self.matching = config
        words = Words(items["text"], ALPHANUMERIC, fold_case=True)
        self.vocabulary = words.vocabulary
        self.codes = words.codes
        lengths = np.minimum(words.counts, config.window or words.counts)
        n_windows = np.where(lengths > 0, words.counts - lengths + 1, 0)
        item_rows = parent_indices(n_windows)
        starts = concat_ranges(words.offsets[:-1], n_windows)
        target_ids = (
            words.joined(starts, starts + lengths[item_rows])
            .dictionary_encode()
            .indices.to_numpy()
        )
        by_target = np.argsort(target_ids, kind="stable")
        self.item_offsets = run_offsets(target_ids[by_target])
        self.item_rows = item_rows[by_target]
        self.item_ids = items["item_id"].combine_chunks()
        first_indices = by_target[self.item_offsets[:-1]]
        self.starts = starts[first_indices]
        self.lengths = lengths[item_rows[first_indices]]
        self.widths = np.minimum(self.lengths, config.shingle)
        self.n_places = self.lengths - self.widths + 1
        hashes = [
            words.windows(width, mix64(self.codes + 1)).hashes
            for width in np.unique(self.widths)
        ]
        self.shingles = pa.array(
            factorize(np.concatenate([np.zeros(0, np.uint64), *hashes]))[1]
        )
        self._used_widths = np.unique(self.widths).tolist()
        self.own_shingles = self.shingles_of(words, self.codes)

    def __len__(self) -> int:
        return len(self.starts)

    def read(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        """Tokenize texts and return the words with their benchmark vocabulary indices (-1 if out of vocabulary)."""
        words = Words(texts, ALPHANUMERIC, fold_case=True)
        return (
            words,
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes],
        )

    def shingles_of(self, words: Words, codes: np.ndarray) -> np.ndarray:
        """Return benchmark shingle IDs indexed by ``[width - 1, start_word]``, with -1 where none matches."""
        shingle_ids = np.full((self.matching.shingle, len(words)), -1, np.int32)
        hashes = mix64(codes + 1)
        for width in self._used_widths:
            windows = words.windows(width, hashes)
            shingle_ids[width - 1, windows.starts] = (
                pc.index_in(windows.hashes, self.shingles).fill_null(-1).to_numpy()
            )
        return shingle_ids


class PrefixIndex:
    """Inverted index from each shingle to the targets whose prefix contains it, and its position in each."""

    def __init__(self, targets: Targets, corpus_counts: np.ndarray):
        self._targets = targets
        target_ids = parent_indices(targets.n_places)
        positions = concat_ranges(0, targets.n_places)
        shingles = targets.own_shingles[
            targets.widths[target_ids] - 1, targets.starts[target_ids] + positions
        ]
        self._members, first_indices = np.unique(
            target_ids << 32 | shingles, return_index=True
        )
        target_ids = target_ids[first_indices]
        positions = positions[first_indices]
        shingles = shingles[first_indices]
        sizes = np.bincount(target_ids, minlength=len(targets))
        self._needed = np.ceil(
            (targets.matching.containment or 1) * sizes - 1e-9
        ).astype(np.int64)
        rarest_first = np.lexsort((shingles, corpus_counts[shingles], target_ids))
        prefixes = rarest_first[
            concat_ranges(lengths_to_offsets(sizes)[:-1], sizes - self._needed + 1)
        ]
        postings = prefixes[np.argsort(shingles[prefixes], kind="stable")]
        self._owners = target_ids[postings]
        self._places = positions[postings]
        self._n_postings = np.bincount(
            shingles[postings], minlength=len(targets.shingles) + 1
        )
        self._offsets = lengths_to_offsets(self._n_postings)

    def search(self, texts: pa.Array) -> Columns:
        targets = self._targets
        words, codes = targets.read(texts)
        shingles = targets.shingles_of(words, codes)
        is_hit = np.zeros(len(words), bool)
        match_pairs = np.zeros(0, np.int64)
        for target_ids, starts in self._candidates(words, shingles):
            is_contained = self._contained(target_ids, starts, shingles)
            target_ids = target_ids[is_contained]
            starts = starts[is_contained]
            if targets.matching.containment is None:
                is_exact_match = self._equal(target_ids, starts, codes)
                target_ids = target_ids[is_exact_match]
                starts = starts[is_exact_match]
            is_hit |= coverage_mask(
                len(words), starts, starts + targets.lengths[target_ids]
            )
            match_pairs = np.union1d(match_pairs, words.rows[starts] << 32 | target_ids)
        return {
            "n_words": words.counts,
            "hits": _hit_spans(is_hit, words),
            "item_ids": self._items(match_pairs, len(texts)),
        }

    def _candidates(
        self, words: Words, shingles: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate target IDs and window start positions in bounded batches."""
        targets = self._targets
        widths, positions = np.nonzero(self._n_postings[shingles])
        matched_shingles = shingles[widths, positions]
        for match_slice in bounded_slices(
            self._n_postings[matched_shingles], _MAX_CELLS_PER_BATCH
        ):
            counts = self._n_postings[matched_shingles[match_slice]]
            postings = concat_ranges(
                self._offsets[matched_shingles[match_slice]], counts
            )
            match_positions = np.repeat(positions[match_slice], counts)
            target_ids = self._owners[postings]
            rows = words.rows[match_positions]
            # Positional filter: the window must cover the shingle, at the target's offset for an exact match.
            if targets.matching.containment is None:
                min_start = max_start = match_positions - self._places[postings]
            else:
                min_start = match_positions - targets.n_places[target_ids] + 1
                max_start = match_positions
            # Length filter: the window must fit within its document.
            min_start = np.maximum(min_start, words.offsets[rows])
            max_start = np.minimum(
                max_start, words.offsets[rows + 1] - targets.lengths[target_ids]
            )
            n_windows = np.maximum(max_start - min_start + 1, 0)
            for chunk in bounded_slices(n_windows, _MAX_CELLS_PER_BATCH):
                windows = np.repeat(
                    target_ids[chunk], n_windows[chunk]
                ) << 32 | concat_ranges(min_start[chunk], n_windows[chunk])
                windows = factorize(windows)[1]
                for window_slice in bounded_slices(
                    targets.lengths[windows >> 32], _MAX_CELLS_PER_BATCH
                ):
                    yield windows[window_slice] >> 32, windows[
                        window_slice
                    ] & 0xFFFFFFFF

    def _contained(
        self, target_ids: np.ndarray, starts: np.ndarray, shingles: np.ndarray
    ) -> np.ndarray:
        """Return whether each window meets the containment threshold for its target's distinct shingles."""
        n_positions = self._targets.n_places[target_ids]
        windows = parent_indices(n_positions)
        window_shingles = shingles[
            self._targets.widths[target_ids][windows] - 1,
            concat_ranges(starts, n_positions),
        ]
        lookup_keys = target_ids[windows] << 32 | window_shingles
        is_member = (
            self._members.take(self._members.searchsorted(lookup_keys), mode="clip")
            == lookup_keys
        )
        distinct_pairs = factorize(
            windows[is_member] << 32 | window_shingles[is_member]
        )[1]
        return (
            np.bincount(distinct_pairs >> 32, minlength=len(target_ids))
            >= self._needed[target_ids]
        )

    def _equal(
        self, target_ids: np.ndarray, starts: np.ndarray, codes: np.ndarray
    ) -> np.ndarray:
        targets = self._targets
        lengths = self._targets.lengths[target_ids]
        is_mismatch = (
            codes[concat_ranges(starts, lengths)]
            != targets.codes[concat_ranges(targets.starts[target_ids], lengths)]
        )
        return np.bincount(parent_indices(lengths), is_mismatch, len(target_ids)) == 0

    def _items(self, match_pairs: np.ndarray, n_texts: int) -> pa.Array:
        """Return the matched item IDs for each text, given sorted, bit-packed (text, target) pairs."""
        targets = self._targets
        target_ids = match_pairs & 0xFFFFFFFF
        counts = targets.item_offsets[target_ids + 1] - targets.item_offsets[target_ids]
        item_rows = targets.item_rows[
            concat_ranges(targets.item_offsets[target_ids], counts)
        ]
        pairs = factorize(np.repeat(match_pairs >> 32, counts) << 32 | item_rows)[1]
        return to_list_array(
            targets.item_ids.take(pairs & 0xFFFFFFFF),
            lengths_to_offsets(np.bincount(pairs >> 32, minlength=n_texts)),
        )


def _hit_spans(is_hit: np.ndarray, words: Words) -> pa.Array:
    hits = np.flatnonzero(is_hit)
    offsets = run_offsets(hits - np.arange(len(hits)), words.rows[hits])
    rows = words.rows[hits[offsets[:-1]]]
    bounds = [
        hits[offsets[:-1]] - words.offsets[rows],
        hits[offsets[1:] - 1] + 1 - words.offsets[rows],
    ]
    spans_per_text = np.bincount(rows, minlength=len(words.counts))
    return to_list_array(
        pa.StructArray.from_arrays(bounds, ["start", "end"]),
        lengths_to_offsets(spans_per_text),
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate and hash-partition items into blocks that exceed ``block_bytes`` by at most one item."""
    items = materialize(
        benchmark.select("item_id", plain_text().alias("text")).distinct()
    )
    item_bytes = octet_length("text").cast("long") + 8
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        return [items]
    n_blocks = math.ceil(1.1 * total_bytes / block_bytes)
    while True:
        block_col = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        block_sizes = (
            items.groupBy(block_col)
            .agg((F.sum(item_bytes) - F.max(item_bytes)).alias("load"))
            .collect()
        )
        if all(size <= block_bytes for _, size in block_sizes):
            return [items.filter(block_col == block_id) for block_id, _ in block_sizes]
        n_blocks *= 2


def _count_corpus_shingles(docs: DataFrame, targets: Targets) -> np.ndarray:
    """Count the occurrences of each target shingle across all documents."""
    ship_library(docs.sparkSession)
    broadcast_targets = docs.sparkSession.sparkContext.broadcast(targets)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(broadcast_targets.value.shingles), np.int64)
        for batch in batches:
            for chunk in value_slices(batch["text"]):
                shingles = broadcast_targets.value.shingles_of(
                    *broadcast_targets.value.read(batch["text"][chunk])
                )
                counts += np.bincount(shingles[shingles >= 0], minlength=len(counts))
        yield pa.record_batch(
            {"shingle": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = docs.select(plain_text().alias("text")).mapInArrow(
        count_partition, "shingle long, n long"
    )
    totals = partial_counts.groupBy("shingle").agg(F.sum("n").alias("n")).toArrow()
    broadcast_targets.destroy()
    return np.bincount(
        totals["shingle"].to_numpy(), totals["n"].to_numpy(), len(targets.shingles)
    )


def _merge_block_matches(
    matches_df: DataFrame, other_matches: Iterable[DataFrame]
) -> DataFrame:
    """Merge matches from the remaining benchmark blocks into ``matches_df``, joining on a hash of the text."""
    join_key = unique_column_name(matches_df, "digest")
    other_col = unique_column_name(matches_df, "further")
    digest = sha2(plain_text(), 256).alias(join_key)
    hit_dfs = [
        materialize(df.filter(F.size("hits") > 0).select(digest, "hits", "item_ids"))
        for df in other_matches
    ]
    matches_agg = struct(
        *(flatten(collect_set(name)).alias(name) for name in ("hits", "item_ids"))
    )
    matches_by_text = materialize(
        reduce(DataFrame.union, hit_dfs)
        .groupBy(join_key)
        .agg(matches_agg.alias(other_col))
    )
    joined_df = lookup(
        matches_df.select("*", digest), matches_by_text, [join_key], "left"
    )
    hits, item_ids = (
        coalesce(concat(name, col(other_col)[name]), name)
        for name in ("hits", "item_ids")
    )

    def merge_span(acc: Column, hit: Column) -> Column:
        last_span = try_element_at(acc, lit(-1))
        extended_span = array(
            last_span.withField("end", greatest(last_span["end"], hit["end"]))
        )
        merged_spans = concat(F.slice(acc, 1, F.size(acc) - 1), extended_span)
        return when(hit["start"] <= last_span["end"], merged_spans).otherwise(
            array_append(acc, hit)
        )

    empty_spans = array().cast(matches_df.schema["hits"].dataType)
    merged_columns = {
        "hits": aggregate(array_sort(hits), empty_spans, merge_span),
        "item_ids": item_ids,
    }
    return joined_df.withColumns(merged_columns).drop(join_key, other_col)
