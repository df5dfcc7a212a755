"""Substring deduplication: use Aho-Corasick automata to find phrases that also occur in an earlier document.

1. Compute the document frequency and the first (source) document of every window of ``width`` words.
2. Each source document sends its repeated passages to a shard, where they are compiled into an automaton.
3. The other documents probe the automata. Each segment is routed only to the shard that holds its
   source, so the total work is a single pass regardless of the number of shards.

The automata match actual words, so hash collisions never cause text to be removed. A passage shared
by many documents is replicated across several shards to spread the probe load.
"""

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, struct, when, xxhash64

from eventferry.llm.arrays import (
    bounded_slices,
    coverage_mask,
    lengths_to_offsets,
    parent_indices,
    pack,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from eventferry.llm.census import DocumentFrequencies, CountedPartition, text_key
from eventferry.llm.steps import materialize_counting, run_steps
from eventferry.llm.tasks import (
    Columns,
    arrow_schema,
    plain_text,
    unique_column_name,
    value_slices,
    with_computed_columns,
)
from eventferry.llm.words import Windows, Words, mix64
from eventferry.operators.joins import lookup
from eventferry.scratch import materialize

_CORPUS_BYTES_PER_SHARD = 1 << 20
_PROBES_PER_REPLICA = 128
_MAX_SEGMENT_LENGTH = 4_096
# An automaton takes about 160 bytes per phrase word.
_PHRASE_WORDS_PER_AUTOMATON = 400_000
_SEGMENTS_SCHEMA = "source_id long, copy long, is_reader boolean, doc_id long, text_key long, start long, text string"
_MATCHES_SCHEMA = (
    "doc_id long, text_key long, start long, end long, source_id long, unmatched string"
)


def find_repeats(docs: DataFrame, width: int = 13) -> DataFrame:
    """Find every window of ``width`` words that also occurs in a document with a smaller ``doc_id``.

    Returns ``doc_id, text_key, start, end, source_id``: the zero-based, half-open word span covered by
    consecutive repeated windows, and the first document that contains them. Spans may overlap. Words
    are split on ASCII whitespace and compared without normalisation. Repeats within a single ``doc_id``
    do not count, and rows with a null id are ignored.
    """
    return run_steps(
        docs.sparkSession,
        lambda: _locate_repeats(docs.filter(col("doc_id").isNotNull()), width),
    )


def remove_repeats(docs: DataFrame, width: int = 13) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``; add ``n_words`` (before removal) and ``n_removed``.

    All rows are kept, even if their text becomes empty. A span removed from the middle leaves one
    whitespace character: a newline, if the removed range contained one. Text without repeats stays
    byte-identical, null text stays null, and duplicate rows get the same result.
    """
    key_col = unique_column_name(docs, "text_key")
    spans_col = unique_column_name(docs, "spans")
    repeats_by_text = find_repeats(docs, width).groupBy(
        "doc_id", col("text_key").alias(key_col)
    )
    spans_df = repeats_by_text.agg(collect_set(struct("start", "end")).alias(spans_col))
    joined_df = docs.withColumn(key_col, text_key()).join(
        spans_df, ["doc_id", key_col], "left"
    )
    remaining_col = unique_column_name(docs, "rest")
    deduplicated_df = with_computed_columns(
        joined_df,
        partial(_remove_spans, remaining_col),
        f"{remaining_col} string, n_words long, n_removed long",
        plain_text(),
        col(spans_col),
    )
    text = when(col("n_removed") > 0, col(remaining_col)).otherwise(col("text"))
    return deduplicated_df.withColumn("text", text).drop(
        key_col, spans_col, remaining_col
    )


class PhraseAutomaton:
    """An Aho-Corasick automaton over all phrases of ``width`` words in the given passages."""

    def __init__(self, passages: pa.Array, width: int):
        self.width = width
        words = Words(passages)
        self._vocabulary = words.vocabulary
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        symbols = _encode_symbols(words.codes)
        counts = np.maximum(words.counts - width + 1, 0)
        for start, passage_index in zip(
            concat_ranges(words.offsets[:-1], counts).tolist(),
            parent_indices(counts).tolist(),
        ):
            self._automaton.add_word(
                symbols[2 * start : 2 * (start + width)], passage_index
            )
        self._automaton.make_automaton()

    def locate(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and the source passage index of every phrase match."""
        vocabulary_codes = pc.index_in(words.vocabulary, self._vocabulary).fill_null(
            len(self._vocabulary)
        )
        symbols = _encode_symbols(vocabulary_codes.to_numpy()[words.codes])
        matches = np.fromiter(
            self._automaton.iter(symbols),
            [("last_symbol", np.int64), ("passage", np.int64)],
        )
        last_word = matches["last_symbol"] // 2
        within_one_text = (
            words.rows[last_word] == words.rows[last_word + 1 - self.width]
        )
        return (
            last_word[within_one_text] + 1 - self.width,
            matches["passage"][within_one_text],
        )


def _encode_symbols(codes: np.ndarray) -> str:
    """Encode each word as two characters from disjoint ranges, so that matches align with word boundaries.

    One character would suffice, but the automaton scans a state's transitions linearly.
    """
    return (
        np.column_stack([256 + codes % 128, 512 + codes // 128])
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )


def _locate_repeats(docs: DataFrame, width: int) -> DataFrame:
    frequencies = DocumentFrequencies(
        docs, partial(_windows, width=width), with_first_holders=True
    )
    n_shards = math.ceil(frequencies.corpus_bytes / _CORPUS_BYTES_PER_SHARD)
    segments_df = frequencies.map_homes(
        partial(_repeated_segments, width=width), _SEGMENTS_SCHEMA
    )
    sharded_df = segments_df.withColumn(
        "shard", pmod(xxhash64("source_id", "copy"), lit(n_shards))
    )
    sorted_df = sharded_df.repartition("shard").sortWithinPartitions(
        "shard", "is_reader", "source_id", "start"
    )
    matches_df = materialize(
        sorted_df.mapInArrow(
            partial(_match_shards, width=width, schema=arrow_schema(_MATCHES_SCHEMA)),
            _MATCHES_SCHEMA,
        )
    )
    located_df = matches_df.filter(col("unmatched").isNull()).drop("unmatched")

    # A window whose hash collides with a different, earlier window was routed to the wrong source.
    # So were all its occurrences, so they all end up here and only need comparing with each other.
    unmatched_df = matches_df.filter(col("unmatched").isNotNull()).drop("source_id")
    id_ranges_df = unmatched_df.groupBy("unmatched").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
    )
    recurring_df, n_recurring = materialize_counting(
        id_ranges_df.filter(col("source_id") < col("last_id"))
    )
    if not n_recurring:
        return located_df
    recovered_df = lookup(unmatched_df, recurring_df, ["unmatched"]).filter(
        col("source_id") < col("doc_id")
    )
    return located_df.union(recovered_df.select(*located_df.columns))


def _windows(texts: pa.ChunkedArray, width: int) -> tuple[Words, Windows]:
    words = Words(texts)
    return words, words.windows(width)


def _repeated_segments(home: CountedPartition, width: int) -> Columns:
    """Merge consecutive recurring windows with the same source into segments.

    Segments of the source document become passages to compile; all others become probes (``is_reader``).
    """
    recurring = np.flatnonzero(home.holders > 1)
    rows = home.windows.rows[recurring]
    starts = home.windows.starts[recurring]
    source_ids = home.first_holders[recurring]
    # Round up to a power of two so that adjacent windows usually get the same count and stay in one segment.
    n_replicas = 1 << np.ceil(
        np.log2(np.maximum(home.holders[recurring] / _PROBES_PER_REPLICA, 1))
    ).astype(np.int64)
    offsets = run_offsets(
        starts - np.arange(len(starts)),
        starts // _MAX_SEGMENT_LENGTH,
        rows,
        source_ids,
        n_replicas,
    )
    first, last = offsets[:-1], offsets[1:] - 1
    doc_ids = home.docs["doc_id"].to_numpy()[rows[first]]
    is_probe = doc_ids != source_ids[first]
    n_output_rows = np.where(is_probe, 1, n_replicas[first])
    first_replica = np.where(
        is_probe, mix64(doc_ids).view(np.int64) % n_replicas[first], 0
    )
    segment_indices = parent_indices(n_output_rows)
    return {
        "source_id": source_ids[first][segment_indices],
        "copy": concat_ranges(first_replica, n_output_rows),
        "is_reader": is_probe[segment_indices],
        "doc_id": doc_ids[segment_indices],
        "text_key": home.docs["text_key"].take(rows[first][segment_indices]),
        "start": (starts[first] - home.words.offsets[rows[first]])[segment_indices],
        "text": home.words.passages(starts[first], starts[last] + width).take(
            segment_indices
        ),
    }


def _match_shards(
    batches: Iterable[pa.RecordBatch], width: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Compile each shard's passages, which are sorted first, then match its probes one slice at a time."""
    shard = None
    for (_, is_probe), group in groupby(
        _split_by_shard_and_role(batches), lambda keyed_batch: keyed_batch[0]
    ):
        if not is_probe:
            shard = _Shard(pa.Table.from_batches([batch for _, batch in group]), width)
            continue
        for _, probes in group:
            for row_slice in value_slices(probes["text"]):
                yield pa.record_batch(dict(shard.read(probes[row_slice])), schema)


def _split_by_shard_and_role(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    for batch in batches:
        shards = batch["shard"].to_numpy()
        is_probe = batch["is_reader"].to_numpy(zero_copy_only=False)
        offsets = run_offsets(shards, is_probe)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            yield (shards[start], is_probe[start]), batch[start:end]


class _Shard:
    """A shard's passages, compiled into one automaton or, for a very long source, several built one at a time."""

    def __init__(self, passages: pa.Table, width: int):
        texts = passages["text"].combine_chunks()
        self._width = width
        self._sources = passages["source_id"].to_numpy()
        phrases = Words(texts).windows(width)
        self._parts = list(
            bounded_slices(
                np.bincount(phrases.rows) * width, _PHRASE_WORDS_PER_AUTOMATON
            )
        )
        split_points = phrases.rows.searchsorted(
            [part.start for part in self._parts[1:]]
        )
        self._hashes = [
            np.sort(hashes) for hashes in np.split(phrases.hashes, split_points)
        ]
        self._automaton = lru_cache(1)(
            lambda start, stop: PhraseAutomaton(texts[start:stop], width)
        )

    def read(self, probes: pa.RecordBatch) -> Columns:
        """Return one row per run of windows that match the same source, and one row per unmatched window."""
        words = Words(probes["text"])
        matched = np.zeros(len(words), bool)
        source_ids = np.zeros(len(words), np.int64)
        for part in self._parts_for(words, matched):
            starts, passage_indices = self._automaton(part.start, part.stop).locate(
                words
            )
            matched[starts], source_ids[starts] = (
                True,
                self._sources[part][passage_indices],
            )
        starts = concat_ranges(words.offsets[:-1], words.counts - self._width + 1)
        offsets = run_offsets(
            words.rows[starts],
            source_ids[starts],
            np.where(matched[starts], -1, starts),
        )
        span_starts = starts[offsets[:-1]]
        span_ends = starts[offsets[1:] - 1] + self._width
        rows = words.rows[span_starts]
        unmatched = ~matched[span_starts]
        shift = probes["start"].to_numpy()[rows] - words.offsets[rows]
        return {
            "doc_id": probes["doc_id"].take(rows),
            "text_key": probes["text_key"].take(rows),
            "start": span_starts + shift,
            "end": span_ends + shift,
            "source_id": source_ids[span_starts],
            "unmatched": words.joined(
                span_starts[unmatched], span_ends[unmatched]
            ).take(pa.array(np.cumsum(unmatched) - 1, mask=~unmatched)),
        }

    def _parts_for(self, words: Words, matched: np.ndarray) -> Iterator[slice]:
        """Yield the passage slice of each automaton to search, those with the most candidate matches first.

        The caller updates ``matched`` between yields; automata that cannot add to it are skipped.
        """
        if len(self._parts) == 1:
            yield self._parts[0]
            return
        windows = words.windows(self._width)
        order = np.argsort(windows.hashes)
        probe_hashes = windows.hashes[order]
        starts = windows.starts[order]
        candidates_by_part = [
            starts[
                hashes.take(hashes.searchsorted(probe_hashes), mode="clip")
                == probe_hashes
            ]
            for hashes in self._hashes
        ]
        for part, candidates in sorted(
            zip(self._parts, candidates_by_part), key=lambda pair: -len(pair[1])
        ):
            if not matched[candidates].all():
                yield part


def _remove_spans(rest: str, texts: pa.Array, spans: pa.ListArray) -> Columns:
    """Remove the spans and return word counts plus the remaining text in column ``rest`` (empty if a text has no spans)."""
    words = Words(texts)
    n_spans = spans.value_lengths().fill_null(0).to_numpy()
    starts, ends = (
        field.to_numpy() + np.repeat(words.offsets[:-1], n_spans)
        for field in spans.flatten().flatten()
    )
    removed = coverage_mask(len(words), starts, ends)
    offsets = run_offsets(removed, words.rows)
    run_starts = offsets[:-1][removed[offsets[:-1]]]
    run_ends = offsets[1:][removed[offsets[:-1]]]
    keep_mask = np.repeat(n_spans > 0, np.diff(words.text_offsets))
    for start, end, row in zip(
        run_starts.tolist(), run_ends.tolist(), words.rows[run_starts].tolist()
    ):
        at_text_start = start == words.offsets[row]
        at_text_end = end == words.offsets[row + 1]
        left = words.text_offsets[row] if at_text_start else words.byte_ends[start - 1]
        right = words.text_offsets[row + 1] if at_text_end else words.byte_starts[end]
        keep_mask[left:right] = False
        if not at_text_start and not at_text_end:
            keep_mask[left + np.argmax(words.data[left:right] == ord("\n"))] = True
    remaining_texts = pack(
        words.data[keep_mask],
        lengths_to_offsets(segment_sums(keep_mask, words.text_offsets)),
    ).view(pa.string())
    return {
        rest: remaining_texts,
        "n_words": words.counts,
        "n_removed": segment_sums(removed, words.offsets),
    }
