"""Exact Jaccard similarity self-join over word shingles, based on PPJoin+ (Xiao et al., 2008).

Each document's shingles are sorted by ascending frequency. Two documents that meet the threshold
must share a shingle in their *prefixes* (the first few shingles of each), so only prefix shingles
are used as join keys. Candidates are pruned by length, positional and suffix filters, and each
remaining pair is verified once.

Identical sets are deduplicated to one representative before the join. Documents that share a prefix
shingle are compared in tiles of bounded size, which spreads a hot key across many tasks. Shingles
are compared by 58-bit hashes, so the chance of a collision between two million-word documents is
about 1 in 100,000.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from eventferry.llm.arrays import python_values
from eventferry.llm.census import LEVEL_BITS, DocumentFrequencies, QuantizedPartition
from eventferry.llm.steps import materialize_counting, run_steps
from eventferry.llm.tasks import Columns, with_computed_columns
from eventferry.llm.words import Windows, Words, window_hashes
from eventferry.operators.graphs import connected_components
from eventferry.operators.joins import lookup
from eventferry.scratch import materialize

# A token packs a 6-bit frequency level above the shingle hash, so rare tokens sort first.
_HASH_BITS = 64 - LEVEL_BITS
_ID_FILTER_WORDS = 1 << 20
_PARITY_BITMAP_WORDS = 8
_SUFFIX_DEPTH = 2
_TILE = 1_024
_SETS_SCHEMA = (
    "doc_id long, size long, set_key binary, n_shared long, tokens binary, "
    "prefix array<long>, parity array<long>, centrality double"
)


def similarity_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster near-duplicate documents and return ``doc_id, n_shingles, component_id`` for every row.

    Each document is represented by its set of ``width``-word shingles, with ASCII letters lowercased;
    a shorter text is a single shingle. Two documents match if their Jaccard similarity is at least
    ``threshold``, and ``component_id`` is the smallest id in a connected component of matches. A text
    that is null or has no words matches nothing, and a row with a null id has no component. Rows that
    share an id are treated as one document with the union of their matches.

    The components are exact, but a cluster of n near-duplicates takes about n comparisons rather than
    n squared: each document is first compared with its most central candidate, and later passes only
    compare documents that are not yet connected.
    """
    return run_steps(
        docs.sparkSession, lambda: _SimilarityJoin(docs, width, threshold).groups()
    )


def similar_pairs(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Return the matching pairs behind :func:`similarity_groups` as ``doc_id, other_id, similarity``.

    ``other_id`` is the smaller id. Among documents with identical sets, only the smallest id is paired
    with other sets; the duplicates are paired with that id alone.
    """
    return run_steps(
        docs.sparkSession, lambda: _SimilarityJoin(docs, width, threshold).pairs()
    )


@dataclass(frozen=True)
class JaccardThreshold:
    """Filter bounds derived from a Jaccard threshold, in integer arithmetic so that ties count as matches."""

    value: Fraction

    def prefix_length(self, size: int) -> int:
        return size + (-size * self.value.numerator) // self.value.denominator + 1

    def needed_overlap(self, size: int, other_size: int) -> int:
        return -(
            -(size + other_size)
            * self.value.numerator
            // (self.value.numerator + self.value.denominator)
        )

    def allows(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (
            overlap * (self.value.numerator + self.value.denominator)
            >= (size + other_size) * self.value.numerator
        )

    def may_link(self, one: Column, other: Column) -> Column:
        """Return whether two postings pass the length and positional filters.

        ``rest`` counts the tokens from the posting's position onward. The positional bound holds at a
        pair's first common token, so every true match passes there.
        """
        sizes = one["size"], other["size"]
        return self.allows(least(*sizes), *sizes) & self.allows(
            least(one["rest"], other["rest"]), *sizes
        )

    def overlap(
        self, one: np.ndarray, size: int, other: np.ndarray, other_size: int
    ) -> int:
        """Return the intersection size of two sorted token arrays, or 0 if the suffix filter rejects the pair.

        The arrays omit tokens unique to one document, which would sort first.
        """
        prefix_ends = (
            tokens[self.prefix_length(n) - n - 1]
            for tokens, n in ((one, size), (other, other_size))
        )
        boundary = min(prefix_ends)
        split = one.searchsorted(boundary, "right")
        other_split = other.searchsorted(boundary, "right")
        prefix_overlap = _intersection_size(one[:split], other[:other_split])
        suffix = one[split:]
        other_suffix = other[other_split:]
        max_difference = (
            len(suffix)
            + len(other_suffix)
            - 2 * (self.needed_overlap(size, other_size) - prefix_overlap)
        )
        if (
            symmetric_difference_lower_bound(suffix, other_suffix, _SUFFIX_DEPTH)
            > max_difference
        ):
            return 0
        return prefix_overlap + _intersection_size(suffix, other_suffix)


def symmetric_difference_lower_bound(
    one: np.ndarray, other: np.ndarray, depth: int
) -> int:
    """Return a lower bound on the symmetric difference size of two sorted sets by splitting them at pivots."""
    if not depth or not len(one) or not len(other):
        return abs(len(one) - len(other))
    mid = len(other) // 2
    pos = int(one.searchsorted(other[mid]))
    found = int(pos < len(one) and one[pos] == other[mid])
    left_bound = symmetric_difference_lower_bound(one[:pos], other[:mid], depth - 1)
    return (
        left_bound
        + 1
        - found
        + symmetric_difference_lower_bound(
            one[pos + found :], other[mid + 1 :], depth - 1
        )
    )


def _intersection_size(one: np.ndarray, other: np.ndarray) -> int:
    return len(np.intersect1d(one, other, assume_unique=True))


class _SimilarityJoin:
    """Self-join state on shared storage: shingle sets, their representatives and the representatives' postings."""

    def __init__(self, docs: DataFrame, width: int, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._threshold = JaccardThreshold(
            Fraction(threshold).limit_denominator(1_000_000)
        )
        doc_freqs = DocumentFrequencies(docs, partial(_shingles, width=width))
        self._all = materialize(
            doc_freqs.map_graded_homes(
                partial(_build_set_signatures, threshold=self._threshold), _SETS_SCHEMA
            )
        )
        members = self._all.filter(col("set_key").isNotNull()).select(
            "set_key", "doc_id"
        )
        id_ranges = members.groupBy("set_key").agg(
            F.min("doc_id").alias("other_id"), F.max("doc_id").alias("last_id")
        )
        duplicates = lookup(
            members, id_ranges.filter(col("other_id") < col("last_id")), ["set_key"]
        )
        self._copies = materialize(
            duplicates.filter(col("doc_id") != col("other_id")).drop("last_id")
        )
        self._described = self._all.filter(col("n_shared").isNotNull())
        self._sets = self._described.join(
            self._copies, ["doc_id", "set_key"], "left_anti"
        )

    def pairs(self) -> DataFrame:
        postings = self._contested(
            self._postings().withColumn("component", col("doc_id"))
        )
        candidates = (
            self._candidates(materialize(postings))
            .select("doc_id", "other_id")
            .distinct()
        )
        duplicates = self._copies.select(
            "doc_id", "other_id", lit(1.0).alias("similarity")
        ).distinct()
        return self._links(materialize(candidates)).union(duplicates)

    def groups(self) -> DataFrame:
        postings = materialize(self._postings())
        checked = materialize(self._with_most_central(postings))
        roots = connected_components(self._links(checked).drop("similarity"))
        # One match is enough to merge two components, so verify their best candidate pair first.
        for selector in (_best_pair_per_component_pair, _distinct_pairs):
            postings, n_postings = materialize_counting(
                self._contested(_with_component(postings, roots))
            )
            if not n_postings:
                break
            pending = (
                self._candidates(postings)
                .transform(selector)
                .join(checked, ["doc_id", "other_id"], "left_anti")
            )
            pairs, n_pairs = materialize_counting(pending)
            if n_pairs:
                checked = checked.union(pairs)
                roots = self._merged(roots, pairs)
        duplicate_edges = self._copies.select("doc_id", "other_id")
        roots = connected_components(roots.union(duplicate_edges))
        sizes = self._all.select("doc_id", col("size").alias("n_shingles"))
        return _with_component(sizes, roots).withColumnRenamed(
            "component", "component_id"
        )

    def _merged(self, roots: DataFrame, pairs: DataFrame) -> DataFrame:
        edges, n_edges = materialize_counting(self._links(pairs).drop("similarity"))
        return connected_components(roots.union(edges)) if n_edges else roots

    def _postings(self) -> DataFrame:
        """Build the inverted index, with one row per representative and non-unique prefix token."""
        tokens = self._sets.select("*", posexplode("prefix").alias("place", "token"))
        n_remaining = (col("n_shared") - col("place")).alias("rest")
        return tokens.select("token", "doc_id", "size", n_remaining, "centrality")

    def _with_most_central(self, postings: DataFrame) -> DataFrame:
        """Pick at most one candidate per document: the most central of its tokens' top-ranked documents."""
        posting = struct("centrality", "size", "doc_id", "rest")
        leaders = postings.groupBy("token").agg(
            F.max(posting).alias("leader"), count("*").alias("n")
        )
        joined = lookup(postings, leaders.filter(col("n") > 1), ["token"])
        leader = col("leader")
        candidates = joined.filter(
            (leader["doc_id"] != col("doc_id"))
            & self._threshold.may_link(posting, leader)
        )
        best = candidates.groupBy("doc_id").agg(F.max(leader).alias("leader"))
        return best.select(*_canonical_pair(col("doc_id"), leader["doc_id"])).distinct()

    def _contested(self, postings: DataFrame) -> DataFrame:
        """Keep postings that could still merge two components, and add the tiling counts for :meth:`_candidates`.

        A token's largest component needs no internal comparisons, so its documents are only compared
        with those in other components (counted by ``n_outsiders``).
        """
        counts = postings.groupBy("token", "component").agg(
            count("*").alias("n"), F.min("size").alias("smallest")
        )
        token_stats = counts.groupBy("token").agg(
            F.max(struct("n", "component"))["component"].alias("largest"),
            F.sum("n").alias("n_postings"),
            (F.sum("n") - F.max("n")).alias("n_outsiders"),
            F.min("smallest").alias("smallest"),
        )
        base_postings = postings.select("token", "doc_id", "size", "rest", "component")
        joined = lookup(
            base_postings, token_stats.filter(col("n_outsiders") > 0), ["token"]
        )
        return joined.filter(
            self._threshold.allows(col("rest"), col("size"), col("smallest"))
        )

    def _candidates(self, postings: DataFrame) -> DataFrame:
        """Return cross-component candidate pairs that pass the filters, with one row per shared prefix token."""
        posting = struct("doc_id", "size", "rest", "component", "parity")
        with_parity = postings.join(
            self._sets.select("doc_id", "size", "parity"), ["doc_id", "size"]
        )
        n_rows = ceil(col("n_outsiders") / _TILE)
        n_columns = ceil(col("n_postings") / _TILE)

        def assign_tile(n_tiles: Column) -> Column:
            return pmod(xxhash64("doc_id"), n_tiles)

        def explode_tiles(n_tiles: Column) -> Column:
            return explode(sequence(lit(0), n_tiles - 1))

        not_in_largest = col("component") != col("largest")
        left_postings = with_parity.filter(not_in_largest).select(
            "token",
            assign_tile(n_rows).alias("row"),
            explode_tiles(n_columns).alias("column"),
            posting.alias("one"),
        )
        right_postings = with_parity.select(
            "token",
            explode_tiles(n_rows).alias("row"),
            assign_tile(n_columns).alias("column"),
            posting.alias("other"),
            "largest",
        )
        left, right = col("one"), col("other")
        # Each differing parity bit implies at least one token in the symmetric difference.
        parity_xors = (
            left["parity"][word].bitwiseXOR(right["parity"][word])
            for word in range(_PARITY_BITMAP_WORDS)
        )
        hamming_distance = reduce(add, map(bit_count, parity_xors))
        max_overlap = shiftright(left["size"] + right["size"] - hamming_distance, 1)
        candidates = left_postings.join(
            right_postings, ["token", "row", "column"]
        ).filter(
            (
                (right["component"] == col("largest"))
                | (left["component"] < right["component"])
            )
            & self._threshold.may_link(left, right)
            & self._threshold.allows(max_overlap, left["size"], right["size"])
        )
        components = struct(
            *_canonical_pair(left["component"], right["component"])
        ).alias("components")
        distance = (hamming_distance / (left["size"] + right["size"])).alias("distance")
        return candidates.select(
            *_canonical_pair(left["doc_id"], right["doc_id"]), components, distance
        )

    def _links(self, pairs: DataFrame) -> DataFrame:
        """Verify distinct candidate pairs and return those that meet the threshold, with their similarity."""
        doc_ids = pairs.select(explode(array("doc_id", "other_id")).alias("doc_id"))
        sets = _prefilter_by_doc_id(self._described, doc_ids).select(
            "doc_id", "tokens", "size"
        )
        other_sets = sets.toDF("other_id", "other_tokens", "other_size")
        joined = lookup(
            lookup(pairs, other_sets, ["other_id"]), sets, ["doc_id"], keys_like=pairs
        )
        inputs = map(col, ("tokens", "size", "other_tokens", "other_size"))
        overlaps = with_computed_columns(
            joined, partial(_compute_overlaps, self._threshold), "overlap long", *inputs
        )
        overlap = col("overlap")
        size = col("size")
        other_size = col("other_size")
        matches = overlaps.filter(self._threshold.allows(overlap, size, other_size))
        return matches.select(
            "doc_id",
            "other_id",
            (overlap / (size + other_size - overlap)).alias("similarity"),
        )


def _canonical_pair(one: Column, other: Column) -> tuple[Column, Column]:
    return greatest(one, other).alias("doc_id"), least(one, other).alias("other_id")


def _prefilter_by_doc_id(rows: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Filter ``rows`` to the given ids without shuffling them. Hash collisions allow a few false positives.

    The ids are broadcast as a bitmap whose size is bounded regardless of the number of ids.
    """
    id_hash = xxhash64("doc_id")
    word = pmod(shiftright(id_hash, 6), lit(_ID_FILTER_WORDS))
    bit = call_function(
        "shiftleft", lit(1).cast("long"), id_hash.bitwiseAND(63).cast("int")
    )
    bitmap = doc_ids.groupBy(word.alias("word")).agg(bit_or(bit).alias("bits"))
    return rows.join(
        broadcast(bitmap),
        (word == col("word")) & (bit.bitwiseAND(col("bits")) != 0),
        "left_semi",
    )


def _best_pair_per_component_pair(candidates: DataFrame) -> DataFrame:
    closest = candidates.groupBy("components").agg(
        F.min(struct("distance", "doc_id", "other_id")).alias("pair")
    )
    return closest.select("pair.doc_id", "pair.other_id")


def _distinct_pairs(candidates: DataFrame) -> DataFrame:
    return candidates.select("doc_id", "other_id").distinct()


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    return joined.withColumn("component", coalesce("root", "doc_id")).drop("root")


def _shingles(texts: pa.ChunkedArray, width: int) -> tuple[Words, Windows]:
    words = Words(texts, fold_case=True)
    windows = words.windows(width)
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < width))
    short_docs = [
        words.hashes[words.offsets[row] : words.offsets[row + 1]] for row in short_rows
    ]
    hashes = np.array(
        [window_hashes(doc, np.zeros(1, int), len(doc))[0] for doc in short_docs],
        np.uint64,
    )
    positions = np.searchsorted(windows.rows, short_rows)
    insertions = (
        (windows.rows, short_rows),
        (windows.starts, words.offsets[short_rows]),
        (windows.hashes, hashes),
    )
    return words, Windows(
        *(np.insert(column, positions, values) for column, values in insertions)
    )


def _build_set_signatures(
    home: QuantizedPartition, threshold: JaccardThreshold
) -> Columns:
    """Compute each document's set size and, unless all its prefix tokens are unique to it, its join signature.

    Among identical sets in a partition, only the first gets a full signature. ``centrality`` is high
    when even a document's rarest shingles are common, as with an original among its edited copies.
    """
    levels = home.levels.astype(np.uint64)
    all_tokens = levels << np.uint64(_HASH_BITS) | home.windows.hashes >> np.uint64(
        64 - _HASH_BITS
    )
    offsets = np.searchsorted(home.windows.rows, np.arange(len(home.docs) + 1))
    ids = home.docs["doc_id"].to_pylist()
    columns = {
        field.split()[0]: [None] * len(ids) for field in _SETS_SCHEMA.split(", ")
    } | {"doc_id": ids}
    seen_keys = set()
    for row in sorted(range(len(ids)), key=lambda row: ids[row] or 0):
        tokens = np.sort(all_tokens[offsets[row] : offsets[row + 1]])
        tokens = np.concatenate([tokens[:1], tokens[1:][tokens[1:] != tokens[:-1]]])
        columns["size"][row] = len(tokens)
        n_unshared = tokens.searchsorted(np.uint64(1 << _HASH_BITS))
        n_prefix = threshold.prefix_length(len(tokens))
        if ids[row] is None or not len(tokens) or n_unshared >= n_prefix:
            continue
        columns["set_key"][row] = set_key = xxhash.xxh3_128_digest(tokens.data)
        if set_key not in seen_keys:
            seen_keys.add(set_key)
            bits = (
                np.bincount(
                    tokens.view(np.int64) % (64 * _PARITY_BITMAP_WORDS),
                    minlength=64 * _PARITY_BITMAP_WORDS,
                )
                & 1
            )
            columns["n_shared"][row] = len(tokens) - n_unshared
            columns["tokens"][row] = tokens[n_unshared:].tobytes()
            columns["prefix"][row] = tokens[n_unshared:n_prefix].view(np.int64)
            columns["parity"][row] = np.packbits(bits).view(np.int64)
            columns["centrality"][row] = (
                tokens[:n_prefix] >> np.uint64(_HASH_BITS)
            ).mean()
    return columns


def _compute_overlaps(threshold: JaccardThreshold, *columns: pa.Array) -> Columns:
    pairs = zip(*map(python_values, columns))
    as_tokens = partial(np.frombuffer, dtype=np.uint64)
    return {
        "overlap": [
            threshold.overlap(as_tokens(left), n, as_tokens(right), m)
            for left, n, right, m in pairs
        ]
    }
