"""Recommend unseen items using item-to-item co-occurrence and popularity.

Two items co-occur if they are close together in a shopper's interaction sequence. A candidate's score
is its highest normalized co-occurrence weight with an item in the shopper's history, plus its share of
all interactions. For a shopper who has seen ``n_met`` items, the first ``top_k + n_met`` entries of any
ranked candidate list include ``top_k`` unseen items that no later entry can outscore. Truncating the
lists there gives the exact top-k without scoring every shopper-item pair.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc,
    explode,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    sqrt,
    struct,
    unix_micros,
)

from eventferry.analytics.propensity import TRAINING_CUTOFF
from eventferry.functions.record import all_not_null
from eventferry.operators.joins import lookup
from eventferry.operators.keys import is_hot_key, top_per_key
from eventferry.operators.running import (
    TIME_SLICE_BITS,
    sum_before,
    with_running_aggregates,
)
from eventferry.scratch import materialize
from eventferry.sources.datasets import read_dataset

_RANKS_PER_ROW = 1_024


def recommend(
    events: DataFrame, cutoff: datetime, top_k: int = 10, succession: int = 2
) -> DataFrame:
    """Recommend the ``top_k`` unseen items for each shopper, using only events before ``cutoff``.

    Items co-occur if they are at most ``succession`` positions apart when ordered by a shopper's first interaction.
    """
    history = events.filter(
        all_not_null("name", "item_id") & (col("event_time") < lit(cutoff))
    )
    seen = materialize(
        history.groupBy("name", "item_id").agg(F.min("event_time").alias("first_met"))
    )
    shoppers = materialize(seen.groupBy("name").agg(count("*").alias("n_met")))
    sequences = materialize(
        _with_sequence_number(
            lookup(seen, shoppers, ["name"]), is_hot_key(seen, ["name"])
        )
    )
    popularity = (count("*") / max(seen.count(), 1)).alias("score")
    popular_items = _rank_candidates(
        seen.groupBy(col("item_id").alias("candidate")).agg(popularity), []
    )
    item_pairs = _rank_candidates(
        _score_item_pairs(sequences, popular_items, succession), ["item_id"]
    )

    # Include the rank bucket in the join key so a shopper does not scan every pair of a popular item.
    max_rank = col("n_met") + top_k - 1
    buckets = sequences.withColumn(
        "magnitude", explode(sequence(lit(0), _rank_bucket(max_rank)))
    )
    by_pair = lookup(
        buckets,
        item_pairs.withColumn("magnitude", _rank_bucket(col("place"))),
        ["item_id", "magnitude"],
    )
    by_popularity = lookup(_explode_ranks(shoppers, max_rank), popular_items, ["place"])
    candidate_pool = (
        by_pair.filter(col("place") <= max_rank)
        .select(by_popularity.columns)
        .union(by_popularity)
    )
    candidates = candidate_pool.groupBy("name", col("candidate").alias("item_id")).agg(
        F.max("score").alias("score")
    )
    unseen = candidates.join(seen, ["name", "item_id"], "left_anti")
    top_items = top_per_key(
        unseen, ["name"], [desc("score"), asc("item_id")], top_k, "item_rank"
    )
    return top_items.select("name", "item_rank", "item_id", "score")


def _with_sequence_number(seen: DataFrame, is_hot: Column) -> DataFrame:
    """Number each shopper's items by first interaction time. Hot keys are processed in time slices."""
    aggregates = {"step": sum_before(lit(1))}
    first_seen = unix_micros("first_met")
    options = {"slice_bits": TIME_SLICE_BITS, "then_by": ["item_id"], "is_hot": is_hot}
    return (
        with_running_aggregates(seen, ["name"], first_seen, aggregates, **options)
        .fillna({"step": 0})
        .drop("first_met")
    )


def _score_item_pairs(
    sequences: DataFrame, popular_items: DataFrame, succession: int
) -> DataFrame:
    """Return every co-occurring ``candidate`` and its ``score`` for each ``item_id``.

    The score is the pair's share of the item's total co-occurrence weight, plus the candidate's
    popularity. Shoppers with long histories are down-weighted.
    """
    lookahead = sequences.withColumn(
        "step", explode(sequence(col("step") + 1, col("step") + succession))
    )
    pairs = lookahead.join(
        sequences.select("name", "step", col("item_id").alias("candidate")),
        ["name", "step"],
    )
    reversed_pair = struct(
        col("candidate").alias("item_id"), col("item_id").alias("candidate")
    )
    symmetric = pairs.select(
        inline(array(struct("item_id", "candidate"), reversed_pair)), "n_met"
    )
    weights = materialize(
        symmetric.groupBy("item_id", "candidate").agg(
            F.sum(1 / sqrt("n_met")).alias("weight")
        )
    )
    totals = materialize(
        weights.groupBy("item_id").agg(F.sum("weight").alias("total_weight"))
    )
    scored = lookup(
        lookup(weights, totals, ["item_id"]),
        popular_items,
        ["candidate"],
        keys_like=weights,
    )
    score = col("weight") / col("total_weight") + col("score")
    return scored.select("item_id", "candidate", score.alias("score"))


def _rank_candidates(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``place``, the zero-based rank within each key. Scores are rounded so float error does not break ties."""
    ordered = scored.withColumn("score", F.round("score", 12)).orderBy(
        *keys, desc("score"), "candidate"
    )
    numbered = materialize(ordered.withColumn("serial", monotonically_increasing_id()))
    ranked = with_running_aggregates(
        numbered, keys, col("serial"), {"place": sum_before(lit(1))}
    )
    return materialize(ranked.fillna({"place": 0}).drop("serial"))


def _rank_bucket(rank: Column) -> Column:
    return length(F.bin(shiftright(rank, 4))) - 1


def _explode_ranks(shoppers: DataFrame, max_rank: Column) -> DataFrame:
    chunks = shoppers.withColumn(
        "start", explode(sequence(lit(0), max_rank, lit(_RANKS_PER_ROW)))
    )
    ranks = sequence("start", least(col("start") + _RANKS_PER_ROW - 1, max_rank))
    return chunks.repartition("name", "start").select(
        "name", explode(ranks).alias("place")
    )


def recommend_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen items for each shopper with warehouse events before 29 January 2024."""
    return recommend(read_dataset(spark, data_dir, "warehouse_events"), TRAINING_CUTOFF)
