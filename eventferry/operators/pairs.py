"""Exact item co-purchase pairs, computed without a full self-join of every buyer's basket.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Buyers are ranked by basket size and each
item's top ``t - 1`` buyers are pruned. Two items with ``t`` common buyers still share one of the
remaining buyers (the prefix), so only those generate candidate pairs; pruned buyers are counted with
lookups. The largest basket therefore generates no candidates, and the next only among the items it
shares with larger baskets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from eventferry.operators.joins import lookup
from eventferry.operators.keys import top_per_key
from eventferry.scratch import materialize

_ITEMS_PER_BLOCK = 256


def shared_buyer_pairs(purchases: DataFrame, min_buyers: int) -> DataFrame:
    """Return ``item_a, item_b, n_both`` for item pairs with at least ``min_buyers`` (2 or more) common buyers.

    ``purchases`` must contain distinct, non-null ``name, item_id`` rows and is scanned several times.
    """
    ranked, top_buyers = _rank_buyers(purchases, min_buyers)
    return _count_pairs(
        purchases, ranked, top_buyers.withColumn("kin", col("item_id")), min_buyers
    )


def shared_buyer_links(purchases: DataFrame, min_buyers: int) -> DataFrame:
    """Return a subset of the :func:`shared_buyer_pairs` edges (``item_a, item_b``) with the same connected components.

    Items with the same top ``min_buyers`` buyers form a clique, so within it each is linked only to the
    lowest item ID (``kin``). Items common to a few shared accounts therefore need just one edge each.
    """
    ranked, top_buyers = _rank_buyers(purchases, min_buyers)
    clique_ids = materialize(
        top_buyers.groupBy("largest").agg(F.min("item_id").alias("kin"))
    )
    items = materialize(lookup(top_buyers, clique_ids, ["largest"]))
    star_edges = items.filter(col("kin") != col("item_id")).select(
        col("kin").alias("item_a"), "item_id"
    )
    return (
        _count_pairs(purchases, ranked, items, min_buyers)
        .drop("n_both")
        .union(star_edges)
    )


def _rank_buyers(purchases: DataFrame, min_buyers: int) -> tuple[DataFrame, DataFrame]:
    """Return purchases with a ``buyer`` sort key, and the top buyers (``largest``) of each item with enough buyers."""
    if min_buyers < 2:
        raise ValueError(
            "with one shared buyer, the result is every pair of every basket"
        )
    basket_sizes = materialize(
        purchases.groupBy("name").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    ranked = lookup(purchases, basket_sizes, ["name"]).select(
        "item_id", struct("size", "name").alias("buyer")
    )
    top_ranked = top_per_key(ranked, ["item_id"], [desc("buyer")], min_buyers, "place")
    top_buyers = top_ranked.groupBy("item_id").agg(
        sort_array(collect_list("buyer")).alias("largest")
    )
    return ranked, materialize(top_buyers.filter(size("largest") == min_buyers))


def _count_pairs(
    purchases: DataFrame, ranked: DataFrame, items: DataFrame, min_buyers: int
) -> DataFrame:
    """Return pairs with enough common buyers. Pairs within a clique (``kin``) may be missing or undercounted."""
    pruned_buyers = items.withColumn("largest", F.slice("largest", 2, min_buyers - 1))
    in_prefix = col("buyer") < col("largest")[0]
    prefix_purchases = lookup(
        ranked, pruned_buyers, ["item_id"], keys_like=purchases
    ).filter(in_prefix)
    candidates = _count_candidate_pairs(
        materialize(prefix_purchases.select("buyer.name", "item_id", "kin"))
    )
    counts = _add_pruned_buyer_counts(
        materialize(candidates), pruned_buyers.drop("kin"), purchases, min_buyers - 1
    )
    return counts.filter(col("n_both") >= min_buyers)


def _count_candidate_pairs(prefix_purchases: DataFrame) -> DataFrame:
    """Count candidate pairs with a blocked self-join, skipping pairs within each buyer's largest clique."""
    clique_sizes = prefix_purchases.groupBy("name", "kin").agg(count("*").alias("n"))
    block_counts = clique_sizes.groupBy("name").agg(
        F.max(struct("n", "kin"))["kin"].alias("main_kin"),
        ceil((F.sum("n") - F.max("n")) / _ITEMS_PER_BLOCK).alias("n_rows"),
        ceil(F.sum("n") / _ITEMS_PER_BLOCK).alias("n_columns"),
    )
    items = lookup(
        prefix_purchases, materialize(block_counts.filter(col("n_rows") > 0)), ["name"]
    )
    is_main = (col("kin") == col("main_kin")).alias("is_main")

    def assign_blocks(hash_axis: str, explode_axis: str) -> tuple[Column, Column]:
        block_id = pmod(xxhash64("item_id"), col(f"n_{hash_axis}s")).alias(hash_axis)
        return block_id, explode(sequence(lit(0), col(f"n_{explode_axis}s") - 1)).alias(
            explode_axis
        )

    left = items.filter(~is_main).select(
        "name", col("item_id").alias("one"), *assign_blocks("row", "column")
    )
    right = items.select(
        "name", col("item_id").alias("other"), is_main, *assign_blocks("column", "row")
    )
    # The join fans out, so force a shuffle to distribute it by block even if one side could be broadcast.
    joined = left.hint("shuffle_merge").join(right, ["name", "row", "column"])
    pair_cols = least("one", "other").alias("item_a"), greatest("one", "other").alias(
        "item_b"
    )
    deduplicated = joined.filter(col("is_main") | (col("one") < col("other")))
    return deduplicated.groupBy(*pair_cols).agg(count("*").alias("n_both"))


def _add_pruned_buyer_counts(
    pairs: DataFrame, pruned: DataFrame, purchases: DataFrame, n_pruned: int
) -> DataFrame:
    """Add the common buyers pruned by prefix filtering to each pair's count.

    For each pair, pick the item whose pruned buyers extend to the lower rank. Every common buyer below
    that cutoff is already counted, so only that item's pruned buyers are checked against the other item.
    """
    with_a = lookup(pairs, pruned.toDF("item_a", "largest_a"), ["item_a"])
    joined = lookup(
        with_a, pruned.toDF("item_b", "largest_b"), ["item_b"], keys_like=pairs
    )
    a_has_lower_cutoff = col("largest_a")[0] <= col("largest_b")[0]
    names = when(a_has_lower_cutoff, col("largest_a.name")).otherwise(
        col("largest_b.name")
    )
    other_id = when(a_has_lower_cutoff, col("item_b")).otherwise(col("item_a"))
    buyer_cols = [f"buyer_{index}" for index in range(n_pruned)]
    probes = materialize(
        joined.select(
            *pairs.columns,
            other_id.alias("item_id"),
            *(names[i].alias(b) for i, b in enumerate(buyer_cols)),
        )
    )
    counts = probes
    for buyer_col in buyer_cols:
        buyer_items = purchases.select(
            col("name").alias(buyer_col), "item_id", lit(1).alias("found")
        )
        flagged = lookup(
            counts, buyer_items, [buyer_col, "item_id"], "left", keys_like=probes
        )
        counts = flagged.withColumn(
            "n_both", col("n_both") + coalesce("found", lit(0))
        ).drop("found")
    return counts.select(*pairs.columns)
