"""Item relationships derived from co-purchases and click navigation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from eventferry.functions.record import (
    CLICK,
    PURCHASE,
    VISIT_GAP,
    all_not_null,
    has_label,
)
from eventferry.operators.graphs import connected_components, page_rank
from eventferry.operators.joins import lookup
from eventferry.operators.pairs import shared_buyer_links, shared_buyer_pairs
from eventferry.operators.timeline import consecutive_transitions
from eventferry.scratch import materialize
from eventferry.sources.datasets import read_dataset


def pair_lift(events: DataFrame, min_buyers: int = 2) -> DataFrame:
    """Compute ``lift`` (observed over expected co-purchases) for item pairs sharing at least ``min_buyers`` buyers."""
    purchases = _distinct_buyer_items(events)
    buyer_counts = materialize(
        purchases.groupBy("item_id").agg(count("*").alias("n_buyers"))
    )
    total_buyers = purchases.agg(count_distinct("name")).scalar()
    lift = (
        col("n_both").cast("double")
        * total_buyers
        / (col("n_a").cast("double") * col("n_b"))
    )
    pairs = materialize(shared_buyer_pairs(purchases, min_buyers))
    with_n_a = lookup(pairs, buyer_counts.toDF("item_a", "n_a"), ["item_a"])
    return lookup(
        with_n_a, buyer_counts.toDF("item_b", "n_b"), ["item_b"], keys_like=pairs
    ).withColumn("lift", lift)


def cluster_copurchased_items(events: DataFrame, min_buyers: int = 3) -> DataFrame:
    """Assign each purchased item to a connected component, identified by its smallest item id.

    Two items are connected if they share at least ``min_buyers`` buyers.
    """
    purchases = _distinct_buyer_items(events)
    components = connected_components(shared_buyer_links(purchases, min_buyers))
    sizes = materialize(
        components.groupBy("root").agg((count("*") + 1).alias("group_size"))
    )
    root_nodes = (
        purchases.select(col("item_id").alias("node"))
        .distinct()
        .join(components, "node", "left_anti")
    )
    assignments = components.union(root_nodes.select("node", "node"))
    with_size = lookup(
        assignments, sizes, ["root"], "left", keys_like=components
    ).fillna({"group_size": 1})
    return with_size.toDF("item_id", "group_item", "group_size")


def navigation_pagerank(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank for clicked items over the graph of item-to-item transitions within a visit."""
    clicks = events.filter(
        has_label(CLICK) & all_not_null("name", "event_time", "item_id")
    )
    transitions = consecutive_transitions(clicks, ["name"], "item_id", VISIT_GAP)
    edges = materialize(
        transitions.filter(col("from_value") != col("to_value"))
        .groupBy(col("from_value").alias("source"), col("to_value").alias("target"))
        .agg(count("*").alias("weight"))
    )
    in_weights = edges.select(col("target").alias("node"), "weight").union(
        clicks.select("item_id", lit(0))
    )
    nodes = materialize(
        in_weights.groupBy("node").agg(F.sum("weight").alias("n_moves_in"))
    )
    return page_rank(nodes, edges, iterations).select(
        col("node").alias("item_id"), "score", "n_moves_in"
    )


def _distinct_buyer_items(events: DataFrame) -> DataFrame:
    purchases = events.filter(has_label(PURCHASE) & all_not_null("name", "item_id"))
    return materialize(purchases.select("name", "item_id").distinct())


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item pairs with at least two shared buyers, and their lift."""
    return pair_lift(read_dataset(spark, data_dir, "warehouse_events"))


def group_linked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster items that are linked, directly or transitively, by at least three shared buyers."""
    return cluster_copurchased_items(read_dataset(spark, data_dir, "warehouse_events"))


def rank_items_by_navigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score items by their centrality in the click navigation graph."""
    return navigation_pagerank(read_dataset(spark, data_dir, "warehouse_events"))
