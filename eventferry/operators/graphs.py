"""Graph algorithms implemented with joins and aggregations. Each iteration is materialized to shared storage."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from eventferry.operators.joins import lookup
from eventferry.scratch import cached, materialize, materializer_for_loop
from eventferry.session import shuffle_partitions

_EDGES_PER_SALT = 20_000


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node of a two-column edge list. A root is its component's minimum.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). These converge in a number
    of iterations logarithmic in the component size and never increase the edge count, whereas label
    propagation would need as many iterations as the graph's diameter.
    """
    src_col, dst_col = edge_list.columns
    edges_df = materialize(
        edge_list.select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("root"),
        )
    )
    while True:
        adjacency_df = edges_df.select("node", col("root").alias("neighbour")).union(
            edges_df.select("root", "node")
        )
        min_neighbours_df, n_unconverged = _materialize_observing(
            adjacency_df.groupBy("node").agg(
                least("node", F.min("neighbour")).alias("lowest"),
                count("*").alias("degree"),
            ),
            count_if((col("lowest") < col("node")) & (col("degree") > 1)),
        )
        if not n_unconverged:
            return edges_df
        edges_df = materialize(
            _small_star(materialize(_large_star(edges_df, min_neighbours_df)))
        )


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    joined_df = lookup(
        edges, min_neighbours.select(col("node").alias("root"), "lowest"), ["root"]
    )
    return joined_df.select("node", col("lowest").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours_df = materialize(
        edges.groupBy("node").agg(F.min("root").alias("lowest"))
    )
    larger_endpoint = when(col("root") == col("lowest"), col("node")).otherwise(
        col("root")
    )
    joined_df = lookup(edges, min_neighbours_df, ["node"])
    return joined_df.select(
        larger_endpoint.alias("node"), col("lowest").alias("root")
    ).distinct()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Add a PageRank ``score`` to ``nodes``, given ``source, target, weight`` edges between ``node`` values.

    A dangling node distributes its score evenly across all nodes. That contribution and the teleport term
    are the same for every node, so they are tracked as one scalar, ``base_score``, and only contributions
    along edges are stored. The edges are partitioned once, so each iteration shuffles only scores.
    """
    n_nodes = nodes.count()
    if not n_nodes:
        return nodes.withColumn("score", lit(0.0))
    base_score = 1 / n_nodes
    materializer = materializer_for_loop(nodes.sparkSession)
    inflow_df = nodes.select(
        "node", lit(1).alias("n_salts"), lit(0.0).alias("flow")
    ).limit(0)
    with cached(_partitioned_shares(edges)) as transitions_df:
        for _ in range(iterations):
            salted_df = inflow_df.select(
                "node", explode(sequence(lit(1), "n_salts")).alias("salt"), "flow"
            )
            flow = F.sum(
                damping * col("share") * (base_score + coalesce("flow", lit(0.0)))
            ).alias("flow")
            by_target = transitions_df.join(
                salted_df, ["node", "salt"], "left"
            ).groupBy("target", "target_salts")
            next_inflow_df = by_target.agg(flow).toDF(*inflow_df.columns)
            inflow_df, total_flow = _materialize_observing(
                next_inflow_df, F.sum("flow"), materializer
            )
            base_score = (1 - (total_flow or 0.0)) / n_nodes
    score = (base_score + coalesce("flow", lit(0.0))).alias("score")
    return nodes.join(inflow_df, "node", "left").select(*nodes.columns, score)


def _partitioned_shares(edges: DataFrame) -> DataFrame:
    """Normalize edge weights per source ``node`` into ``share``, with a ``salt`` to reduce skew on high-degree nodes.

    Each edge also carries its target's salt count, so scores can be replicated across salts without a lookup.
    """
    n_salts = ceil(count("*") / _EDGES_PER_SALT).cast("int").alias("n_salts")
    sources_df = materialize(
        edges.groupBy("source").agg(F.sum("weight").alias("total_weight"), n_salts)
    )
    targets_df = sources_df.select(
        col("source").alias("target"), col("n_salts").alias("target_salts")
    )
    transitions_df = lookup(
        lookup(edges, sources_df, ["source"]),
        targets_df,
        ["target"],
        "left",
        keys_like=edges,
    ).select(
        col("source").alias("node"),
        (pmod(F.hash("target"), col("n_salts")) + 1).alias("salt"),
        (col("weight") / col("total_weight")).alias("share"),
        "target",
        coalesce("target_salts", lit(1)).alias("target_salts"),
    )
    n_partitions = min(
        shuffle_partitions(edges.sparkSession), 1 + edges.count() // _EDGES_PER_SALT
    )
    return (
        materialize(transitions_df)
        .repartition(n_partitions, "node", "salt")
        .sortWithinPartitions("node", "salt")
    )


def _materialize_observing(
    df: DataFrame,
    aggregate: Column,
    materializer: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, float | None]:
    """Materialize ``df`` and compute ``aggregate`` as an observed metric, avoiding a second pass."""
    observation = Observation()
    materialized_df = materializer(df.observe(observation, aggregate.alias("value")))
    return materialized_df, observation.get.get("value")
