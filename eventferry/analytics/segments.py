"""Segment shoppers by their click, description, purchase and review counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    count,
    count_if,
    lit,
    log1p,
)

from eventferry.functions.record import LABELS, all_not_null, has_label
from eventferry.schemas import EVENT_FIELDS
from eventferry.scratch import materialize
from eventferry.sources.datasets import read_dataset

_LABEL_BY_COUNT_COLUMN = dict(
    zip(("n_clicks", "n_descriptions", "n_purchases", "n_reviews"), LABELS)
)
_SEEDS = (1, 2, 3)


def behaviour_counts(events: DataFrame) -> DataFrame:
    """Count each shopper's distinct events per label."""
    deduplicated = (
        events.filter(has_label(*LABELS) & all_not_null("name"))
        .select(*EVENT_FIELDS)
        .distinct()
    )
    return deduplicated.groupBy("name").agg(
        *(
            count_if(has_label(label)).alias(column)
            for column, label in _LABEL_BY_COUNT_COLUMN.items()
        )
    )


def behaviour_segments(events: DataFrame, n_segments: int = 4) -> DataFrame:
    """Return :func:`behaviour_counts` with a k-means ``segment``, numbered from least to most active.

    Clustering uses log-transformed counts. Many shoppers have identical counts, so the model is
    trained on distinct feature vectors weighted by frequency.
    """
    shoppers = materialize(behaviour_counts(events))
    features = [log1p(column) for column in _LABEL_BY_COUNT_COLUMN]
    points = shoppers.groupBy(*_LABEL_BY_COUNT_COLUMN).agg(
        array(*features).alias("point"), count("*").alias("weight")
    )
    centroids = _fit_centroids(
        materialize(points.select("point", "weight")), n_segments
    )
    if not centroids:
        return shoppers.withColumn("segment", lit(0))

    def squared_distance(centroid: list[float]) -> Column:
        return sum((feature - value) ** 2 for feature, value in zip(features, centroid))

    distances = array(*map(squared_distance, sorted(centroids, key=sum)))
    return shoppers.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )


def _fit_centroids(points: DataFrame, k: int) -> list[list[float]]:
    """Return the centroids of the lowest-cost k-means run, or the points themselves if there are at most ``k``."""
    first_points = [row.point for row in points.take(k + 1)]
    if len(first_points) <= k:
        return first_points
    training = points.select(array_to_vector("point").alias("features"), "weight")
    models = [
        KMeans(k=k, seed=seed, weightCol="weight", tol=0.01).fit(training)
        for seed in _SEEDS
    ]
    return [
        centroid.tolist()
        for centroid in min(
            models, key=lambda model: model.summary.trainingCost
        ).clusterCenters()
    ]


def segment_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the warehouse's shoppers into four behaviour segments."""
    return behaviour_segments(read_dataset(spark, data_dir, "warehouse_events"))
