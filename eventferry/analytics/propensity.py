"""Purchase propensity: the probability that a click converts to a purchase within an hour.

The model is multiplicative: the base purchase rate times one factor each for the click's
category, shopper and item. Each factor is the ratio of observed purchases to those expected
under the previously fitted factors, shrunk towards 1 when data is sparse. Fitting takes one
aggregation per factor, and factors are kept as DataFrames to scale with the number of shoppers.
"""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, least, lit

from eventferry.functions.record import CLICK, PURCHASE, all_not_null, has_label
from eventferry.functions.times import HOUR, add_duration
from eventferry.operators.joins import lookup
from eventferry.operators.timeline import count_upcoming
from eventferry.scratch import materialize
from eventferry.sources.datasets import read_dataset

TRAINING_CUTOFF = datetime(2024, 1, 29, tzinfo=UTC)
_CLICK_KEYS = ["name", "item_id", "event_time"]
# Prior strength per factor, in fitting order: a purchase pseudo-count that shrinks the factor towards 1.
_PRIOR_PURCHASES = {"category": 2.0, "name": 0.3, "item_id": 100.0}
_MAX_PROBABILITY = 0.99


@dataclass(frozen=True)
class PurchaseModel:
    base_rate: float
    factors: dict[str, DataFrame]

    def score(self, clicks: DataFrame) -> DataFrame:
        """Add a ``probability`` column. Categories, shoppers and items unseen in training get a factor of 1."""
        scored = clicks.withColumn("probability", lit(self.base_rate))
        for column, factors in self.factors.items():
            adjusted = col("probability") * coalesce("factor", lit(1.0))
            with_factor = lookup(scored, factors, [column], "left", keys_like=clicks)
            scored = with_factor.withColumn("probability", adjusted).drop("factor")
        return scored.withColumn(
            "probability", least("probability", lit(_MAX_PROBABILITY))
        )


def labelled_clicks(events: DataFrame, horizon: int = HOUR) -> DataFrame:
    """Return distinct clicks with their category and a ``purchased`` label for conversion within ``horizon``."""
    valid_events = events.filter(all_not_null(*_CLICK_KEYS))
    clicks = valid_events.filter(has_label(CLICK))
    purchase_counts = count_upcoming(
        clicks, valid_events.filter(has_label(PURCHASE)), ["name", "item_id"], horizon
    )
    outcomes = purchase_counts.select(
        *_CLICK_KEYS, (col("n_matches") > 0).alias("purchased")
    )
    return (
        clicks.groupBy(*_CLICK_KEYS)
        .agg(F.max("category").alias("category"))
        .join(outcomes, _CLICK_KEYS)
    )


def fit_purchase_model(clicks: DataFrame) -> PurchaseModel:
    """Fit the model on the output of :func:`labelled_clicks`, which is scanned once per factor."""
    n_purchases = count_if("purchased")
    model = PurchaseModel(
        clicks.agg((n_purchases + 1) / (count("*") + 2)).first()[0], {}
    )
    for column, prior in _PRIOR_PURCHASES.items():
        factor = ((n_purchases + prior) / (F.sum("probability") + prior)).alias(
            "factor"
        )
        fitted = materialize(model.score(clicks).groupBy(column).agg(factor))
        model = PurchaseModel(model.base_rate, {**model.factors, column: fitted})
    return model


def score_holdout_clicks(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on clicks whose conversion window closed before ``cutoff``, and score clicks at or after it."""
    clicks = materialize(labelled_clicks(events))
    model = fit_purchase_model(
        clicks.filter(col("event_time") < add_duration(lit(cutoff), -HOUR))
    )
    scored = model.score(clicks.filter(col("event_time") >= lit(cutoff)))
    return scored.select(
        "name",
        "item_id",
        col("event_time").alias("click_time"),
        "purchased",
        "probability",
    )


def predict_purchase_after_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score warehouse clicks from 29 January 2024 onwards, alongside their actual outcomes."""
    return score_holdout_clicks(
        read_dataset(spark, data_dir, "warehouse_events"), TRAINING_CUTOFF
    )
