"""Star schema for reporting: a fact table of warehouse events with shopper and item dimensions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
)

from eventferry.functions.record import all_not_null
from eventferry.operators.joins import lookup, matching
from eventferry.operators.running import sum_before, with_running_aggregates
from eventferry.schemas import EVENT_FIELDS
from eventferry.scratch import materialize, scratch_scope
from eventferry.sources.datasets import read_dataset
from eventferry.sources.keyed_tables import KeyedTable
from eventferry.sources.tables import Table
from eventferry.workspace import Workspace

SECOND_LOAD_START = datetime(2024, 1, 29, tzinfo=UTC)
UNKNOWN_MEMBER_KEY = 0

_FACT_SCHEMA = (
    "event_id string, shopper_key bigint, item_key bigint, event_name string, category string, "
    "item_quantity bigint, event_time timestamp"
)
_SHOPPER_SCHEMA = "name string, shopper_key bigint, shopper_first_seen timestamp"
_ITEM_SCHEMA = "item_id string, item_key bigint, item_category string"
_CATEGORY_COUNT_SCHEMA = "item_id string, category string, n_events bigint"


class StarSchema:
    """Manage the ``<name>_facts``, ``<name>_shoppers`` and ``<name>_items`` tables.

    Surrogate keys are positive and stable, and members added by later loads get higher keys. Facts with
    no name or item use the unknown member key, 0. An item's category is its most frequent one so far.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.facts = Table(spark, f"{name}_facts", _FACT_SCHEMA).ensure()
        self.shoppers = KeyedTable(
            spark, f"{name}_shoppers", _SHOPPER_SCHEMA, ["name"]
        ).ensure()
        self.items = KeyedTable(
            spark, f"{name}_items", _ITEM_SCHEMA, ["item_id"]
        ).ensure()
        self._categories = KeyedTable(
            spark, f"{name}_categories", _CATEGORY_COUNT_SCHEMA, ["item_id", "category"]
        ).ensure()

    def load(self, events: DataFrame, load_id: str) -> None:
        """Load events once per ``load_id``. Dimensions are upserted first to preserve referential integrity."""
        if self.facts.has_load(load_id):
            return
        with scratch_scope():
            self._merge_shoppers(events.filter(all_not_null("name")), load_id)
            self._merge_items(events.filter(all_not_null("item_id")), load_id)
            facts_df = self._with_dimensions(events, "name", "item_id")
            self.facts.append(
                facts_df.fillna(UNKNOWN_MEMBER_KEY, ["shopper_key", "item_key"]),
                load_id,
            )

    def read(self) -> DataFrame:
        """Return all facts joined with their current dimension attributes."""
        denormalized_df = self._with_dimensions(
            self.facts.read(), "shopper_key", "item_key"
        )
        return denormalized_df.select(
            *EVENT_FIELDS,
            "shopper_key",
            "shopper_first_seen",
            "item_key",
            "item_category",
        )

    def _with_dimensions(
        self, df: DataFrame, shopper_join_key: str, item_join_key: str
    ) -> DataFrame:
        with_shopper = lookup(df, self.shoppers.read(), [shopper_join_key], "left")
        return lookup(
            with_shopper, self.items.read(), [item_join_key], "left", keys_like=df
        )

    def _merge_shoppers(self, events: DataFrame, load_id: str) -> None:
        members = _assign_surrogate_keys(
            events.groupBy("name").agg(F.min("event_time").alias("seen")),
            self.shoppers,
            "shopper_key",
        )
        self.shoppers.merge(
            members.withColumn(
                "shopper_first_seen", least("seen", "shopper_first_seen")
            ),
            load_id,
        )

    def _merge_items(self, events: DataFrame, load_id: str) -> None:
        keys = self._categories.keys
        batch_counts = materialize(
            events.groupBy(*keys).agg(count("*").alias("n_events"))
        )
        combined_counts = batch_counts.unionByName(
            self._categories.read(lambda df: matching(df, batch_counts, keys))
        )
        self._categories.merge(
            combined_counts.groupBy(*keys).agg(F.sum("n_events").alias("n_events")),
            load_id,
        )
        totals = self._categories.read(
            lambda df: matching(df, batch_counts, ["item_id"])
        )
        top_category = min_by(
            "category", struct(col("category").isNull(), -col("n_events"), "category")
        )
        members = _assign_surrogate_keys(
            totals.groupBy("item_id").agg(top_category.alias("commonest")),
            self.items,
            "item_key",
        )
        self.items.merge(members.withColumn("item_category", col("commonest")), load_id)


def _assign_surrogate_keys(
    members: DataFrame, dimension: KeyedTable, key: str
) -> DataFrame:
    """Join members to the stored dimension and give new ones sequential surrogate keys above the current maximum."""
    dimension_df = dimension.read()
    max_key = dimension_df.agg(F.max(key)).first()[0] or UNKNOWN_MEMBER_KEY
    joined_df = materialize(
        members.join(dimension_df, dimension.keys, "left").withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    numbered_df = with_running_aggregates(
        joined_df,
        [],
        col("serial"),
        {"n_new": sum_before(col(key).isNull().cast("long"))},
    )
    return numbered_df.withColumn(
        key, coalesce(key, max_key + 1 + coalesce("n_new", lit(0)))
    )


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse into a star schema in two batches, split at 2024-01-29, and return the denormalized facts."""
    star = StarSchema(spark, Workspace(spark).name("events"))
    events = read_dataset(spark, data_dir, "warehouse_events")
    in_first_load = col("event_time") < lit(SECOND_LOAD_START)
    star.load(events.filter(in_first_load), "first")
    star.load(events.filter(~in_first_load | col("event_time").isNull()), "second")
    return star.read()
