"""Constants and business rules for shopping events."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, replace, when, xxhash64

from eventferry.functions.times import MINUTE
from eventferry.schemas import EVENT_FIELDS

# Labels and categories as written by the source system. "Eletronic" is the stored spelling.
SOURCE_LABELS = ("Click_item", "Click_item_description", "Purchase_item", "Review_item")
CATEGORIES = ("Food", "Clothes", "Eletronic", "Game")
MAX_PURCHASE_QUANTITY = 5

SOURCE_CLICK, SOURCE_DESCRIPTION, SOURCE_PURCHASE, SOURCE_REVIEW = SOURCE_LABELS

# Normalized labels as stored in the warehouse.
LABELS = tuple(label.replace("_", " ") for label in SOURCE_LABELS)
CLICK, DESCRIPTION, PURCHASE, REVIEW = LABELS

# Session timeout: a visit ends when the shopper is inactive for longer than this.
VISIT_GAP = 30 * MINUTE


def normalize_label(label: Column) -> Column:
    """Replace underscores with spaces, leaving case and all other characters unchanged."""
    return replace(label, lit("_"), lit(" "))


def purchase_quantity(label: Column, quantity: Column) -> Column:
    """Return the validated quantity: 1 to 5 for a purchase (null if out of range), otherwise 0."""
    valid_quantity = when(quantity.between(1, MAX_PURCHASE_QUANTITY), quantity)
    return when(label == SOURCE_PURCHASE, valid_quantity).otherwise(0)


def has_event_id() -> Column:
    """Check that ``event_id`` is neither null nor empty, so the row can be traced across stages."""
    return col("event_id").isNotNull() & (col("event_id") != "")


def all_not_null(*column_names: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, this is pushed down to the file scan."""
    return reduce(and_, (col(name).isNotNull() for name in column_names))


def is_all_null() -> Column:
    """Check whether all seven event fields are null, as they are for a malformed message."""
    return reduce(and_, (col(name).isNull() for name in EVENT_FIELDS))


def has_label(*labels: str) -> Column:
    """Check whether ``event_name`` exactly matches one of ``labels``."""
    return col("event_name").isin(*labels)


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(value), lit(0))


def activity_aggregates(
    purchase_label: str = PURCHASE, weight: Column | None = None
) -> list[Column]:
    """Build the ``n_events``, ``n_purchases`` and ``units`` aggregates. A ``weight`` of -1 retracts a row."""
    weight = lit(1) if weight is None else weight
    is_purchase = has_label(purchase_label)
    return [
        total(weight).alias("n_events"),
        total(when(is_purchase, weight)).alias("n_purchases"),
        total(when(is_purchase, weight * col("item_quantity").cast("long"))).alias(
            "units"
        ),
    ]


def activity_merge_aggregates() -> list[Column]:
    """Build the aggregates that merge partial results of :func:`activity_aggregates`."""
    return [F.sum(name).alias(name) for name in ("n_events", "n_purchases", "units")]


def row_hash(column_names: Iterable[str]) -> Column:
    """Compute a null-aware 64-bit hash. Plain ``xxhash64`` skips nulls, so values in different columns can collide."""
    return xxhash64(
        *(part for name in column_names for part in (isnull(name), col(name)))
    )
