"""Skew-resistant running sums, running maxima and lag/lead values per key.

A window partitioned by key sorts a hot key in a single task. Instead, each key is split into slices
by position and a partial aggregate is computed per slice. The window then runs per slice, starting
from a carry row that aggregates the preceding slices. Carry rows are computed recursively in the same way.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, shiftright, when

# Number of low-order position bits dropped at each level. This bounds the window partition size for both
# dense and sparse positions. Sequence numbers use slices of 4,096, and no higher level sees more than a
# million partial aggregates. Microsecond timestamps use slices of 17 seconds, then 19 hours.
SEQUENCE_SLICE_BITS = (12, 16, 16)
TIME_SLICE_BITS = (24, 12)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows strictly preceding or following the current row; null if there are none."""

    aggregate: Callable[[str], Column]
    value: Column
    looks_ahead: bool = False


def sum_before(value: Column) -> RunningAggregate:
    return RunningAggregate(F.sum, value)


def max_before(value: Column) -> RunningAggregate:
    """Define a maximum over preceding rows. Acts like ``lag`` for a struct whose first field is the position."""
    return RunningAggregate(F.max, value)


def min_after(value: Column) -> RunningAggregate:
    """Define a minimum over following rows. Acts like ``lead`` for a struct whose first field is the position."""
    return RunningAggregate(F.min, value, looks_ahead=True)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    aggs: Mapping[str, RunningAggregate],
    *,
    slice_bits: Sequence[int] = SEQUENCE_SLICE_BITS,
    then_by: Sequence[str] = (),
    is_hot: Column | None = None,
) -> DataFrame:
    """Add one column per entry in ``aggs``, partitioned by ``keys`` and ordered by the integer ``position``.

    ``then_by`` must break any ties on position within a key. If most keys are small, pass the key
    predicate ``is_hot`` to slice only the hot keys; the rest use a plain window with no partial aggregates.
    ``rows`` is scanned twice, so materialize it if it is expensive to compute.
    """
    inputs = rows.withColumns(
        {"_position": position, **{name: agg.value for name, agg in aggs.items()}}
    )
    is_sliced = lit(True) if is_hot is None else is_hot
    return _accumulate(inputs, list(keys), aggs, slice_bits, then_by, is_sliced).drop(
        "_position"
    )


def _accumulate(
    rows: DataFrame,
    keys: list[str],
    aggs: Mapping[str, RunningAggregate],
    slice_bits: Sequence[int],
    then_by: Sequence[str],
    is_sliced: Column,
) -> DataFrame:
    order_by = ["_position", *then_by]
    if not slice_bits:
        return rows.withColumns(_build_window_columns(aggs, keys, order_by))
    sliced = rows.withColumn(
        "_slice", when(is_sliced, shiftright("_position", slice_bits[0]))
    )
    partials = (
        sliced.filter(is_sliced)
        .groupBy(*keys, col("_slice").alias("_position"))
        .agg(*(agg.aggregate(name).alias(name) for name, agg in aggs.items()))
    )
    carry_rows = _accumulate(partials, keys, aggs, slice_bits[1:], (), lit(True))
    combined = sliced.withColumn("_is_carry", lit(False)).unionByName(
        carry_rows.withColumnRenamed("_position", "_slice").withColumn(
            "_is_carry", lit(True)
        ),
        allowMissingColumns=True,
    )
    accumulated = combined.withColumns(
        _build_window_columns(aggs, [*keys, "_slice"], order_by, desc("_is_carry"))
    )
    return accumulated.filter(~col("_is_carry")).drop("_slice", "_is_carry")


def _build_window_columns(
    aggs: Mapping[str, RunningAggregate],
    partition_by: list[str],
    order_by: list[str],
    *sort_prefix: Column,
) -> dict[str, Column]:
    def build_column(name: str, agg: RunningAggregate) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(
            *sort_prefix, *map(desc if agg.looks_ahead else asc, order_by)
        )
        return agg.aggregate(name).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    return {name: build_column(name, agg) for name, agg in aggs.items()}
