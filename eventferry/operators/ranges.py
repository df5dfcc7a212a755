"""Literal range predicates derived from a DataFrame's values, used for Parquet file skipping before a join.

The predicates match a superset of the rows that the join keeps, so they never change the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, unix_micros

Range = tuple[int, int]

_MAX_RANGES = 128
_MAX_BUCKETS = 10_000
_COARSENING_FACTOR = 256
_SEQUENCE_BUCKET_WIDTH = 1_024


def value_ranges(df: DataFrame, value: Column, width: int) -> list[Range]:
    """Return inclusive ranges covering an integer column, one per run of non-empty buckets of size ``width``.

    An outlier therefore adds a single bucket instead of stretching a range. If the values are too
    scattered to stay within the range limit, ranges separated by the smallest gaps are merged.
    """
    bucket_stats = (
        df.filter(value.isNotNull())
        .groupBy(floor(value / width))
        .agg(F.min(value), F.max(value))
    )
    buckets = sorted(
        (low, high) for _, low, high in bucket_stats.take(_MAX_BUCKETS + 1)
    )
    if len(buckets) > _MAX_BUCKETS:
        return value_ranges(df, value, width * _COARSENING_FACTOR)
    gaps = [
        (high, low)
        for (_, high), (low, _) in zip(buckets, buckets[1:])
        if low - high > width
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    bounds = (
        [
            buckets[0][0],
            *(bound for gap in widest_gaps for bound in gap),
            buckets[-1][1],
        ]
        if buckets
        else []
    )
    return list(zip(bounds[::2], bounds[1::2]))


def within_ranges_of(df: DataFrame, column: str) -> Column:
    """Return a predicate testing whether the sequence number ``column`` is in one of the ranges found in ``df``."""
    ranges = value_ranges(df, col(column), _SEQUENCE_BUCKET_WIDTH)
    return _any_of(
        [f"{column} >= {low} AND {column} <= {high}" for low, high in ranges]
    )


def padded_time_ranges(df: DataFrame, time_col: str, margin: int) -> list[Range]:
    """Return ranges, in epoch microseconds, covering every instant within ``margin`` of a ``time_col`` value."""
    return [
        (low - margin, high + margin)
        for low, high in value_ranges(df, unix_micros(time_col), 2 * margin)
    ]


def overlaps_any(ranges: Sequence[Range], start_col: str, end_col: str) -> Column:
    """Return a predicate testing whether the time interval ``[start_col, end_col]`` overlaps any of ``ranges``."""
    return _any_of(
        [
            f"{end_col} >= timestamp_micros({low}) AND {start_col} <= timestamp_micros({high})"
            for low, high in ranges
        ]
    )


def _any_of(conditions: Sequence[str]) -> Column:
    return expr(" OR ".join(conditions) or "false")
