"""Topic offset utilities: consumer group offsets, offset lookups and offset range filters."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, when

# Maps each partition ID to the next offset to read.
Offsets = Mapping[int, int]


def committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the last committed ``next_offset`` per group and partition, even if that commit was a rewind."""
    latest_offset = max_by("next_offset", "commit_id").alias("next_offset")
    return commits.groupBy("group_name", "partition_id").agg(latest_offset)


def group_offsets(commits: DataFrame, group: str) -> Offsets:
    """Return the committed offsets that a consumer group resumes from."""
    return dict(
        committed_offsets(commits.filter(col("group_name") == group))
        .drop("group_name")
        .collect()
    )


def end_offsets(messages: DataFrame, before: datetime | None = None) -> Offsets:
    """Return each partition's end offset, optionally considering only messages earlier than ``before``."""
    if before is not None:
        messages = messages.filter(col("msg_time") < lit(before))
    return dict(messages.groupBy("partition_id").agg(F.max("msg_offset") + 1).collect())


def offsets_at(messages: DataFrame, timestamp: datetime) -> Offsets:
    """Return each partition's first offset at or after ``timestamp``, or its end offset if there is none."""
    first_offset = F.min(when(col("msg_time") >= lit(timestamp), col("msg_offset")))
    return dict(
        messages.groupBy("partition_id")
        .agg(coalesce(first_offset, F.max("msg_offset") + 1))
        .collect()
    )


def is_between(start: Offsets | None, end: Offsets | None = None) -> Column:
    """Return a predicate for offsets in ``[start, end)``, built from literals to enable file skipping.

    Partitions missing from ``start`` are read from the earliest offset. Partitions missing from
    ``end``, if it is given, are excluded.
    """

    def build_filter(offsets: Offsets, operator: str, fallback: str) -> Column:
        conditions = [
            f"partition_id = {p:d} AND msg_offset {operator} {offset:d}"
            for p, offset in offsets.items()
        ]
        return expr(" OR ".join([*conditions, fallback]))

    lower = (
        build_filter(start, ">=", f"partition_id NOT IN ({', '.join(map(str, start))})")
        if start
        else lit(True)
    )
    return lower if end is None else lower & build_filter(end, "<", "false")
