"""Per-key deduplication, top-k selection and hot key detection. Null is treated as a regular key value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    desc,
    inline,
    lit,
    spark_partition_id,
    xxhash64,
)

from eventferry.session import shuffle_partitions

_MIN_HOT_ROWS = 32
_MIN_SKETCH_SIZE = 200
_RECENCY = "_recency"


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key. Each task shuffles one candidate per key.

    The result stays partitioned and sorted by ``keys``, so joining on them needs no further shuffle.
    """
    return top_per_key(
        df, keys, [desc(column) for column in order_by], 1, _RECENCY
    ).drop(_RECENCY)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit before the shuffle, so a hot key shuffles at most ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching keys with at least half an average shuffle partition's worth of rows.

    Eagerly computes a frequency sketch of the key columns. There are at most twice as many hot keys
    as partitions; a few hundred less frequent keys may also match. Keys are hashed as strings, so
    the predicate also works on another table whose key columns have wider types.
    """
    k = max(2 * shuffle_partitions(df.sparkSession), _MIN_SKETCH_SIZE)
    key_hash = xxhash64(*(col(key).cast("string") for key in keys))
    # Merge the per-task sketches in groups, since a single task could not merge a million of them.
    group_id = spark_partition_id() % shuffle_partitions(df.sparkSession)
    top_k = call_function("approx_top_k", col("key"), lit(k), lit(4 * k))
    top_by_group = (
        df.select(key_hash.alias("key"), group_id.alias("group"))
        .groupBy("group")
        .agg(top_k.alias("top"))
    )
    key_counts = (
        top_by_group.select(inline("top"))
        .groupBy("item")
        .agg(F.sum("count").alias("n"))
    )
    hot_keys = key_counts.filter(col("n") >= _MIN_HOT_ROWS).orderBy(desc("n")).take(k)
    return key_hash.isin([row.item for row in hot_keys])
