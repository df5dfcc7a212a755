"""Skew-aware joins between a large DataFrame and a lookup table with about one row per join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id, when

from eventferry.jvm import is_small_enough_to_broadcast
from eventferry.operators.keys import is_hot_key
from eventferry.session import shuffle_partitions

_SALT = "_lookup_salt"


def lookup(
    rows: DataFrame,
    answers: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    keys_like: DataFrame | None = None,
    answers_grouped: bool = False,
) -> DataFrame:
    """Join ``rows`` to the lookup table ``answers`` (inner, left, left_semi or left_anti), handling key skew.

    If Spark's statistics put ``answers`` under the broadcast threshold, this is a plain join.
    Otherwise hot keys are detected with a frequency sketch; their rows are salted and their lookup
    rows are replicated for every salt value. Adaptive query execution alone can miss this skew,
    because it measures partition size in bytes and duplicate rows compress to almost nothing.

    Pass ``keys_like`` to detect hot keys from a DataFrame with the same keys as ``rows`` that is cheaper to scan.

    Set ``answers_grouped`` if ``answers`` was just grouped by ``keys`` and both sides are cheap to scan.
    Salting would reshuffle the whole lookup table, so any hot keys are scanned and joined separately.
    """
    if is_small_enough_to_broadcast(answers):
        return _join(rows, answers, keys, how, nulls_match)
    is_hot = is_hot_key(rows if keys_like is None else keys_like, keys)
    if not answers_grouped:
        return _salted_join(rows, answers, keys, how, nulls_match, is_hot)
    hot_joined = _salted_join(
        rows.filter(is_hot), answers.filter(is_hot), keys, how, nulls_match, is_hot
    )
    return _join(rows.filter(~is_hot), answers, keys, how, nulls_match).unionByName(
        hot_joined
    )


def matching(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``other`` (null-safe semi join). Assumes neither side is skewed."""
    return _join(rows, other.select(*keys), keys, "left_semi", nulls_match=True)


def not_matching(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows that :func:`matching` excludes (null-safe anti join)."""
    return _join(rows, other.select(*keys), keys, "left_anti", nulls_match=True)


def _salted_join(
    rows: DataFrame,
    answers: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool,
    is_hot: Column,
) -> DataFrame:
    n_salts = shuffle_partitions(rows.sparkSession)
    # Salt by partition ID, since duplicate rows differ in nothing else. A retried task reads the same
    # rows, so it assigns the same salts.
    salted = rows.withColumn(
        _SALT, when(is_hot, spark_partition_id() % n_salts).otherwise(0)
    )
    replicated = answers.withColumn(
        _SALT, explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    )
    return _join(salted, replicated, [*keys, _SALT], how, nulls_match).drop(_SALT)


def _join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    key_aliases = {key: f"_answered_{key}" for key in keys}
    key_pairs = [(col(key), col(other_key)) for key, other_key in key_aliases.items()]
    condition = [
        left.eqNullSafe(right) if nulls_match else left == right
        for left, right in key_pairs
    ]
    return rows.join(other.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
