"""Helpers for multi-step operators that materialize each step as a table on shared storage."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from eventferry.scratch import materialize, scratch_folder, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def run_steps(spark: SparkSession, steps: Callable[[], DataFrame]) -> DataFrame:
    """Run ``steps`` eagerly and keep only the final result.

    A step's shuffle files are cleaned up once its table is written, so only one step's shuffle data
    is on disk at a time. Intermediate tables are cleaned up once the result is written. Losing an
    executor requires recomputing at most one step.
    """
    path = scratch_folder(spark).path
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope():
            result_df = steps()
            result_df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(result_df.schema).parquet(path)


def materialize_counting(df: DataFrame) -> tuple[DataFrame, int]:
    """Write ``df`` to shared storage and count its rows in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, count("*").alias("n_rows")))
    return materialized_df, observation.get.get("n_rows", 0)
