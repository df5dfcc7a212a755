"""Wrappers for Spark JVM functionality that PySpark does not expose."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``; for file sources, roughly the size on disk."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small_enough_to_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` is within the session's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def task_count(df: DataFrame) -> int:
    """Return the number of tasks that would read ``df``. Its plan must not contain a shuffle."""
    return df._jdf.queryExecution().toRdd().getNumPartitions()


def invalidate_file_listing(spark: SparkSession, table_name: str) -> None:
    """Make a table's new files visible to SQL in this session. ``REFRESH TABLE`` would list them all eagerly."""
    session_state = spark._jsparkSession.sessionState()
    db_table_name = ".".join(table_name.split(".")[-2:])
    session_state.catalog().refreshTable(
        session_state.sqlParser().parseTableIdentifier(db_table_name)
    )
