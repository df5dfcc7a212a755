"""Basic DataFrame inspection (shape, preview and checksum) that scales to large tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, row_number

from eventferry.functions.record import row_hash


def table_shape(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row with ``n_rows``, ``n_columns`` and any extra aggregates, computed in a single scan."""
    return df.agg(
        count("*").alias("n_rows"), lit(len(df.columns)).alias("n_columns"), *extra_aggs
    )


def preview(df: DataFrame, order_by: Sequence[Column], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, numbered in ``row_no``. Each task keeps only its top ``n``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("row_no"), *df.columns
    )


def fingerprint(df: DataFrame) -> str:
    """Return an order-independent fingerprint built from the row count and the sum of the row hashes."""
    n_rows, checksum = df.agg(
        count("*"), F.sum(row_hash(df.columns).cast("decimal(20, 0)"))
    ).first()
    return f"{n_rows}-{int(checksum or 0) % 2**64:016x}"
