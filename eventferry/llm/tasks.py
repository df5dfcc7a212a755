"""Helpers for running vectorised Python over a text column on the executors, in size-bounded slices."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventferry.jvm import hadoop_path
from eventferry.llm.arrays import bounded_slices
from eventferry.scratch import get_checkpoint_root
from eventferry.sources.folders import Folder, TemporaryFolder

Columns = Mapping[str, Any]

# Intermediate arrays take tens of times as much memory as the input text.
SLICE_BYTES = 1 << 20

_shipped_app_ids: set[str] = set()


def plain_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8 text, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_computed_columns(
    df: DataFrame, compute: Callable[..., Columns], ddl: str, *inputs: Column
) -> DataFrame:
    """Add the columns declared in ``ddl`` by applying ``compute`` to Arrow arrays of the ``inputs``.

    Only the inputs are sent to the Python workers. Each call gets about ``SLICE_BYTES`` of the first input,
    or one row if that is larger, so memory use depends on the longest text rather than the partition size.
    """
    ship_library(df.sparkSession)
    schema = arrow_schema(ddl)

    def compute_in_slices(*columns: pa.Array) -> pa.Array:
        results = (
            compute(*(column[row_slice] for column in columns))
            for row_slice in value_slices(columns[0])
        )
        batches = [
            pa.record_batch(dict(result), schema).to_struct_array()
            for result in results
        ]
        return pa.chunked_array(batches, pa.struct(schema)).combine_chunks()

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for every filter on its result.
    compute_udf = arrow_udf(
        compute_in_slices, StructType.fromDDL(ddl)
    ).asNondeterministic()
    result_col = unique_column_name(df, "computed")
    fields = {name: col(result_col)[name] for name in schema.names}
    return (
        df.withColumn(result_col, compute_udf(*inputs))
        .withColumns(fields)
        .drop(result_col)
    )


def value_slices(column: pa.Array | pa.ChunkedArray) -> Iterator[slice]:
    """Split a column of texts or token lists into slices that each represent about ``SLICE_BYTES`` of text."""
    sizes = (
        pc.multiply(pc.list_value_length(column), 4)
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    return bounded_slices(sizes.fill_null(0).to_numpy(), SLICE_BYTES)


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so it does not have to be installed on them."""
    context = spark.sparkContext
    if context.applicationId in _shipped_app_ids:
        return
    package_dir = Path(__file__).resolve().parents[1]
    if package_dir.is_dir():
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for source in sorted(package_dir.rglob("*.py")):
                zip_file.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        staging_dir = TemporaryFolder(Folder(spark, get_checkpoint_root(spark)))
        archive_path = (staging_dir / f"{staging_dir.name}.zip").path
        file_system, path = hadoop_path(spark, archive_path)
        stream = file_system.create(path, False)
        try:
            stream.write(archive.getvalue())
        finally:
            stream.close()
        context.addPyFile(archive_path)
    _shipped_app_ids.add(context.applicationId)
