"""Write CSV exports and read them as typed rows or numbered lines."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
)
from pyspark.sql.types import StringType, StructType

from eventferry.functions.csv_text import format_field
from eventferry.operators.csv_records import classify_records, join_continued_lines
from eventferry.schemas import columns
from eventferry.scratch import materialize
from eventferry.sources.folders import GENERATION_PREFIX, Folder
from eventferry.sources.topics import with_batch_limit

# Spark's defaults escape quotes with a backslash, drop NUL from quoted fields and trim whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class Export(NamedTuple):
    """The output path, row count and column count of a CSV export."""

    path: str
    n_rows: int
    n_columns: int


def write_csv(df: DataFrame, folder: str) -> Export:
    """Export ``df`` as UTF-8 CSV files with headers, superseding the previous export in ``folder``.

    The files form a new generation, which becomes current only once it is complete. Readers in this
    module resolve ``folder`` to it; other tools should read the returned path. Timestamps keep
    microsecond precision; nulls and empty strings are indistinguishable.
    """
    formatted_df = df.select(
        *(format_field(col(f.name), f.dataType).alias(f.name) for f in df.schema)
    )
    metrics = Observation()
    writer = formatted_df.observe(metrics, count("*").alias("n_rows")).write.options(
        **_CSV_OPTIONS, emptyValue=""
    )
    generation = Folder(df.sparkSession, folder).add_generation(
        lambda staging: writer.csv(staging.path)
    )
    return Export(generation.path, metrics.get["n_rows"], len(df.columns))


def current_export(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest :func:`write_csv` export in ``folder``, or ``folder`` if there is none."""
    generation = Folder(spark, folder).current_generation()
    return generation.path if generation else folder


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read well-formed CSV files, allowing multiline quoted fields. Use the loaders to report bad records.

    Columns are matched to ``schema`` by name, unparseable values become null, and large files are
    split across tasks. Without a schema, Spark infers the types and reads each file in one task.
    """
    if schema is not None:
        return classify_records(read_lines(spark, path, multiline=True), schema).select(
            *schema.names
        )
    reader = spark.read.options(**_CSV_OPTIONS, multiLine="true", enforceSchema="false")
    return reader.csv(current_export(spark, path), inferSchema=True)


def read_export_text(
    spark: SparkSession, folder: str, column_names: tuple[str, ...]
) -> DataFrame:
    """Read the fields of the current export as strings, exactly as they were written."""
    reader = spark.read.schema(columns(**dict.fromkeys(column_names, StringType())))
    reader = reader.options(
        **_CSV_OPTIONS, multiLine="true", lineSep="\n", enforceSchema="false"
    )
    return reader.csv(current_export(spark, folder))


def read_lines(
    spark: SparkSession, folder: str, multiline: bool | None = None
) -> DataFrame:
    """Read the records in ``folder`` as ``file_id, line_no, line_text``, using the file path as the ID.

    With ``multiline``, a line break inside quotes continues the record. This is the default for
    :func:`write_csv` exports. Without it, an unclosed quote corrupts only its own line.
    """
    export_path = current_export(spark, folder)
    text_df = spark.read.text(export_path, lineSep="\n")
    if not (export_path != folder if multiline is None else multiline):
        return number_lines(_strip_carriage_return(_with_file_metadata(text_df, None)))
    return _strip_carriage_return(
        join_continued_lines(number_lines(_with_file_metadata(text_df, None)))
    )


def stream_lines(
    spark: SparkSession,
    folder: str,
    file_id: Column | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream lines from files arriving in ``folder``. Apply :func:`number_lines` to each micro-batch.

    Files must be complete when they appear, so move them in atomically. ``file_id`` identifies a file
    and defaults to its path. Files that arrive together with the same ID are chunks of one export,
    ordered by path, and are not split across batches. For :func:`write_csv` exports, only the current
    and later generations are read.
    """
    options = {
        "recursiveFileLookup": "true",
        **(with_batch_limit(spark, options) if file_id is None else options or {}),
    }
    # By default, Spark ignores files more than a week older than the newest file.
    text_df = spark.readStream.options(**{"maxFileAge": "36500d", **options}).text(
        folder, lineSep="\n"
    )
    current_generation = Folder(spark, folder).current_generation()
    generation = regexp_extract(
        "_metadata.file_path", rf"/({GENERATION_PREFIX}\d+)/[^/]*$", 1
    )
    is_current = (generation == "") | (
        generation >= (current_generation.name if current_generation else "")
    )
    return _strip_carriage_return(
        _with_file_metadata(text_df.filter(is_current), file_id)
    )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Assign 1-based line numbers per file, even when its blocks are read by different tasks.

    Lines are indexed in read order within each block. The per-file cumulative sum then runs over
    block line counts only.
    """
    indexed_df = materialize(
        lines_df.withColumn("serial", monotonically_increasing_id())
    )
    block_keys = ["file_id", "path", "block_start"]
    blocks_df = indexed_df.groupBy(*block_keys).agg(
        F.min("serial").alias("first"), count("*").alias("n_lines")
    )
    running_total = F.sum("n_lines").over(
        Window.partitionBy("file_id").orderBy("path", "block_start")
    )
    offsets_df = blocks_df.select(
        *block_keys, (running_total - col("n_lines") - col("first") + 1).alias("shift")
    )
    joined_df = indexed_df.join(materialize(offsets_df), block_keys)
    return joined_df.select(
        "file_id", (col("serial") + col("shift")).alias("line_no"), "line_text"
    )


def _with_file_metadata(text_df: DataFrame, file_id: Column | None) -> DataFrame:
    path = col("_metadata.file_path")
    return text_df.select(
        (path if file_id is None else file_id).alias("file_id"),
        path.alias("path"),
        col("_metadata.file_block_start").alias("block_start"),
        col("value").alias("line_text"),
    )


def _strip_carriage_return(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("line_text", regexp_replace("line_text", r"\r\z", ""))
