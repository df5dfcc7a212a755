"""Ingest CSV exports exactly once as they arrive in a directory, skipping duplicate files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    lit,
    min_by,
    nullif,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from eventferry.operators.csv_records import materialize_records
from eventferry.operators.joins import lookup
from eventferry.scratch import materialize
from eventferry.sources.csv_files import number_lines
from eventferry.sources.tables import Sink, Table
from eventferry.streaming.runs import StreamRun


def manifest_table(spark: SparkSession, name: str, id_type: str = "string") -> Table:
    """Return the manifest table, with one row per file. ``id_type`` is the type of the file ids (paths by default)."""
    schema = (
        f"file_id {id_type}, copy_of {id_type}, n_records bigint, n_bad bigint, n_loaded bigint, "
        "first_time timestamp_ntz, last_time timestamp_ntz, fingerprint string"
    )
    return Table(spark, name, schema)


def start_csv_watch(
    line_stream: DataFrame, table: Sink, manifest: Table, run: StreamRun
) -> StreamingQuery:
    """Append valid records from new files to ``table`` and record every file in ``manifest``.

    ``line_stream`` comes from :func:`eventferry.sources.csv_files.stream_lines`. Invalid records are
    counted and skipped. A file with the same lines as an earlier one is not loaded.
    """
    table.ensure()
    manifest.ensure()

    def load_batch(batch: DataFrame, load_id: str) -> None:
        if manifest.has_load(load_id):
            return
        lines = number_lines(batch)
        files = materialize(find_duplicate_files(lines, manifest.read()))
        records = materialize_records(lines)
        unique_files = files.filter(col("copy_of").isNull())
        table.append(
            lookup(
                records.filter(col("reason").isNull()),
                unique_files,
                ["file_id"],
                "left_semi",
            ),
            load_id,
        )
        manifest.append(_build_manifest_rows(files, records), load_id)

    return run.write_batches(line_stream, load_batch)


def find_duplicate_files(lines: DataFrame, known_files: DataFrame) -> DataFrame:
    """Return each file's ``fingerprint`` and, for duplicates, the id of the original file in ``copy_of``.

    The fingerprint XORs 128 bits of hash per numbered line. This aggregation is order-independent,
    so a file's lines never have to be shuffled to a single task.
    """

    def hash_lines(salt: int) -> Column:
        return F.hex(bit_xor(xxhash64(lit(salt), "line_no", "line_text")))

    fingerprint = concat_ws(
        "-", count("*").cast("string"), hash_lines(1), hash_lines(2)
    )
    new_files = lines.groupBy("file_id").agg(fingerprint.alias("fingerprint"))
    loaded_files = known_files.filter(col("copy_of").isNull()).select(
        "file_id", "fingerprint"
    )
    candidates = loaded_files.withColumn("is_new", lit(False)).union(
        new_files.withColumn("is_new", lit(True))
    )
    original_id = min_by("file_id", struct("is_new", "file_id")).alias("original")
    with_original = new_files.join(
        candidates.groupBy("fingerprint").agg(original_id), "fingerprint"
    )
    return with_original.select(
        "file_id", "fingerprint", nullif("original", "file_id").alias("copy_of")
    )


def _build_manifest_rows(files: DataFrame, records: DataFrame) -> DataFrame:
    valid_event_time = when(col("reason").isNull(), col("event_time"))
    file_stats = records.groupBy("file_id").agg(
        count("*").alias("n_records"),
        count("reason").alias("n_bad"),
        F.min(valid_event_time).alias("first_time"),
        F.max(valid_event_time).alias("last_time"),
    )
    files_with_stats = files.join(file_stats, "file_id", "left").fillna(
        0, ["n_records", "n_bad"]
    )
    is_loaded = col("copy_of").isNull()
    return files_with_stats.withColumns(
        {
            "n_loaded": when(is_loaded, col("n_records") - col("n_bad")).otherwise(0),
            "first_time": when(is_loaded, col("first_time")),
            "last_time": when(is_loaded, col("last_time")),
        }
    )
