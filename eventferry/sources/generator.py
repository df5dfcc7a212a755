"""Generate deterministic synthetic shopping events at any scale to seed a new environment."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    get,
    lit,
    md5,
    pmod,
    sha1,
    timestamp_add,
    xxhash64,
)

from eventferry.functions.record import (
    CATEGORIES,
    MAX_PURCHASE_QUANTITY,
    SOURCE_LABELS,
    purchase_quantity,
)

DEFAULT_START = datetime(2024, 1, 1)
DEFAULT_STEP_MICROS = 1_009
_ROWS_PER_TASK = 2_000_000

_FIRST_NAMES = "Alba Bram Cleo Davi Enid Faro Gita Hugo Ines Joss Kira Lev Mina Noor Otis Pia".split()
_SURNAME_STARTS = "Ash Birch Cold Dun Elder Fen Gar Hollow Iron Kes Lark Mar Nor Oak Pen Quill".split()
_SURNAME_ENDS = "bourne by combe croft dale field ford gate ham holt ley mere ridge stead wick worth".split()


def generate_events(
    spark: SparkSession,
    n_rows: int = 10_000,
    seed: int = 42,
    start: datetime = DEFAULT_START,
    step_micros: int = DEFAULT_STEP_MICROS,
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Generate ``n_rows`` independent events (``row_no`` plus seven fields), evenly spaced from ``start``.

    Each random value is a hash of the seed and the row number. Unlike ``rand``, this is
    deterministic regardless of partitioning or task retries.
    """

    def sample_int(salt: str, n_choices: int) -> Column:
        return pmod(xxhash64(lit(f"{seed}:{salt}"), "id"), lit(n_choices)).cast("int")

    def sample_value(salt: str, values: Sequence[str]) -> Column:
        return get(lit(list(values)), sample_int(salt, len(values)))

    def build_hash_input(salt: str) -> Column:
        return concat(lit(f"{seed}:{salt}:"), col("id").cast("string"))

    label = sample_value("label", SOURCE_LABELS)
    surname = concat(
        sample_value("surname start", _SURNAME_STARTS),
        sample_value("surname end", _SURNAME_ENDS),
    )
    start_time = lit(start.isoformat()).cast("timestamp_ntz")
    n_partitions = max(spark.sparkContext.defaultParallelism, n_rows // _ROWS_PER_TASK)
    ids_df = spark.range(0, n_rows, numPartitions=n_partitions).withColumn(
        "id_digits", md5(build_hash_input("event"))
    )
    return ids_df.select(
        col("id").alias("row_no"),
        _uuid4(col("id_digits"), variant=sample_value("variant", "89ab")).alias(
            "event_id"
        ),
        concat_ws(" ", sample_value("first name", _FIRST_NAMES), surname).alias("name"),
        label.alias("event_name"),
        sample_value("category", categories).alias("category"),
        sha1(build_hash_input("item")).alias("item_id"),
        purchase_quantity(
            label, 1 + sample_int("quantity", MAX_PURCHASE_QUANTITY)
        ).alias("item_quantity"),
        timestamp_add("MICROSECOND", col("id") * step_micros, start_time).alias(
            "event_time"
        ),
    )


def _uuid4(hex_digits: Column, variant: Column) -> Column:
    """Format 32 hex digits as a UUIDv4 (8-4-4-4-12), setting the version and variant digits."""
    return concat_ws(
        "-",
        hex_digits.substr(1, 8),
        hex_digits.substr(9, 4),
        concat(lit("4"), hex_digits.substr(14, 3)),
        concat(variant, hex_digits.substr(18, 3)),
        hex_digits.substr(21, 12),
    )
