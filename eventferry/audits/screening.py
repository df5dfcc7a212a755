"""Pre-filter messages against a Bloom filter of loaded ids to reduce exact lookups.

The blocked Bloom filter is stored as a table: each id sets six bits in one 64-bit word. It is
built with an aggregation and probed with a join, so it never has to fit on a single node.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from eventferry.functions.record import has_event_id
from eventferry.operators.joins import lookup
from eventferry.operators.messages import read_events
from eventferry.schemas import POSITION_FIELDS
from eventferry.scratch import materialize
from eventferry.sources.datasets import read_dataset
from eventferry.sources.tables import Table
from eventferry.workspace import Workspace

BLOOM_FILTER_SCHEMA = "word_no bigint, bits bigint, n_words bigint"

# Five ids per word cost 3.2 bytes per id, including word indexes, with a false positive rate of about 0.7%.
_IDS_PER_WORD = 5
_BITS_PER_ID = 6
_MIN_WORDS = 1_024


def store_id_bloom_filter(events: DataFrame, bloom_table: Table) -> None:
    """Build a Bloom filter of the ids in ``events`` and overwrite ``bloom_table`` with it."""
    n_words = _MIN_WORDS + events.count() // _IDS_PER_WORD
    words = (
        events.filter(has_event_id())
        .groupBy(_bloom_word_index(n_words))
        .agg(bit_or(_bloom_bit_mask()).alias("bits"))
    )
    bloom_table.ensure().replace(words.withColumn("n_words", lit(n_words).cast("long")))


def probe_id_bloom_filter(events: DataFrame, bloom_table: Table) -> DataFrame:
    """Return the events that have an id, with a ``maybe_loaded`` flag (no false negatives, rare false positives)."""
    words = bloom_table.read()
    first_row = words.select("n_words").first()
    probes = events.filter(has_event_id()).select(
        "*", _bloom_word_index(first_row.n_words if first_row else _MIN_WORDS)
    )
    all_bits_set = coalesce(
        col("bits").bitwiseAND(_bloom_bit_mask()) == _bloom_bit_mask(), lit(False)
    )
    return lookup(probes, words, ["word_no"], "left").select(
        *events.columns, all_bits_set.alias("maybe_loaded")
    )


def _bloom_word_index(n_words: int) -> Column:
    return pmod(xxhash64("event_id"), lit(n_words)).alias("word_no")


def _bloom_bit_mask() -> Column:
    id_hash = xxhash64(lit("bits"), "event_id")
    mask = lit(0).cast("long")
    for index in range(_BITS_PER_ID):
        bit_position = shiftright(id_hash, 6 * index).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_position)
        )
    return mask


def approx_screen_loaded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each message with an id, flag whether that id may already exist in the warehouse."""
    bloom_table = Workspace(spark).table("loaded_ids", BLOOM_FILTER_SCHEMA)
    store_id_bloom_filter(
        read_dataset(spark, data_dir, "warehouse_events"), bloom_table
    )
    messages = read_dataset(spark, data_dir, "topic_messages")
    return probe_id_bloom_filter(
        materialize(read_events(messages, "event_id", keep=POSITION_FIELDS)),
        bloom_table,
    )
