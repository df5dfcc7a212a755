"""Table-backed state for looking up previously seen events that a micro-batch can affect.

Jobs that must include late events cannot use a watermark, which would drop them. They store their
event history in a table partitioned by day, and each batch reads back only the rows with matching
keys in the same or adjacent time buckets.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, greatest, lit, unix_micros
from pyspark.sql.types import StructType

from eventferry.functions.times import DAY, time_bucket
from eventferry.operators.joins import lookup
from eventferry.operators.ranges import Range, overlaps_any, padded_time_ranges
from eventferry.scratch import materialize
from eventferry.sources.folders import Folder, RollingFolder
from eventferry.sources.keyed_tables import KeyedTable
from eventferry.sources.tables import Table

# Above this many days, selecting partition folders individually costs more than filtering the whole table.
_MAX_FILTER_DAYS = 200
_CLOCK_STATE_FILE = "reading.json"


@dataclass(frozen=True)
class Neighbourhood:
    """The ``events`` that share a key with a row in ``centres`` and fall in the same or an adjacent time bucket.

    If ``centres`` is None, all events are included.
    """

    events: DataFrame
    centres: DataFrame | None
    keys: Sequence[str]
    slot_width: int

    def within(self, *bucket_offsets: int) -> DataFrame:
        """Return matching events at ``bucket_offsets`` (each -1, 0 or 1) from the time buckets of ``centres``."""
        if self.centres is None:
            return self.events
        bucket = time_bucket("event_time", self.slot_width)
        target_buckets = explode(
            array(*(bucket + offset for offset in bucket_offsets))
        ).alias("slot")
        join_keys = self.centres.select(*self.keys, target_buckets).distinct()
        matched_events = lookup(
            self.events.withColumn("slot", bucket),
            join_keys,
            join_keys.columns,
            "left_semi",
        )
        return materialize(matched_events.drop("slot"))


class SeenEventStore:
    """Event history for the job that writes ``target_table``, stored in ``<target_table>_seen``."""

    def __init__(
        self,
        target_table: KeyedTable,
        schema: StructType,
        keys: Sequence[str],
        slot_width: int,
    ):
        self.table = Table(
            target_table.spark, f"{target_table.name}_seen", schema
        ).ensure()
        self._keys = keys
        self._slot_width = slot_width

    def remember(self, batch: DataFrame, load_id: str) -> Neighbourhood:
        """Append a batch to the history and return its :class:`Neighbourhood`, including the batch itself."""
        self.table.append(batch, load_id, folders_by=time_bucket("event_time", DAY))
        stored_batch = self.table.read_loads([load_id])
        if self.table.folder.count() == 1:
            return Neighbourhood(stored_batch, None, self._keys, self._slot_width)
        return self.around(stored_batch)

    def around(self, anchor_events: DataFrame) -> Neighbourhood:
        time_ranges = padded_time_ranges(
            anchor_events, "event_time", margin=2 * self._slot_width
        )
        return Neighbourhood(
            self.during(time_ranges), anchor_events, self._keys, self._slot_width
        )

    def during(self, time_ranges: Sequence[Range]) -> DataFrame:
        days = {
            day
            for start, end in time_ranges
            for day in range(start // DAY, end // DAY + 1)
        }
        events = (
            self.table.read_folders(days)
            if len(days) <= _MAX_FILTER_DAYS
            else self.table.read()
        )
        return events.filter(overlaps_any(time_ranges, "event_time", "event_time"))


class MaxEventTimeTracker:
    """Track the maximum event time a job has seen and persist it in the ``store`` folder."""

    def __init__(self, store: Folder):
        self._store = RollingFolder(store.spark, store.path)

    def advance(self, batch: DataFrame, load_id: str) -> tuple[int | None, int | None]:
        """Update the maximum event time and return its old and new values in microseconds. Idempotent on retry."""
        generation = self._store.current_generation()
        state = (
            (generation / _CLOCK_STATE_FILE).read_json()
            if generation
            else {"load_id": None, "after": None}
        )
        if state["load_id"] != load_id:
            max_event_time = greatest(
                F.max(unix_micros("event_time")), lit(state["after"]).cast("long")
            )
            state = {
                "load_id": load_id,
                "before": state["after"],
                "after": batch.agg(max_event_time).first()[0],
            }
            self._store.add_generation(
                lambda staging_dir: (staging_dir / _CLOCK_STATE_FILE).write_json(state)
            )
        return state["before"], state["after"]
