"""Capture inserts by polling an increasing cursor column, for tables without a change feed.

Unlike a change feed, polling sees only a row's current state. It misses rows inserted and deleted
between polls, and rows that commit late below the cursor unless ``hold_back`` covers them.
"""

import time
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from eventferry.functions.times import MINUTE
from eventferry.sources.folders import RollingFolder

_RANGE_FILE = "range.json"
_DELIVERED_MARKER = "delivered"


class PolledSource(Protocol):
    def cursor_bounds(
        self, cursor: str, after: int | None
    ) -> tuple[int | None, int | None]: ...

    def rows_between(self, cursor: str, first: int, last: int) -> DataFrame: ...


@dataclass(frozen=True)
class PolledFrame:
    """A :class:`PolledSource` backed by a DataFrame. Cursor filters are pushed down to the scan."""

    rows: DataFrame

    def cursor_bounds(
        self, cursor: str, after: int | None
    ) -> tuple[int | None, int | None]:
        new_rows = self.rows if after is None else self.rows.filter(col(cursor) > after)
        return tuple(new_rows.agg(F.min(cursor), F.max(cursor)).first())

    def rows_between(self, cursor: str, first: int, last: int) -> DataFrame:
        return self.rows.filter(col(cursor).between(first, last))


@dataclass(frozen=True)
class _PollRange:
    """A poll's cursor range. An empty poll has no ``first`` and keeps the previous poll's ``last``.

    If rows were held back, ``held`` is the highest cursor value observed at the time ``held_since``.
    """

    number: int = 0
    first: int | None = None
    last: int | None = None
    held: int | None = None
    held_since: int | None = None
    load_id: str = field(default_factory=lambda: f"poll-{uuid.uuid4().hex}")


class CursorCapture:
    """Delivers each row once, checkpointing the cursor position in ``checkpoint_dir``.

    ``hold_back`` is how far below the highest cursor value a row may still commit, for example the
    maximum ``behind`` reported by ``find_late_commits``. Rows within that margin are deferred to a
    later poll for at most ``settle``, after which their transactions are assumed to have finished.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint_dir: str,
        cursor: str = "row_seq",
        hold_back: int = 0,
        settle: int = 5 * MINUTE,
    ):
        self.spark = spark
        self.cursor = cursor
        self.hold_back = hold_back
        self.settle = settle
        self._polls = RollingFolder(spark, checkpoint_dir)

    def poll(
        self, source: PolledSource, deliver: Callable[[DataFrame, str], object]
    ) -> bool:
        """Call ``deliver(rows, load_id)`` with the new rows and their ``poll_no``; return whether there were any.

        The cursor range is checkpointed before it is read. If the poll is interrupted, the next call
        replays the same range with the same load ID.
        """
        poll, is_delivered = self._latest()
        if is_delivered:
            poll = self._next(source, poll)
            self._polls.add_generation(
                lambda staging_dir: (staging_dir / _RANGE_FILE).write_json(asdict(poll))
            )
        if poll.first is not None:
            rows = source.rows_between(self.cursor, poll.first, poll.last)
            deliver(rows.withColumn("poll_no", lit(poll.number)), poll.load_id)
        (self._polls.current_generation() / _DELIVERED_MARKER).create()
        return poll.first is not None

    def is_behind(self, source: PolledSource) -> bool:
        """Return whether a poll has pending work, without modifying the checkpoint."""
        poll, is_delivered = self._latest()
        if not is_delivered:
            return True
        next_poll = self._next(source, poll)
        return next_poll.first is not None or next_poll.held != poll.held

    def _latest(self) -> tuple[_PollRange, bool]:
        checkpoint = self._polls.current_generation()
        if checkpoint is None:
            return _PollRange(), True
        return (
            _PollRange(**(checkpoint / _RANGE_FILE).read_json()),
            (checkpoint / _DELIVERED_MARKER).exists(),
        )

    def _next(self, source: PolledSource, previous: _PollRange) -> _PollRange:
        min_cursor, max_cursor = source.cursor_bounds(self.cursor, previous.last)
        if min_cursor is None:
            return _PollRange(previous.number + 1, None, previous.last)
        min_cursor = int(min_cursor)
        max_cursor = int(max_cursor)
        now = time.time_ns() // 1_000
        last = max_cursor - self.hold_back - 1 if self.hold_back else max_cursor
        hold_state = previous.held, previous.held_since
        if previous.held is not None and now - previous.held_since >= self.settle:
            last = max(last, previous.held)
        if previous.held is None or previous.held <= last:
            hold_state = (max_cursor, now) if last < max_cursor else (None, None)
        bounds = (min_cursor, last) if min_cursor <= last else (None, previous.last)
        return _PollRange(previous.number + 1, *bounds, *hold_state)
