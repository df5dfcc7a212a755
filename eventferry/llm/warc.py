"""Store web pages as WARC 1.1 records in seekable Zstandard bundles, with an index for random access.

An archive is a folder of ``bundles/*.warc.zst`` and a Parquet ``index`` that maps each record's
identifier to its bundle, its frame and its offset within the frame. Tasks write and read the
bundles directly, one frame at a time, on any file system that ``pyarrow.fs`` supports.

Every task attempt writes bundles under unique names, and Spark commits the index last. Orphaned
files from failed or retried tasks are therefore never indexed or read.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)

from eventferry.jvm import hadoop_path
from eventferry.llm.seekable import SeekableReader, SeekableWriter
from eventferry.llm.tasks import SLICE_BYTES, arrow_schema, ship_library, value_slices
from eventferry.operators.joins import lookup
from eventferry.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7F]")
_INDEX_SCHEMA = "record_id string, page_id long, record_type string, bundle string, frame int, offset long, length long"
_RECORD_SCHEMA = (
    "record_id string, page_id long, url string, record_type string, refers_to long, refers_to_record string, "
    "payload_digest string, payload_bytes long, payload binary"
)


class _Page(NamedTuple):
    payload: bytes
    record_id: str
    page_id: int | None
    url: str | None
    original: dict | None


@dataclass(frozen=True)
class Layout:
    """Bundle settings. Reading a record decompresses its frame, so smaller frames seek faster but compress worse."""

    frame_bytes: int = 1 << 20
    bundle_bytes: int = 1 << 30
    level: int = 3


class Archive:
    """A WARC archive in the folder ``path``, which must be accessible from every executor."""

    def __init__(self, spark: SparkSession, path: str):
        file_system, resolved_path = hadoop_path(spark, str(path))
        self.spark = spark
        self.path = file_system.makeQualified(resolved_path).toString()
        ship_library(spark)

    def write(
        self,
        pages: DataFrame,
        layout: Layout = Layout(),
        *,
        min_revisit_bytes: int = 0,
        date: datetime | None = None,
    ) -> None:
        """Write one record per ``page_id, url, html`` row. Fails if the archive already exists.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` becomes a
        response and the others become revisits that refer to it. A null ``page_id`` sorts last, tied
        rows all become responses, and identical rows produce identical records. A null ``html`` is
        an empty payload, a null ``url`` is written as ``about:blank``, and whitespace in URLs is
        percent-encoded. ``date`` is the capture time and defaults to now.
        """
        payload = coalesce(col("html").cast("binary"), lit(b""))
        url = make_valid_utf8(col("url").cast("string"))
        records_df = pages.select(
            col("page_id").cast("long"), url.alias("url"), payload.alias("payload")
        )
        records_df = records_df.withColumn("content", sha2("payload", 256)).withColumn(
            "record_id", _record_id()
        )
        joined_df = lookup(
            records_df,
            _find_original_pages(records_df, min_revisit_bytes),
            ["content"],
            "left",
        )
        original = when(
            ~col("original.page_id").eqNullSafe(col("page_id")), col("original")
        )
        stamp = (
            (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        write_partition = partial(
            _write_bundles,
            f"{self.path}/bundles",
            layout,
            stamp,
            arrow_schema(_INDEX_SCHEMA),
        )
        index_df = (
            joined_df.withColumn("original", original)
            .select(*_Page._fields)
            .mapInArrow(write_partition, _INDEX_SCHEMA)
        )
        index_df.write.parquet(f"{self.path}/index")

    def index(self) -> DataFrame:
        """Return ``record_id, page_id, record_type, bundle, frame, offset, length`` for every record."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.path}/index")

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Read the records for the given :meth:`index` rows (default: all). Only their frames are read, once each.

        A response's ``payload`` is verified against its base32 SHA-1 digest. A revisit has the size
        and digest of the referenced payload, but not the payload itself; see :meth:`read_pages`.
        """
        locations_df = (self.index() if entries is None else entries).select(
            "bundle", "frame", "offset", "length"
        )
        # Index rows are far smaller than their records, so set the partition count here instead of relying on AQE.
        n_partitions = 1 + (locations_df.agg(F.sum("length")).first()[0] or 0) // (
            16 * SLICE_BYTES
        )
        sorted_df = locations_df.repartitionByRange(
            n_partitions, "bundle", "frame"
        ).sortWithinPartitions(*locations_df.columns)
        return sorted_df.mapInArrow(
            partial(
                _read_records, f"{self.path}/bundles", arrow_schema(_RECORD_SCHEMA)
            ),
            _RECORD_SCHEMA,
        )

    def read_pages(self) -> DataFrame:
        """Return ``page_id, url, html`` for every record, resolving each revisit's payload from its response."""
        index_df = self.index()
        responses_df = self.read(index_df.filter(col("record_type") == "response"))
        revisits_df = materialize(
            self.read(index_df.filter(col("record_type") == "revisit")).drop("payload")
        )
        referenced_ids_df = revisits_df.select(
            col("refers_to_record").alias("record_id")
        ).distinct()
        originals_df = self.read(
            index_df.join(referenced_ids_df, "record_id").dropDuplicates(["record_id"])
        )
        payloads_df = materialize(
            originals_df.select(col("record_id").alias("refers_to_record"), "payload")
        )
        records_df = responses_df.unionByName(
            lookup(revisits_df, payloads_df, ["refers_to_record"])
        )
        return records_df.select(
            "page_id", "url", col("payload").cast("string").alias("html")
        )


def _record_id() -> Column:
    """Build a name-based UUID (version 8), so that record ids are stable across task retries."""
    digest = sha2(to_json(struct("page_id", "url", "content")), 256)
    return regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*$", "urn:uuid:$1-$2-8$3-8$4-$5"
    )


def _find_original_pages(records: DataFrame, min_bytes: int) -> DataFrame:
    """Return the first page for each duplicated payload. Shuffles digests, not payloads, after partial aggregation."""
    page = struct(
        col("page_id").isNull().alias("unnumbered"), "page_id", "record_id", "url"
    )
    by_content = records.filter(octet_length("payload") >= min_bytes).groupBy("content")
    counts_df = by_content.agg(
        F.min(page).alias("original"), count("*").alias("n_pages")
    )
    return materialize(counts_df.filter(col("n_pages") > 1).drop("n_pages"))


def _write_bundles(
    folder: str,
    layout: Layout,
    stamp: str,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch[row_slice]
        for batch in batches
        for row_slice in value_slices(batch["payload"])
    )
    pages = map(_Page._make, _iter_rows(slices))

    def write_pages() -> Iterator[tuple[int, tuple]]:
        for first_page in pages:
            name = f"{uuid.uuid4().hex}.warc.zst"
            file_system, path = _resolve(folder)
            file_system.create_dir(path)
            with file_system.open_output_stream(
                f"{path}/{name}", compression=None
            ) as sink:
                writer = SeekableWriter(sink, layout.frame_bytes, layout.level)
                for page in chain([first_page], pages):
                    record_type, record = _serialize_record(page, stamp)
                    yield len(record), (
                        page.record_id,
                        page.page_id,
                        record_type,
                        name,
                        *writer.add(record),
                        len(record),
                    )
                    if writer.compressed_bytes >= layout.bundle_bytes:
                        break
                writer.finish()

    return _to_record_batches(write_pages(), schema)


def _read_records(
    folder: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_records() -> Iterator[tuple[int, tuple]]:
        for bundle, bundle_entries in groupby(_iter_rows(batches), itemgetter(0)):
            file_system, path = _resolve(f"{folder}/{bundle}")
            with file_system.open_input_file(path) as source:
                reader = SeekableReader(source)
                for frame, frame_entries in groupby(bundle_entries, itemgetter(1)):
                    content = reader.frame(frame)
                    for _, _, offset, length in frame_entries:
                        yield length, _parse_record(content[offset : offset + length])

    return _to_record_batches(iter_records(), schema)


def _serialize_record(page: _Page, stamp: str) -> tuple[str, bytes]:
    """Return a page's WARC record type and bytes. Revisits keep the HTTP headers, which include the payload length."""
    record_type = "revisit" if page.original else "response"
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page.payload)}\r\n\r\n"
    block = http_headers.encode() + (b"" if page.original else page.payload)
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{page.record_id}>",
        "WARC-Date": stamp,
        "WARC-Target-URI": _header_url(page.url),
        "WARC-Payload-Digest": f"sha1:{_digest(page.payload)}",
        "Page-ID": page.page_id,
    }
    if page.original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{page.original['record_id']}>",
            "WARC-Refers-To-Target-URI": _header_url(page.original["url"]),
            "Refers-To-Page-ID": page.original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    warc_headers = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return record_type, b"".join(
        [b"WARC/1.1\r\n", warc_headers.encode(), b"\r\n", block, b"\r\n\r\n"]
    )


def _parse_record(record: bytes) -> tuple:
    """Parse a WARC record into column values, in ``_RECORD_SCHEMA`` order."""
    fields, body = _split_headers_and_body(record)
    http_headers, payload = _split_headers_and_body(
        body[: int(fields["Content-Length"])]
    )
    record_id = fields["WARC-Record-ID"].strip("<>")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    page = (
        record_id,
        _parse_optional_int(fields.get("Page-ID")),
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
    )
    if fields["WARC-Type"] == "revisit":
        original = _parse_optional_int(fields.get("Refers-To-Page-ID")), fields[
            "WARC-Refers-To"
        ].strip("<>")
        return *page, *original, digest, int(http_headers["Content-Length"]), None
    if _digest(payload) != digest:
        raise ValueError(f"the payload of {record_id} does not match its digest")
    return *page, None, None, digest, len(payload), payload


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    headers, _, body = message.partition(b"\r\n\r\n")
    return (
        dict(line.split(": ", 1) for line in headers.decode().split("\r\n")[1:]),
        body,
    )


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header_url(url: str | None) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url or _NO_URL)


def _resolve(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop path with ``pyarrow.fs``, which requires the percent-encoding that Hadoop omits."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", path), safe="/:@")
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batches(
    sized_rows: Iterable[tuple[int, tuple]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches that each cover a few megabytes of WARC records."""
    rows, batch_bytes = [], 0
    for size, row in sized_rows:
        rows.append(row)
        batch_bytes += size
        if batch_bytes >= 4 * SLICE_BYTES:
            yield pa.record_batch(list(map(list, zip(*rows))), schema)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.record_batch(list(map(list, zip(*rows))), schema)
