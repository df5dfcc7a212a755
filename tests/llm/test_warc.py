"""Tests for WARC bundles: lossless round trips, random access and file compatibility with other tools."""

import base64
import hashlib
import io
import random
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from eventferry.llm.seekable import SeekableReader, SeekableWriter
from eventferry.llm.warc import Archive, Layout
from tests.llm.corpus import generate_prose
from tests.support import assert_same_rows, settings

PAGE_SCHEMA = "page_id long, url string, html string"
SMALL_LAYOUT = Layout(frame_bytes=4_000, bundle_bytes=3_000)


def generate_pages():
    rng = random.Random(1)
    htmls = [f"<p>{generate_prose(rng, 80)}</p>" for _ in range(150)] + [
        "<p>gone</p>"
    ] * 100
    # Of the last two payloads, the first mimics a record boundary and the second exceeds the frame size.
    htmls += [
        None,
        "",
        "é\x00字",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        generate_prose(rng, 50_000),
    ]
    ids = rng.sample(range(-9, 999), len(htmls))
    return [
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in zip(ids, htmls)
    ]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    archive = Archive(spark, archive_dir)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        archive.write(
            spark.createDataFrame(generate_pages(), PAGE_SCHEMA),
            SMALL_LAYOUT,
            date=datetime(2024, 1, 2, tzinfo=UTC),
        )
    return archive, archive_dir


def test_duplicate_payloads_become_revisit_records(written):
    first_id_by_payload, expected = {}, []
    for page_id, _, html in sorted(generate_pages()):
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert_same_rows(
        written[0]
        .read()
        .select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        ),
        expected,
    )


def test_pages_round_trip(written):
    assert_same_rows(
        written[0].read_pages(),
        [(page_id, url, html or "") for page_id, url, html in generate_pages()],
    )


def test_standard_decompressor_finds_records_at_indexed_offsets(written):
    archive, archive_dir = written
    entries = archive.index().collect()
    assert (
        len({entry.bundle for entry in entries}) > 8
        and max(entry.frame for entry in entries) > 0
    )
    for entry in entries:
        data = (archive_dir / "bundles" / entry.bundle).read_bytes()
        n_frames, _, magic = struct.unpack("<IBI", data[-9:])
        frame_sizes = [
            size
            for _, size, _ in struct.iter_unpack("<III", data[-9 - 12 * n_frames : -9])
        ]
        content = (
            zstandard.ZstdDecompressor()
            .stream_reader(io.BytesIO(data), read_across_frames=True)
            .read()
        )
        record = content[sum(frame_sizes[: entry.frame]) + entry.offset :][
            : entry.length
        ]
        header, _, block = record.partition(b"\r\n\r\n")
        assert magic == 0x8F92EAB1 and len(content) == sum(frame_sizes)
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and f"<{entry.record_id}>".encode() in header
        )
        assert b"WARC-Date: 2024-01-02T00:00:00Z" in header and header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        )


def test_reads_single_record_by_id(written):
    archive, _ = written
    entry = archive.index().filter("frame > 0 AND offset > 0").first()
    result_df = archive.read(
        archive.index().filter(col("record_id") == entry.record_id)
    )
    assert result_df.select("record_id", "page_id").collect() == [
        (entry.record_id, entry.page_id)
    ]


def test_handles_edge_cases_small_payloads_and_orphan_files(spark, tmp_path):
    rows = [
        (None, None, "long enough"),
        (2, "a b\r\nWARC-Type: x", "long enough"),
        (3, "u", "s"),
        (4, "u", "s"),
    ]
    pages_df = spark.createDataFrame([*rows, rows[1]], PAGE_SCHEMA).withColumns(
        {"payload": lit(1), "original": lit(2)}
    )
    archive = Archive(spark, tmp_path)
    archive.write(pages_df, min_revisit_bytes=2)
    (tmp_path / "bundles" / "unfinished.warc.zst").write_bytes(b"made up for the test")
    response = (2, "a%20b%0D%0AWARC-Type:%20x", "response", None)
    assert_same_rows(
        archive.read().select("page_id", "url", "record_type", "refers_to"),
        [
            (None, "about:blank", "revisit", 2),
            response,
            response,
            *((n, "u", "response", None) for n in (3, 4)),
        ],
    )
    with pytest.raises(AnalysisException, match="already exists"):
        archive.write(pages_df)


def test_empty_table(spark, tmp_path):
    archive = Archive(spark, tmp_path)
    archive.write(spark.createDataFrame([], PAGE_SCHEMA))
    assert archive.read().collect() == []


def test_corrupt_frame_is_detected_and_other_frames_remain_readable():
    sink = io.BytesIO()
    writer = SeekableWriter(sink, frame_bytes=10)
    assert [writer.add(record) for record in (b"first", b"again", b"second")] == [
        (0, 0),
        (0, 5),
        (1, 0),
    ]
    writer.finish()
    # Deliberately corrupt the first frame.
    reader = SeekableReader(io.BytesIO(sink.getvalue().replace(b"first", b"worst")))
    assert (len(reader), reader.frame(1)) == (2, b"second")
    with pytest.raises(ValueError, match="checksum"):
        reader.frame(0)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(io.BytesIO(sink.getvalue()[:-1]))
