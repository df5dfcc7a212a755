"""Zstandard's seekable format: independent frames, followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard tool can decompress the whole file, while a
reader that supports the format can fetch a single frame with three small reads.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import xxhash
import zstandard

# Magic numbers, the checksum flag, and the layouts of the seek table's header, entries and footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class SeekableWriter:
    """Groups records into frames of about ``frame_bytes``. Records are never split across frames."""

    def __init__(self, sink: BinaryIO, frame_bytes: int, level: int = 3):
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._open_frame = bytearray()
        self._entries: list[bytes] = []
        self.compressed_bytes = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the uncompressed frame."""
        if len(self._open_frame) + len(record) > self._frame_bytes:
            self._close_frame()
        location = len(self._entries), len(self._open_frame)
        self._open_frame += record
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._close_frame()
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        self._sink.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table)

    def _close_frame(self) -> None:
        if content := self._open_frame:
            frame = self._compressor.compress(content)
            self._sink.write(frame)
            self._entries.append(
                _ENTRY.pack(len(frame), len(content), _checksum(content))
            )
            self.compressed_bytes += len(frame)
            self._open_frame = bytearray()


class SeekableReader:
    """Random access to the frames of a file written by :class:`SeekableWriter`. Raises ``ValueError`` on corrupt data."""

    def __init__(self, source: BinaryIO):
        self._source = source
        table_end = source.seek(0, 2) - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(self._read(table_end, _FOOTER.size))
        if (flags, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC):
            raise ValueError("the file does not end in a seek table with checksums")
        table_size = n_frames * _ENTRY.size
        self._entries = list(
            _ENTRY.iter_unpack(self._read(table_end - table_size, table_size))
        )
        self._starts = [0, *accumulate(size for size, _, _ in self._entries)]

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, index: int) -> bytes:
        compressed_size, uncompressed_size, checksum = self._entries[index]
        try:
            content = zstandard.decompress(
                self._read(self._starts[index], compressed_size), uncompressed_size
            )
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {index} cannot be decompressed") from error
        if _checksum(content) != checksum:
            raise ValueError(f"frame {index} does not match its checksum")
        return content

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise ValueError("the file is too short for its seek table")
        self._source.seek(offset)
        return self._source.read(size)


def _checksum(content: bytes | bytearray) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
