"""Read and write files in the seekable Zstandard format.

A file is a sequence of independently compressed frames followed by a seek table of their sizes.
The table is stored in a skippable frame, so any Zstandard tool can decompress the whole file, while
a reader that uses the table has random access to individual frames.
"""

import struct
from typing import NamedTuple

import pyarrow as pa
import xxhash
import zstandard

# The format's magic numbers, and the flag indicating that the seek table includes checksums.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_HEADER_FORMAT = "<II"  # magic, payload size
_ENTRY_FORMAT = "<III"  # compressed size, decompressed size, checksum
_FOOTER_FORMAT = "<IBI"  # frame count, flags, magic


class CorruptArchiveError(ValueError):
    """Raised when a stored file is inconsistent with its own tables or checksums."""


class Frame(NamedTuple):
    start: int
    packed_size: int
    size: int
    checksum: int


class SeekableWriter:
    """Writes records in frames of about ``frame_bytes``. Records never span frames."""

    def __init__(self, sink: pa.NativeFile, frame_bytes: int, level: int) -> None:
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []
        self.written = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset in the decompressed frame."""
        if len(self._pending) + len(record) > self._frame_bytes:
            self._end_frame()
        offset = len(self._pending)
        self._pending += record
        return len(self._entries), offset

    def finish(self) -> str:
        """Append the seek table and return its digest, which fingerprints the file's contents."""
        self._end_frame()
        footer = struct.pack(
            _FOOTER_FORMAT, len(self._entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        seek_table = b"".join([*self._entries, footer])
        self._sink.write(
            struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )
        return xxhash.xxh3_64_hexdigest(seek_table)

    def _end_frame(self) -> None:
        if content := bytes(self._pending):
            compressed = self._compressor.compress(content)
            self.written += self._sink.write(compressed)
            self._entries.append(
                struct.pack(
                    _ENTRY_FORMAT, len(compressed), len(content), _checksum(content)
                )
            )
            self._pending.clear()


def read_seek_table(file: pa.NativeFile) -> list[Frame]:
    """Return the metadata of every frame, using two small reads at the end of the file."""
    header_bytes, entry_bytes, footer_bytes = map(
        struct.calcsize, (_HEADER_FORMAT, _ENTRY_FORMAT, _FOOTER_FORMAT)
    )
    footer_offset = file.size() - footer_bytes
    if footer_offset < header_bytes:
        raise CorruptArchiveError("too short for a seek table")
    num_frames, flags, magic = struct.unpack(
        _FOOTER_FORMAT, file.read_at(footer_bytes, footer_offset)
    )
    entries_offset = footer_offset - num_frames * entry_bytes
    if (
        magic != _SEEKABLE_MAGIC
        or flags != _CHECKSUM_FLAG
        or entries_offset < header_bytes
    ):
        raise CorruptArchiveError("no seek table with checksums at the end")
    frames, frame_offset = [], 0
    for entry in struct.iter_unpack(
        _ENTRY_FORMAT, file.read_at(footer_offset - entries_offset, entries_offset)
    ):
        frames.append(Frame(frame_offset, *entry))
        frame_offset += frames[-1].packed_size
    if frame_offset != entries_offset - header_bytes:
        raise CorruptArchiveError("the seek table does not add up to the file")
    return frames


def read_frame(file: pa.NativeFile, frame: Frame) -> bytes:
    try:
        content = zstandard.decompress(
            file.read_at(frame.packed_size, frame.start), frame.size
        )
    except zstandard.ZstdError as error:
        raise CorruptArchiveError(
            f"the frame at byte {frame.start}: {error}"
        ) from error
    if _checksum(content) != frame.checksum:
        raise CorruptArchiveError(
            f"the frame at byte {frame.start} is not the one in the seek table"
        )
    return content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
