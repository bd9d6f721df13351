"""Read and write the Zstandard seekable format: independent frames, then a seek table of sizes and checksums.

A skippable frame with custom metadata sits between the data frames and the seek table. Any Zstandard decoder
skips the metadata and the seek table, and returns the concatenated contents of the data frames.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from wardline.llm.arrays import lengths_to_offsets

# Magic numbers, flag and layouts of the Zstandard seekable format, version 0.1. All numbers are little-endian.
_NOTE_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptFileError(ValueError):
    """Raised when a file is truncated or a frame fails checksum validation."""


class SeekableWriter:
    """Streaming frame writer that keeps only the 12-byte seek table entries in memory."""

    def __init__(self, stream: BinaryIO, level: int = 3):
        self._stream, self._entries = stream, bytearray()
        self._compressor = zstandard.ZstdCompressor(level)

    def add(self, content: bytes | memoryview) -> None:
        """Append one frame."""
        self._write(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Append the metadata frame and the seek table."""
        self._write(
            _build_skippable_frame(
                _NOTE_MAGIC,
                zstandard.ZstdCompressor(write_checksum=True).compress(metadata),
            ),
            b"",
        )
        footer = _FOOTER.pack(
            len(self._entries) // _ENTRY.size, _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        self._stream.write(
            _build_skippable_frame(_TABLE_MAGIC, bytes(self._entries) + footer)
        )

    def _write(self, frame: bytes, content: bytes | memoryview) -> None:
        self._stream.write(frame)
        self._entries += _ENTRY.pack(len(frame), len(content), _checksum(content))


class SeekableReader:
    """Reader that loads the seek table eagerly and frames on demand. `sizes` holds the decompressed frame sizes."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = stream.seek(0, 2) - _FOOTER.size
        num_frames, flags, magic = _FOOTER.unpack(
            self._read(table_end, table_end + _FOOTER.size)
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC):
            raise CorruptFileError(
                "The file does not end in a seek table with checksums."
            )
        table_start = table_end - num_frames * _ENTRY.size
        compressed_sizes, sizes, self._checksums = (
            np.frombuffer(self._read(table_start, table_end), "<u4").reshape(-1, 3).T
        )
        self._offsets = lengths_to_offsets(compressed_sizes.astype(np.int64))
        self.sizes = sizes[:-1].astype(np.int64)
        if self._offsets[-1] + _SKIPPABLE_HEADER.size != table_start:
            raise CorruptFileError(
                "The seek table does not add up to the file's length."
            )

    def frame(self, index: int) -> bytes:
        """Return a frame's decompressed content after validating its size and checksum."""
        content = self._decompress(self._offsets[index], self._offsets[index + 1])
        if (len(content), _checksum(content)) != (
            self.sizes[index],
            self._checksums[index],
        ):
            raise CorruptFileError(f"Frame {index} does not match its checksum.")
        return content

    def note(self) -> bytes:
        """Return the metadata passed to `SeekableWriter.finish`."""
        return self._decompress(
            self._offsets[-2] + _SKIPPABLE_HEADER.size, self._offsets[-1]
        )

    def _read(self, start: int, end: int) -> bytes:
        if start < 0:
            raise CorruptFileError("The file is cut off.")
        self._stream.seek(int(start))
        return self._stream.read(int(end - start))

    def _decompress(self, start: int, end: int) -> bytes:
        try:
            return self._decompressor.decompress(self._read(start, end))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"The frame at byte {start} cannot be decompressed."
            ) from error


def _checksum(content: bytes | memoryview) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content
