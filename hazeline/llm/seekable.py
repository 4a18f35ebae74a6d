"""Reader and writer for the Zstandard seekable format: independent frames, then a table of sizes and checksums.

The seek table is a skippable frame, so any Zstandard tool can decompress the whole file.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from hazeline.llm.batches import lengths_to_offsets

# Binary layout defined by the format specification; all integers are little-endian.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_TABLE_HEADER_FORMAT = "<II"  # magic number, payload size
_ENTRY_FORMAT = "<III"  # compressed size, decompressed size, checksum
_FOOTER_FORMAT = "<IBI"  # frame count, flags, magic number
_ENTRY_SIZE = struct.calcsize(_ENTRY_FORMAT)
_FOOTER_SIZE = struct.calcsize(_FOOTER_FORMAT)


class CorruptFileError(ValueError):
    """Raised when a file's seek table is invalid or doesn't match its contents."""


class SeekableWriter:
    """Appends compressed frames to a stream."""

    def __init__(self, stream: BinaryIO, level: int = 3) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()

    def add(self, content: bytes) -> None:
        """Write one frame."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries += struct.pack(
            _ENTRY_FORMAT, len(frame), len(content), _checksum(content)
        )

    def finish(self) -> None:
        """Write the seek table."""
        num_frames = len(self._entries) // _ENTRY_SIZE
        table = self._entries + struct.pack(
            _FOOTER_FORMAT, num_frames, _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(_TABLE_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(table)) + table
        )


class SeekableReader:
    """Provides random access to frames, reading only the seek table and the requested frames."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.seek(0, 2) - _FOOTER_SIZE
        num_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, self._read(footer_offset, _FOOTER_SIZE)
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
            raise CorruptFileError(
                "The file doesn't end in a seek table with checksums."
            )
        table = self._read(
            footer_offset - num_frames * _ENTRY_SIZE, num_frames * _ENTRY_SIZE
        )
        self._entries = (
            np.frombuffer(table, "<u4").reshape(num_frames, 3).astype(np.int64)
        )
        self._offsets = lengths_to_offsets(self._entries[:, 0])

    @property
    def sizes(self) -> np.ndarray:
        """The decompressed size of each frame, in bytes."""
        return self._entries[:, 1]

    def frame(self, index: int) -> bytes:
        """Return a frame's decompressed content after validating its size and checksum."""
        compressed_size, size, checksum = self._entries[index].tolist()
        try:
            content = self._decompressor.decompress(
                self._read(int(self._offsets[index]), compressed_size)
            )
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"Frame {index} can't be decompressed.") from error
        if (len(content), _checksum(content)) != (size, checksum):
            raise CorruptFileError(f"Frame {index} doesn't match its checksum.")
        return content

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFileError("The file is shorter than its seek table.")
        self._file.seek(offset)
        return self._file.read(size)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
