"""The Zstandard seekable format: independent frames followed by a skippable frame containing the seek table.

Any Zstandard decoder can read these files sequentially. The seek table allows random access to individual frames.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import xxhash
import zstandard

# Magic numbers and the per-entry checksum flag defined by the format.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_ENTRY, _FOOTER = "<III", "<IBI"


class SeekableWriter:
    """Buffers records into frames of about ``frame_bytes``. A record never spans two frames."""

    def __init__(self, frame_bytes: int, level: int = 3):
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._frames = []
        self._entries = []
        self._open_frame = bytearray()
        self.plain_bytes = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the uncompressed frame."""
        location = len(self._frames), len(self._open_frame)
        self._open_frame += record
        self.plain_bytes += len(record)
        if len(self._open_frame) >= self._frame_bytes:
            self._close_frame()
        return location

    def finish(self) -> bytes:
        """Flush the last frame and return the complete file, including the seek table."""
        if self._open_frame:
            self._close_frame()
        seek_table = b"".join(
            [
                *self._entries,
                struct.pack(
                    _FOOTER, len(self._frames), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
                ),
            ]
        )
        return b"".join(
            [
                *self._frames,
                struct.pack("<II", _SKIPPABLE_MAGIC, len(seek_table)),
                seek_table,
            ]
        )

    def _close_frame(self) -> None:
        content, self._open_frame = self._open_frame, bytearray()
        self._frames.append(self._compressor.compress(content))
        self._entries.append(
            struct.pack(_ENTRY, len(self._frames[-1]), len(content), _checksum(content))
        )


class SeekableReader:
    """Loads a file's seek table and reads individual frames on demand."""

    def __init__(self, file: pa.NativeFile):
        table_end = file.size() - struct.calcsize(_FOOTER)
        self.frame_count, flags, magic = struct.unpack(
            _FOOTER, file.read_at(struct.calcsize(_FOOTER), table_end)
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
            raise ValueError("the file does not end in a seek table with checksums")
        table_bytes = self.frame_count * struct.calcsize(_ENTRY)
        self._entries = list(
            struct.iter_unpack(
                _ENTRY, file.read_at(table_bytes, table_end - table_bytes)
            )
        )
        self._starts = [0, *accumulate(entry[0] for entry in self._entries)]
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def frame(self, index: int) -> bytes:
        """Return the decompressed content of one frame after verifying its checksum."""
        compressed_size, decompressed_size, checksum = self._entries[index]
        content = self._decompressor.decompress(
            self._file.read_at(compressed_size, self._starts[index]), decompressed_size
        )
        if _checksum(content) != checksum:
            raise ValueError(f"frame {index} is damaged")
        return content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
