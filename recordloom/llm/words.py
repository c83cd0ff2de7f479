"""Vectorized word splitting and hashing on the raw bytes of an Arrow column."""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from recordloom.llm import ragged

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\v\f\r"
CHUNK_BYTES = 512 * 1024

# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finalizer constants.
HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_LONG_WORD_BYTES = 40
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def text_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices with about ``chunk_bytes`` of text each, to limit the size of intermediate arrays."""
    return ragged.chunk_slices(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy() + 1, chunk_bytes
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into smaller ones with about ``chunk_bytes`` in their ``text`` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in text_chunk_slices(batch["text"], chunk_bytes)
    )


def to_byte_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary column. Nulls are treated as empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def from_byte_buffer(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from bytes and offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def bytes_isin(data: bytes, values: Iterable[int]) -> np.ndarray:
    """Return a boolean mask of the bytes that are in ``values``."""
    table = np.zeros(256, np.uint8)
    table[list(values)] = 1
    return np.frombuffer(data.translate(table.tobytes()), bool)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * HASH_MULTIPLIERS[1]
    values = (values ^ (values >> 27)) * HASH_MULTIPLIERS[2]
    return values ^ (values >> 31)


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range. Short ranges are hashed in vectorized steps of eight bytes."""
    lengths = ends - starts
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    hashes = lengths.astype(np.uint64) * HASH_MULTIPLIERS[0]
    pending = np.arange(len(lengths))
    for offset in range(0, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        blocks = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ blocks)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return hashes


@dataclass(frozen=True)
class WordSpans:
    """The words of a batch of texts as byte ranges of ``data``. Text i has words ``bounds[i]`` to ``bounds[i + 1]``."""

    data: bytes
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Collisions can be crafted, so use it only for candidate generation."""
        return hash_ranges(self.data, self.starts, self.ends)

    def keyed_hashes(self, key: bytes) -> np.ndarray:
        """Return a keyed 64-bit hash of each word. Collisions cannot be crafted without the ``key``.

        Uses multilinear universal hashing: the sum of a word's length and 32-bit chunks, each times a secret factor.
        """
        factors = np.frombuffer(
            hashlib.shake_128(key).digest(2 * _LONG_WORD_BYTES + 8), "<u8"
        )
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=1
        )
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * factors[-1]
        pending = np.arange(len(lengths))
        for offset, low_factor, high_factor in zip(
            range(0, _LONG_WORD_BYTES, 8), factors[::2], factors[1::2]
        ):
            remaining = lengths[pending] - offset
            blocks = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] += (blocks & 0xFFFFFFFF) * low_factor + (
                blocks >> 32
            ) * high_factor
            pending = pending[remaining > 8]
        for i in pending:
            word = self.data[self.starts[i] : self.ends[i]]
            hashes[i] = int.from_bytes(
                hashlib.blake2b(word, digest_size=8, key=key).digest()
            )
        return mix64(hashes)

    def window_digests(self, starts: np.ndarray, width: int) -> bytes:
        """Return the concatenated 16-byte BLAKE2 digests of the ``width`` space-joined words at each start."""
        normalized, _ = to_byte_buffer(
            replace(self, bounds=self.bounds[[0, -1]]).joined(
                np.ones(len(self.starts), bool)
            )
        )
        offsets = ragged.sizes_to_offsets(self.ends - self.starts + 1)
        spans = zip(offsets[starts].tolist(), (offsets[starts + width] - 1).tolist())
        return b"".join(
            [
                hashlib.blake2b(normalized[start:end], digest_size=16).digest()
                for start, end in spans
            ]
        )

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """For each text, join the words selected by ``keep_mask`` with single spaces."""
        words_and_gaps = from_byte_buffer(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        selected_words = words_and_gaps.take(2 * np.flatnonzero(keep_mask)).cast(
            pa.string()
        )
        return pc.binary_join(
            ragged.to_list_array(
                selected_words, ragged.sizes_to_offsets(keep_mask)[self.bounds]
            ),
            " ",
        )


def find_words(
    texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITE_SPACE
) -> WordSpans:
    """Split texts into words: maximal runs of bytes not in the ASCII ``separators``. Null texts have no words."""
    data, byte_offsets = to_byte_buffer(texts)
    starts, ends = ragged.find_true_runs(~bytes_isin(data, separators), byte_offsets)
    return WordSpans(
        data, byte_offsets, starts, ends, np.searchsorted(starts, byte_offsets)
    )


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of every sliding window of ``width`` words that lies within a single text."""
    return ragged.concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0)
    )


def window_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a 64-bit hash of the window of ``width`` words at each start."""
    window_count = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:window_count].copy()
    for shift in range(1, width):
        hashes *= HASH_MULTIPLIERS[0]
        hashes += word_hashes[shift : shift + window_count]
    return mix64(hashes[starts])
