"""Ragged array helpers: variable-length sequences stored as one flat array plus offsets (``bounds``)."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each integer sequence, or 0 for an empty sequence."""
    return np.diff(sizes_to_offsets(values)[bounds])


def find_true_runs(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of true values. Runs are split at sequence boundaries."""
    is_boundary = np.zeros(len(mask) + 1, bool)
    is_boundary[bounds] = True
    padded = np.concatenate([[False], mask, [False]])
    before, after = padded[:-1], padded[1:]
    return np.flatnonzero(after & (~before | is_boundary)), np.flatnonzero(
        before & (~after | is_boundary)
    )


def is_group_start(*sorted_keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any key."""
    is_start = np.ones(len(sorted_keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in sorted_keys])
    return is_start


def groups(sorted_keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each distinct key with the slice it occupies."""
    bounds = [*np.flatnonzero(is_group_start(sorted_keys)).tolist(), len(sorted_keys)]
    return (
        (int(sorted_keys[start]), slice(start, end)) for start, end in pairwise(bounds)
    )


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices that group whole sequences into chunks. A chunk exceeds ``limit`` by at most its last sequence."""
    return (chunk for _, chunk in groups(sizes_to_offsets(sizes)[:-1] // limit))


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Convert flat values and offsets to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_list_array(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list sizes of a numeric Arrow list array."""
    return pc.list_flatten(column).to_numpy(), pc.list_value_length(
        column
    ).to_numpy().astype(np.int64)


def pack_rising(values: np.ndarray) -> bytes:
    """Compress sorted integers with delta encoding. Each byte plane of the deltas is entropy-coded separately."""
    deltas = np.diff(values.astype(np.int64), prepend=0).astype("<u8")
    byte_width = max(1, (int(deltas.max(initial=0)).bit_length() + 7) // 8)
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        size=byte_width * len(deltas)
    )
    parts = [bytes([byte_width])]
    for plane in deltas.view(np.uint8).reshape(-1, 8).T[:byte_width]:
        parts += [
            stream.compress(plane.tobytes()),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*parts, stream.flush()])


def unpack_rising(packed: bytes) -> np.ndarray:
    """Decompress integers written by ``pack_rising``."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    delta_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        delta_bytes[:, byte_index] = plane
    return np.cumsum(delta_bytes.view("<i8").ravel())
