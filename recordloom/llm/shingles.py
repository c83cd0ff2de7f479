"""Word shingle sets and their MinHash signatures."""

from itertools import pairwise

import numpy as np

from recordloom.llm import ragged
from recordloom.llm.words import mix64, window_hashes, window_starts

NUM_HASHES = 128
HASH_DTYPE = np.dtype("<u2")
SHINGLE_BYTES = 8

_PERMUTATIONS = (mix64(np.arange(1, NUM_HASHES + 1, dtype=np.uint64)) | 1).astype(
    np.uint32
)


def shingle_hashes(
    word_hashes: np.ndarray, word_bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``width``-word shingles, and their per-text offsets.

    A text shorter than ``width`` words is padded to one shingle. A text with no words has no shingles.
    """
    word_counts = np.diff(word_bounds)
    pad_sizes = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded = np.insert(word_hashes, word_bounds[1:].repeat(pad_sizes), 0)
    padded_bounds = ragged.sizes_to_offsets(word_counts + pad_sizes)
    starts = window_starts(padded_bounds, width)
    return window_hashes(padded, starts, width), np.searchsorted(starts, padded_bounds)


def deduplicate_shingles(
    shingles: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each text's shingles in place and return the distinct shingles with their offsets."""
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_first = ragged.is_group_start(shingles)
    is_first[bounds[:-1][np.diff(bounds) > 0]] = True
    return shingles[is_first], ragged.sizes_to_offsets(is_first)[bounds]


def minhash_signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the low 16 bits of each set's minimum under each of ``NUM_HASHES`` permutations, or zeros for an empty set."""
    is_nonempty = np.diff(bounds) > 0
    values = shingles.astype(np.uint32)
    starts = bounds[:-1][is_nonempty]
    signatures = np.zeros((len(is_nonempty), NUM_HASHES), HASH_DTYPE)
    signatures[is_nonempty] = np.array(
        [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in _PERMUTATIONS
        ]
    ).T
    return signatures


def intersection_sizes(
    query: np.ndarray, candidates: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the size of the intersection of the sorted set ``query`` with each set in ``candidates``."""
    return ragged.sums(
        query.take(np.searchsorted(query, candidates), mode="clip") == candidates,
        bounds,
    )
