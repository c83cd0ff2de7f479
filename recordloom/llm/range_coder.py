"""An adaptive context-mixing range coder for token ids.

Ids are encoded in independent blocks, so each block can be decoded and checked for corruption on its own. A block is
split into lanes: contiguous segments processed in lockstep with vectorized operations. Each lane has its own
arithmetic coder and context. All lanes update and use one model per block, which mixes three predictions:

* order 0: the frequency of each id in the block so far;
* orders 1 and 2: the id that usually followed the previous one or two ids, each with a confidence from 0 to 3.

The two predicted ids receive a frequency bonus, learned for each pair of confidences from the hit rate within the
block. All arithmetic is exact, so decoding is deterministic across machines. Block layout::

    CRC-32 of the rest, CRC-32 of the ids, number of ids, size of the alphabet    4 bytes each, little-endian
    alphabet    the distinct ids, packed
    lanes       digit count per lane (2 bytes each), then the digits of all lanes (3 bytes each, big-endian)
"""

import struct
import zlib
from typing import NamedTuple

import numpy as np

from recordloom.llm import ragged

MAX_BLOCK_TOKENS = 1 << 22

_TOKENS_PER_LANE = 500
_STEPS_PER_UPDATE, _MAX_STEPS_PER_REFRESH = 4, 64
_DIGIT_BITS = 24
_DIGIT_BASE = 1 << _DIGIT_BITS
_ORDER_0_TOTAL, _MAX_BONUS = 1 << 16, 1 << 21
_ORDER_2_SLOTS = 1 << 17
_ORDER_2_MULTIPLIER = 81_007
# Prior pseudo-counts: hits per 32 misses for a prediction with confidence 0, 1, 2 or 3.
_PRIOR_HITS = np.array([1, 8, 32, 128])
_PRIOR_MISSES = 32
_EVIDENCE = 8


def encode_block(ids: np.ndarray) -> bytes:
    """Encode token ids as a single block."""
    if not 1 <= len(ids) <= MAX_BLOCK_TOKENS:
        raise ValueError(
            f"a block holds 1 to {MAX_BLOCK_TOKENS} tokens, not {len(ids)}"
        )
    is_present, (lanes, steps) = np.bincount(ids) > 0, _block_shape(len(ids))
    id_to_symbol = np.cumsum(is_present, dtype=np.int32) - 1
    symbols = np.zeros((2 + steps, lanes), np.int32)
    symbols[2:] = (
        id_to_symbol.take(np.pad(ids, (0, lanes * steps - len(ids)), "edge"))
        .reshape(lanes, steps)
        .T
    )

    model = _AdaptiveModel(np.count_nonzero(is_present))
    digits = np.empty(symbols.size, np.uint32)
    cursor = np.arange(lanes)
    low = np.zeros(lanes, np.int64)
    width = np.full(lanes, _DIGIT_BASE**2)
    for step in range(0, steps, _STEPS_PER_UPDATE):
        window = symbols[step : step + 2 + _STEPS_PER_UPDATE]
        mixture = model.predict(window[:-2], window[1:-1])
        for total, start, size in zip(
            mixture.total, *model.interval(mixture, window[2:])
        ):
            scale = _floor_divide(width, total, np.int64)
            low, width = low + start * scale, size * scale
            (renorm_lanes,) = (width < _DIGIT_BASE).nonzero()
            position = cursor[renorm_lanes]
            renorm_low = low[renorm_lanes]
            digits[position], cursor[renorm_lanes] = (
                renorm_low >> _DIGIT_BITS,
                position + lanes,
            )
            low[renorm_lanes] = (renorm_low & (_DIGIT_BASE - 1)) << _DIGIT_BITS
            width[renorm_lanes] <<= _DIGIT_BITS
        model.adapt(window, mixture.entry)
    # The final interval is at least one digit wide, so it contains a value ending in a zero digit, which is not stored.
    digits[cursor] = (low + _DIGIT_BASE - 1) >> _DIGIT_BITS

    digit_counts = cursor // lanes + 1
    alphabet = ragged.pack_rising(np.flatnonzero(is_present))
    payload = _propagate_carries(
        digits[
            ragged.concat_ranges(0, digit_counts) * lanes
            + ragged.segment_ids(digit_counts)
        ]
    )
    header = struct.pack(
        "<III", zlib.crc32(np.ascontiguousarray(ids, "<u4")), len(ids), len(alphabet)
    )
    body = b"".join([header, alphabet, digit_counts.astype("<u2").tobytes(), payload])
    return struct.pack("<I", zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises ``ValueError`` if the block is corrupt."""
    if block[:4] != struct.pack("<I", zlib.crc32(block[4:])):
        raise ValueError("a block of tokens is damaged")
    (checksum, length, alphabet_bytes), data = (
        struct.unpack("<III", block[4:16]),
        block[16:],
    )
    alphabet, (lanes, steps) = ragged.unpack_rising(
        data[:alphabet_bytes]
    ), _block_shape(length)
    bounds = ragged.sizes_to_offsets(np.frombuffer(data, "<u2", lanes, alphabet_bytes))
    digits = np.ndarray(
        bounds[-1], ">u4", data, alphabet_bytes + 2 * lanes - 1, strides=3
    ) & (_DIGIT_BASE - 1)
    digits = np.insert(digits, bounds[1:], 0)
    cursor = bounds[:-1] + np.arange(lanes) + 2

    model = _AdaptiveModel(len(alphabet))
    symbols = np.zeros((2 + steps, lanes), np.int32)
    offset = digits[cursor - 2].astype(np.int64) << _DIGIT_BITS | digits[cursor - 1]
    width = np.full(lanes, _DIGIT_BASE**2)
    for step in range(0, steps, _STEPS_PER_UPDATE):
        window = symbols[step : step + 2 + _STEPS_PER_UPDATE]
        entries = []
        for prev2, prev1, symbol in zip(window, window[1:], window[2:]):
            mixture = model.predict(prev2, prev1)
            scale = _floor_divide(width, mixture.total, np.int64)
            symbol[:] = model.symbol_at(mixture, _floor_divide(offset, scale, np.int32))
            start, size = model.interval(mixture, symbol)
            offset = offset - start * scale
            width = size * scale
            (renorm_lanes,) = (width < _DIGIT_BASE).nonzero()
            position = cursor[renorm_lanes]
            offset[renorm_lanes], cursor[renorm_lanes] = (
                offset[renorm_lanes] << _DIGIT_BITS | digits[position],
                position + 1,
            )
            width[renorm_lanes] <<= _DIGIT_BITS
            entries.append(mixture.entry)
        model.adapt(window, np.stack(entries, axis=1))

    ids = alphabet.astype("<u4").take(symbols[2:].T.ravel()[:length])
    if zlib.crc32(ids) != checksum:
        raise ValueError(
            "a block of tokens does not decode to the ids that were written"
        )
    return ids


class _Mixture(NamedTuple):
    """Order-1 and order-2 adjustments to the order-0 distribution. The first axis is the order, the last is the lane."""

    entry: np.ndarray
    guess: np.ndarray
    bonus: np.ndarray
    total: np.ndarray


class _AdaptiveModel:
    """Adaptive probability model for one block. Order-1 and order-2 entries store ``4 * predicted_symbol + confidence``.

    Entries are updated every few steps. Frequencies and mixing weights are refreshed at increasing intervals.
    """

    def __init__(self, alphabet_size: int):
        self.order_1 = np.zeros(alphabet_size, np.int32)
        self.order_2 = np.zeros(_ORDER_2_SLOTS, np.int32)
        self.counts = np.ones(alphabet_size, np.int64)
        self.outcomes = np.zeros(64, np.int64)
        self.steps, self.next_refresh = 0, 0
        self._refresh()

    def predict(self, prev2: np.ndarray, prev1: np.ndarray) -> _Mixture:
        """Return the mixture for the next symbol, given the previous two."""
        entry = np.empty((2, *prev1.shape), np.int32)
        self.order_1.take(prev1, out=entry[0], mode="clip")
        self.order_2.take(_context_hash(prev2, prev1), out=entry[1], mode="clip")
        bonus = self.bonuses.take(_confidence_context(entry), axis=1)
        return _Mixture(entry, entry >> 2, bonus, self.total + bonus[0] + bonus[1])

    def interval(
        self, mixture: _Mixture, symbol: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start (cumulative frequency) and size (frequency) of a symbol's interval in the mixture."""
        start_bonus = mixture.bonus * (mixture.guess < symbol)
        size_bonus = mixture.bonus * (mixture.guess == symbol)
        return (
            self.starts.take(symbol) + start_bonus[0] + start_bonus[1],
            self.frequencies.take(symbol) + size_bonus[0] + size_bonus[1],
        )

    def symbol_at(self, mixture: _Mixture, target: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains ``target``, subtracting the bonuses to index the order-0 table."""
        offset = target - self.starts.take(mixture.guess)
        is_ordered = mixture.guess[0] <= mixture.guess[1]
        offset[0] -= mixture.bonus[1] * ~is_ordered
        offset[1] -= mixture.bonus[0] * is_ordered
        bonus_offset = np.minimum(offset, mixture.bonus) * (offset > 0)
        return self.symbol_of_slot.take(target - bonus_offset[0] - bonus_offset[1])

    def adapt(self, symbols: np.ndarray, entry: np.ndarray) -> None:
        """Update the model from a batch of symbols, prefixed by two context symbols, and the entries used to predict them."""
        observed = symbols[2:]
        is_hit = (entry >> 2 == observed).astype(np.int32)
        adjusted = np.minimum(entry + 2 * is_hit - 1, entry | 3)
        is_replaced = adjusted < entry & ~3
        updated = adjusted + is_replaced * (4 * observed - adjusted)
        self.order_1.put(symbols[1:-1], updated[0])
        self.order_2.put(_context_hash(symbols[:-2], symbols[1:-1]), updated[1])
        self.counts += np.bincount(observed.ravel(), minlength=len(self.counts))
        self.outcomes += np.bincount(
            (4 * _confidence_context(entry) + is_hit[0] + 2 * is_hit[1]).ravel(),
            minlength=64,
        )
        self.steps += len(observed)
        if self.steps >= self.next_refresh:
            self._refresh()

    def _refresh(self) -> None:
        self.next_refresh = self.steps + min(self.steps // 2, _MAX_STEPS_PER_REFRESH)
        self.frequencies = np.maximum(
            self.counts * _ORDER_0_TOTAL // self.counts.sum(), 1
        ).astype(np.int32)
        self.starts = np.cumsum(self.frequencies, dtype=np.int32) - self.frequencies
        self.symbol_of_slot = np.repeat(
            np.arange(len(self.counts), dtype=np.int32), self.frequencies
        )
        self.total = len(self.symbol_of_slot)

        misses, order_1_hits, order_2_hits, joint_hits = np.moveaxis(
            _EVIDENCE * self.outcomes.reshape(4, 4, 4), -1, 0
        )
        hits = np.stack(
            [
                order_1_hits + joint_hits // 2 + _PRIOR_HITS[:, None],
                order_2_hits + joint_hits // 2 + _PRIOR_HITS,
            ]
        )
        bonuses = self.total * hits // (misses + _PRIOR_MISSES)
        self.bonuses = np.minimum(bonuses, _MAX_BONUS).astype(np.int32).reshape(2, -1)


def _block_shape(length: int) -> tuple[int, int]:
    """Return the number of lanes and steps in a block. The last lane is padded by repeating the last id."""
    lanes = -(-length // _TOKENS_PER_LANE)
    return lanes, -(-length // lanes)


def _context_hash(prev2: np.ndarray, prev1: np.ndarray) -> np.ndarray:
    return (prev2 * _ORDER_2_MULTIPLIER + prev1) & (_ORDER_2_SLOTS - 1)


def _confidence_context(entry: np.ndarray) -> np.ndarray:
    confidence = entry & 3
    return 4 * confidence[0] + confidence[1]


def _floor_divide(
    dividend: np.ndarray, divisor: np.ndarray, result_type: type
) -> np.ndarray:
    """Floor-divide using doubles, which is faster than integer division and exact for 48-bit dividends."""
    return (dividend / divisor).astype(result_type)


def _propagate_carries(digits: np.ndarray) -> bytes:
    """Propagate carries and serialize the digits. Digits are emitted before carries are known, so they may overflow."""
    carry_indices = np.flatnonzero(digits >= _DIGIT_BASE)
    while len(carry_indices):
        digits[carry_indices] -= _DIGIT_BASE
        digits[carry_indices - 1] += 1
        carry_indices = carry_indices[digits[carry_indices - 1] >= _DIGIT_BASE] - 1
    return np.ndarray(
        len(digits), "V3", digits.astype(">u4"), offset=1, strides=4
    ).tobytes()
