"""Split texts into pieces that tokenize independently, so that each distinct piece is tokenized only once."""

import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from recordloom.functions.arrow_rows import to_python_list
from recordloom.llm import ragged
from recordloom.llm.words import (
    from_byte_buffer,
    hash_ranges,
    bytes_isin,
    to_byte_buffer,
)

CHUNK_BYTES = 1024 * 1024
MAX_CACHE_ENTRIES = 1_000_000

# UTF-8 lead bytes of whitespace and control characters.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_TEXTS_PER_CALL = 256
_BYTE_LEVEL_SPACE = "Ġ"
_PROBE_FRAGMENTS = [
    "The",
    "thing",
    "s",
    "'",
    " ",
    "  ",
    "\n",
    "\u00a0",
    ".",
    ",",
    "(",
    "12",
    "e\u0301",
    "中",
]


@dataclass(frozen=True)
class TextSplitter:
    """Splits before a space or newline followed by one of ``word_openers``, and before ``marks`` that follow a letter."""

    word_openers: bytes = b""
    marks: bytes = b""

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pieces of all texts and each text's offsets into them. A null text has no pieces."""
        data, byte_offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (
            bytes_isin(data, b" \n")[:-1] & bytes_isin(data, self.word_openers)[1:]
        )
        is_boundary[byte_offsets - 1] = False
        is_boundary[1:-1] |= (
            bytes_isin(data, string.ascii_letters.encode())[:-1]
            & bytes_isin(data, self.marks)[1:]
        )
        is_boundary[byte_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return from_byte_buffer(data, boundaries), np.searchsorted(
            boundaries, byte_offsets
        )


class PieceCache:
    """Fixed-capacity cache from pieces to lists of 32-bit integers.

    It keeps the first pieces seen, which tend to include the frequent ones, in preallocated arrays. Each hash slot
    points to one entry, and a lookup is a hit only if the stored piece matches exactly. Entry 0 is a sentinel holding
    the empty piece, which never occurs in a text.
    """

    def __init__(self, entries: int = MAX_CACHE_ENTRIES):
        self._entry_of_slot = np.zeros(4 * entries, np.int32)
        self._count = 1
        self._bytes = np.zeros(16 * entries, np.uint8)
        self._byte_bounds = np.zeros(entries + 1, np.int64)
        self._values = np.zeros(6 * entries, np.uint32)
        self._value_bounds = np.zeros(entries + 1, np.int32)

    def get(
        self, pieces: pa.Array, compute: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the list for each piece. Cache misses are computed once per distinct piece."""
        dict_encoded = pieces.dictionary_encode()
        distinct = dict_encoded.dictionary
        filled = slice(self._count + 1)
        data, offsets = to_byte_buffer(distinct)
        slots = (
            hash_ranges(data, offsets[:-1], offsets[1:]) % len(self._entry_of_slot)
        ).view(np.int64)
        entries = self._entry_of_slot[slots]
        is_miss = pc.not_equal(
            from_byte_buffer(self._bytes, self._byte_bounds[filled]).take(entries),
            distinct,
        )
        cached = ragged.to_list_array(self._values, self._value_bounds[filled]).take(
            entries
        )

        misses = np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))
        computed = compute(distinct.take(misses))
        self._add(slots[misses], distinct.take(misses), computed)
        result_indices = np.arange(len(entries), dtype=np.int32)
        result_indices[misses] = len(entries) + np.arange(len(misses))
        return pa.concat_arrays([cached, computed]).take(
            result_indices[dict_encoded.indices.to_numpy()]
        )

    def _add(
        self, slots: np.ndarray, pieces: pa.Array, value_lists: pa.ListArray
    ) -> None:
        is_free = self._entry_of_slot[slots] == 0
        (data, offsets), (values, sizes) = to_byte_buffer(
            pieces.filter(is_free)
        ), ragged.from_list_array(value_lists.filter(is_free))
        start, end = self._count, self._count + len(sizes)
        byte_offsets = self._byte_bounds[start] + offsets
        value_offsets = self._value_bounds[start] + ragged.sizes_to_offsets(sizes)
        has_capacity = byte_offsets[-1] <= len(self._bytes) and value_offsets[
            -1
        ] <= len(self._values)
        if has_capacity and end < len(self._byte_bounds):
            self._bytes[byte_offsets[0] : byte_offsets[-1]] = np.frombuffer(
                data, np.uint8
            )
            self._values[value_offsets[0] : value_offsets[-1]] = values
            self._byte_bounds[start : end + 1], self._value_bounds[start : end + 1] = (
                byte_offsets,
                value_offsets,
            )
            self._entry_of_slot[slots[is_free]], self._count = (
                np.arange(start, end),
                end,
            )


@dataclass(frozen=True)
class BroadcastTokenizer:
    """A Hugging Face tokenizer that is loaded once per Python worker, with a per-worker cache."""

    cutter: TextSplitter
    state: Broadcast

    @property
    def library(self) -> Tokenizer:
        """The underlying ``tokenizers.Tokenizer``."""
        return self.state.value["library"]

    def ids_of(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece.

        The tokenizer's per-call overhead is about the cost of encoding a word, so plain words are concatenated first.
        Their ids are split again at the tokens that start with a space, provided there is exactly one per word.
        """
        is_word = pc.and_(
            pc.starts_with(pieces, " "),
            pc.utf8_is_alpha(pc.utf8_slice_codeunits(pieces, 1)),
        )
        if self.cutter == TextSplitter() or not is_word.true_count:
            return encode(self.library, pieces)
        data, offsets = to_byte_buffer(pieces.filter(is_word))
        ids = encode(
            self.library,
            from_byte_buffer(data, np.append(offsets[:-1:_TEXTS_PER_CALL], len(data))),
            1,
        ).values
        id_offsets = np.append(
            np.flatnonzero(self.state.value["opens_word"][ids.to_numpy()]), len(ids)
        )
        if len(id_offsets) != len(offsets) or id_offsets[0]:
            return encode(self.library, pieces)
        is_non_word = pc.invert(is_word)
        words_first = pa.concat_arrays(
            [
                ragged.to_list_array(ids, id_offsets),
                encode(self.library, pieces.filter(is_non_word)),
            ]
        )
        return words_first.take(pc.sort_indices(pc.sort_indices(is_non_word)))

    def remembered(
        self, pieces: pa.Array, compute: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the list for each piece from the worker's ``PieceCache``, calling ``compute`` for cache misses."""
        if "memo" not in self.state.value:
            self.state.value["memo"] = PieceCache()
        return self.state.value["memo"].get(pieces, compute)


def broadcast_tokenizer(spark: SparkSession, path: str) -> BroadcastTokenizer:
    """Load a local ``tokenizer.json``, disable truncation and padding, and broadcast it to the executors.

    Special tokens are never split. Splitting is validated on a probe string containing every triple of some edge-case
    fragments. If it changes the probe's ids, the tokenizer merges across piece boundaries, so each text is encoded as
    a single piece instead.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    splitter = TextSplitter(
        word_openers=bytes(
            set(range(256))
            - set(_WHITESPACE_LEAD_BYTES)
            - {token.encode()[0] for token in special_tokens}
        ),
        marks=bytes(
            set(string.punctuation.encode()) - set("".join(special_tokens).encode())
        ),
    )
    probe = "".join(
        [
            *map("".join, product([*_PROBE_FRAGMENTS, *special_tokens[:1]], repeat=3)),
            "  ".join(special_tokens),
        ]
    )
    unsplit_ids = encode(tokenizer, pa.array([probe]))
    split_ids = encode(tokenizer, splitter.cut(pa.array([probe]))[0])

    vocabulary = tokenizer.get_vocab()
    is_word_start = np.zeros(max(vocabulary.values()) + 1, bool)
    is_word_start[
        [
            token_id
            for token, token_id in vocabulary.items()
            if token.startswith(_BYTE_LEVEL_SPACE)
        ]
    ] = True
    state = spark.sparkContext.broadcast(
        {"library": tokenizer, "opens_word": is_word_start}
    )
    return BroadcastTokenizer(
        splitter if unsplit_ids.values == split_ids.values else TextSplitter(), state
    )


def encode(
    tokenizer: Tokenizer, texts: pa.Array, batch_size: int = _TEXTS_PER_CALL
) -> pa.ListArray:
    """Return the token ids of each text without adding special tokens. Runs single-threaded by default."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    strings = to_python_list(texts)
    batches = (
        strings[start : start + batch_size]
        for start in range(0, len(strings), batch_size)
    )
    id_lists = [
        encoding.ids
        for batch in batches
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]
    return ragged.to_list_array(
        np.fromiter(chain.from_iterable(id_lists), np.uint32),
        ragged.sizes_to_offsets(list(map(len, id_lists))),
    )
