"""Exact substring deduplication across a corpus, using a count-min sketch as a prefilter.

Documents are hash-partitioned into blocks, and the window hash space is range-partitioned into the same number of
shards. Blocks and shards exchange packed arrays in two rounds of shuffles:

1. Each block builds a sketch of its windows. Each shard merges its partition of all sketches and tells every block
   which of that block's counters reached two. A count-min sketch never underestimates, so no duplicate is missed.
2. Each block sends only its candidate duplicate windows, deduplicated locally. The shards group them by a 128-bit
   cryptographic digest of their words and return every occurrence except the first.

The merged sketch grows with the corpus and is never collected in one place. Hot keys cause little skew: a passage
shared by a third of all documents costs a shard only one entry per block.

Blocks and shards have a fixed size. When there are so many that all-to-all messages would be tiny, blocks address
groups of shards instead. A relay combines the messages from several blocks for one group, queries that group's shards
as if it were a block, and routes the responses back.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from recordloom.functions.arrow_rows import to_python_list
from recordloom.llm import ragged
from recordloom.llm.words import (
    HASH_MULTIPLIERS,
    find_words,
    mix64,
    text_chunk_slices,
    window_hashes,
    window_starts,
)
from recordloom.session import core_count

WINDOW_WORDS = 20
BLOCK_BYTES = 6 * 1024 * 1024
SKETCH_ROWS = 2

_ROW_BYTES = 16
_MIN_MESSAGE_TEXT_BYTES = 1024
_FINGERPRINT_DTYPE = np.dtype([("high", "<u8"), ("low", "<u8")])
_ROUTING_FIELDS = {"block": pa.int32(), "shard": pa.int32()}
_MESSAGE_SCHEMA = pa.schema({**_ROUTING_FIELDS, "body": pa.binary()})
_CANDIDATE_SCHEMA = pa.schema(
    {
        **_ROUTING_FIELDS,
        **dict.fromkeys(
            ["fingerprints", "doc_ids", "starts", "later_starts"], pa.binary()
        ),
    }
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(_SPAN_TYPE),
        "kept_text": pa.string(),
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    counters_per_byte: float = 1.0,
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that also occurs earlier in ``docs``.

    Occurrences are ordered by ``doc_id``, then by start position, and windows are compared on the original input.
    Each output row has ``doc_id``, ``n_words``, ``n_removed``, ``removed_spans`` (half-open word ranges) and
    ``kept_text`` (the remaining words joined by single spaces).

    Null text has no words. Rows with the same id are separate documents ordered by text, so the second of two
    identical rows has its windows removed. Rows with a null id sort last. Other columns are ignored, and empty input
    produces empty output.

    The remaining arguments affect only performance. ``counters_per_byte`` sets the sketch width per byte of text.
    Regardless of corpus size, a task holds one block of about ``block_bytes``, or the messages for that much text.
    A block is larger only if a single document, or the text under a single id, exceeds that size.
    """
    if window_words < 1:
        raise ValueError(f"a window has one word or more, not {window_words}")
    texts_df = docs.select(
        col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text")
    )
    total_bytes = texts_df.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 1
    min_blocks = -(-total_bytes // block_bytes)
    max_direct_blocks = max(1, isqrt(total_bytes // _MIN_MESSAGE_TEXT_BYTES))
    n_blocks = max(
        min_blocks, min(3 * core_count(docs.sparkSession), max_direct_blocks)
    )
    group = 1 if n_blocks <= max_direct_blocks else isqrt(n_blocks)
    stages = _DedupStages(
        window_words,
        shards=n_blocks,
        width=1 + int(counters_per_byte * total_bytes / n_blocks),
        group=group,
    )

    # All three passes reuse the same shuffle of the texts.
    blocks = texts_df.withColumn(
        "block", pmod(xxhash64("doc_id"), lit(n_blocks)).cast("int")
    ).groupBy("block")
    sketches_df = blocks.applyInArrow(
        lambda block: stages.sketch(block), from_arrow_schema(_MESSAGE_SCHEMA)
    )
    estimates_df = _ask_shards(
        sketches_df, group, stages.merge, stages.relay_sketches, stages.relay_estimates
    )
    candidates_df = blocks.cogroup(estimates_df.groupBy("block")).applyInArrow(
        lambda block, responses: stages.pick_suspects(block, responses),
        from_arrow_schema(_CANDIDATE_SCHEMA),
    )
    duplicates_df = _ask_shards(
        candidates_df, group, _find_repeats, stages.relay_suspects, _relay_repeats
    )
    return blocks.cogroup(duplicates_df.groupBy("block")).applyInArrow(
        lambda block, responses: stages.remove(block, responses),
        from_arrow_schema(_RESULT_SCHEMA),
    )


def _ask_shards(
    messages: DataFrame,
    group: int,
    answer: Callable,
    pass_on: Callable,
    pass_back: Callable,
) -> DataFrame:
    """Return one response per message. If ``group`` > 1, ``shard`` identifies a group of that many shards, reached via relays."""
    schema = from_arrow_schema(_MESSAGE_SCHEMA)
    if group == 1:
        return messages.groupBy("shard").applyInArrow(
            lambda shard: answer(shard), schema
        )
    relays = messages.withColumn(
        "relay", col("shard") * group + col("block") % group
    ).groupBy("relay")
    combined_df = relays.applyInArrow(
        lambda relay: pass_on(relay.sort_by("block")), messages.schema
    )
    answers = _ask_shards(combined_df, 1, answer, pass_on, pass_back).groupBy("block")
    return relays.cogroup(answers).applyInArrow(
        lambda relay, responses: pass_back(relay.sort_by("block"), responses), schema
    )


@dataclass(frozen=True)
class _DedupStages:
    """Processing stages for blocks, relays and shards. Each shard owns ``width`` counters per sketch row."""

    window_words: int
    shards: int
    width: int
    group: int

    @property
    def shard_cells(self) -> int:
        """The number of counters per shard."""
        return SKETCH_ROWS * self.width

    def sketch(self, block: pa.Table) -> pa.Table:
        """Build the block's sketch, partitioned by shard group."""
        _, hashes, _ = self._windows(_sort_block(block))
        return _build_sparse_sketch(
            block["block"][0].as_py(),
            self._cells(hashes),
            self.group * self.shard_cells,
        )

    def relay_sketches(self, sketches: pa.Table) -> pa.Table:
        """Merge several blocks' sketches for one shard group and partition the result by shard."""
        cells, is_repeated, _ = self._relayed_cells(sketches)
        return _build_sparse_sketch(
            sketches["relay"][0].as_py(),
            np.append(cells, cells[is_repeated]),
            self.shard_cells,
        )

    def relay_estimates(self, sketches: pa.Table, answers: pa.Table) -> pa.Table:
        """Convert the shards' responses to the relay's merged sketch into per-block responses, as ``merge`` returns."""
        cells, _, splits = self._relayed_cells(sketches)
        by_block = np.split(
            _is_repeated_in_sketch(cells, answers, self.shard_cells), splits
        )
        return _build_responses(
            sketches, (np.packbits(bits).tobytes() for bits in by_block)
        )

    def merge(self, sketches: pa.Table) -> pa.Table:
        """Merge one shard of all sketches and respond to each with a bitmap of the entries whose total reached two."""
        merged = np.zeros(self.shard_cells, np.uint8)
        parts = [
            ragged.unpack_rising(body) for body in to_python_list(sketches["body"])
        ]
        for entries in parts:
            merged[entries >> 1] = np.minimum(
                merged[entries >> 1] + 1 + (entries & 1), 2
            )
        return _build_responses(
            sketches,
            (np.packbits(merged[entries >> 1] == 2).tobytes() for entries in parts),
        )

    def pick_suspects(self, block: pa.Table, answers: pa.Table) -> pa.Table:
        """Return the first and later occurrences of the block's candidate duplicate windows, one message per shard group."""
        block = _sort_block(block)
        starts, hashes, bounds = self._windows(block)
        is_repeated = _is_repeated_in_sketch(
            self._cells(hashes).ravel(), answers, self.group * self.shard_cells
        )
        is_candidate = is_repeated.reshape(SKETCH_ROWS, -1).all(axis=0)
        starts = starts[is_candidate]
        hashes = hashes[is_candidate]
        fingerprints = self._fingerprints(block, starts, bounds)
        block_doc_ids = pc.fill_null(block["doc_id"], np.iinfo(np.int64).max).to_numpy()
        doc_ids = block_doc_ids[np.searchsorted(bounds, starts, side="right") - 1]
        shard_groups = self._shard_of(hashes) // self.group
        return _build_candidate_messages(
            block["block"][0].as_py(), shard_groups, fingerprints, doc_ids, starts
        )

    def relay_suspects(self, suspects: pa.Table) -> pa.Table:
        """Partition several blocks' candidates across their group's shards, replacing start offsets with ranks by ``doc_id``."""
        fingerprints, doc_ids = _unpack_candidates(suspects)
        order = np.argsort(doc_ids, kind="stable")
        fingerprints = fingerprints[order]
        doc_ids = doc_ids[order]
        ranks = np.arange(len(order))
        shards = suspects["shard"][0].as_py() * self.group + (
            fingerprints["low"] % self.group
        ).astype(np.int64)
        return _build_candidate_messages(
            suspects["relay"][0].as_py(), shards, fingerprints, doc_ids, ranks
        )

    def remove(self, block: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Remove the duplicate windows from the block's texts."""
        block = _sort_block(block)
        words = find_words(block["text"])
        window_ends = np.zeros(len(words.starts), np.int64)
        for starts in map(ragged.unpack_rising, to_python_list(duplicates["body"])):
            window_ends[starts] = starts + self.window_words
        is_removed = np.maximum.accumulate(window_ends) > np.arange(len(window_ends))

        span_starts, span_ends = ragged.find_true_runs(is_removed, words.bounds)
        span_bounds = np.searchsorted(span_starts, words.bounds)
        doc_offsets = np.repeat(words.bounds[:-1], np.diff(span_bounds))
        spans = pa.StructArray.from_arrays(
            [span_starts - doc_offsets, span_ends - doc_offsets],
            fields=list(_SPAN_TYPE),
        )
        counts = np.diff(words.bounds), ragged.sums(is_removed, words.bounds)
        columns = [
            block["doc_id"],
            *counts,
            ragged.to_list_array(spans, span_bounds),
            words.joined(~is_removed),
        ]
        return pa.table(columns, schema=_RESULT_SCHEMA)

    def _windows(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset and hash of each window, and the word offsets of the texts."""
        hashes, word_counts = [], []
        for rows in text_chunk_slices(block["text"]):
            words = find_words(block["text"][rows])
            starts = window_starts(words.bounds, self.window_words)
            hashes.append(window_hashes(words.hashes(), starts, self.window_words))
            word_counts.append(np.diff(words.bounds))
        bounds = ragged.sizes_to_offsets(np.concatenate(word_counts))
        return window_starts(bounds, self.window_words), np.concatenate(hashes), bounds

    def _fingerprints(
        self, block: pa.Table, starts: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        digests = []
        for rows in text_chunk_slices(block["text"]):
            chunk_starts = (
                starts[slice(*np.searchsorted(starts, bounds[[rows.start, rows.stop]]))]
                - bounds[rows.start]
            )
            digests.append(
                find_words(block["text"][rows]).window_digests(
                    chunk_starts, self.window_words
                )
            )
        return np.frombuffer(b"".join(digests), _FINGERPRINT_DTYPE)

    def _shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.shards >> 32).view(np.int64)

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        """Return each window's counter index in every sketch row. All of a window's counters belong to its shard."""
        first_row = self._shard_of(hashes) * SKETCH_ROWS
        columns = (
            (mix64(hashes + HASH_MULTIPLIERS[row]) >> 32) * self.width >> 32
            for row in range(SKETCH_ROWS)
        )
        return np.stack(
            [
                (first_row + row) * self.width + column.view(np.int64)
                for row, column in enumerate(columns)
            ]
        )

    def _relayed_cells(
        self, sketches: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each entry's counter index, whether its count exceeds 1, and the split points between blocks."""
        parts = [
            ragged.unpack_rising(body) for body in to_python_list(sketches["body"])
        ]
        entries = np.concatenate(parts)
        first_cell = sketches["shard"][0].as_py() * self.group * self.shard_cells
        return (
            first_cell + (entries >> 1),
            entries & 1 == 1,
            np.cumsum([len(part) for part in parts])[:-1],
        )


def _build_sparse_sketch(
    sender: int, cells: np.ndarray, cells_per_shard: int
) -> pa.Table:
    """Build one message per shard, encoding each distinct cell as twice its local index, plus 1 if it is repeated."""
    cells = np.sort(cells, axis=None)
    run_starts = np.flatnonzero(ragged.is_group_start(cells))
    shards, counters = np.divmod(cells[run_starts], cells_per_shard)
    entries = 2 * counters + (np.diff(run_starts, append=len(cells)) > 1)
    parts = ragged.groups(shards)
    return _table(
        _MESSAGE_SCHEMA,
        ((sender, shard, ragged.pack_rising(entries[part])) for shard, part in parts),
    )


def _is_repeated_in_sketch(
    cells: np.ndarray, answers: pa.Table, cells_per_shard: int
) -> np.ndarray:
    """Return whether each cell reached two in the merged sketch, given the responses to ``_build_sparse_sketch`` messages."""
    order = np.argsort(cells)
    cells = cells[order]
    is_first = ragged.is_group_start(cells)
    entry_flags = np.zeros(np.count_nonzero(is_first), bool)
    bitmaps = dict(
        zip(to_python_list(answers["shard"]), to_python_list(answers["body"]))
    )
    for shard, part in ragged.groups(cells[is_first] // cells_per_shard):
        entry_flags[part] = np.unpackbits(
            np.frombuffer(bitmaps[shard], np.uint8), count=part.stop - part.start
        )
    cell_flags = np.empty(len(cells), bool)
    cell_flags[order] = entry_flags[np.cumsum(is_first) - 1]
    return cell_flags


def _build_candidate_messages(
    sender: int,
    shards: np.ndarray,
    fingerprints: np.ndarray,
    doc_ids: np.ndarray,
    starts: np.ndarray,
) -> pa.Table:
    """Build one message per shard from windows in ascending order. For later duplicates, only the start offset is sent."""
    is_duplicate = _is_later_duplicate(fingerprints, starts)
    shard_order = np.argsort(shards, kind="stable")
    messages = []
    for shard, part in ragged.groups(shards[shard_order]):
        windows = shard_order[part]
        first = windows[~is_duplicate[windows]]
        later = windows[is_duplicate[windows]]
        packed = map(ragged.pack_rising, (doc_ids[first], starts[first], starts[later]))
        messages.append((sender, shard, fingerprints[first].tobytes(), *packed))
    return _table(_CANDIDATE_SCHEMA, messages)


def _unpack_candidates(suspects: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    fingerprints = np.frombuffer(
        b"".join(to_python_list(suspects["fingerprints"])), _FINGERPRINT_DTYPE
    )
    return fingerprints, np.concatenate(
        [ragged.unpack_rising(packed) for packed in to_python_list(suspects["doc_ids"])]
    )


def _find_repeats(suspects: pa.Table) -> pa.Table:
    """Group one shard's candidates by fingerprint and return the start offsets of each sender's duplicate windows."""
    return _build_repeat_responses(
        suspects, _is_later_duplicate(*_unpack_candidates(suspects))
    )


def _relay_repeats(suspects: pa.Table, answers: pa.Table) -> pa.Table:
    """Convert the duplicate ranks reported by the shards into per-block responses, as ``_find_repeats`` returns."""
    order = np.argsort(_unpack_candidates(suspects)[1], kind="stable")
    is_duplicate = np.zeros(len(order), bool)
    for ranks in map(ragged.unpack_rising, to_python_list(answers["body"])):
        is_duplicate[order[ranks]] = True
    return _build_repeat_responses(suspects, is_duplicate)


def _build_repeat_responses(suspects: pa.Table, is_duplicate: np.ndarray) -> pa.Table:
    starts, later_starts = (
        list(map(ragged.unpack_rising, to_python_list(suspects[name])))
        for name in ("starts", "later_starts")
    )
    masks = np.split(is_duplicate, np.cumsum([len(part) for part in starts])[:-1])
    duplicate_starts = (
        np.append(first[mask], later)
        for first, mask, later in zip(starts, masks, later_starts)
    )
    return _build_responses(
        suspects, (ragged.pack_rising(np.sort(part)) for part in duplicate_starts)
    )


def _is_later_duplicate(fingerprints: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return a mask of the entries that share a fingerprint with a lower-ranked entry."""
    order = np.lexsort((ranks, fingerprints["low"], fingerprints["high"]))
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ~ragged.is_group_start(
        fingerprints["high"][order], fingerprints["low"][order]
    )
    return is_duplicate


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block so that word offsets are identical across passes and retries, regardless of input row order."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _build_responses(messages: pa.Table, bodies: Iterable[bytes]) -> pa.Table:
    return messages.select(list(_ROUTING_FIELDS)).append_column(
        "body", pa.array(bodies, pa.binary())
    )


def _table(schema: pa.Schema, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
