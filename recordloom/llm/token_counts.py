"""Exact token counts for byte-level BPE vocabularies, by rank-synchronous merging of ragged arrays.

The tokenizer's own normalizer and pre-tokenizer cut out the pre-tokens. A whole batch of them is then held as one
flat array of symbols. In each round every pre-token merges its lowest-ranked pair, all at the same time, and those
with no pair left drop out with their number of symbols.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from recordloom.functions.arrow_rows import to_python_list
from recordloom.llm import ragged
from recordloom.llm.pieces import CHUNK_BYTES, broadcast_tokenizer
from recordloom.llm.words import text_chunk_slices

_NO_MERGE = np.iinfo(np.int32).max


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag for each row of ``docs``.

    Null text is treated as empty. Null ids and duplicate rows are counted like any other row, and other columns are
    ignored. Texts are never truncated, empty input returns no rows, and no shuffle is required.
    """
    text = coalesce("text", lit(""))
    n_tokens = token_count(docs.sparkSession, text, tokenizer_path)
    counts_df = docs.select(
        "doc_id",
        octet_length(text).cast("bigint").alias("n_bytes"),
        n_tokens.alias("n_tokens"),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def token_count(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Return a column with the token count of ``text``. Each special token in the text counts as one token."""
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    merge_table_bc = spark.sparkContext.broadcast(
        vars(MergeTable.of(tokenizer.library))
    )

    @arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merge_table = MergeTable(**merge_table_bc.value)
        for texts in batches:
            counts = np.zeros(len(texts), np.int64)
            for chunk in text_chunk_slices(texts, CHUNK_BYTES):
                pieces, offsets = tokenizer.cutter.cut(texts[chunk])
                piece_counts = tokenizer.remembered(
                    pieces,
                    lambda misses: _count(misses, tokenizer.library, merge_table),
                )
                counts[chunk] = ragged.sums(piece_counts.values.to_numpy(), offsets)
            yield pa.array(counts)

    return count(text)


@dataclass(frozen=True)
class MergeTable:
    """A BPE vocabulary stored as lookup arrays.

    ``letters`` maps a character to its token id inside a pre-token (row 0) and at its end (row 1). ``pairs`` holds the
    sorted mergeable id pairs, ``ranks`` holds their merge ranks, and ``products`` maps a rank to the merged token id.
    """

    letters: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    products: np.ndarray

    @staticmethod
    def of(tokenizer: Tokenizer) -> "MergeTable":
        """Build the table from a tokenizer, raising ``ValueError`` if this algorithm would miscount its tokens."""
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        if model["type"] != "BPE" or "ByteLevel" not in json.dumps(
            config["pre_tokenizer"]
        ):
            raise ValueError("only byte-level BPE tokenizers are supported")
        unsupported = [
            name
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
            if model.get(name)
        ]
        flags = [
            "single_word",
            "lstrip",
            "rstrip",
            *(["normalized"] if config["normalizer"] else []),
        ]
        unsupported += [
            flag
            for flag in flags
            if any(token[flag] for token in config["added_tokens"])
        ]
        if unsupported:
            raise ValueError(
                f"tokenizers with {', '.join(unsupported)} are not supported"
            )

        vocab = model["vocab"]
        alphabet = ByteLevel.alphabet()
        char_ids = np.zeros((2, ord(max(alphabet)) + 1), np.int64)
        for char in alphabet:
            char_ids[:, ord(char)] = (
                vocab[char],
                vocab[char + (model["end_of_word_suffix"] or "")],
            )
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]], np.int64
        ).reshape(-1, 3)
        left, right, merged_ids = merges.T
        rank_by_id = np.full(max(vocab.values()) + 1, -1)
        rank_by_id[merged_ids] = ranks = np.arange(len(merges))
        if (np.maximum(rank_by_id[left], rank_by_id[right]) > ranks).any():
            raise ValueError("a merge ranks before a merge that makes one of its parts")
        order = np.argsort(pairs := left << 32 | right)
        sorted_pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        return MergeTable(
            char_ids,
            sorted_pairs,
            np.append(order, _NO_MERGE).astype(np.int32),
            merged_ids,
        )

    def surviving_symbols(self, pre_tokens: list[str]) -> np.ndarray:
        """Return the number of symbols in each pre-token after applying all merges."""
        sizes = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        last_positions = np.cumsum(sizes) - 1
        symbols = self.letters[0][code_points]
        symbols[last_positions] = self.letters[1][code_points[last_positions]]
        ranks = self._ranks_at(symbols, np.arange(len(symbols)))
        ranks[last_positions] = _NO_MERGE

        counts = sizes.copy()
        active = np.arange(len(sizes))
        while len(active):
            starts = np.cumsum(sizes) - sizes
            min_ranks = np.minimum.reduceat(ranks, starts)
            target_ranks = np.repeat(min_ranks, sizes)
            keep_mask = target_ranks != _NO_MERGE
            merge_positions = _select_non_overlapping_merges(
                np.flatnonzero(keep_mask & (ranks == target_ranks))
            )
            symbols[merge_positions] = self.products[ranks[merge_positions]]
            keep_mask[merge_positions + 1] = False
            is_merged = np.zeros(len(symbols), bool)
            is_merged[merge_positions] = True

            is_active = min_ranks != _NO_MERGE
            sizes = (
                sizes
                - np.diff(
                    np.searchsorted(merge_positions, starts),
                    append=len(merge_positions),
                )
            )[is_active]
            active = active[is_active]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            counts[active] = sizes
            new_positions = np.flatnonzero(is_merged[keep_mask])
            for stale_positions in (new_positions, np.maximum(new_positions - 1, 0)):
                ranks[stale_positions] = self._ranks_at(symbols, stale_positions)
            ranks[np.cumsum(sizes) - 1] = _NO_MERGE
        return counts

    def _ranks_at(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        pairs = symbols[positions] << 32 | symbols.take(positions + 1, mode="clip")
        indices = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[indices] == pairs, self.ranks[indices], _NO_MERGE)


def _select_non_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Select every other position in each run of overlapping pairs (as in ``aaa``), starting from the left."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_start) % 2 == 0]


def _count(
    pieces: pa.Array, tokenizer: Tokenizer, merge_table: MergeTable
) -> pa.ListArray:
    """Return the token count of each piece as a single-element list."""
    special_tokens = sorted(
        (token.content for token in tokenizer.get_added_tokens_decoder().values()),
        key=len,
        reverse=True,
    )
    split_on_special_tokens = re.compile(
        "|".join(map(re.escape, special_tokens)) or "(?!)"
    ).split
    normalize = (
        tokenizer.normalizer.normalize_str if tokenizer.normalizer is not None else str
    )
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str

    pre_tokens, offsets, special_counts = [], [0], []
    for piece in to_python_list(pieces):
        parts = split_on_special_tokens(piece)
        pre_tokens += [
            pre_token
            for part in parts
            for pre_token, _ in pre_tokenize(normalize(part))
        ]
        offsets.append(len(pre_tokens))
        special_counts.append(len(parts) - 1)
    counts = ragged.sums(merge_table.surviving_symbols(pre_tokens), np.array(offsets))
    return ragged.to_list_array(
        (counts + special_counts).astype(np.uint32), np.arange(len(offsets))
    )
