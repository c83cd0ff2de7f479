"""Detect exact and edited copies of benchmark items in training documents with seed-and-extend alignment.

1. Each item's rare word n-grams are used as seeds. So are its rare word pairs with at most one word between them
   (skip-grams), which survive edits dense enough to break every n-gram.
2. A single corpus scan extracts candidate passages by probing a bounded-size Bloom filter of the seeds. Only those
   passages are shuffled, in short chunks. A join on the seed matches them to items, and hits near the same diagonal
   fetch only the surrounding chunks, so the cost stays linear in page length even if a page contains a whole benchmark.
3. Word-level Smith-Waterman alignment scores each pair, tolerating substitutions, insertions and deletions.

Matching ignores case and punctuation, and in scripts without spaces each character counts as a word. Rarity is
measured within the benchmark, so frequently copied items are still detected, and a document's result does not depend
on other documents.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    lag,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from recordloom.llm import ragged
from recordloom.llm.words import (
    HASH_MULTIPLIERS,
    WHITE_SPACE,
    WordSpans,
    find_words,
    split_batches,
    mix64,
    window_starts,
)
from recordloom.plans.joins import attach, lookup
from recordloom.plans.lineage import materialize

MATCH, MISMATCH, GAP = 2, -1, -1

# Punctuation and whitespace from Latin-1, the General Punctuation block, and CJK text.
_WIDE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}]"
_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
# Evidence weights per hit. A region is aligned once it contains a whole short item, two n-grams, or three pairs.
_ENOUGH, _NGRAM, _PAIR = 6, 3, 2
_MIN_SEEDS = 4
_CHUNK_WORDS = 128
_MIN_COMMON_COUNT = 10
_MAX_FILTER_CELLS = 1 << 22
_BLOOM_SHIFTS = (40, 46, 52)
_ALIGNMENT_BATCH_CELLS = 1 << 16


@dataclass(frozen=True)
class ContaminationConfig:
    """Seed selection settings and alignment score thresholds.

    An n-gram of ``seed_words`` words is rare unless it occurs in more than ``max_items_per_seed`` items, or each of
    its words makes up more than ``common_word_share`` of the benchmark. Every item always keeps its four rarest
    n-grams. A pair is rare if neither word is that common and it occurs in at most ``max_items_per_pair`` items; 0
    disables pairs, which dominate the cost for very large benchmarks. An item no longer than one n-gram is its own
    seed, unless its words total fewer than ``min_item_bytes`` bytes, since such short text would match by chance.

    Alignment extends ``reach`` words beyond each hit. A match must reach ``min_similarity`` of the item's maximum
    score. That threshold is at least ``min_words`` matching words (or the whole item, if shorter) and at most
    ``sure_words``, so a long quotation from a longer item still counts.
    """

    seed_words: int = 3
    max_items_per_seed: int = 16
    common_word_share: float = 0.002
    reach: int = 24
    min_similarity: float = 0.5
    min_words: int = 8
    sure_words: int = 13
    max_items_per_pair: int = 4
    min_item_bytes: int = 10


class _SeedPattern(NamedTuple):
    """The relative word offsets that form a seed. Seeds with equal ``evidence`` match regardless of their gaps."""

    offsets: Sequence[int]
    evidence: int

    def seeds(self, hashes: np.ndarray) -> np.ndarray:
        """Return the seed hash at every position, including seeds that cross into the next text."""
        count = max(len(hashes) - self.offsets[-1], 0)
        words = (
            hashes.view(np.uint64)[offset : offset + count] for offset in self.offsets
        )
        return mix64(
            reduce(lambda seed, word: seed * HASH_MULTIPLIERS[0] + word, words)
            + self.evidence
        ).view(np.int64)


def find_contaminated_pairs(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per matching document and item: ``doc_id``, ``item_id``, ``score`` and ``similarity``.

    ``benchmark`` has ``item_id`` and ``text``. Items with identical text are reported under their smallest id. Null
    and empty texts never match. Rows with the same id, or a null id, are reported as one document. Texts are searched
    without truncation, other columns are ignored, and the result is empty if either input is empty.
    """
    distinct_items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    words = _hash_item_words(col("text"), rules).alias("words")
    items = materialize(
        distinct_items.select(xxhash64("text").alias("item"), "item_id", words)
    )
    seeds = materialize(_extract_seeds(items, rules))
    chunks = materialize(_extract_passage_chunks(docs, seeds, rules))

    size = col("size")
    pairs = lookup(_stretches(chunks, seeds, rules), items, "item", "inner")
    scored = pairs.withColumn("size", F.size("words")).withColumn(
        "score", _score_alignment(col("words"), col("stretch"))
    )
    best_scores = scored.groupBy("doc_id", "item", "item_id", "size").agg(
        F.max("score").alias("score")
    )

    required_words = least(rules.min_similarity * size, lit(rules.sure_words))
    matches = best_scores.filter(
        col("score")
        >= MATCH * greatest(required_words, least(size, lit(rules.min_words)))
    )
    return matches.select(
        "doc_id",
        "item_id",
        "score",
        (col("score") / (MATCH * size)).alias("similarity"),
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each row's ``contaminated`` flag, its number of matches (``n_items``), and the most similar item.

    Similarity ties are broken by the smallest item id.
    """
    closest = F.min(
        struct((-col("similarity")).alias("rank"), "item_id", "similarity")
    ).alias("closest")
    matches = (
        find_contaminated_pairs(docs, benchmark, rules)
        .groupBy(_document())
        .agg(F.count("*").alias("n_items"), closest)
    )
    joined = (
        docs.select("doc_id", _document())
        .join(matches, "document", "left")
        .fillna(0, "n_items")
    )
    is_contaminated = (col("n_items") > 0).alias("contaminated")
    return joined.select(
        "doc_id", is_contaminated, "n_items", "closest.item_id", "closest.similarity"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows of ``docs`` that match no benchmark item, preserving all columns."""
    contaminated_ids = find_contaminated_pairs(docs, benchmark, rules).select(
        _document()
    )
    return attach(
        docs.select(_document(), struct("*").alias("row")),
        contaminated_ids,
        "document",
        "anti",
    ).select("row.*")


def local_alignment_scores(
    items: np.ndarray,
    item_sizes: np.ndarray,
    passages: np.ndarray,
    passage_sizes: np.ndarray,
) -> np.ndarray:
    """Compute the Smith-Waterman score of each item (an integer sequence) against its non-empty passage.

    The scoring matrices of all pairs are computed together, one row at a time. With a linear gap penalty, a cell's
    dependency on its left neighbour reduces to a cumulative maximum after adding a linear ramp. An extra offset in
    the ramp at each passage boundary stops scores from carrying over between passages.
    """
    order = np.argsort(-item_sizes, kind="stable")
    item_starts = ragged.sizes_to_offsets(item_sizes)[order]
    heights = item_sizes[order]
    widths = passage_sizes[order]
    words = passages[
        ragged.concat_ranges(ragged.sizes_to_offsets(passage_sizes)[order], widths)
    ]
    bounds = ragged.sizes_to_offsets(widths)
    ramp = -GAP * np.arange(len(words)) + MATCH * heights[0] * ragged.segment_ids(
        widths
    )
    prev_row = np.zeros(len(words), np.int64)
    best_scores = np.zeros(len(words), np.int64)
    for row in range(heights[0]):
        n_active = np.count_nonzero(heights > row)
        cells = slice(bounds[n_active])
        diagonal = np.roll(prev_row[cells], 1)
        diagonal[bounds[:n_active]] = 0
        is_match = words[cells] == np.repeat(
            items[item_starts[:n_active] + row], widths[:n_active]
        )
        partial_scores = np.maximum(
            np.maximum(
                diagonal + np.where(is_match, MATCH, MISMATCH), prev_row[cells] + GAP
            ),
            0,
        )
        prev_row = np.maximum.accumulate(partial_scores + ramp[cells]) - ramp[cells]
        np.maximum(best_scores[cells], prev_row, out=best_scores[cells])
    return np.maximum.reduceat(best_scores, bounds[:-1])[np.argsort(order)]


def _document() -> Column:
    """Wrap ``doc_id`` in a struct to get a null-safe join key."""
    return struct("doc_id").alias("document")


def _tokenize_words(texts: pa.Array) -> WordSpans:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), f"{_WIDE_PUNCTUATION}|({_UNSPACED_SCRIPTS})", r" \1 "
    )
    return find_words(normalized, _SEPARATORS)


def _hash_item_words(item: Column, rules: ContaminationConfig) -> Column:
    @arrow_udf("array<bigint>")
    def word_hashes(texts: pa.Array) -> pa.Array:
        words = _tokenize_words(texts)
        sizes = np.diff(words.bounds)
        n_bytes = ragged.sums(words.ends - words.starts, words.bounds)
        is_long_enough = (sizes > rules.seed_words) | (n_bytes >= rules.min_item_bytes)
        hashes = words.hashes().view(np.int64)[np.repeat(is_long_enough, sizes)]
        return ragged.to_list_array(
            hashes, ragged.sizes_to_offsets(sizes * is_long_enough)
        )

    return word_hashes(item)


def _build_seed_patterns(
    rules: ContaminationConfig, short_item_sizes: Sequence[int]
) -> list[_SeedPattern]:
    pair_patterns = [
        _SeedPattern((0, gap), _PAIR) for gap in (1, 2) if rules.max_items_per_pair
    ]
    return [
        _SeedPattern(range(rules.seed_words), _NGRAM),
        *pair_patterns,
        *(_SeedPattern(range(size), _ENOUGH) for size in short_item_sizes),
    ]


def _stretches(
    chunks: DataFrame, seeds: DataFrame, rules: ContaminationConfig
) -> DataFrame:
    """Return the words around each diagonal band of an item's hits that meets the evidence threshold.

    Separate copies of an item fall into separate bands.
    """
    hits = lookup(chunks.select("passage", inline("hits")), seeds, "seed", "inner")
    diagonals = hits.groupBy(
        "passage", "item", "size", expr("at - position AS shift")
    ).agg(F.sum("evidence"))
    shift_window = Window.partitionBy("passage", "item").orderBy("shift")
    band = count_if(col("shift") - lag("shift").over(shift_window) > rules.reach).over(
        shift_window
    )
    key_cols = ["passage", "item", "band"]
    bands = (
        diagonals.withColumn("band", band)
        .groupBy(*key_cols)
        .agg(
            greatest(F.min("shift") - rules.reach, lit(0)).alias("start"),
            (F.max(expr("shift + size")) + rules.reach).alias("end"),
            F.sum("sum(evidence)").alias("evidence"),
        )
    )
    first_chunk, last_chunk = (
        floor(col(name) / _CHUNK_WORDS) for name in ("start", "end")
    )
    required_chunks = bands.filter(col("evidence") >= _ENOUGH).withColumn(
        "chunk", explode(sequence(first_chunk, last_chunk))
    )
    words = flatten(
        sort_array(collect_list(struct("chunk", "chunk_words")))["chunk_words"]
    )
    region_words = F.slice(
        words, col("start") % _CHUNK_WORDS + 1, col("end") - col("start")
    ).alias("stretch")
    return (
        required_chunks.join(chunks, ["passage", "chunk"])
        .groupBy(*key_cols, "doc_id", "start", "end")
        .agg(region_words)
    )


def _score_alignment(item: Column, passage: Column) -> Column:
    @arrow_udf("bigint")
    def alignment_score(items: pa.Array, passages: pa.Array) -> pa.Array:
        scores = np.zeros(len(items), np.int64)
        for rows in ragged.chunk_slices(
            pc.list_value_length(passages).to_numpy(), _ALIGNMENT_BATCH_CELLS
        ):
            scores[rows] = local_alignment_scores(
                *ragged.from_list_array(items[rows]),
                *ragged.from_list_array(passages[rows]),
            )
        return pa.array(scores)

    return alignment_score(item, passage)


def _extract_seeds(items: DataFrame, rules: ContaminationConfig) -> DataFrame:
    """Return each item's seeds with the position of their first occurrence.

    Fewer than ``1 / common_word_share`` words are collected to the driver.
    """
    words = items.select(explode("words").alias("word"))
    common_threshold = max(_MIN_COMMON_COUNT, rules.common_word_share * words.count())
    common_words = (
        words.groupBy("word")
        .count()
        .filter(col("count") > common_threshold)
        .toArrow()["word"]
        .to_numpy()
    )

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, sizes = ragged.from_list_array(batch["words"])
            bounds, is_rare = ragged.sizes_to_offsets(sizes), ~np.isin(
                hashes, common_words
            )
            for pattern in _build_seed_patterns(rules, range(1, rules.seed_words + 1)):
                starts = window_starts(bounds, pattern.offsets[-1] + 1)
                item_idx = ragged.segment_ids(sizes)[starts]
                size_and_position = sizes[item_idx].astype(np.int32), (
                    starts - bounds[item_idx]
                ).astype(np.int32)
                pattern_columns = [
                    np.full(len(starts), value)
                    for value in (pattern.evidence, len(pattern.offsets))
                ]
                rare_words = np.sum(
                    [is_rare[starts + offset] for offset in pattern.offsets], axis=0
                )
                columns = [
                    pattern.seeds(hashes)[starts],
                    batch["item"].take(item_idx),
                    *pattern_columns,
                    rare_words,
                    *size_and_position,
                ]
                yield pa.record_batch(columns, [*key_cols, "size", "position"])

    key_cols = ["seed", "item", "evidence", "words", "rare_words"]
    evidence = col("evidence")
    candidates = items.select("item", "words").mapInArrow(
        generate_candidates, " bigint, ".join([*key_cols, "size int, position int"])
    )
    is_eligible = when(evidence == _ENOUGH, expr("words = size")).when(
        evidence == _PAIR, expr("rare_words = 2")
    )
    candidates = (
        candidates.filter(is_eligible.otherwise(True))
        .groupBy(*key_cols, "size")
        .agg(F.min("position").alias("position"))
    )

    with_counts = lookup(
        candidates, candidates.groupBy("seed").agg(F.count("*").alias("items")), "seed"
    )
    is_all_common = col("rare_words") == 0
    rank = row_number().over(
        Window.partitionBy("item", "evidence").orderBy(
            "items", is_all_common, "position"
        )
    )
    max_items = when(evidence == _PAIR, rules.max_items_per_pair).otherwise(
        rules.max_items_per_seed
    )
    is_selected = ~is_all_common & (col("items") <= max_items) | (evidence != _PAIR) & (
        col("rank") <= _MIN_SEEDS
    )
    return (
        with_counts.withColumn("rank", rank)
        .filter(is_selected)
        .select("seed", "item", "evidence", "size", "position")
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter in which each seed sets three bits of one 64-bit cell.

    If the filter saturates at its maximum size, more false-positive passages reach the join.
    """
    cells = np.zeros(
        min(1 << (2 * seeds.count()).bit_length(), _MAX_FILTER_CELLS), np.int64
    )
    bits = (
        expr(f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))")
        for shift in _BLOOM_SHIFTS
    )
    mask = bit_or(reduce(lambda left, right: left.bitwiseOR(right), bits)).alias("mask")
    cell_masks = (
        seeds.groupBy(col("seed").bitwiseAND(len(cells) - 1).alias("cell"))
        .agg(mask)
        .toArrow()
    )
    cells[cell_masks["cell"].to_numpy()] = cell_masks["mask"].to_numpy()
    return cells


def _extract_passage_chunks(
    docs: DataFrame, seeds: DataFrame, rules: ContaminationConfig
) -> DataFrame:
    """Extract the passage around each cluster of Bloom filter hits as chunks, with each hit's offset in the passage."""
    bloom_filter = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(seeds))
    short_item_sizes = (
        seeds.filter(col("evidence") == _ENOUGH).select("size").distinct().collect()
    )
    patterns = _build_seed_patterns(rules, [size for (size,) in short_item_sizes])

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_passage_id = TaskContext.get().partitionId() << 32
        for batch in split_batches(batches):
            words = _tokenize_words(batch["text"])
            hashes = words.hashes().view(np.int64)
            hits = np.hstack(
                [
                    _probe_bloom_filter(
                        pattern, hashes, words.bounds, bloom_filter.value
                    )
                    for pattern in patterns
                ]
            )
            starts, text_idx, hit_seeds, evidence = hits[:, np.argsort(hits[0])]

            first_hits = np.flatnonzero(
                ragged.is_group_start(text_idx)
                | (np.diff(starts, prepend=0) > rules.reach)
            )
            meets_threshold = (
                ragged.sums(evidence, np.append(first_hits, len(starts))) >= _ENOUGH
            )
            first_hits, hit_counts = (
                first_hits[meets_threshold],
                np.diff(first_hits, append=len(starts))[meets_threshold],
            )
            text_idx = text_idx[first_hits]
            last_hits = first_hits + hit_counts - 1
            low = np.maximum(starts[first_hits] - rules.reach, words.bounds[text_idx])
            high = np.minimum(
                starts[last_hits] + rules.seed_words + rules.reach,
                words.bounds[text_idx + 1],
            )

            chunk_counts = -((low - high) // _CHUNK_WORDS)
            hit_idx = ragged.concat_ranges(first_hits, hit_counts)
            passage = ragged.segment_ids(chunk_counts)
            chunk = ragged.concat_ranges(0, chunk_counts)
            lengths = np.minimum(
                (high - low)[passage] - chunk * _CHUNK_WORDS, _CHUNK_WORDS
            )
            hit_offsets = (starts[hit_idx] - np.repeat(low, hit_counts)).astype(
                np.int32
            )
            hit_chunk_idx = (
                np.repeat(ragged.sizes_to_offsets(chunk_counts)[:-1], hit_counts)
                + hit_offsets // _CHUNK_WORDS
            )
            hit_structs = pa.StructArray.from_arrays(
                [hit_seeds[hit_idx], hit_offsets], ["seed", "at"]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_idx[passage]),
                    "passage": next_passage_id + passage,
                    "chunk": chunk,
                    "chunk_words": ragged.to_list_array(
                        hashes[ragged.concat_ranges(low, high - low)],
                        ragged.sizes_to_offsets(lengths),
                    ),
                    "hits": ragged.to_list_array(
                        hit_structs,
                        np.searchsorted(hit_chunk_idx, np.arange(len(chunk) + 1)),
                    ),
                }
            )
            next_passage_id += len(first_hits)

    key_schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, passage bigint, chunk bigint"
    content_schema = (
        "chunk_words array<bigint>, hits array<struct<seed: bigint, at: int>>"
    )
    return docs.select("doc_id", "text").mapInArrow(
        extract_chunks, f"{key_schema}, {content_schema}"
    )


def _probe_bloom_filter(
    pattern: _SeedPattern,
    hashes: np.ndarray,
    bounds: np.ndarray,
    bloom_filter: np.ndarray,
) -> np.ndarray:
    """Return the pattern's Bloom filter hits as a four-row array: position, text index, seed and evidence."""
    seeds = pattern.seeds(hashes)
    cells = bloom_filter[seeds & (len(bloom_filter) - 1)]
    starts = np.flatnonzero(
        reduce(
            np.bitwise_and, (cells >> (seeds >> shift & 63) for shift in _BLOOM_SHIFTS)
        )
        & 1
    )
    text_idx = np.searchsorted(bounds, starts, side="right") - 1
    hits = np.stack(
        [starts, text_idx, seeds[starts], np.full(len(starts), pattern.evidence)]
    )
    return hits[:, starts + pattern.offsets[-1] < bounds[text_idx + 1]]
