"""Rule-based quality filtering: per-document metrics and removal of boilerplate lines repeated within a host.

Uses only built-in Spark functions. Line counting shuffles one hash per line rather than the line itself, and
document text is shuffled only if the caller selects the cleaned text.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    flatten,
    get,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from recordloom.functions.rules import let
from recordloom.llm.words import WORD_PATTERN
from recordloom.plans.joins import lookup
from recordloom.plans.lineage import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3

_POSITION_BITS = 32


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the base quality checks, boilerplate detection, and the text left after boilerplate removal.

    A line is boilerplate for a host if it appears in more than ``max_line_docs`` of the host's documents and in more
    than ``max_line_share`` of them. The share threshold prevents short, common lines from being flagged on large hosts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_docs: int = 10
    max_line_share: float = 0.001
    min_words_left: int = 20
    min_percent_left: int = 30


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return quality metrics, filter flags and boilerplate-free ``clean_text`` for each row of ``docs``.

    ``base_failed`` flags texts that are too short or repetitive, ``depleted`` flags those with too little left after
    boilerplate removal, and ``kept`` flags the rest. Line comparison ignores case, whitespace and numeric values.

    Null text is treated as empty and fails. Null hosts are grouped as one host. Duplicate rows count as one document,
    but each appears in the output; rows with the same or a null id but different text are distinct documents. Texts
    are never truncated, other columns are ignored, and empty input produces empty output.
    """
    keyed_df = docs.select(
        "doc_id", xxhash64(host).alias("host"), coalesce("text", lit("")).alias("text")
    )
    keyed_df = keyed_df.withColumn(
        "document", struct("doc_id", xxhash64("host", "text").alias("content"))
    )
    text, words = col("text"), col("words")
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": octet_length(text)
        - octet_length(regexp_replace(text, f"{SYMBOL_PATTERN}+", "")),
        "n_dup_lines": let(
            lines_with_words, lambda lines: size(lines) - size(array_distinct(lines))
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    metrics_df = keyed_df.withColumn("words", _extract_words(text))
    metrics_df = metrics_df.withColumns(
        {name: metric.cast("bigint") for name, metric in metrics.items()}
    )
    joined_df = metrics_df.join(
        _find_boilerplate_lines(keyed_df, limits), "document", "left"
    ).fillna(0, "n_removed_words")

    n_words = col("n_words")
    n_left = n_words - col("n_removed_words")
    base_failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    depleted = (n_left < n_words) & (
        (n_left < limits.min_words_left)
        | (100 * n_left < limits.min_percent_left * n_words)
    )
    removed_indices = coalesce("removed", array())
    return joined_df.select(
        "doc_id",
        *metrics,
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        depleted.alias("depleted"),
        size(removed_indices).cast("bigint").alias("n_removed_lines"),
        col("n_removed_words").cast("bigint"),
        let(
            split(text, "\n"), lambda lines: _remove_lines(lines, removed_indices)
        ).alias("clean_text"),
    )


def _find_boilerplate_lines(df: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the boilerplate line indices and their total word count for each document that has boilerplate."""
    lines_df = df.select(
        "document", "host", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines_df = lines_df.withColumn(
        "words", _extract_words(regexp_replace(lower("line"), "[0-9]+", "0"))
    )
    line_cols = xxhash64("host", "words").alias("line"), size("words").alias("n_words")
    lines_df = materialize(
        lines_df.select("document", "host", "line_no", *line_cols)
    ).filter("n_words > 0")

    doc_count = count_distinct(xxhash64("document"))
    host_counts_df = lines_df.groupBy("host").agg(doc_count.alias("host_docs"))
    repeated_df = (
        lines_df.groupBy("host", "line")
        .agg(doc_count.alias("docs"))
        .filter(col("docs") > limits.max_line_docs)
    )
    frequent_df = lookup(repeated_df, host_counts_df, "host").filter(
        col("docs") > limits.max_line_share * col("host_docs")
    )
    by_document = lookup(
        lines_df, materialize(frequent_df.select("line")), "line", "semi"
    ).groupBy("document")
    boilerplate_df = by_document.agg(
        collect_set(struct("line_no", "n_words")).alias("lines")
    )
    return boilerplate_df.select(
        "document",
        col("lines.line_no").alias("removed"),
        aggregate("lines.n_words", lit(0), lambda total, count: total + count).alias(
            "n_removed_words"
        ),
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _remove_lines(lines: Column, removed_indices: Column) -> Column:
    kept_indices = array_except(sequence(lit(0), size(lines) - 1), removed_indices)
    return array_join(transform(kept_indices, lambda index: get(lines, index)), "\n")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    Each n-gram is packed into an integer with its hash in the high bits and its position in the low bits. These sort
    quickly and narrow the search to the few n-grams that share a hash, which are then sorted and compared by their words.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def pack_key(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), _POSITION_BITS) + start

    def resolve_ngram(key: Column) -> Column:
        start = key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    keys = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), pack_key)
    candidates = transform(
        _filter_duplicates(keys, lambda key: shiftright(key, _POSITION_BITS)),
        resolve_ngram,
    )
    starts = _filter_duplicates(candidates, lambda candidate: candidate["words"])[
        "start"
    ]
    word_indices = flatten(
        transform(
            starts, lambda start: array(*(start + k for k in range(REPEAT_WINDOW)))
        )
    )
    return when(
        size(words) > REPEAT_WINDOW, size(array_distinct(word_indices))
    ).otherwise(0)


def _filter_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must also order them by key."""

    def filter_sorted(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(get(sorted_items, i - 1))) | (
                key(item) == key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), filter_sorted)
