"""Full-text indexing and keyword search for pages."""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    posexplode,
    row_number,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from recordloom.functions.markdown import extract_terms
from recordloom.functions.rules import all_matching_labels
from recordloom.functions.text import ascii_lower
from recordloom.operators.relational import sum_or_zero

TITLE_WEIGHT = 3
# Spark config for writing postings. A Python worker holds a whole Arrow batch in memory, regardless of chunk size.
INDEXING_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

# Matches one term, in Python regex syntax.
_WORD = r"[\u4e00-\u9fff]|[^\W_\u4e00-\u9fff]+"
_MAX_POSTINGS_PER_BATCH = 65_536
_MAX_TERMS_PER_CHUNK = 65_536


def build_section_postings(sections: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per section and term, with its ``title_hits`` and ``body_hits``."""
    return _count_terms(
        sections, keys, {"title_hits": "title", "body_hits": "section_text"}
    )


def page_postings(pages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per page and term, with its ``hits``."""
    return _count_terms(pages, keys, {"hits": "body"})


def explode_term_occurrences(sections: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``build_section_postings``, but with one row per occurrence, so a search can filter before aggregating."""
    fields_df = sections.select(
        *keys, posexplode(array("title", "section_text")).alias("part", "text")
    )
    terms_df = fields_df.select(
        *keys,
        (col("part") == 0).alias("in_title"),
        explode(extract_terms(col("text"))).alias("term"),
    )
    hits = {
        "title_hits": col("in_title").cast("bigint"),
        "body_hits": (~col("in_title")).cast("bigint"),
    }
    return terms_df.withColumns({"term": ascii_lower(col("term")), **hits}).drop(
        "in_title"
    )


def diff_term_stats(
    old_postings: DataFrame, new_postings: DataFrame, scope: str
) -> DataFrame:
    """Return the current page count, hits and change in hits per ``scope`` and term in either index."""
    new_df = new_postings.select(scope, "term", "hits", col("hits").alias("change"))
    old_df = old_postings.select(scope, "term", (-col("hits")).alias("change"))
    combined_df = new_df.unionByName(old_df, allowMissingColumns=True)
    return combined_df.groupBy(scope, "term").agg(
        count("hits").alias("page_count"),
        sum_or_zero("hits").alias("hits"),
        F.sum("change").alias("hits_change"),
    )


def collect_search_terms(*queries: str) -> list[str]:
    """Return the distinct query terms as literals, so a filter on them is pushed down to a stored index's scan."""
    terms = sorted(
        {
            term.encode().lower().decode()
            for query in queries
            for term in re.findall(_WORD, query)
        }
    )
    if not terms:
        raise ValueError("a search needs a letter or a number")
    return terms


def may_contain_terms(text: Column, queries: Sequence[str]) -> Column:
    """Return a cheap prefilter, with no false negatives, to avoid indexing texts that contain no query term."""
    return text.rlike(f"(?i){'|'.join(collect_search_terms(*queries))}")


def rank_top_sections(
    postings: DataFrame, scope: str, queries: Sequence[str], hits: int
) -> DataFrame:
    """Return the top ``hits`` sections per ``scope`` and query, scored by term frequency with a title boost.

    Spark limits each task's rows to the top ``hits`` before the shuffle, so large scopes stay cheap.
    """
    term = col("term")
    relevant_df = postings.filter(term.isin(collect_search_terms(*queries)))
    matching_queries = all_matching_labels(
        {query: term.isin(collect_search_terms(query)) for query in queries}
    )
    scores_df = (
        relevant_df.withColumn("search_text", explode(matching_queries))
        .groupBy(scope, "search_text", "file_id", "section_no")
        .agg(F.sum(TITLE_WEIGHT * col("title_hits") + col("body_hits")).alias("score"))
    )
    rank_window = Window.partitionBy(scope, "search_text").orderBy(
        desc("score"), "file_id", "section_no"
    )
    top_df = scores_df.withColumn("hit_no", row_number().over(rank_window)).filter(
        col("hit_no") <= hits
    )
    return top_df.select(
        scope, "search_text", "hit_no", "file_id", "section_no", "score"
    )


def _count_terms(
    rows: DataFrame, keys: Sequence[str], texts: Mapping[str, str]
) -> DataFrame:
    """Count term frequencies per row. ``texts`` maps each output count column to its source text column.

    Each row contains all of its terms, so they are counted within the task that reads it. A ``groupBy`` would
    shuffle the whole index, which is larger than the text.
    """

    def explode_terms(batch: pa.RecordBatch, name: str) -> pa.Table:
        row_indices = pc.list_parent_indices(batch[name])
        return pa.table(
            {
                "row": row_indices,
                "term": pc.ascii_lower(batch[name].flatten()),
                name: row_indices,
            }
        )

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, texts):
            occurrences = pa.concat_tables(
                [explode_terms(batch, name) for name in texts],
                promote_options="default",
            )
            term_counts = occurrences.group_by(
                ["row", "term"], use_threads=False
            ).aggregate([(name, "count") for name in texts])
            for postings in term_counts.to_batches(_MAX_POSTINGS_PER_BATCH):
                key_arrays = {key: batch[key].take(postings["row"]) for key in keys}
                yield pa.record_batch(
                    key_arrays
                    | {"term": postings["term"]}
                    | {name: postings[f"{name}_count"] for name in texts}
                )

    count_fields = [StructField(name, LongType()) for name in texts]
    schema = StructType(
        [*rows.select(*keys).schema, StructField("term", StringType()), *count_fields]
    )
    tokenized_df = rows.select(
        *keys, *(extract_terms(col(text)).alias(name) for name, text in texts.items())
    )
    return tokenized_df.mapInArrow(count_partition_terms, schema)


def _split_batches(
    batches: Iterable[pa.RecordBatch], list_cols: Iterable[str]
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of whole rows that exceed ``_MAX_TERMS_PER_CHUNK`` terms by at most the last row.

    Counting uses many times the memory of the terms in ``list_cols``, so a row limit would not bound memory usage.
    """
    for batch in batches:
        terms_per_row = sum(
            pc.list_value_length(batch[name]).fill_null(0).to_numpy()
            for name in list_cols
        )
        _, chunk_starts = np.unique(
            (np.cumsum(terms_per_row) - terms_per_row) // _MAX_TERMS_PER_CHUNK,
            return_index=True,
        )
        yield from (
            batch[start:end]
            for start, end in pairwise([*chunk_starts.tolist(), len(batch)])
        )
