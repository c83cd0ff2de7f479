"""Runnable training data jobs. Each takes a Spark session and the directory containing the input tables.

Jobs that write files take an ``output_dir``, which must be new and defaults to a fresh directory under
``spark.checkpoint.dir``. Tokenizer files are loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, crc32, lit, sha2

from recordloom.llm import (
    decontamination,
    mixing,
    near_dedup,
    quality_classifier,
    substring_dedup,
    token_files,
    warc,
)
from recordloom.llm.chat_format import SEGMENT_TURNS, make_content_part, format_chats
from recordloom.llm.conversation_repair import repair_conversations, summarize_repairs
from recordloom.llm.exact_dedup import ExactDeduplicator
from recordloom.llm.hard_negatives import mine_hard_negatives
from recordloom.llm.quality_rules import apply_quality_rules
from recordloom.llm.tables import read_corpus_table, read_documents
from recordloom.llm.token_counts import count_tokens, token_count
from recordloom.sources import folders
from recordloom.sources.outputs import Output
from recordloom.sources.tables import table_path

MIN_QUALITY_SCORE = 0.7
END_OF_DOCUMENT_ID = 2
ANCHOR_EVERY = 100
MIX_TARGET = mixing.MixTarget(gap_closed=0.75)
COUNTING_TOKENIZER = "word_bpe_49k.json"
TRAINING_TOKENIZER = "byte_bpe_50k.json"


def format_conversations(
    spark: SparkSession, data_dir: str, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Format each conversation as training text, with the spans on which the loss is computed.

    Conversations longer than ``segment_turns`` turns are split into multiple rows, numbered by ``segment``.
    """
    return format_text_chats(
        read_corpus_table(spark, data_dir, "conversations"), segment_turns
    )


def score_quality(
    spark: SparkSession, data_dir: str, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return each document's model quality score, its predicted label, and whether it is in the holdout set."""
    docs = read_documents(spark, data_dir)
    scored = docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        learned_quality_score(docs, data_dir).alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))


def count_document_tokens(
    spark: SparkSession,
    data_dir: str,
    limit: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``limit`` tokens."""
    return count_tokens(
        read_documents(spark, data_dir),
        _tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
        limit,
    )


def check_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, and whether it passes after removing its source's boilerplate lines."""
    return apply_quality_rules(read_documents(spark, data_dir)).drop("clean_text")


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or edited copy of a benchmark item, and report the closest item."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(read_documents(spark, data_dir), benchmark)


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive with deduplicated payloads, and return the records read back from it."""
    folder = output_dir or folders.new_shared_path(spark, "archive")
    warc.write_archive(read_corpus_table(spark, data_dir, "pages"), folder)
    records = warc.read_archive(spark, folder)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def dedupe_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word passages, and return each document's word counts and the digest of its remaining text."""
    cleaned = substring_dedup.remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def find_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, min_percent: int = 85
) -> DataFrame:
    """Assign each document to a near-duplicate group, and flag the document to keep in each group."""
    lsh_config = near_dedup.LSHForestConfig(shingle_words, min_percent)
    return near_dedup.group_near_duplicates(read_documents(spark, data_dir), lsh_config)


def mix_sources(
    spark: SparkSession,
    data_dir: str,
    entropy: float = MIX_TARGET.entropy,
    gap_closed: float = MIX_TARGET.gap_closed,
    max_epochs: float = MIX_TARGET.max_epochs,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Build a source-rebalanced mixture with as many tokens as the corpus, with one row per document occurrence.

    The source weights reach ``entropy`` and close at least ``gap_closed`` of the corpus's gap to uniform weights.
    """
    target = mixing.MixTarget(entropy, max_epochs, gap_closed=gap_closed)
    return mixing.build_mixing_schedule(
        read_documents(spark, data_dir),
        target,
        count_training_tokens(spark, tokenizer_dir),
    )


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as compressed token ids, and read back each document's offset and checksum."""
    return store_token_ids(
        read_corpus_table(spark, data_dir, "documents"), output_dir, tokenizer_dir
    )


def repair_chats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the minimum-cost ``edits`` and repaired turns that make each conversation valid, and return a summary."""
    edits = repair_conversations(read_corpus_table(spark, data_dir, "conversations"))
    return summarize_repairs(
        Output(spark, output_dir).publish({"edits": edits})["edits"]
    )


def dedupe_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return, for each document, the largest id among documents with identical text and the size of that group.

    Rerun with the same ``output_dir`` to resume an interrupted run, or to ingest only newly added files.
    """
    deduplicator = ExactDeduplicator(Output(spark, output_dir))
    deduplicator.ingest(table_path(data_dir, "documents"), files_per_batch)
    return deduplicator.decisions().drop("locator")


def mine_negatives(
    spark: SparkSession, data_dir: str, anchor_every: int = ANCHOR_EVERY
) -> DataFrame:
    """Mine (anchor, positive, hard negative) triplets for vectors whose id is a multiple of ``anchor_every``."""
    return mine_hard_negatives(
        read_corpus_table(spark, data_dir, "embeddings"), is_anchor(anchor_every)
    )


JOBS = [
    format_conversations,
    score_quality,
    count_document_tokens,
    check_quality_rules,
    find_contamination,
    archive_pages,
    dedupe_passages,
    find_near_duplicates,
    mix_sources,
    export_token_ids,
    repair_chats,
    dedupe_documents,
    mine_negatives,
]


def is_anchor(interval: int = ANCHOR_EVERY) -> Column:
    """Return a predicate that selects the anchor vectors for hard negative mining."""
    return col("vec_id") % interval == 0


def format_text_chats(
    messages: DataFrame, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Format messages whose content is a single ``text`` column."""
    parts = array(make_content_part("text", text=col("text")))
    return format_chats(
        messages.withColumn("parts", parts), segment_turns=segment_turns
    )


def is_held_out() -> Column:
    """Return a predicate that selects the 25% of ids held out for evaluation. It is false for null ids."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def learned_quality_score(docs: DataFrame, data_dir: str) -> Column:
    """Train a quality model on the labelled ``docs`` outside the holdout set, and return its score for ``text``."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels").filter(
        ~is_held_out()
    )
    model = quality_classifier.train_quality_model(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )
    return quality_classifier.quality_score(model, col("text"))


def count_training_tokens(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Column:
    """Count the tokens that ``text`` occupies in the token files, including the end-of-document token."""
    return (
        token_count(
            spark,
            coalesce("text", lit("")),
            _tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir),
        )
        + 1
    )


def store_token_ids(
    docs: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    keep_order: bool = False,
) -> DataFrame:
    """Write token files, then read them back and return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    folder = output_dir or folders.new_shared_path(docs.sparkSession, "tokens")
    tokenizer_path = _tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(
        docs, folder, tokenizer_path, END_OF_DOCUMENT_ID, keep_order=keep_order
    )
    tokenized_docs = token_files.read_token_files(docs.sparkSession, folder)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
