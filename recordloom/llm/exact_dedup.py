"""Incremental exact deduplication of a corpus, using a streaming aggregation whose state never expires.

State is stored on disk in RocksDB, keyed by the digest of each distinct text. It holds the id and locator (file and
row) of both the first-seen document and the document to keep, plus a count. Text never enters the state store or the
shuffle that feeds it, and duplicates are pre-aggregated in each task, so a group of any size reduces to one row.

Digest matches are always verified. Every document that hits an existing key is re-read by its locator and compared
byte for byte with the key's first document. Verification covers all batches of a run at once, so each file is re-read
at most once. Row bitmaps filter the scan down to these documents, so no other text is shuffled. Documents that differ
are hash collisions, which are split out and grouped by their full text.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    current_timestamp,
    explode,
    first,
    lit,
    map_from_entries,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    shiftright,
    struct,
    substring,
    translate,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from recordloom.plans.joins import attach, lookup, max_broadcast_bytes
from recordloom.plans.lineage import materialize
from recordloom.plans.picking import last_per_key
from recordloom.session import shuffle_partition_count
from recordloom.sources.outputs import Commit, Draft, Output
from recordloom.streaming.consumer import consume
from recordloom.streaming.feeds import stream_files
from recordloom.streaming.upserts import read_committed_rows

# Target number of documents compared per salt bucket. Each bucket gets its own copy of the key's first text.
DOCS_PER_SALT_BUCKET = 32

# Each bitmap covers a block of 4,096 rows of a file, stored sparsely as a map of its non-zero 64-bit words.
_WORD_SHIFT, _STRETCH_SHIFT = 6, 12
_BITMAP_BYTES, _WORD_BYTES = 128, 16
_DOCUMENT = "doc_id bigint, text string"
_LOCATOR = "struct<file: string, row: bigint>"
_INCOMING_SCHEMA = f"doc_id bigint, locator {_LOCATOR}, digest binary"
_GROUP_SCHEMA = (
    f"key binary, keeper struct<doc_id: bigint, locator: {_LOCATOR}>, copies bigint"
)


@dataclass(frozen=True)
class ExactDeduplicator:
    """Track which ingested documents have identical text, persisting the results in an output folder.

    The state key is the first ``key_bytes`` bytes of the text's SHA-256, and its length is fixed by the first run.
    A shorter key saves disk space and causes more hash collisions, but never changes the result.

    Null text is treated as empty, and texts are compared without truncation. Every row counts as a document, even
    with a null or duplicate id. Among duplicates, the largest id is kept, null ids rank last, and only one row is kept
    if ids tie. Other columns are ignored, and empty input gives empty results.
    """

    output: Output
    key_bytes: int = 16

    def __post_init__(self) -> None:
        if not 1 <= self.key_bytes <= 32 or self.output.latest_note(
            "key_bytes"
        ) not in (None, self.key_bytes):
            raise ValueError(
                f"keys have 1 to 32 bytes and the same number in every run, unlike {self.key_bytes}"
            )

    def ingest(self, location: str, files_per_batch: int | None = None) -> None:
        """Ingest new Parquet files from ``location``, or resume an interrupted run.

        Ingested files must not be moved or modified, because later hits are verified against them.
        """
        spark = self.output.spark
        docs = stream_files(spark, location, _DOCUMENT, files_per_batch)
        record = struct("doc_id", _row_locator(docs), _text_digest()).alias("arrival")
        # Both branches below reuse this shuffle of narrow rows, so texts are read and hashed only once.
        incoming = (
            docs.select(record)
            .repartition(shuffle_partition_count(spark), "arrival")
            .select("arrival.*")
        )
        # In a stream, current_timestamp() is the batch timestamp, so later batches never replace the first document.
        timestamped = incoming.withColumn("seen_at", current_timestamp())
        states = timestamped.groupBy(self._key()).agg(
            F.min(struct("seen_at", "doc_id", "locator")).alias("first"),
            F.max(struct("doc_id", "locator")).alias("keeper"),
            count("*").alias("copies"),
        )

        def write_batch(batch: DataFrame, draft: Draft) -> None:
            route = when(col("key").isNull(), "arrivals").otherwise("hits")
            draft.write_routed(
                batch, route, {"arrivals": incoming.columns, "hits": states.columns}
            )
            draft.note(key_bytes=self.key_bytes)

        consume(
            incoming.unionByName(states.filter("copies > 1"), allowMissingColumns=True),
            self.output,
            write_batch,
        )
        if unverified_commits := self._unchecked():
            self._check_bytes(unverified_commits)

    def decisions(self) -> DataFrame:
        """Return each document's ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``locator``."""
        if self._unchecked():
            raise ValueError(
                f"the last run in {self.output.folder} was stopped; ingest again to finish it"
            )
        members = read_committed_rows(
            self.output, "arrivals", _INCOMING_SCHEMA
        ).withColumn("key", self._key())
        hits = read_committed_rows(self.output, "hits", _GROUP_SCHEMA).select(
            "key", "keeper", "copies"
        )
        groups = last_per_key(hits, ["key"], ["copies"])
        if self.output.holding("false_hits"):
            members, groups = _resolve_hash_collisions(
                members, groups, self.output.read_all("false_hits")
            )

        canonical = coalesce("keeper", struct("doc_id", "locator"))
        return lookup(members, groups, "key").select(
            "doc_id",
            canonical["doc_id"].alias("keep_id"),
            coalesce("copies", lit(1)).alias("group_size"),
            (canonical["locator"] == col("locator")).alias("kept"),
            translate(F.hex("digest"), "ABCDEF", "abcdef").alias("text_sha256"),
            "locator",
        )

    def kept_documents(self, location: str) -> DataFrame:
        """Return the rows at ``location`` with known duplicates removed, preserving all columns."""
        docs = self.output.spark.read.parquet(location)
        rows = docs.select(_row_locator(docs), struct("*").alias("row"))
        return attach(
            rows,
            self.decisions().filter("NOT kept").select("locator"),
            "locator",
            "anti",
        ).select("row.*")

    def _key(self) -> Column:
        return substring("digest", 1, self.key_bytes).alias("key")

    def _unchecked(self) -> list[Commit]:
        return list(
            takewhile(
                lambda commit: "arrivals" in commit.schemas,
                reversed(self.output.commits),
            )
        )

    def _check_bytes(self, commits: Sequence[Commit]) -> None:
        """Compare each hit in ``commits`` with its key's first document, and write out any hash collisions."""
        hits = last_per_key(
            self.output.read_commits("hits", commits).drop("keeper"),
            ["key"],
            ["copies"],
        )
        incoming = self.output.read_commits("arrivals", commits).select(
            self._key(), "locator"
        )
        candidates = lookup(incoming, hits, "key", "inner").filter(
            "locator != first.locator"
        )
        candidates = materialize(
            candidates.select("key", "locator", col("first.locator").alias("first"))
        )
        locators = candidates.select(
            posexplode(array("first", "locator")).alias("side", "locator")
        )

        with self.output.commit("checked") as draft:
            if not candidates.isEmpty():
                keyed_texts = (
                    _fetch_texts(locators)
                    .select("*", _text_digest())
                    .select(self._key(), "side", "locator", "text")
                )
                salted = _salt_candidates(keyed_texts, candidates)
                first_text = first("text").over(
                    Window.partitionBy("key", "lane").orderBy("side")
                )
                compared = salted.withColumn("differs", col("text") != first_text)
                collisions = materialize(
                    compared.filter("differs").select("key", "locator", "text")
                )
                if not collisions.isEmpty():
                    draft.write("false_hits", collisions)


def _fetch_texts(locators: DataFrame) -> DataFrame:
    """Fetch the ``text`` for each distinct (``side``, ``locator``) row of ``locators``, without shuffling any text.

    Files are read in batches so that each batch's bitmaps are small enough to broadcast.
    """
    spark = locators.sparkSession
    file = col("locator.file")
    row = col("locator.row")
    position_cols = {
        "file": file,
        "stretch": shiftright(row, _STRETCH_SHIFT),
        "word": shiftright(row, _WORD_SHIFT),
    }
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), (row % 2**_WORD_SHIFT).cast("int")
    )
    words = (
        locators.withColumns(position_cols)
        .groupBy("side", *position_cols)
        .agg(bit_or(bit).alias("bits"))
    )
    bitmap = map_from_entries(collect_list(struct("word", "bits"))).alias("bitmap")
    bitmaps = materialize(words.groupBy("side", "file", "stretch").agg(bitmap))

    def read_texts(files: list[str]) -> DataFrame:
        docs = spark.read.schema(_DOCUMENT).parquet(
            *map(_to_escaped_path, files), recursiveFileLookup=True
        )
        rows = docs.select(_row_locator(docs), _text().alias("text")).withColumns(
            position_cols
        )
        with_bitmaps = rows.join(
            broadcast(bitmaps.filter(col("file").isin(files))), ["file", "stretch"]
        )
        is_requested = try_element_at("bitmap", "word").bitwiseAND(bit) != 0
        return with_bitmaps.filter(is_requested).select("side", "locator", "text")

    *earlier_batches, last_batch = _batch_files_for_broadcast(bitmaps)
    return reduce(
        DataFrame.union,
        [
            *(materialize(read_texts(files)) for files in earlier_batches),
            read_texts(last_batch),
        ],
    )


def _batch_files_for_broadcast(bitmaps: DataFrame) -> list[list[str]]:
    """Group files into batches whose bitmaps fit within the broadcast limit. Every batch has at least one file."""
    size = octet_length("file") + _BITMAP_BYTES + _WORD_BYTES * F.size("bitmap")
    limit = max_broadcast_bytes(bitmaps.sparkSession)
    batches = []
    remaining_bytes = 0
    for file, required_bytes in sorted(
        bitmaps.groupBy("file").agg(F.sum(size)).collect()
    ):
        if required_bytes > remaining_bytes:
            batches.append([])
            remaining_bytes = limit
        batches[-1].append(file)
        remaining_bytes -= required_bytes
    return batches


def _salt_candidates(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Salt each key's candidates into buckets, replicating its first text to each. Most keys need only one bucket."""
    bucket_counts = candidates.groupBy("key").agg(
        ceil(count("*") / DOCS_PER_SALT_BUCKET).alias("lanes")
    )
    with_counts = attach(texts, bucket_counts.filter("lanes > 1"), "key").fillna(
        1, "lanes"
    )
    all_buckets = sequence(lit(0), col("lanes") - 1)
    assigned_bucket = array(pmod(xxhash64("locator"), "lanes"))
    return with_counts.withColumn(
        "lane", explode(when(col("side") == 0, all_buckets).otherwise(assigned_bucket))
    )


def _resolve_hash_collisions(
    members: DataFrame, groups: DataFrame, collisions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Append each colliding document's text to its key, and re-aggregate the affected groups."""
    collided_keys = collisions.select("key").distinct()
    extended_keys = collisions.select(
        "locator", concat("key", lit(b":"), col("text").cast("binary")).alias("own")
    )

    def rekey(df: DataFrame) -> DataFrame:
        return lookup(df, extended_keys, "locator").withColumn(
            "key", coalesce("own", "key")
        )

    regrouped = rekey(lookup(members, collided_keys, "key", "semi")).groupBy("key")
    regrouped = regrouped.agg(
        F.max(struct("doc_id", "locator")).alias("keeper"), count("*").alias("copies")
    )
    return rekey(members), groups.join(collided_keys, "key", "anti").unionByName(
        regrouped
    )


def _text() -> Column:
    return coalesce("text", lit(""))


def _text_digest() -> Column:
    return unhex(sha2(_text(), 256)).alias("digest")


def _row_locator(docs: DataFrame) -> Column:
    metadata = docs.metadataColumn("_metadata")
    return struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    ).alias("locator")


def _to_escaped_path(file: str) -> str:
    """Decode a file URL and escape glob characters so the reader treats it as a literal path."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file))
