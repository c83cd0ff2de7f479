"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

Each task writes its own partition, so payloads are not sorted or grouped. The index maps each record id to its
bundle, frame and offset within the frame, so a reader can fetch a record by decompressing a single frame.
"""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from recordloom.functions.arrow_rows import iter_row_tuples
from recordloom.llm.seekable_zstd import SeekableReader, SeekableWriter
from recordloom.llm.stored_files import (
    get_files_dir,
    get_index_dir,
    open_file,
    store_file,
)
from recordloom.plans.joins import attach, lookup
from recordloom.plans.lineage import materialize
from recordloom.session import shuffle_partition_count

DEFAULT_FRAME_BYTES = 1024 * 1024
BUNDLE_BYTES = 128 * 1024 * 1024
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_DEFAULT_TARGET_URI = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
# The WARC 1.1 revisit profile for a payload identical to that of another record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "bundle": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime = EPOCH,
    frame_bytes: int = DEFAULT_FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder and return its index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a response
    and the others as revisits of it, without a payload. Null ``html`` is treated as an empty payload. A null or empty
    URL is written as ``about:blank``, and characters not allowed in a header are percent-encoded. Duplicate rows are
    all written, with the same record id. A page with a null id is always a response and is never a revisit target.
    Records are never split, even if larger than a frame or bundle. Other columns are ignored, and empty input
    produces an empty index.
    """
    spark = pages.sparkSession
    files_dir = get_files_dir(spark, folder)
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in iter_row_tuples(batch, batch.schema.names)
        )
        while True:
            writer = SeekableWriter(frame_bytes)
            index_entries = []
            for page_id, *page_fields in rows:
                record_id, record = _format_record(date, page_id, *page_fields)
                index_entries.append(
                    (record_id, page_id, *writer.add(record), len(record))
                )
                if writer.plain_bytes >= bundle_bytes:
                    break
            if not index_entries:
                return
            bundle_name = store_file(files_dir, writer.finish(), ".warc.zst")
            yield pa.record_batch(
                [*zip(*index_entries), [bundle_name] * len(index_entries)],
                schema=_INDEX_SCHEMA,
            )

    index = _with_revisit_originals(pages, min_revisit_bytes).mapInArrow(
        write_bundles, from_arrow_schema(_INDEX_SCHEMA)
    )
    index.write.parquet(get_index_dir(folder))
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the record index: ``record_id``, ``page_id``, ``frame``, ``offset``, ``length`` and ``bundle``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        get_index_dir(folder)
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all records from the bundles. Revisits have a null ``payload`` but keep the original's size and digest.

    The read fails if a frame is corrupt or a payload does not match its digest.
    """
    files_dir = get_files_dir(spark, folder)

    def read_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle_name in (
            name for batch in batches for name in batch["bundle"].to_pylist()
        ):
            with open_file(files_dir, bundle_name) as file:
                reader = SeekableReader(file)
                for frame_index in range(reader.frame_count):
                    yield _to_record_batch(_parse_frame(reader.frame(frame_index)))

    bundles = (
        read_index(spark, folder).where("frame = 0 AND offset = 0").select("bundle")
    )
    return bundles.repartition(shuffle_partition_count(spark)).mapInArrow(
        read_bundles, from_arrow_schema(_RECORD_SCHEMA)
    )


def fetch_records(record_ids: DataFrame, folder: str) -> DataFrame:
    """Fetch the records whose ``record_id`` is in ``record_ids``, reading only their frames, once each."""
    spark = record_ids.sparkSession
    files_dir = get_files_dir(spark, folder)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        locations = (
            row
            for batch in batches
            for row in iter_row_tuples(batch, ["bundle", "frame", "offset"])
        )
        for bundle_name, bundle_locations in groupby(locations, itemgetter(0)):
            with open_file(files_dir, bundle_name) as file:
                reader = SeekableReader(file)
                for frame_index, frame_locations in groupby(
                    bundle_locations, itemgetter(1)
                ):
                    frame = reader.frame(frame_index)
                    yield _to_record_batch(
                        _parse_record(frame, offset)[0]
                        for _, _, offset in frame_locations
                    )

    locations = read_index(spark, folder).join(
        record_ids.select("record_id"), "record_id", "semi"
    )
    sorted_df = (
        locations.select("bundle", "frame", "offset")
        .repartition("bundle")
        .sortWithinPartitions("bundle", "frame")
    )
    return sorted_df.mapInArrow(fetch_partition, from_arrow_schema(_RECORD_SCHEMA))


def _with_revisit_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original_id`` and ``original_url``, identifying the page that each duplicate payload refers to.

    Payloads are compared by SHA-256 because the SHA-1 digest in WARC records is vulnerable to crafted collisions.
    """
    payload = coalesce("html", lit("")).cast("binary")
    rows = pages.select(col("page_id").cast("bigint"), "url", payload.alias("payload"))
    rows = rows.withColumn("content", unhex(sha2("payload", 256)))
    eligible = materialize(
        rows.where(length("payload") >= min_revisit_bytes)
        .dropna(subset="page_id")
        .drop("payload")
    )
    originals = eligible.groupBy("content").agg(
        F.max(struct("page_id", "url")).alias("last"), count("*").alias("n")
    )
    revisits = lookup(
        eligible.drop("url"), originals.where("n > 1"), "content", "inner"
    ).where("page_id < last.page_id")
    original_cols = col("last.page_id").alias("original_id"), col("last.url").alias(
        "original_url"
    )
    joined = attach(
        rows,
        revisits.select("page_id", "content", *original_cols).distinct(),
        ["page_id", "content"],
    )
    return joined.select("page_id", "url", "payload", "original_id", "original_url")


def _format_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    original_url: str | None,
) -> tuple[str, bytes]:
    digest = _payload_digest(payload)
    is_revisit = original_id is not None
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_fields) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original_id, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original_url),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return (
        fields["WARC-Record-ID"],
        _format_headers("WARC/1.1", fields) + block + _BLANK_LINE,
    )


def _parse_frame(frame: bytes) -> Iterator[dict]:
    offset = 0
    while offset < len(frame):
        record, offset = _parse_record(frame, offset)
        yield record


def _parse_record(frame: bytes, offset: int) -> tuple[dict, int]:
    """Parse the record at ``offset`` and return it with the offset of the next record."""
    fields, block_start = _parse_headers(frame, offset)
    http_fields, payload_start = _parse_headers(frame, block_start)
    end = block_start + int(fields["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = frame[payload_start:end] if fields["WARC-Type"] == "response" else None
    if payload is not None and _payload_digest(payload) != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        fields.get(name) for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    record = {
        "record_id": fields["WARC-Record-ID"],
        "page_id": page_id and int(page_id),
        "record_type": fields["WARC-Type"],
        "url": fields["WARC-Target-URI"],
        "payload_bytes": int(http_fields["Content-Length"]),
        "payload_digest": digest,
        "refers_to": refers_to and int(refers_to),
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload": payload,
    }
    return record, end + len(_BLANK_LINE)


def _format_headers(start_line: str, fields: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_headers(frame: bytes, offset: int) -> tuple[dict[str, str], int]:
    end = frame.index(_BLANK_LINE, offset)
    return dict(
        line.split(": ", 1) for line in frame[offset:end].decode().split("\r\n")[1:]
    ), end + len(_BLANK_LINE)


def _to_record_batch(records: Iterable[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(list(records), _RECORD_SCHEMA)


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}').urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url or _DEFAULT_TARGET_URI, safe=string.punctuation)
