"""Tests for WARC archives. All pages and URLs are synthetic, and some files are deliberately corrupted."""

import base64
import hashlib

import pyarrow as pa
import pytest
import zstandard

from recordloom.llm import warc
from recordloom.llm.seekable_zstd import SeekableReader
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    list_stored_files,
    with_clashing_columns,
)
from tests.support.tables import assert_same_rows, frame, records, collect_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"


@pytest.fixture
def archived(rng, output_dir):
    embedded_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    texts = [
        *EDGE_CASE_TEXTS[1:],
        embedded_header,
        "big " * 500_000,
        *(" ".join(generate_prose(rng, 100)) for _ in range(60)),
    ]
    pages_df = frame(
        PAGES_SCHEMA,
        [(i, f"https://example.org/{i}", html) for i, html in enumerate(texts)],
    ).coalesce(1)
    return texts, warc.write_archive(
        pages_df, output_dir, frame_bytes=4000, bundle_bytes=30_000
    )


def test_payloads_round_trip(spark, archived, output_dir):
    stored_rows = sorted(
        collect_tuples(
            warc.read_archive(spark, output_dir).select("page_id", "url", "payload")
        )
    )
    assert stored_rows == [
        (i, f"https://example.org/{i}", html.encode())
        for i, html in enumerate(archived[0])
    ]


def test_index_locates_records_and_files_are_standard_zstd(archived, output_dir):
    index = records(archived[1])
    assert (
        len(list_stored_files(output_dir, ".warc.zst")) > 2
        and max(entry.frame for entry in index) > 2
    )
    for file in list_stored_files(output_dir, ".warc.zst"):
        seekable_reader = SeekableReader(pa.BufferReader(file.read_bytes()))
        entries = sorted(
            (e for e in index if e.bundle.endswith(file.name)),
            key=lambda e: (e.frame, e.offset),
        )
        raw_records = [
            seekable_reader.frame(entry.frame)[entry.offset :][: entry.length]
            for entry in entries
        ]
        assert all(
            r.startswith(b"WARC/1.1\r\n") and e.record_id.encode() in r
            for e, r in zip(entries, raw_records)
        )
        stream_reader = zstandard.ZstdDecompressor().stream_reader(
            file.read_bytes(), read_across_frames=True
        )
        assert stream_reader.read() == b"".join(raw_records)


def test_fetch_reads_only_required_frames_and_full_scan_detects_corruption(
    spark, archived, output_dir
):
    texts, index_df = archived
    for file in list_stored_files(output_dir, ".warc.zst"):
        content = bytearray(file.read_bytes())
        content[100] ^= 1
        file.write_bytes(content)
    requested_df = index_df.filter("frame > 0 AND page_id % 2 = 0")
    expected = [
        (entry.page_id, texts[entry.page_id].encode())
        for entry in records(requested_df)
    ]
    assert_same_rows(
        collect_tuples(
            warc.fetch_records(requested_df, output_dir).select("page_id", "payload")
        ),
        expected,
    )
    with pytest.raises(Exception, match="damaged|ZstdError"):
        warc.read_archive(spark, output_dir).collect()


def test_handles_revisits_nulls_and_duplicate_rows(spark, output_dir, as_if_large):
    rows = [
        (1, "a b\r\nWARC-Type: revisit", "same"),
        (1, None, "same"),
        (0, "", "same"),
        (9, "é", "same"),
        (9, "é", "same"),
        (None, "u", "same"),
        (3, "u", None),
        (4, "u", ""),
    ]
    warc.write_archive(
        with_clashing_columns(frame(PAGES_SCHEMA, rows)),
        output_dir,
        min_revisit_bytes=4,
    )
    stored_rows = records(warc.read_archive(spark, output_dir))
    assert_same_rows(
        [
            (r.page_id, r.url, r.record_type, r.refers_to, r.payload_bytes, r.payload)
            for r in stored_rows
        ],
        [
            (1, "a%20b%0D%0AWARC-Type:%20revisit", "revisit", 9, 4, None),
            (1, "about:blank", "revisit", 9, 4, None),
            (0, "about:blank", "revisit", 9, 4, None),
            (9, "%C3%A9", "response", None, 4, b"same"),
            (9, "%C3%A9", "response", None, 4, b"same"),
            (None, "u", "response", None, 4, b"same"),
            (3, "u", "response", None, 0, b""),
            (4, "u", "response", None, 0, b""),
        ],
    )
    assert {r.refers_to_record for r in stored_rows} == {
        None,
        *(r.record_id for r in stored_rows if r.page_id == 9),
    }


def test_payload_digests_and_deduplication_match_brute_force(spark, rng, output_dir):
    pages = [
        (page_id, "https://example.org/", rng.choice(EDGE_CASE_TEXTS))
        for page_id in rng.sample(range(999), 60)
    ]
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        response_id = max(
            i for i, _, other_html in pages if (other_html or "") == (html or "")
        )
        record_fields = (
            ("response", None) if page_id == response_id else ("revisit", response_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *record_fields,
            )
        )
    warc.write_archive(frame(PAGES_SCHEMA, pages), output_dir)
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert_same_rows(
        collect_tuples(warc.read_archive(spark, output_dir).select(*columns)), expected
    )
