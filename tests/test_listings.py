"""Tests for paginated, range-partitioned listing of flat folders. All stores, buckets and hosts are fake."""

import hashlib
import io
import json
import os
from bisect import bisect_right
from collections import Counter
from itertools import batched, islice
from unittest import mock
from urllib import parse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import input_file_name

from recordloom.session import temporary_settings
from recordloom.sources import file_trees, listings
from recordloom.sources.listings import NameRange
from tests.support.tables import collect_tuples

NAME_STYLES = {
    "numbered": lambda i: f"part-{i:09d}.parquet",
    "unpadded": lambda i: f"{i}.md",
    "digests": lambda i: hashlib.sha256(str(i).encode()).hexdigest(),
    "dated": lambda i: f"2025-{1 + i % 12:02d}-{1 + i % 28:02d}-{i}.log",
    "chinese": lambda i: chr(0x4E00 + i % 5000) + chr(0x4E00 + i // 5000),
}


def list_in_passes(names, limit):
    """Simulate a multi-pass listing and return the listed names and the number of ranges in each pass."""
    names = sorted(names)

    def pager(_, start_after):
        return (
            (names[i], False)
            for i in range(bisect_right(names, start_after), len(names))
        )

    listed_names, pending_ranges, ranges_per_pass = [], [NameRange("")], []
    while pending_ranges:
        ranges_per_pass.append(len(pending_ranges))
        entries = [
            entry
            for name_range in pending_ranges
            for entry in listings.list_range(pager, "", name_range, limit)
        ]
        pending_ranges = [entry for entry in entries if isinstance(entry, NameRange)]
        listed_names += [
            entry[0] for entry in entries if not isinstance(entry, NameRange)
        ]
    return listed_names, ranges_per_pass


@settings(max_examples=300)
@given(
    st.sets(st.text("ab0.~ é\U0001f600", min_size=1, max_size=5), max_size=60),
    st.integers(1, 7),
)
def test_ranges_cover_every_name_exactly_once(names, limit):
    assert sorted(list_in_passes(names, limit)[0]) == sorted(names)


@pytest.mark.parametrize("style", NAME_STYLES)
def test_large_folder_is_listed_in_few_passes(style):
    names = [NAME_STYLES[style](i) for i in range(100_000)]
    listed_names, ranges_per_pass = list_in_passes(names, limit=1000)
    assert sorted(listed_names) == sorted(names)
    assert len(ranges_per_pass) <= 8
    assert sum(ranges_per_pass) <= 5000


def test_listing_of_flat_folder_and_subfolders_is_distributed_across_tasks(
    spark, tmp_path
):
    paths = [
        *(f"{i:04d}.md" for i in range(1500)),
        ".hidden",
        "0700/a",
        "0700.md.d/deep/b",
        "zz/c",
    ]
    for path in paths:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).touch()

    def pager(folder, start_after):
        entries = sorted(
            (entry.name + "/" * entry.is_dir(), entry.is_dir())
            for entry in os.scandir(folder)
        )
        return (entry for entry in entries if entry[0] > start_after)

    with temporary_settings(spark, {listings.NAMES_PER_RANGE_SETTING: "120"}):
        listing_df = file_trees.list_tree(
            spark, str(tmp_path), open_pager=lambda: pager
        )
    rows = collect_tuples(listing_df.select("location", input_file_name()))
    assert sorted(location for location, _ in rows) == sorted(paths)
    assert max(Counter(task_file for _, task_file in rows).values()) < 0.6 * len(paths)


def make_mock_s3_client(keys, fetched_pages):
    def paginate(Bucket, Prefix, Delimiter, StartAfter=""):
        assert Bucket == "bucket"
        relative_keys = (
            key.removeprefix(Prefix)
            for key in keys
            if key.startswith(Prefix) and key > StartAfter
        )
        for page in batched(
            sorted({"".join(name.partition(Delimiter)[:2]) for name in relative_keys}),
            3,
        ):
            fetched_pages.append(page)
            yield {
                "Contents": [
                    {"Key": Prefix + name} for name in page if not name.endswith("/")
                ],
                "CommonPrefixes": [
                    {"Prefix": Prefix + name} for name in page if name.endswith("/")
                ],
            }

    return mock.Mock(**{"get_paginator.return_value.paginate": paginate})


def test_s3_listing_paginates_lazily_and_sorts_files_and_folders_together():
    fetched_pages = []
    client = make_mock_s3_client(
        ["d/", "d/a.md", "d/a/1", "d/a/2", "d/a0", "d/b", "d/c", "d2", "e//f"],
        fetched_pages,
    )
    assert list(islice(listings.s3_entries(client, "bucket/d", ""), 2)) == [
        ("a.md", False),
        ("a/", True),
    ]
    assert len(fetched_pages) == 1
    assert [name for name, _ in listings.s3_entries(client, "bucket/d", "a.md")] == [
        "a/",
        "a0",
        "b",
        "c",
    ]
    assert [name for name, _ in listings.s3_entries(client, "bucket/d", "a/")] == [
        "a0",
        "b",
        "c",
    ]
    assert list(listings.s3_entries(client, "bucket", "")) == [
        ("d/", True),
        ("d2", False),
        ("e/", True),
    ]
    with pytest.raises(ValueError, match="without a name"):
        list(listings.s3_entries(client, "bucket/e", ""))


def test_hdfs_listing_paginates_when_webhdfs_url_is_configured(spark):
    entry_types = {
        "a": "FILE",
        "b &c": "FILE",
        "d": "DIRECTORY",
        "e+f": "FILE",
        "g": "FILE",
    }

    def fake_urlopen(url, timeout):
        url_parts = parse.urlsplit(url)
        assert (url_parts.netloc, parse.unquote(url_parts.path)) == (
            "names.example:9870",
            "/webhdfs/v1/my docs",
        )
        start_after = dict(parse.parse_qsl(url_parts.query)).get("startAfter", "")
        remaining = [
            {"pathSuffix": name, "type": entry_type}
            for name, entry_type in entry_types.items()
            if name > start_after
        ]
        page = {
            "partialListing": {"FileStatuses": {"FileStatus": remaining[:1]}},
            "remainingEntries": len(remaining[1:]),
        }
        return io.StringIO(json.dumps({"DirectoryListing": page}))

    assert listings.get_pager_factory(spark, "hdfs://names.example/my docs") is None
    with temporary_settings(
        spark, {listings.WEB_HDFS_SETTING: "http://names.example:9870/"}
    ):
        pager = listings.get_pager_factory(spark, "hdfs://names.example/my docs")()
    with mock.patch.object(listings.request, "urlopen", fake_urlopen):
        assert list(pager("/my docs", "a")) == [
            ("b &c", False),
            ("d", True),
            ("e+f", False),
            ("g", False),
        ]
