"""Paginated folder listing, split into name ranges that tasks can list in parallel.

S3 and HDFS return a folder's entries in sorted pages, starting after any given name. A task that reaches its entry
limit stops, splits the remaining key space into ranges, and returns them. Split points are estimated from the names
listed so far. The ranges always cover the remainder exactly, so a poor estimate costs only an empty request.
"""

import json
import os
import sys
from collections.abc import Callable, Iterator
from functools import partial
from importlib import import_module
from importlib.util import find_spec
from itertools import pairwise
from typing import NamedTuple
from urllib import parse, request

from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import SparkSession

WEB_HDFS_SETTING = "spark.recordloom.webHdfsUrl"
NAMES_PER_RANGE_SETTING = "spark.recordloom.namesPerRange"
DEFAULT_NAMES_PER_RANGE = 50_000

_SPLIT_STEPS = (1, 2, 3, 4, 6, 8, 16, 32, 64)
_TIMEOUT_SECONDS = 120

# A (name, is_folder) pair, with the name relative to its parent. Some stores add a trailing slash to folder names.
ListingEntry = tuple[str, bool]
# Takes a folder path and a name, and lazily yields the entries after that name in ascending order.
Pager = Callable[[str, str], Iterator[ListingEntry]]
# Called once per task, because connections cannot be serialized.
PagerFactory = Callable[[], Pager]


class NameRange(NamedTuple):
    """The range of names ``(after, up_to]`` in the folder at ``location``; unbounded above if ``up_to`` is None."""

    location: str
    after: str = ""
    up_to: str | None = None

    def holds(self, name: str) -> bool:
        """Return whether the range contains a name."""
        return self.after < name and (self.up_to is None or name <= self.up_to)

    def rest(self, first: str, last: str) -> list["NameRange"]:
        """Split the remainder of the range after the names from ``first`` to ``last`` have been listed.

        Names are treated as counters. The first character that differs between the two is advanced by increasing
        multiples of that difference, and each preceding character by increasing steps, so the splits quickly
        converge on dense clusters of names anywhere in the range.
        """
        prefix_length = len(os.path.commonprefix([first, last]))
        candidates = set()
        for position, character in enumerate(last[: prefix_length + 1]):
            stride = (
                ord(character) - ord(first[position])
                if prefix_length == position < len(first)
                else 1
            )
            next_chars = (
                chr(min(ord(character) + step * stride, sys.maxunicode))
                for step in _SPLIT_STEPS
            )
            candidates |= {
                last[:position] + char
                for char in next_chars
                if char.isprintable() and char != "/"
            }
        split_points = sorted(filter(self.holds, candidates - {self.up_to}))
        return [
            NameRange(self.location, *bounds)
            for bounds in pairwise([last, *split_points, self.up_to])
        ]


def list_range(
    pager: Pager, folder: str, name_range: NameRange, limit: int
) -> Iterator[ListingEntry | NameRange]:
    """Yield up to ``limit`` entries of a range, followed by subranges covering any remaining entries."""
    first = last = None
    for index, (name, is_folder) in enumerate(pager(folder, name_range.after)):
        if not name_range.holds(name):
            return
        if index == limit:
            yield from name_range.rest(first, last)
            return
        first, last = first or name, name
        yield name, is_folder


def list_unordered(filesystem: FileSystem, folder: str) -> Iterator[ListingEntry]:
    """List a folder without a pager. Local mounts are scanned lazily; Arrow lists other stores in a single call."""
    if isinstance(filesystem, LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (
                (entry.name, entry.is_dir())
                for entry in entries
                if entry.is_dir() or entry.is_file()
            )
    else:
        entries = filesystem.get_file_info(FileSelector(folder))
        yield from (
            (entry.base_name, entry.type == FileType.Directory) for entry in entries
        )


def names_per_range(spark: SparkSession) -> int:
    """Return the maximum number of entries a task lists from one range before splitting the remainder."""
    limit = int(spark.conf.get(NAMES_PER_RANGE_SETTING, str(DEFAULT_NAMES_PER_RANGE)))
    if limit < 1:
        raise ValueError(f"{NAMES_PER_RANGE_SETTING} must be 1 or more, not {limit}")
    return limit


def get_pager_factory(spark: SparkSession, root: str) -> PagerFactory | None:
    """Return the pager factory for a qualified path, if any. S3 requires boto3; HDFS requires ``WEB_HDFS_SETTING``."""
    scheme = root.partition(":")[0]
    if scheme in ("s3", "s3a") and find_spec("boto3"):
        return lambda: partial(s3_entries, import_module("boto3").client("s3"))
    if scheme == "hdfs" and (url := spark.conf.get(WEB_HDFS_SETTING, None)):
        user = spark.sparkContext.sparkUser()
        return lambda: partial(hdfs_entries, url.rstrip("/"), user)
    return None


def s3_entries(client, folder: str, after: str) -> Iterator[ListingEntry]:
    """Page through ``bucket/prefix`` using ListObjectsV2, skipping the folder's own empty marker object."""
    bucket, _, prefix = f"{folder}/".partition("/")
    start_params = {"StartAfter": prefix + after} if after else {}
    for page in client.get_paginator("list_objects_v2").paginate(
        Bucket=bucket, Prefix=prefix, Delimiter="/", **start_params
    ):
        files = [(entry["Key"], False) for entry in page.get("Contents", ())]
        subfolders = [
            (entry["Prefix"], True) for entry in page.get("CommonPrefixes", ())
        ]
        for key, is_folder in sorted(files + subfolders):
            if key == f"{prefix}/":
                raise ValueError(
                    f"{folder} holds a folder without a name, whose files cannot be opened"
                )
            if key > prefix + after:
                yield key.removeprefix(prefix), is_folder


def hdfs_entries(
    url: str, user: str, folder: str, after: str
) -> Iterator[ListingEntry]:
    """Page through a folder using the WebHDFS LISTSTATUS_BATCH operation."""
    while True:
        start_params = {"startAfter": after} if after else {}
        query = parse.urlencode(
            {"op": "LISTSTATUS_BATCH", "user.name": user, **start_params}
        )
        request_url = f"{url}/webhdfs/v1{parse.quote(folder or '/')}?{query}"
        with request.urlopen(request_url, timeout=_TIMEOUT_SECONDS) as response:
            page = json.load(response)["DirectoryListing"]
        for entry in page["partialListing"]["FileStatuses"]["FileStatus"]:
            after = entry["pathSuffix"]
            yield after, entry["type"] == "DIRECTORY"
        if not page["remainingEntries"]:
            return
