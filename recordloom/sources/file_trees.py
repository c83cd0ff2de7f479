"""Distributed writing, listing and reading of directory trees of plain files.

Spark's ``binaryFile`` source is unsuitable: it skips empty files and names that start with ``.`` or ``_``, keeps the
whole listing in one process, and loads each file fully into memory.

The ``names`` array holds a file's path components. A file whose path is not valid on disk is stored in
``ESCAPED_FOLDER`` under a hash, with a sidecar file holding its original path components; listing restores them.
"""

import hashlib
import io
import json
import posixpath
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from fnmatch import fnmatchcase
from functools import reduce
from itertools import accumulate, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    forall,
    lit,
    make_valid_utf8,
    octet_length,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordloom.functions.digests import ALGORITHM
from recordloom.plans.joins import flag_existing
from recordloom.plans.lineage import materialize
from recordloom.session import core_count, shuffle_partition_count
from recordloom.sources import folders
from recordloom.sources.listings import (
    NameRange,
    PagerFactory,
    list_range,
    list_unordered,
    names_per_range,
    get_pager_factory,
)
from recordloom.sources.task_files import resolve_filesystem, write_file_atomically

ESCAPED_FOLDER = ".escaped-names"
CHUNK_BYTES = 1024 * 1024

_NAMES_SUFFIX = ".names"
_LONGEST_NAME, _LONGEST_PATH = 255, 768
_FOLDERS_PER_TASK = (16, 1024, 16_384)
_BATCH_BYTES = 16 * 1024 * 1024
_ROW_BYTES = 1024


def write_tree(files: DataFrame, root: str) -> None:
    """Write each row's ``content`` to the path given by its ``names``, under a new or empty ``root``.

    If there is a ``part`` column, a single task streams the rows of each path into one file, in order from part 1.
    """
    spark = files.sparkSession
    files = files if "part" in files.columns else files.withColumn("part", lit(1))
    if folders.list_names(spark, root):
        raise FileExistsError(f"{root} is not empty")
    root = folders.make_folder(spark, root)

    def write_partition(rows: Iterator[dict]) -> Iterable[dict]:
        filesystem, base_path = resolve_filesystem(root)
        indexed_rows = accumulate(
            rows, lambda acc, row: (acc[0] + (row["part"] == 1), row), initial=(0, None)
        )
        for _, parts in groupby(islice(indexed_rows, 1, None), itemgetter(0)):
            _, row = next(parts)
            location = "/".join(row["names"])
            if row["is_escaped"]:
                names_json = json.dumps(row["names"]).encode()
                digest = hashlib.new(ALGORITHM, names_json + row["content"]).hexdigest()
                location = f"{ESCAPED_FOLDER}/{digest[:2]}/{digest}"
                write_file_atomically(
                    filesystem, base_path, location + _NAMES_SUFFIX, names_json
                )
            write_file_atomically(
                filesystem,
                base_path,
                location,
                row["content"],
                (part["content"] for _, part in parts),
            )
        return ()

    flagged_df = flag_existing(
        files,
        _find_conflicting_paths(files.where("part = 1")),
        "names",
        "_is_contested",
    )
    is_escaped = col("_is_contested") | ~_is_storable_path(col("names"))
    parts_df = flagged_df.select(
        "names", "part", col("content").cast("binary"), is_escaped.alias("is_escaped")
    )
    partitioned_df = parts_df.repartition(
        shuffle_partition_count(spark), "names"
    ).sortWithinPartitions("names", "part")
    _map_files(partitioned_df, write_partition, "names array<string>").write.format(
        "noop"
    ).mode("append").save()


def list_tree(
    spark: SparkSession,
    root: str,
    pattern: str = "*",
    open_pager: PagerFactory | None = None,
) -> DataFrame:
    """Return the ``location`` relative to ``root`` and the ``names`` of every file, including hidden and empty ones.

    The glob ``pattern`` is matched against the file name, or against the full path if the pattern contains a slash.
    Each task lists a limited number of folders and returns the rest, which are repartitioned for the next pass, so
    a large subtree is distributed across all tasks. A large flat folder is likewise split into name ranges if its
    store has a pager. Pagers for S3 and HDFS are built in; pass ``open_pager`` for other stores.
    """
    root = folders.qualified(spark, root)
    open_pager = open_pager or get_pager_factory(spark, root)
    root_range_columns = (
        lit(value).cast("string").alias(name)
        for name, value in NameRange("")._asdict().items()
    )
    pending = spark.range(1, numPartitions=1).select(*root_range_columns)
    file_dfs = []
    while True:
        budget = _FOLDERS_PER_TASK[min(len(file_dfs), len(_FOLDERS_PER_TASK) - 1)]
        entries_df = materialize(
            _list_pending_ranges(pending, root, pattern, budget, open_pager)
        )
        file_dfs.append(
            entries_df.where(col("names").isNotNull()).select("location", "names")
        )
        remaining_df = entries_df.where(col("names").isNull()).select(
            *NameRange._fields
        )
        if remaining_df.isEmpty():
            return reduce(DataFrame.union, file_dfs)
        pending = remaining_df.repartition(core_count(spark), "location", "after")


def read_files(listing: DataFrame, root: str) -> DataFrame:
    """Read the ``names`` and ``content`` of the listed files."""
    root = folders.qualified(listing.sparkSession, root)

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        filesystem, base_path = resolve_filesystem(root)
        for row in rows:
            with filesystem.open_input_stream(
                f"{base_path}/{row['location']}", compression=None
            ) as stream:
                yield {"names": row["names"], "content": stream.read()}

    return _map_files(
        _repartition_listing(listing),
        read_partition,
        "names array<string>, content binary",
    )


def read_lines(listing: DataFrame, root: str) -> DataFrame:
    """Read the listed UTF-8 files as rows of ``names``, ``line_no`` and ``line``, without the trailing line feed."""
    root = folders.qualified(listing.sparkSession, root)

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        filesystem, base_path = resolve_filesystem(root)
        for row in rows:
            with io.BufferedReader(
                filesystem.open_input_file(f"{base_path}/{row['location']}"),
                CHUNK_BYTES,
            ) as stream:
                for line_no, line in enumerate(stream, 1):
                    yield {
                        "names": row["names"],
                        "line_no": line_no,
                        "content": line.removesuffix(b"\n"),
                    }

    lines_df = _map_files(
        _repartition_listing(listing),
        read_partition,
        "names array<string>, line_no bigint, content binary",
    )
    return lines_df.withColumn(
        "line", make_valid_utf8(col("content").cast("string"))
    ).drop("content")


def relative_path() -> Column:
    """Return a file's original ``path`` relative to the root."""
    return array_join("names", "/").alias("path")


def digest_files(
    listing: DataFrame, root: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return the ``names``, ``size_bytes`` and ``sha256`` of the listed files, reading in chunks to bound memory."""
    if chunk_bytes < 1:
        raise ValueError(f"a chunk has one byte or more, not {chunk_bytes}")
    root = folders.qualified(listing.sparkSession, root)

    def hash_partition(rows: Iterator[dict]) -> Iterator[dict]:
        filesystem, base_path = resolve_filesystem(root)
        for row in rows:
            hasher, size = hashlib.new(ALGORITHM), 0
            with filesystem.open_input_stream(
                f"{base_path}/{row['location']}", compression=None
            ) as stream:
                while chunk := stream.read(chunk_bytes):
                    hasher.update(chunk)
                    size += len(chunk)
            yield {
                "names": row["names"],
                "size_bytes": size,
                "sha256": hasher.hexdigest(),
            }

    return _map_files(
        _repartition_listing(listing),
        hash_partition,
        "names array<string>, size_bytes bigint, sha256 string",
    )


def _list_pending_ranges(
    pending: DataFrame,
    root: str,
    pattern: str,
    budget: int,
    open_pager: PagerFactory | None,
) -> DataFrame:
    """Run one listing pass, returning the files found and the remaining ranges, which have null ``names``."""
    limit = names_per_range(pending.sparkSession)

    def list_partition(rows: Iterator[dict]) -> Iterator[dict]:
        (filesystem, base_path), pager = (
            resolve_filesystem(root),
            open_pager and open_pager(),
        )
        queue = deque(NameRange(**row) for row in rows)
        for _ in range(budget):
            if not queue:
                break
            name_range = queue.popleft()
            folder = f"{base_path}/{name_range.location}".rstrip("/")
            for entry in (
                list_range(pager, folder, name_range, limit)
                if pager
                else list_unordered(filesystem, folder)
            ):
                if isinstance(entry, NameRange):
                    yield entry._asdict()
                    continue
                name, is_folder = entry
                location = posixpath.join(name_range.location, name.removesuffix("/"))
                if is_folder and len(queue) < budget:
                    queue.append(NameRange(location))
                elif is_folder:
                    yield NameRange(location)._asdict()
                elif (
                    names := _read_original_names(filesystem, base_path, location)
                ) and _matches_glob(names, pattern):
                    yield {"location": location, "names": names}
        yield from (name_range._asdict() for name_range in queue)

    return _map_files(
        pending,
        list_partition,
        "location string, after string, up_to string, names array<string>",
    )


def _matches_glob(names: list[str], pattern: str) -> bool:
    return fnmatchcase("/".join(names) if "/" in pattern else names[-1], pattern)


def _read_original_names(
    filesystem: FileSystem, base_path: str, location: str
) -> list[str] | None:
    if not location.startswith(f"{ESCAPED_FOLDER}/"):
        return location.split("/")
    if location.endswith(_NAMES_SUFFIX):
        return None
    with filesystem.open_input_stream(
        f"{base_path}/{location}{_NAMES_SUFFIX}"
    ) as stream:
        return json.loads(stream.read())


def _is_storable_path(names: Column) -> Column:
    def is_valid_name(name: Column) -> Column:
        return (
            ~name.isin("", ".", "..")
            & ~name.rlike(r"[/\\:\x00-\x1f]")
            & (octet_length(name) <= _LONGEST_NAME)
        )

    is_valid_length = octet_length(array_join(names, "/")) <= _LONGEST_PATH
    return forall(names, is_valid_name) & is_valid_length & (names[0] != ESCAPED_FOLDER)


def _find_conflicting_paths(files: DataFrame) -> DataFrame:
    """Return the paths used by multiple files, or by both a file and a folder."""
    ancestors = transform("names", lambda _, depth: F.slice("names", 1, depth))
    paths_df = files.select("names").union(files.select(explode(ancestors)).distinct())
    return paths_df.groupBy("names").count().where(col("count") > 1)


def _repartition_listing(listing: DataFrame) -> DataFrame:
    return listing.select("location", "names").repartition(
        shuffle_partition_count(listing.sparkSession), "location"
    )


def _map_files(
    rows: DataFrame,
    partition_func: Callable[[Iterator[dict]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``partition_func`` to each partition's rows, emitting the results in Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, buffered_bytes = [], 0
        for result in partition_func(
            row for batch in batches for row in batch.to_pylist()
        ):
            results.append(result)
            buffered_bytes += _ROW_BYTES + len(result.get("content", b""))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(results, arrow_schema)
                results, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return rows.mapInArrow(map_batches, schema)
