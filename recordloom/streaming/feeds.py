"""Read an append-only log of files as a stream with bounded batch sizes."""

import json
import uuid
from collections import deque
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    format_string,
    spark_partition_id,
    unix_micros,
)
from pyspark.sql.types import StructType

from recordloom.plans.lineage import materialize
from recordloom.session import core_count
from recordloom.sources import folders
from recordloom.sources.outputs import Output
from recordloom.sources.schemas import TABLE_SCHEMAS
from recordloom.sources.tables import TARGET_FILE_BYTES, read_table, table_path

# Maximum input bytes per batch; a larger file forms its own batch. Defaults to four target-size files per core.
MAX_BATCH_BYTES_SETTING = "spark.recordloom.maxBatchBytes"

_MIN_FILE_BYTES = 1024 * 1024
# By default, Spark skips files that are more than a week older than the newest file.
_UNLIMITED_FILE_AGE = "36500d"


class _LogFile(NamedTuple):
    modified: int
    path: str
    size: int
    arrivals: Sequence[int] = ()


def stream_files(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream a single file, or all existing and new files under a directory, in place and oldest first.

    Each batch is limited to ``files_per_batch`` files if given, and otherwise by ``MAX_BATCH_BYTES_SETTING``.
    The limit may change between runs. Files must appear atomically and be immutable.
    """
    if files_per_batch is not None and files_per_batch < 1:
        raise ValueError(f"a batch has one file or more, not {files_per_batch}")
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": _max_batch_bytes(spark)}
    )
    if folders.is_file(spark, location):
        # Spark can stream a single file only if its path is a glob pattern.
        location = f"{location[:-1]}[{location[-1]}]"
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.options(
        maxFileAge=_UNLIMITED_FILE_AGE, recursiveFileLookup=True, **limit, **options
    ).load(location)


def stream_table(
    output: Output, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table with ``stream_files``, with no guarantee of row order.

    Files may be added between runs. A run fails if a file was rewritten, since rows would be lost or duplicated.
    """
    location = table_path(data_dir, table)
    stream = stream_files(output.spark, location, TABLE_SCHEMAS[table], files_per_batch)
    _write_manifest(output, _find_new_files(output, location))
    return stream


def replay_table(
    output: Output,
    data_dir: str,
    table: str,
    arrival_column: str,
    columns: Sequence[str],
    batches: int | None = None,
) -> DataFrame:
    """Stream ``columns`` of a table in batches ordered by ascending ``arrival_column``.

    If the files were written sequentially in arrival order, they are streamed in place, and new files must preserve
    that order. Otherwise, or if a number of ``batches`` is given, the table is first sorted into a ``Spool``.
    The first run in an output directory determines the mode for all later runs.
    """
    if batches is not None and batches < 1:
        raise ValueError(f"a stream has one batch or more, not {batches}")
    spark = output.spark
    location = table_path(data_dir, table)
    known_files = _load_known_files(output)
    df = read_table(spark, data_dir, table)
    columns = list(dict.fromkeys([arrival_column, *columns]))
    if known_files or (batches is None and not Spool(output).is_used):
        new_files = _with_arrival_ranges(
            _find_new_files(output, location), df, arrival_column
        )
        if _are_in_arrival_order([*known_files, *new_files]):
            _write_manifest(output, new_files)
            return stream_files(spark, location, df.schema).select(*columns)
        if known_files:
            raise ValueError(
                f"the new files of {table} are out of order. Run it in a new folder to include them."
            )
    return _spool_new_rows(
        output,
        df.select(*columns),
        table,
        folders.size_in_bytes(spark, location),
        batches or 1,
    )


class Spool:
    """An on-disk queue of sorted batches from an unordered table, released to the stream one at a time.

    Spark's file source orders files by modification time, which a job cannot set on object stores.
    """

    def __init__(self, output: Output):
        self._spark = output.spark
        self.folder = f"{output.folder}/feed"
        self.released_folder = f"{self.folder}/released"
        self._runs = self._names("waiting")
        pending = (
            (run, name) for run in self._runs for name in self._names(f"waiting/{run}")
        )
        self._waiting = deque(
            (run, name) for run, name in pending if name.startswith("_batch=")
        )
        self._released = set(self._names("released"))

    @property
    def is_used(self) -> bool:
        """Whether any run has spooled a table in this output directory."""
        return bool(self._runs)

    def add(self, df: DataFrame) -> None:
        """Append rows to the queue, partitioned and ordered by their ``_batch`` column."""
        staging_dir = f"{self.folder}.drafts/{uuid.uuid4().hex}"
        df.write.partitionBy("_batch").parquet(staging_dir)
        folders.make_folder(self._spark, self.released_folder)
        folders.rename(
            self._spark, staging_dir, f"{self.folder}/waiting/{len(self._runs):08d}"
        )

    def release_next(self, consumed: int) -> None:
        """Release the next batch if all released batches are ``consumed``, or complete an interrupted release."""
        if self._waiting:
            run, partition_dir = self._waiting[0]
            batch_name = f"{run}-{partition_dir.partition('=')[2]}"
            if batch_name in self._released or len(self._released) <= consumed:
                target_dir = f"{self.released_folder}/{batch_name}/{uuid.uuid4().hex}"
                folders.rename(
                    self._spark,
                    f"{self.folder}/waiting/{run}/{partition_dir}",
                    target_dir,
                )
                self._released.add(batch_name)
                self._waiting.popleft()

    def _names(self, subfolder: str) -> list[str]:
        return folders.list_names(self._spark, f"{self.folder}/{subfolder}")


def _spool_new_rows(
    output: Output, df: DataFrame, table: str, size_bytes: int, batches: int
) -> DataFrame:
    """Spool the rows that are not yet spooled, and return a stream of the released batches.

    New rows are identified by the arrival column, which must be the first column, so source files may be rewritten.
    """
    spark = output.spark
    spool = Spool(output)
    arrival_column = df.columns[0]
    if spool.is_used:
        spooled_df = (
            spark.read.schema(df.schema)
            .parquet(spool.folder, recursiveFileLookup=True)
            .select(arrival_column)
        )
        spooled_count, max_arrival = spooled_df.agg(
            count("*"), F.max(arrival_column)
        ).first()
        df = materialize(df.join(spooled_df, arrival_column, "anti"))
        new_count, late_count = df.agg(
            count("*"), count_if(col(arrival_column) < max_arrival)
        ).first()
        if late_count:
            raise ValueError(
                f"{late_count} new rows of {table} are out of order: their {arrival_column} is below {max_arrival}, "
                "which the stream has taken in already. Run it in a new folder to include them."
            )
        size_bytes = size_bytes * new_count // max(spooled_count + new_count, 1)

    batches = max(batches, size_bytes // _max_batch_bytes(spark))
    batch_bytes = size_bytes // batches
    files_per_batch = max(
        batch_bytes // TARGET_FILE_BYTES,
        min(core_count(spark), 1 + batch_bytes // _MIN_FILE_BYTES),
    )
    batch_id = format_string("%08d", floor(spark_partition_id() / files_per_batch))
    spool.add(
        df.repartitionByRange(batches * files_per_batch, arrival_column).withColumn(
            "_batch", batch_id
        )
    )
    reader = spark.readStream.schema(df.schema).option(
        "maxFileAge", _UNLIMITED_FILE_AGE
    )
    return reader.parquet(spool.released_folder, recursiveFileLookup=True)


def _max_batch_bytes(spark: SparkSession) -> int:
    return int(
        spark.conf.get(
            MAX_BATCH_BYTES_SETTING, str(4 * core_count(spark) * TARGET_FILE_BYTES)
        )
    )


def _load_known_files(output: Output) -> list[_LogFile]:
    """Load the files discovered by earlier runs. Like Spark's file source log, this has one entry per file."""
    manifest_dir = f"{output.folder}/followed"
    manifests = (
        folders.read_text(output.spark, f"{manifest_dir}/{name}")
        for name in _list_manifests(output)
    )
    return [
        _LogFile(*entry) for manifest in manifests for entry in json.loads(manifest)
    ]


def _list_manifests(output: Output) -> list[str]:
    return [
        name
        for name in folders.list_names(output.spark, f"{output.folder}/followed")
        if name.endswith(".list")
    ]


def _write_manifest(output: Output, files: Sequence[_LogFile]) -> None:
    if files:
        manifest_path = (
            f"{output.folder}/followed/{len(_list_manifests(output)):08d}.list"
        )
        folders.create_text(output.spark, manifest_path, json.dumps(files))


def _find_new_files(output: Output, location: str) -> list[_LogFile]:
    files_df = output.spark.read.format("binaryFile").load(
        location, recursiveFileLookup=True
    )
    metadata = (
        unix_micros("_metadata.file_modification_time"),
        "_metadata.file_path",
        "_metadata.file_size",
    )
    listed = set(map(tuple, files_df.select(*metadata).collect()))
    known = {file[:3] for file in _load_known_files(output)}
    if changed := known - listed:
        raise ValueError(
            f"{min(changed)[1]} has been rewritten or removed since the stream found it, but a log that is read "
            "where it lies may only gain files. Run the stream in a new folder."
        )
    return [_LogFile(*entry) for entry in sorted(listed - known)]


def _with_arrival_ranges(
    files: Sequence[_LogFile], df: DataFrame, arrival_column: str
) -> list[_LogFile]:
    """Add the min and max arrival to each non-empty file, scanning only that column of the given files."""
    path = col("_metadata.file_path")
    ranges_df = (
        df.filter(path.isin([file.path for file in files]))
        .groupBy(path)
        .agg(F.min(arrival_column), F.max(arrival_column))
    )
    ranges_by_path = {row[0]: row[1:] for row in ranges_df.collect()}
    return [file._replace(arrivals=ranges_by_path.get(file.path, ())) for file in files]


def _are_in_arrival_order(files: Sequence[_LogFile]) -> bool:
    pairs = pairwise(sorted(file for file in files if file.arrivals))
    return all(
        prev.modified < curr.modified and prev.arrivals[1] < curr.arrivals[0]
        for prev, curr in pairs
    )
