"""Parquet input tables and sorted table layouts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from recordloom.session import core_count
from recordloom.sources import folders
from recordloom.sources.schemas import TABLE_SCHEMAS

TARGET_FILE_BYTES = 256 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``, which is either a Parquet file or a folder of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def input_file_count(df: DataFrame) -> int:
    """Count a DataFrame's input files without fetching their names from the JVM."""
    return len(df._jdf.inputFiles())


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by ``key`` across all cores before expensive per-row work.

    The shuffle is skipped if the input already has at least one file per core.
    """
    num_cores = core_count(df.sparkSession)
    return df if input_file_count(df) >= num_cores else df.repartition(num_cores, key)


def target_file_count(spark: SparkSession, path: str) -> int:
    """Return the file count for rewriting ``path``, based on ``TARGET_FILE_BYTES`` with at least one file per core."""
    return max(
        core_count(spark), -(-folders.size_in_bytes(spark, path) // TARGET_FILE_BYTES)
    )


def cluster_by_keys(df: DataFrame, keys: Sequence[str], num_files: int) -> DataFrame:
    """Range-partition and sort rows so that each output file holds one sorted range of ``keys``.

    Parquet min/max statistics then enable data skipping for filters on the leading keys, much like a database
    index. The ranges use the full composite key, so a skewed value of the first key can span multiple files.
    """
    return df.repartitionByRange(num_files, *keys).sortWithinPartitions(*keys)
