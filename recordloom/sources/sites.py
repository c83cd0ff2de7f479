"""Documentation sites, stored as a table or on disk in a ``site/snapshot_no`` folder layout."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    make_valid_utf8,
    size,
    split,
)

from recordloom.functions.markdown import PAGE_SUFFIX
from recordloom.sources import file_trees, folders
from recordloom.sources.tables import read_table, spread

SITE_DEPTH = 2


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored Markdown pages, partitioned across all cores because pattern matching on them is expensive."""
    return spread(
        read_table(spark, data_dir, "site_files").filter(
            col("file_path").endswith(PAGE_SUFFIX)
        ),
        "file_id",
    )


def write_sites(files: DataFrame, text_column: str, root: str) -> None:
    """Write ``text_column`` as UTF-8 to ``root/site/snapshot_no/file_path``."""
    names = concat(
        array("site", col("snapshot_no").cast("string")), split("file_path", "/")
    )
    file_trees.write_tree(
        files.select(names.alias("names"), col(text_column).alias("content")), root
    )


def export_sites(files: DataFrame) -> str:
    """Export stored site files to a scratch folder for file-based jobs, and return its path."""
    root = f"{folders.create_scratch_folder(files.sparkSession, 'sites')}/root"
    write_sites(files, "body", root)
    return root


def read_text_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Read the files under ``root`` that match a glob pattern, returning their ``names`` and UTF-8 ``body``."""
    files = file_trees.read_files(file_trees.list_tree(spark, root, pattern), root)
    return files.withColumn(
        "body", make_valid_utf8(col("content").cast("string"))
    ).drop("content")


def path_below(depth: int) -> Column:
    """Build ``file_path`` from ``names``, skipping the first ``depth`` path components."""
    return array_join(F.slice("names", depth + 1, size("names")), "/").alias(
        "file_path"
    )


def with_site_columns(files: DataFrame) -> DataFrame:
    """Parse the ``names`` of files written by ``write_sites`` into ``site``, ``snapshot_no`` and ``file_path``."""
    site = col("names")[0].alias("site")
    snapshot_no = col("names")[1].cast("bigint").alias("snapshot_no")
    return files.select(
        site, snapshot_no, path_below(SITE_DEPTH), *files.drop("names", "path").columns
    )
