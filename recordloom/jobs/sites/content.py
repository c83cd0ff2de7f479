"""Jobs that extract page content and preprocess pages for rendering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, size

from recordloom.functions.markdown import PAGE_SUFFIX
from recordloom.operators import links, pages
from recordloom.sources import file_trees, sites
from recordloom.sources.outputs import Output
from recordloom.sources.tables import read_table

SOURCE_BROWSER_URL = "https://source.example/"


def publish_site_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    base_url: str = SOURCE_BROWSER_URL,
) -> DataFrame:
    """Export the stored pages to a directory tree, and preprocess them for rendering."""
    pages_df = read_table(spark, data_dir, "site_files").filter(
        col("file_path").endswith(PAGE_SUFFIX)
    )
    return sites.with_site_columns(
        publish_folder(
            spark, sites.export_sites(pages_df), output_dir, base_url, sites.SITE_DEPTH
        )
    )


def publish_folder(
    spark: SparkSession,
    root: str,
    output_dir: str | None = None,
    base_url: str = SOURCE_BROWSER_URL,
    site_depth: int = 0,
) -> DataFrame:
    """Preprocess pages under ``root``: point source links at ``base_url`` and replace formulas with placeholders.

    Links resolve within a site, which is either the root or each directory ``site_depth`` levels below it. A single
    commit publishes the ``site`` directory tree, with every page at its original path, and the ``pages`` table, whose
    ``math`` column holds the formula for each placeholder.
    """
    pages_df = sites.read_text_files(spark, root, f"*{PAGE_SUFFIX}").select(
        "*", sites.path_below(site_depth)
    )
    processed_df = pages.extract_formulas(
        links.rewrite_source_links(pages_df, base_url), "page_text"
    )
    with Output(spark, output_dir).commit() as txn:
        written_df = txn.write(
            "pages",
            processed_df.select(
                file_trees.relative_path(), "names", "page_text", "math"
            ),
        )
        file_trees.write_tree(
            written_df.select("names", col("page_text").alias("content")),
            txn.path("site"),
        )
    return written_df.withColumn("formulas", size("math")).drop("math")


def read_corpus(spark: SparkSession, data_dir: str, pattern: str = "*") -> DataFrame:
    """Export the stored site files to a directory tree, and read it back as a table of paths, sizes and contents."""
    return sites.with_site_columns(
        read_folder(
            spark,
            sites.export_sites(read_table(spark, data_dir, "site_files")),
            pattern,
        )
    )


def read_folder(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Read the files under ``root`` that match a glob pattern, with their exact paths, contents and sizes in bytes."""
    size_bytes = octet_length("body").cast("bigint").alias("size_bytes")
    return sites.read_text_files(spark, root, pattern).select(
        file_trees.relative_path(), "*", size_bytes
    )


def rewrite_source_links(
    spark: SparkSession, data_dir: str, base_url: str = SOURCE_BROWSER_URL
) -> DataFrame:
    """Rewrite each page's source file links to point at a code browser, leaving all other text unchanged."""
    rewritten_df = links.rewrite_source_links(
        sites.read_pages(spark, data_dir), base_url
    )
    return rewritten_df.select("file_id", "page_text", "rewritten")


def extract_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all fenced code blocks and inline code spans."""
    return pages.extract_code(sites.read_pages(spark, data_dir))


def extract_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all display and inline formulas outside code blocks and spans."""
    return pages.extract_math(sites.read_pages(spark, data_dir))


def split_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each page into sections by heading, and link each section to its parent in the outline."""
    return pages.build_outline(
        sites.read_pages(spark, data_dir).select("file_id", "body")
    )
