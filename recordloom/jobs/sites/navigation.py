"""Jobs that analyze site links and navigation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recordloom.operators import links
from recordloom.sources.sites import read_pages
from recordloom.sources.tables import read_table


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's inline links, and classify them as external, anchor, source file or other."""
    links_df = links.extract_links(read_pages(spark, data_dir))
    return links_df.select(
        "file_id", "link_no", "link_target", "link_path", "fragment", "link_class"
    )


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the internal links whose target does not exist."""
    broken_links_df = links.broken_links(
        read_pages(spark, data_dir), read_table(spark, data_dir, "site_files")
    )
    return broken_links_df.select("file_id", "link_no", "link_target", "resolved_path")


def reachable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's minimum click depth from its site's home page or menu, or null if it is unreachable."""
    depths_df = links.compute_click_depths(read_pages(spark, data_dir))
    return depths_df.select(
        "file_id", "site", "file_path", col("depth").alias("min_clicks")
    )


def prev_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each menu entry with its previous and next entries, across chapter boundaries."""
    files_df = read_table(spark, data_dir, "site_files")
    return links.parse_menu_entries(
        files_df.filter(col("file_path").endswith(links.MENU_NAME))
    )
