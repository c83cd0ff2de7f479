"""Sorting, pagination and sampling."""

from pyspark.sql import DataFrame, SparkSession

from recordloom.operators import relational
from recordloom.plans.scans import with_row_number
from recordloom.plans.slices import SortKey
from recordloom.sources.tables import read_table


def order_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each student a global row number, ordered by name and then age descending, with nulls last."""
    students = read_table(spark, data_dir, "students").select(
        "entry_id", "sname", "sage"
    )
    return with_row_number(
        students,
        [],
        ["sname", SortKey("sage", descending=True), "entry_id"],
        "sort_position",
    )


def take_page(
    spark: SparkSession, data_dir: str, page_size: int | None = None
) -> DataFrame:
    """Return the first page of orders, newest first. The page size defaults to 20 and ranges from 1 to 100."""
    headers = read_table(spark, data_dir, "order_headers")
    return relational.take_page(
        headers, [SortKey("created_at", descending=True), "order_id"], page_size
    )


def sample_and_shuffle(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Draw a reproducible bootstrap sample of order lines: with replacement and the same size as the input."""
    lines = read_table(spark, data_dir, "order_lines").select("line_id", "order_id")
    return relational.sample_and_shuffle(lines, "line_id", seed)
