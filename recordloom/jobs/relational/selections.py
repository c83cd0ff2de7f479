"""Filters and projections. Predicates follow SQL's three-valued logic: rows that evaluate to null are excluded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from recordloom.functions.rules import all_matching_labels
from recordloom.sources.tables import read_table

_STUDENT_COLUMNS = ["entry_id", "sname", "sage", "cid"]


def scan(spark: SparkSession, data_dir: str, table: str = "order_headers") -> DataFrame:
    """Read every row and column of an input table with its declared schema."""
    return read_table(spark, data_dir, table)


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select student numbers, names and ages with readable aliases, pruning unused columns from the scan."""
    aliases = {"sid": "student_no", "sname": "student_name", "sage": "age"}
    return (
        read_table(spark, data_dir, "students")
        .select("entry_id", *aliases)
        .withColumnsRenamed(aliases)
    )


def filter_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all named student filters in one scan, returning one row per filter and matching student."""
    filter_name = explode(all_matching_labels(_student_filters())).alias("filter_name")
    return read_table(spark, data_dir, "students").select(
        filter_name, *_STUDENT_COLUMNS
    )


def filter_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select students who are non-male minors or have a null class ID."""
    return _filter_students(spark, data_dir, "minor_or_unplaced")


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select students with a non-null name, including blank names."""
    return _filter_students(spark, data_dir, "has_name")


def filter_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select students whose name matches the case-sensitive LIKE pattern ``K_l%``."""
    return _filter_students(spark, data_dir, "name_like")


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select students in class 1001 or 1003."""
    return _filter_students(spark, data_dir, "in_classes")


def filter_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select students not in class 1001 or 1003. Students with a null class ID are also excluded."""
    return _filter_students(spark, data_dir, "not_in_classes")


def filter_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select students in classes 1001 to 1010, inclusive."""
    return _filter_students(spark, data_dir, "class_range")


def _filter_students(spark: SparkSession, data_dir: str, filter_name: str) -> DataFrame:
    """Apply one named filter. Unlike the combined scan, this allows predicate pushdown to the Parquet reader."""
    return (
        read_table(spark, data_dir, "students")
        .filter(_student_filters()[filter_name])
        .select(*_STUDENT_COLUMNS)
    )


def _student_filters() -> dict[str, Column]:
    cid = col("cid")
    return {
        "has_name": col("sname").isNotNull(),
        "minor_or_unplaced": ((col("sage") < 18) & ~(col("gender") == "male"))
        | cid.isNull(),
        "name_like": col("sname").like("K_l%"),
        "in_classes": cid.isin(1001, 1003),
        "not_in_classes": ~cid.isin(1001, 1003),
        "not_in_with_null": ~cid.isin(1001, None),
        "class_range": cid.between(1001, 1010),
    }
