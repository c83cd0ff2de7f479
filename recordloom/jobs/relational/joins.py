"""Jobs that join students to classes, and order lines to products and orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from recordloom.functions.money import subtotal
from recordloom.functions.rules import first_matching_label
from recordloom.operators import relational
from recordloom.operators.enrolment import AGE_RANGE
from recordloom.sources import catalog
from recordloom.sources.tables import read_tables

ROSTER_VIEW = "student_roster"
MISSING_NAME = "<missing>"

_STUDENT_CLASS_COLUMNS = ["entry_id", "sid", "sname", "sage", "cid", "cname"]


def student_roster_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return the ``student_roster`` view of students with their class names.

    Use ``catalog.drop_view`` to drop it.
    """
    aliases = {"sname": "student_name", "sage": "age", "cname": "class_name"}
    return catalog.create_view(
        ROSTER_VIEW, join_inner(spark, data_dir).drop("cid").withColumnsRenamed(aliases)
    )


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join students to classes, returning matched students with their class name."""
    return _join_students_to_classes(spark, data_dir, "inner")


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join students to classes, with a null class name for unmatched students."""
    return _join_students_to_classes(spark, data_dir, "left")


def join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right join students to classes. An empty class appears once, with null student columns."""
    return join_inner(spark, data_dir).unionByName(
        _find_empty_classes(spark, data_dir), allowMissingColumns=True
    )


def join_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join students and classes, keeping unmatched rows from both sides."""
    joined = join_left(spark, data_dir).unionByName(
        _find_empty_classes(spark, data_dir), allowMissingColumns=True
    )
    match_kinds = {
        "class_only": col("entry_id").isNull(),
        "student_only": col("cname").isNull(),
        "both": lit(True),
    }
    return joined.select(
        first_matching_label(match_kinds).alias("match_kind"), *_STUDENT_CLASS_COLUMNS
    )


def join_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students over the cross join of classes and valid ages, reporting zero for empty combinations."""
    students, classes = read_tables(spark, data_dir, "students", "school_classes")
    return relational.count_grid(
        classes, students, "cid", "sage", *AGE_RANGE, "student_count"
    )


def enrich_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich order lines with product names, using a placeholder when the product or its name is missing."""
    lines, products = read_tables(spark, data_dir, "order_lines", "products")
    product_names = products.select("product_id", "product_name")
    enriched = relational.enrich_with_default(
        lines,
        product_names,
        "product_id",
        "product_found",
        {"product_name": MISSING_NAME},
    )
    amount = subtotal(col("unit_amount"), col("quantity")).alias("subtotal")
    return enriched.select(
        "line_id", "order_id", "product_id", "product_found", "product_name", amount
    )


def lookup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each command's order and flag whether it was found."""
    commands, headers = read_tables(spark, data_dir, "order_commands", "order_headers")
    lookup_keys = commands.select("command_id", "order_id").distinct()
    return relational.enrich_with_default(lookup_keys, headers, "order_id", "found")


def split_by_existence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each order line by whether its parent order exists."""
    lines, headers = read_tables(spark, data_dir, "order_lines", "order_headers")
    matched, unmatched = relational.split_by_existence(
        lines.select("line_id", "order_id"), headers, "order_id"
    )
    return matched.withColumn("has_order", lit(True)).union(
        unmatched.withColumn("has_order", lit(False))
    )


def _join_students_to_classes(
    spark: SparkSession, data_dir: str, how: str
) -> DataFrame:
    students, classes = read_tables(spark, data_dir, "students", "school_classes")
    return students.join(classes, "cid", how).select(*_STUDENT_CLASS_COLUMNS)


def _find_empty_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find empty classes with a separate anti join, as Spark cannot split a skewed class in a right or full join."""
    students, classes = read_tables(spark, data_dir, "students", "school_classes")
    return classes.join(students.select("cid").distinct(), "cid", "anti")
