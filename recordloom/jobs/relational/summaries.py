"""Counts, sums and unions, some implemented with named views and SQL routines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit

from recordloom.functions.money import total_or_zero
from recordloom.operators.orders import DRAFT, order_totals
from recordloom.operators.relational import sum_or_zero
from recordloom.sources import catalog, procedures
from recordloom.sources.tables import read_table, read_tables

SCHOOL_TOTAL = "school_total"

_TOTAL_RECORDS_BODY = """
DECLARE total BIGINT;
SET total = (SELECT count(*) FROM IDENTIFIER(counted));
IF total > 0 THEN
    SET result = total;
END IF;
"""


def class_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate student counts and ages per class, including empty classes, and add the ``school_total()`` result.

    Use ``catalog.drop_routine`` to drop the ``school_total`` routine this creates.
    """
    students, classes = read_tables(spark, data_dir, "students", "school_classes")
    catalog.create_view("counted_students", students)
    catalog.create_routine(
        spark, SCHOOL_TOTAL, "", "BIGINT", "(SELECT count(*) FROM counted_students)"
    )
    measures = {
        "student_count": count("*"),
        "with_age": count("sage"),
        "age_sum": F.sum("sage"),
    }
    class_stats = students.groupBy("cid").agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    classes_with_stats = classes.join(class_stats, "cid", "left").fillna(
        0, list(measures)
    )
    return classes_with_stats.withColumn(SCHOOL_TOTAL, call_function(SCHOOL_TOTAL))


def stored_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each age group's share of students using the ``total_records`` procedure and ``share_of`` function.

    The procedure returns the row count of the named table, or null if it is empty.
    """
    students = catalog.create_view(
        "whole_school", read_table(spark, data_dir, "students")
    )
    procedures.create_procedure(
        spark, "total_records", "counted STRING", "BIGINT", _TOTAL_RECORDS_BODY
    )
    catalog.create_routine(
        spark, "share_of", "part BIGINT, total BIGINT", "DOUBLE", "part / total"
    )
    total = lit(procedures.call_procedure(spark, "total_records", "whole_school"))
    age_counts = students.groupBy("sage").agg(count("*").alias("student_count"))
    return age_counts.withColumn(
        "share", call_function("share_of", col("student_count"), total)
    )


def create_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return the ``open_baskets`` view of draft orders with their totals."""
    headers, lines = read_tables(spark, data_dir, "order_headers", "order_lines")
    return catalog.create_view(
        "open_baskets",
        order_totals(headers.filter(col("order_status") == DRAFT), lines),
    )


def count_rows(
    spark: SparkSession, data_dir: str, table: str = "order_lines"
) -> DataFrame:
    """Count the rows in an input table."""
    return read_table(spark, data_dir, table).agg(count("*").alias("row_count"))


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students with a non-null name per class ID. Null class IDs form their own group."""
    return (
        read_table(spark, data_dir, "students")
        .groupBy("cid")
        .agg(count("sname").alias("named_students"))
    )


def group_having(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    """Find student names that occur at least ``min_count`` times and count the distinct classes for each."""
    per_class = (
        read_table(spark, data_dir, "students")
        .dropna(subset="sname")
        .groupBy("sname", "cid")
        .count()
    )
    per_name = per_class.groupBy("sname").agg(
        F.sum("count").alias("name_count"), count("cid").alias("class_count")
    )
    return per_name.filter(col("name_count") >= min_count)


def sum_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact totals of ordered units and amounts per product and currency."""
    total_amount = total_or_zero(F.sum(col("unit_amount") * col("quantity")))
    grouped = read_table(spark, data_dir, "order_lines").groupBy(
        "product_id", "unit_currency"
    )
    return grouped.agg(
        sum_or_zero("quantity").alias("units"), total_amount.alias("amount")
    )


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the class IDs of students and classes, keeping duplicates and nulls."""
    students, classes = read_tables(spark, data_dir, "students", "school_classes")
    return students.select("cid").union(classes.select("cid"))


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct class IDs across students and classes, treating nulls as equal."""
    return union_all(spark, data_dir).distinct()


def union_class_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both the UNION ALL and UNION DISTINCT of student and class ``cid`` values, tagged by ``union_kind``."""
    with_duplicates = union_all(spark, data_dir).select(
        lit("all").alias("union_kind"), "cid"
    )
    return with_duplicates.union(
        union_distinct(spark, data_dir).select(lit("distinct"), "cid")
    )
