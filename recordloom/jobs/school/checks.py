"""Data quality checks for raw enrolment records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from recordloom.operators import cleaning, validation
from recordloom.operators.enrolment import STUDENT_CONSTRAINTS
from recordloom.sources.tables import read_table


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all column and CHECK constraint violations in a single scan, one row per record and constraint."""
    checks = validation.column_conditions(STUDENT_CONSTRAINTS) | _check_constraints()
    violations_df = validation.check_conditions(
        read_table(spark, data_dir, "students"), checks
    )
    return violations_df.select("entry_id", "constraint_name")


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full records that violate a not-null, length, range or enum constraint."""
    return validation.check_columns(
        read_table(spark, data_dir, "students"), STUDENT_CONSTRAINTS
    )


def check_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full records that violate a named CHECK constraint."""
    return validation.check_conditions(
        read_table(spark, data_dir, "students"), _check_constraints()
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys that would violate a primary key on student ID or a unique index on name and age."""
    students_df = read_table(spark, data_dir, "students")
    first_entry_id = F.min("entry_id").alias("first_entry_id")
    pk_violations_df = validation.check_unique(
        students_df, ["sid"], first_entry_id, primary=True
    )
    unique_violations_df = validation.check_unique(
        students_df, ["sname", "sage"], first_entry_id
    )
    return (
        pk_violations_df.withColumn("constraint_name", lit("primary_sid"))
        .unionByName(
            unique_violations_df.withColumn("constraint_name", lit("unique_name_age")),
            allowMissingColumns=True,
        )
        .select(
            "constraint_name", "first_entry_id", "sid", "sname", "sage", "row_count"
        )
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim student names, reject blank ones, and add a locale-independent uppercase form."""
    cleaned_df = cleaning.clean_names(read_table(spark, data_dir, "students"), "sname")
    return cleaned_df.select(
        "entry_id", "clean_name", "upper_name", validation.REJECT_REASON
    )


def _check_constraints() -> dict[str, Column]:
    return {
        "check_school_age": col("sage").between(6, 120),
        "check_minor_has_birth": (col("sage") >= 18) | col("birth").isNotNull(),
    }
