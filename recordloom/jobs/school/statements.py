"""Inserts, updates and deletes on the school tables. Each publishes a new version without modifying the inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, try_add

from recordloom.operators import enrolment, maintenance
from recordloom.plans.joins import lookup
from recordloom.sources.outputs import Output
from recordloom.sources.tables import read_table, read_tables


def maintain_school_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the maintenance script as four transactions, and return the remaining students with their class names."""
    students_df, classes_df = read_tables(spark, data_dir, "students", "school_classes")
    output = Output(spark, output_dir)

    with output.commit("rename class") as txn:
        txn.write(
            "classes",
            maintenance.update_where(
                classes_df, col("cid") == 1001, {"cname": lit("renamed")}
            ),
        )
        txn.write("students", students_df)
    with output.commit("close class") as txn:
        child_tables = {"students": output.read("students")}
        classes_df, remaining_children = maintenance.cascade_delete(
            output.read("classes"), child_tables, "cid", col("cid") == 1004
        )
        txn.write("classes", classes_df)
        txn.write("students", remaining_children["students"])
    with output.commit("remove minors") as txn:
        txn.write(
            "students",
            maintenance.delete_where(output.read("students"), col("sage") < 18),
        )
        txn.abandon()
    with output.commit("remove five-year-olds") as txn:
        txn.write(
            "students",
            maintenance.delete_where(output.read("students"), col("sage") == 5),
        )

    roster_df = lookup(output.read("students"), output.read("classes"), "cid")
    return roster_df.select("entry_id", "sid", "sname", "sage", "cid", "cname")


def insert_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert a class with the default name for each class ID referenced by students but missing from the table."""
    students_df, classes_df = read_tables(spark, data_dir, "students", "school_classes")
    missing_classes_df = (
        students_df.select("cid").dropna().distinct().join(classes_df, "cid", "anti")
    )
    all_classes_df = maintenance.insert_rows(
        classes_df, missing_classes_df, defaults={"cname": "unnamed"}
    )
    return Output(spark, output_dir).publish({"classes": all_classes_df})["classes"]


def update_where(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """For each student assigned to a class, increment the age and fill a null gender with the default."""
    assignments = {
        "sage": try_add("sage", lit(1)),
        "gender": coalesce("gender", lit(enrolment.DEFAULT_GENDER)),
    }
    updated_df = maintenance.update_where(
        read_table(spark, data_dir, "students"), col("cid") > 0, assignments
    )
    return Output(spark, output_dir).publish({"students": updated_df})["students"]


def delete_where(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    below_age: int = 18,
) -> DataFrame:
    """Delete students younger than ``below_age``. Rows with a null age are retained."""
    remaining_df = maintenance.delete_where(
        read_table(spark, data_dir, "students"), col("sage") < below_age
    )
    return Output(spark, output_dir).publish({"students": remaining_df})["students"]


def assign_serial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the next available student ID to each record that needs one, in entry order."""
    return enrolment.assign_student_ids(
        read_table(spark, data_dir, "students").select("entry_id", "sid")
    )
