"""Logical backup and restore of a namespace."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from recordloom.operators.enrolment import DEFAULT_GENDER
from recordloom.sources import catalog, dumps, folders
from recordloom.sources.outputs import Output
from recordloom.sources.tables import read_tables

# Chinese comments for the student table and its key column: "student table" and "primary key".
TABLE_COMMENT = "学生表"
KEY_COMMENT = "主键ID"


def dump_namespace(spark: SparkSession, namespace: str, output_dir: str) -> DataFrame:
    """Dump a namespace's table and view DDL along with its data, and return the DDL statements."""
    output = Output(spark, output_dir)
    dumps.dump_namespace(output, namespace)
    ddl_df = spark.read.text(
        folders.make_folder(spark, output.path("definitions")), wholetext=True
    )
    return ddl_df.select("_metadata.file_name", col("value").alias("statement"))


def restore_namespace(
    spark: SparkSession, dump_dir: str, namespace: str, output_dir: str | None = None
) -> DataFrame:
    """Restore a dump into a new namespace with its data in ``output_dir``, and list its tables and views."""
    dumps.restore_namespace(
        Output(spark, dump_dir),
        namespace,
        output_dir or folders.new_shared_path(spark, "output"),
    )
    return (
        spark.sql(f"SHOW TABLES IN {catalog.identifier(namespace)}")
        .filter("namespace != ''")
        .drop("isTemporary")
    )


def dump_and_restore_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a recovery test: dump the school tables and roster view, drop them, and restore them from the dump.

    Students with a null gender are inserted after the restore, so that they get the restored column default. Returns
    the restored roster with the restored comments. The dump is retained in ``output_dir``.
    """
    students_df, classes_df = read_tables(spark, data_dir, "students", "school_classes")
    source_namespace, restored_namespace = (
        f"school_{role}_{uuid.uuid4().hex[:12]}" for role in ("original", "restored")
    )
    dump_output = Output(spark, output_dir)
    try:
        _create_school_namespace(
            source_namespace, students_df.dropna(subset="gender"), classes_df
        )
        dumps.dump_namespace(dump_output, source_namespace)
    finally:
        catalog.drop_namespace_cascade(spark, source_namespace)

    dumps.restore_namespace(
        dump_output, restored_namespace, f"{dump_output.folder}/{restored_namespace}"
    )
    catalog.insert_into(
        f"{restored_namespace}.students",
        students_df.filter(col("gender").isNull()).drop("gender"),
    )
    comment_cols = {
        "table_comment": lit(
            spark.catalog.getTable(f"{restored_namespace}.students").description
        ),
        "key_comment": lit(
            spark.table(f"{restored_namespace}.students")
            .schema["entry_id"]
            .metadata.get("comment")
        ),
    }
    return spark.table(f"{restored_namespace}.roster").withColumns(comment_cols)


def _create_school_namespace(
    namespace: str, students_df: DataFrame, classes_df: DataFrame
) -> None:
    spark = students_df.sparkSession
    scratch_dir = folders.create_scratch_folder(spark, "school")
    catalog.create_namespace(spark, namespace, "School records")
    columns = catalog.build_column_definitions(
        students_df, {"gender": f"'{DEFAULT_GENDER}'"}, {"entry_id": KEY_COMMENT}
    )
    catalog.create_table(
        spark,
        f"{namespace}.students",
        columns,
        f"{scratch_dir}/students",
        TABLE_COMMENT,
    )
    catalog.create_table(
        spark,
        f"{namespace}.classes",
        catalog.build_column_definitions(classes_df),
        f"{scratch_dir}/classes",
    )
    catalog.insert_into(f"{namespace}.students", students_df)
    catalog.insert_into(f"{namespace}.classes", classes_df)
    spark.sql(
        f"CREATE VIEW {namespace}.roster AS SELECT s.*, c.cname "
        f"FROM {namespace}.students s LEFT JOIN {namespace}.classes c ON s.cid = c.cid"
    )
