"""Jobs that create, load, describe and migrate the school's catalog tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit

from recordloom.functions.rules import as_map
from recordloom.operators import enrolment
from recordloom.operators.migration import Migration
from recordloom.operators.validation import (
    REJECT_REASON,
    accepted,
    filter_rejected_rows,
)
from recordloom.plans.lineage import materialize
from recordloom.sources import catalog, dumps
from recordloom.sources.catalog import ColumnDefinition
from recordloom.sources.outputs import Draft, Output
from recordloom.sources.tables import read_table, read_tables, table_path

NAMESPACE = "school"
TABLE_COMMENTS = {
    "classes": "The school's classes",
    "students": "The students who are enrolled",
}
TABLE_COLUMNS = {
    "classes": [
        ColumnDefinition("cid", "bigint", comment="class number"),
        ColumnDefinition("cname", "string", comment="class name"),
    ],
    "students": [
        ColumnDefinition(
            "entry_id", "bigint", comment="the enrolment record that this row came from"
        ),
        ColumnDefinition("sid", "bigint", comment="student number"),
        ColumnDefinition(
            "sname", f"varchar({enrolment.MAX_NAME_LENGTH})", comment="name"
        ),
        ColumnDefinition("sage", "smallint", comment="age in years"),
        ColumnDefinition(
            "gender",
            "string",
            default=f"'{enrolment.DEFAULT_GENDER}'",
            comment="male or female",
        ),
        ColumnDefinition("cid", "bigint", comment="class number"),
        ColumnDefinition("birth", "timestamp_ntz", comment="time of birth"),
    ],
}


def load_school_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str = NAMESPACE,
) -> DataFrame:
    """Reload the ``classes`` and ``students`` tables from raw enrolments, and return each record's load result.

    Rejected records are written to ``quarantine``, and the column metadata of both tables to ``columns``.
    """
    enrolments_df, classes_df = read_tables(
        spark, data_dir, "students", "school_classes"
    )
    validated_df = materialize(enrolment.validate_enrolments(enrolments_df))
    with Output(spark, output_dir).commit() as txn:
        class_table = _truncate_and_load(txn, namespace, "classes", classes_df)
        student_table = _truncate_and_load(
            txn,
            namespace,
            "students",
            enrolment.assign_student_ids(accepted(validated_df)),
        )
        columns_df = catalog.describe_table(spark, class_table).union(
            catalog.describe_table(spark, student_table)
        )
        quarantine_df = txn.write_all(
            {"quarantine": filter_rejected_rows(validated_df), "columns": columns_df}
        )["quarantine"]
    loaded_df = spark.table(student_table).select("entry_id", "sid", "gender")
    return loaded_df.unionByName(
        quarantine_df.select("entry_id", REJECT_REASON), allowMissingColumns=True
    )


def drop_school_tables(spark: SparkSession, namespace: str = NAMESPACE) -> None:
    """Drop the school tables and their namespace, if they exist. The data files are not deleted."""
    catalog.drop_namespace_cascade(spark, namespace)


def create_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create and load the typed ``classes`` table in a separate namespace, and read it back from the catalog."""
    with Output(spark, output_dir).commit() as txn:
        return spark.table(
            _truncate_and_load(
                txn,
                "timetable",
                "classes",
                read_table(spark, data_dir, "school_classes"),
            )
        )


def truncate_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Truncate a populated ``classes`` table for a new school year, and reinsert only the classes with students."""
    students_df, classes_df = read_tables(spark, data_dir, "students", "school_classes")
    with Output(spark, output_dir).commit() as txn:
        table = _truncate_and_load(txn, "next_year", "classes", classes_df)
        catalog.truncate_table(spark, table, txn.path("attended_classes"))
        catalog.insert_into(
            table, classes_df.join(students_df.select("cid").distinct(), "cid", "semi")
        )
    return spark.table(table)


def describe_table(
    spark: SparkSession, data_dir: str, table: str = "students"
) -> DataFrame:
    """Register an input table in the catalog, and list its columns with their data types and non-null counts.

    Every row also includes the table's DDL in the ``definition`` column.
    """
    df = read_table(spark, data_dir, table)
    qualified_name = f"inputs.{table}"
    catalog.create_namespace(spark, "inputs")
    catalog.drop_table(spark, qualified_name)
    catalog.create_table(
        spark,
        qualified_name,
        catalog.build_column_definitions(df),
        table_path(data_dir, table),
    )
    non_null_counts = as_map({col_name: count(col_name) for col_name in df.columns})
    counts_df = df.agg(non_null_counts.alias("counts")).select(
        explode("counts").alias("column_name", "filled_rows")
    )
    columns_df = (
        catalog.describe_table(spark, qualified_name)
        .select("column_name", "data_type")
        .join(counts_df, "column_name")
    )
    return columns_df.withColumn(
        "definition", lit(dumps.definition(spark, qualified_name))
    )


def evolve_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str = "registry",
) -> DataFrame:
    """Migrate enrolment records to the new schema in one rewrite, and register ``students`` with column defaults."""
    migration = (
        Migration(read_table(spark, data_dir, "students"))
        .retype("birth", "date")
        .rename("birth", "birthday")
        .set_default("birthday", "DATE '1900-01-01'")
        .retype("sage", "bigint")
        .rename("sage", "age")
        .add("is_enrolled", "boolean", default="true")
        .drop("cid")
    )
    columns = [
        ColumnDefinition(
            field.name,
            field.dataType.simpleString(),
            migration.defaults.get(field.name),
        )
        for field in migration.rows.schema
    ]
    output = Output(spark, output_dir)
    table = f"{namespace}.students"
    with output.commit() as txn:
        txn.write("students", migration.rows)
        txn.note(defaults=migration.defaults)
    catalog.create_namespace(spark, namespace)
    catalog.drop_table(spark, table)
    catalog.create_table(spark, table, columns, output.path("students"))
    return spark.table(table)


def _truncate_and_load(txn: Draft, namespace: str, name: str, df: DataFrame) -> str:
    """Create the table if it does not exist, truncate it, insert ``df``, and return its qualified name."""
    spark = df.sparkSession
    table = f"{namespace}.{name}"
    catalog.create_namespace(spark, namespace, "School records")
    catalog.create_table(
        spark, table, TABLE_COLUMNS[name], txn.path(name), TABLE_COMMENTS[name]
    )
    catalog.truncate_table(spark, table, txn.path(name))
    catalog.insert_into(table, df)
    return table
