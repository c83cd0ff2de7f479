"""School year-end processing, implemented as a stored procedure."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from recordloom.sources import catalog, folders, procedures
from recordloom.sources.outputs import Output
from recordloom.sources.tables import read_tables

CLOSE_YEARS_PROCEDURE = "close_years"

# Parquet tables do not support UPDATE, so each year reads only the previous partition and appends a new snapshot.
_CLOSE_YEARS_BODY = """
DECLARE students STRING DEFAULT school || '.students';
DECLARE classes STRING DEFAULT school || '.classes';
DECLARE closed INT DEFAULT 0;

WHILE closed < year_count DO
    INSERT INTO IDENTIFIER(school || '.archive') BY NAME
    SELECT * EXCEPT (after_year), closed + 1 AS after_year
    FROM IDENTIFIER(students)
    WHERE after_year = closed AND sage >= leaving_age;

    INSERT INTO IDENTIFIER(students) BY NAME
    SELECT * EXCEPT (sage, after_year), sage + 1 AS sage, closed + 1 AS after_year
    FROM IDENTIFIER(students)
    WHERE after_year = closed AND (sage >= leaving_age) IS NOT TRUE;

    INSERT INTO IDENTIFIER(classes) BY NAME
    SELECT * EXCEPT (after_year), closed + 1 AS after_year
    FROM IDENTIFIER(classes)
    WHERE after_year = closed AND cid IN (SELECT DISTINCT cid FROM IDENTIFIER(students) WHERE after_year = closed + 1);

    SET closed = closed + 1;
END WHILE;

SET result = (SELECT count(*) FROM IDENTIFIER(students) WHERE after_year = closed);
"""


def close_school_years(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: int = 3,
    leaving_age: int = 18,
) -> DataFrame:
    """Close ``years`` school years with the ``close_years`` procedure, and return every student's final state.

    Each iteration archives students who have reached ``leaving_age``, increments the age of the rest, and removes
    empty classes. The procedure runs on staging copies; ``students``, ``archive`` and ``classes`` are then published
    in a single commit. The procedure stays registered until dropped with ``procedures.drop_procedure``.
    """
    if years < 0:
        raise ValueError(f"the number of years cannot be {years}")
    students_df, classes_df = read_tables(spark, data_dir, "students", "school_classes")
    namespace = f"year_end_{uuid.uuid4().hex}"
    parameters = "school STRING, year_count INT, leaving_age INT"
    procedures.create_procedure(
        spark, CLOSE_YEARS_PROCEDURE, parameters, "BIGINT", _CLOSE_YEARS_BODY
    )
    try:
        _copy_tables(
            namespace,
            {
                "students": students_df,
                "classes": classes_df,
                "archive": students_df.limit(0),
            },
        )
        enrolled_total = procedures.call_procedure(
            spark, CLOSE_YEARS_PROCEDURE, namespace, years, leaving_age
        )
        final_tables = {
            "archive": spark.table(f"{namespace}.archive").withColumnRenamed(
                "after_year", "left_in_year"
            )
        }
        for name in ("students", "classes"):
            final_tables[name] = (
                spark.table(f"{namespace}.{name}")
                .filter(col("after_year") == years)
                .drop("after_year")
            )
        written_tables = Output(spark, output_dir).publish(final_tables)
    finally:
        catalog.drop_namespace_cascade(spark, namespace)

    all_students_df = written_tables["archive"].unionByName(
        written_tables["students"], allowMissingColumns=True
    )
    totals = {
        "enrolled_total": enrolled_total,
        "class_total": written_tables["classes"].count(),
    }
    return all_students_df.select(
        "entry_id", "cid", "sage", "left_in_year"
    ).withColumns({name: lit(total).cast("bigint") for name, total in totals.items()})


def _copy_tables(namespace: str, tables: dict[str, DataFrame]) -> None:
    spark = tables["students"].sparkSession
    scratch_dir = folders.create_scratch_folder(spark, "year-end")
    catalog.create_namespace(spark, namespace)
    for name, df in tables.items():
        table = f"{namespace}.{name}"
        staging_df = df.withColumn("after_year", lit(0))
        catalog.create_table(
            spark,
            table,
            catalog.build_column_definitions(staging_df),
            f"{scratch_dir}/{name}",
            partition_by=["after_year"],
        )
        catalog.insert_into(table, staging_df)
