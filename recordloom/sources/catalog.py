"""Helpers for Spark catalog objects: namespaces, typed tables, views and routines.

Tables are external. Truncating or reloading one points it at a new location, and dropping one removes only its
catalog entry, so no data is deleted and in-flight readers keep the snapshot that they started with.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct
from pyspark.sql.types import StructField

from recordloom.sources import folders


@dataclass(frozen=True)
class ColumnDefinition:
    """A column's name and SQL type, with an optional default (a SQL expression) and comment."""

    name: str
    data_type: str
    default: str | None = None
    comment: str | None = None

    def ddl(self) -> str:
        """Return the column's DDL for a CREATE TABLE statement."""
        default_clause = "" if self.default is None else f" DEFAULT {self.default}"
        comment_clause = (
            "" if self.comment is None else f" COMMENT {quote_literal(self.comment)}"
        )
        return (
            f"{identifier(self.name)} {self.data_type}{default_clause}{comment_clause}"
        )


def build_column_definitions(
    rows: DataFrame,
    defaults: Mapping[str, str] | None = None,
    comments: Mapping[str, str] | None = None,
) -> list[ColumnDefinition]:
    """Build column definitions from a DataFrame's schema, with the given defaults and comments."""
    defaults, comments = defaults or {}, comments or {}
    return [
        ColumnDefinition(name, data_type, defaults.get(name), comments.get(name))
        for name, data_type in rows.dtypes
    ]


def create_namespace(spark: SparkSession, name: str, comment: str = "") -> None:
    """Create a namespace if it does not exist. It gets a dedicated empty folder, since Spark deletes that on drop."""
    location = quote_literal(
        folders.qualified(spark, folders.new_shared_path(spark, "namespace"))
    )
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {identifier(name)} COMMENT {quote_literal(comment)} LOCATION {location}"
    )


def drop_namespace(spark: SparkSession, name: str) -> None:
    """Drop a namespace if it exists. It must have no tables, and its folder must be empty."""
    if spark.catalog.databaseExists(name) and folders.list_names(
        spark, spark.catalog.getDatabase(name).locationUri
    ):
        raise ValueError(
            f"dropping the namespace {name} would delete the files in its folder"
        )
    spark.sql(f"DROP NAMESPACE IF EXISTS {identifier(name)} RESTRICT")


def drop_namespace_cascade(spark: SparkSession, namespace: str) -> None:
    """Drop a namespace, if it exists, along with its views and external tables. Data files are not deleted."""
    if spark.catalog.databaseExists(namespace):
        for name in list_tables(spark, namespace):
            (
                drop_view
                if spark.catalog.getTable(name).tableType == "VIEW"
                else drop_table
            )(spark, name)
        drop_namespace(spark, namespace)


def list_namespaces(spark: SparkSession) -> list[str]:
    """Return the sorted names of all namespaces."""
    return sorted(namespace.name for namespace in spark.catalog.listDatabases())


def list_tables(spark: SparkSession, namespace: str) -> list[str]:
    """Return the sorted, qualified names of a namespace's tables and views."""
    tables = spark.sql(f"SHOW TABLES IN {identifier(namespace)}").collect()
    # A temporary view dropped concurrently by another thread is listed as permanent, but still has no namespace.
    return sorted(
        f"{namespace}.{table.tableName}" for table in tables if table.namespace
    )


def create_table(
    spark: SparkSession,
    name: str,
    columns: Sequence[ColumnDefinition],
    location: str,
    comment: str = "",
    partition_by: Sequence[str] = (),
) -> None:
    """Create an external Parquet table over the file or folder at ``location``, unless the table already exists."""
    resolve_location = (
        folders.qualified if folders.is_file(spark, location) else folders.make_folder
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(identifier, partition_by))})"
        if partition_by
        else ""
    )
    comment_clause = f"COMMENT {quote_literal(comment)}" if comment else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {identifier(name)} ({', '.join(column.ddl() for column in columns)}) "
        f"USING parquet {partition_clause} {comment_clause} LOCATION {quote_literal(resolve_location(spark, location))}"
    )


def truncate_table(spark: SparkSession, name: str, new_location: str) -> None:
    """Truncate a table by pointing it at a new, empty folder. This keeps its schema and needs no scan."""
    if folders.list_names(spark, new_location):
        raise FileExistsError(f"{new_location} is not empty")
    spark.sql(
        f"ALTER TABLE {identifier(name)} SET LOCATION {quote_literal(folders.make_folder(spark, new_location))}"
    )


def insert_into(name: str, rows: DataFrame) -> None:
    """Append rows to a table, matching columns by name. Omitted columns take the table's defaults."""
    rows.sparkSession.sql(
        f"INSERT INTO {identifier(name)} BY NAME SELECT * FROM {{rows}}", rows=rows
    )


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Return one row per column of a table or view, with its declared type, default and comment."""

    def describe_field(field: StructField) -> Column:
        attributes = {
            "table_name": name,
            "column_name": field.name,
            "data_type": field.metadata.get(
                "__CHAR_VARCHAR_TYPE_STRING", field.dataType.simpleString()
            ),
            "default_value": field.metadata.get("CURRENT_DEFAULT"),
            "comment": field.metadata.get("comment"),
        }
        return struct(
            *(lit(value).cast("string").alias(key) for key, value in attributes.items())
        )

    return spark.tvf.inline(array(*map(describe_field, spark.table(name).schema)))


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop an external table if it exists."""
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType == "MANAGED"
    ):
        raise ValueError(f"dropping the managed table {name} would delete its files")
    spark.sql(f"DROP TABLE IF EXISTS {identifier(name)}")


def create_view(name: str, rows: DataFrame) -> DataFrame:
    """Create or replace a temporary view and return a DataFrame that reads from it."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)


def drop_view(spark: SparkSession, name: str) -> None:
    """Drop a view if it exists."""
    spark.sql(f"DROP VIEW IF EXISTS {identifier(name)}")


def create_routine(
    spark: SparkSession, name: str, parameters: str, return_type: str, body: str
) -> None:
    """Create or replace a temporary SQL function. Spark inlines its body into the queries that call it."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {identifier(name)}({parameters}) RETURNS {return_type} RETURN {body}"
    )


def drop_routine(spark: SparkSession, name: str) -> None:
    """Drop a temporary SQL function if it exists."""
    spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {identifier(name)}")


def identifier(name: str) -> str:
    """Quote each part of a dotted name as a SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def quote_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
