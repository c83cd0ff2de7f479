"""Dumping a namespace as DDL and data, and restoring it under any name.

A dump is a single commit of an ``Output``: one file per CREATE statement in ``definitions``, numbered in dependency
order, and one Parquet dataset per table. It contains neither the namespace's name nor its storage locations.
"""

import re
from functools import partial

from pyspark.sql import SparkSession

from recordloom.session import run_concurrently
from recordloom.sources import catalog, folders
from recordloom.sources.catalog import identifier, quote_literal
from recordloom.sources.outputs import Output

_STRING_OR_COMMENT_PATTERN = (
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|--[^\n]*|/\*.*?\*/"""
)


def definition(spark: SparkSession, name: str) -> str:
    """Return the DDL that recreates a table or view in the current namespace, including defaults and comments.

    A table's location is omitted, and a view's references to objects in its own namespace are left unqualified.
    """
    table_info = spark.catalog.getTable(name)
    (statement,) = spark.sql(f"SHOW CREATE TABLE {identifier(name)}").first()
    # SHOW CREATE TABLE does not escape backslashes in comments.
    comments = {
        table_info.description,
        *(column.description for column in spark.catalog.listColumns(name)),
    }
    comments_by_clause = {
        "COMMENT '" + text.replace("'", "\\'") + "'": text
        for text in comments
        if text and "\\" in text
    }
    if comments_by_clause:
        clause_pattern = "|".join(
            map(re.escape, sorted(comments_by_clause, key=len, reverse=True))
        )
        statement = re.sub(
            clause_pattern,
            lambda match: f"COMMENT {quote_literal(comments_by_clause[match[0]])}",
            statement,
        )

    namespace = ".".join(table_info.namespace)
    table_pattern = "|".join(
        _identifier_pattern(table.rpartition(".")[2])
        for table in catalog.list_tables(spark, namespace)
    )
    qualifier_pattern = rf"(?<![.\w`])(?:{_identifier_pattern(table_info.catalog)}\s*\.\s*)?{_identifier_pattern(namespace)}\s*\.\s*(?={table_pattern})"
    strip_pattern = rf"(?is)({_STRING_OR_COMMENT_PATTERN})|{qualifier_pattern}|(?-i:\nLOCATION '(?:[^'\\]|\\.)*')"
    return re.sub(strip_pattern, lambda match: match[1] or "", statement).strip()


def dump_namespace(output: Output, namespace: str) -> None:
    """Export all tables and views of a namespace in one atomic commit."""
    spark = output.spark
    catalog_entries = list(
        map(spark.catalog.getTable, catalog.list_tables(spark, namespace))
    )
    table_names = [entry.name for entry in catalog_entries if entry.tableType != "VIEW"]
    ordered_views = sorted(
        (_count_nested_views(spark, f"{namespace}.{entry.name}"), entry.name)
        for entry in catalog_entries
        if entry.name not in table_names
    )
    with output.commit("dump") as pending_commit:
        for index, name in enumerate(
            [*table_names, *(name for _, name in ordered_views)], 1
        ):
            ddl_path = f"{pending_commit.path('definitions')}/{index:06d}-{name}.sql"
            folders.create_text(
                spark, ddl_path, definition(spark, f"{namespace}.{name}") + "\n"
            )
        pending_commit.write_all(
            {
                f"rows/{name}": spark.table(identifier(f"{namespace}.{name}"))
                for name in table_names
            }
        )
        pending_commit.note(comment=spark.catalog.getDatabase(namespace).description)


def restore_namespace(dump: Output, namespace: str, folder: str) -> None:
    """Restore the latest dump as ``namespace``, which must be absent or empty, storing its data in a new ``folder``."""
    spark, commit = dump.spark, dump.find("dump")
    if commit is None:
        raise LookupError(f"{dump.folder} holds no export")
    if folders.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    catalog.create_namespace(spark, namespace, commit.notes["comment"] or "")
    if catalog.list_tables(spark, namespace):
        raise ValueError(f"the namespace {namespace} is not empty")

    # A separate session shares the catalog without changing the caller's current namespace.
    ddl_session, load_actions = spark.newSession(), []
    ddl_session.catalog.setCurrentDatabase(namespace)
    for file_name in folders.list_names(spark, dump.path("definitions", commit)):
        name = file_name.partition("-")[2].removesuffix(".sql")
        statement = folders.read_text(
            spark, f"{dump.path('definitions', commit)}/{file_name}"
        )
        if f"rows/{name}" in commit.schemas:
            statement += f"LOCATION {quote_literal(folders.make_folder(spark, f'{folder}/{name}'))}"
            df = dump.read_commits(f"rows/{name}", [commit])
            load_actions.append(partial(catalog.insert_into, f"{namespace}.{name}", df))
        ddl_session.sql(statement)
    run_concurrently(spark, load_actions)


def _identifier_pattern(name: str) -> str:
    return rf"(?:`{re.escape(name)}`|{re.escape(name)}\b)"


def _count_nested_views(spark: SparkSession, view_name: str) -> int:
    """Count the views in a view's query plan. A view always has a higher count than any view it depends on."""
    return (
        spark.sql(f"EXPLAIN EXTENDED TABLE {identifier(view_name)}")
        .first()[0]
        .count("View (")
    )
