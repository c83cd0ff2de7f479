"""DML operations and change capture. Each operation returns new DataFrames without modifying its input."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count_if, explode, lit, struct, when

from recordloom.functions.rules import as_map, is_not_true
from recordloom.plans.joins import lookup


def insert_rows(
    table: DataFrame, rows: DataFrame, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Append rows, filling missing columns with their default or null."""
    _require_columns(table, [*rows.columns, *(defaults or {})])
    values = {name: lit(value) for name, value in (defaults or {}).items()} | {
        n: col(n) for n in rows.columns
    }
    typed_cols = (
        values.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
        for field in table.schema
    )
    return table.unionByName(rows.select(*typed_cols))


def update_where(
    table: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update rows matching the condition. The condition and all assignments are evaluated on pre-update values."""
    _require_columns(table, list(assignments))
    return table.withColumns(
        {
            name: when(condition, value.cast(table.schema[name].dataType)).otherwise(
                col(name)
            )
            for name, value in assignments.items()
        }
    )


def delete_where(table: DataFrame, condition: Column) -> DataFrame:
    """Delete rows matching the condition. Rows where it evaluates to null are kept."""
    return table.filter(is_not_true(condition))


def cascade_delete(
    parent: DataFrame, children: Mapping[str, DataFrame], key: str, condition: Column
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete matching parent rows and their child rows. Existing orphans are kept."""
    deleted_keys = parent.filter(condition).select(key)
    remaining_children = {
        name: lookup(child, deleted_keys, key, "anti")
        for name, child in children.items()
    }
    return delete_where(parent, condition), remaining_children


def capture_row_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Diff two snapshots, returning the keys, ``operation``, and ``old`` and ``new`` values of each changed row."""
    values = struct(*(name for name in before.columns if name not in keys))
    joined = before.select(*keys, values.alias("old")).join(
        after.select(*keys, values.alias("new")), [*keys], "full"
    )
    operation = (
        when(col("old").isNull(), "INSERT")
        .when(col("new").isNull(), "DELETE")
        .otherwise("UPDATE")
    )
    return joined.filter(~col("old").eqNullSafe(col("new"))).withColumn(
        "operation", operation
    )


def build_audit_trail(
    changes: DataFrame, statements: Sequence[str], audit_name: str
) -> DataFrame:
    """Build one audit record per changed row, plus one per statement even if it affected no rows."""
    counts = as_map(
        {statement: count_if(col("operation") == statement) for statement in statements}
    )
    per_statement = changes.agg(counts.alias("counts")).select(
        lit("statement").alias("audit_level"),
        explode("counts").alias("operation", "row_count"),
    )
    per_row = changes.select(
        lit("row").alias("audit_level"), "*", lit(1).cast("bigint").alias("row_count")
    )
    audit_trail = per_row.unionByName(per_statement, allowMissingColumns=True)
    return audit_trail.withColumn(
        "message", concat(lit(f"[{audit_name}] "), "operation")
    )


def _require_columns(table: DataFrame, names: Sequence[str]) -> None:
    if missing := [name for name in names if name not in table.columns]:
        raise ValueError(f"the table has no column named {', '.join(missing)}")
