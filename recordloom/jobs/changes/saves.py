"""Jobs that apply changes to stored orders and publish the updated tables.

Each job computes the full new state from immutable inputs and publishes it in a single commit, so rerunning an
interrupted job never applies a change twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from recordloom.operators import changes, maintenance
from recordloom.operators.orders import CANCELLED, DRAFT
from recordloom.operators.validation import accepted, filter_rejected_rows
from recordloom.plans.joins import lookup
from recordloom.plans.lineage import materialize
from recordloom.sources.outputs import Output
from recordloom.sources.tables import read_tables


def save_entity_graphs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge line changes from committed graphs into the stored lines, provided the caller owns the order.

    Atomically publishes ``pending`` (counts per state), ``quarantine`` (rejected nodes) and the updated ``lines``.
    """
    nodes_df, lines_df, headers_df = read_tables(
        spark, data_dir, "entity_nodes", "order_lines", "order_headers"
    )
    validated_df = materialize(
        changes.validate_line_changes(nodes_df, lines_df, headers_df)
    )
    with Output(spark, output_dir).commit() as txn:
        txn.write_all(
            {
                "pending": changes.summarize_states(accepted(validated_df)),
                "quarantine": filter_rejected_rows(validated_df),
            }
        )
        saved_df = txn.write(
            "lines", changes.apply_line_changes(lines_df, accepted(validated_df))
        )
    stored_line_id = when(col("entity_state") != changes.ADDED, col("line_id")).alias(
        "stored_line_id"
    )
    return saved_df.select(
        "line_id",
        stored_line_id,
        "order_id",
        *changes.LINE_VALUE_COLUMNS,
        "entity_state"
    )


def apply_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert committed line nodes into ``lines`` by key, with soft deletes. Write unmatched keys to ``quarantine``."""
    nodes_df, lines_df = read_tables(spark, data_dir, "entity_nodes", "order_lines")
    submitted_df = changes.get_line_nodes(nodes_df).filter("is_committed")
    merged_df = changes.upsert_lines(lines_df, submitted_df)
    unmatched_df = changes.find_unmatched_lines(submitted_df, lines_df)
    return Output(spark, output_dir).publish(
        {"lines": merged_df, "quarantine": unmatched_df}
    )["lines"]


def apply_valid_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply each graph's line changes atomically. Publish the updated ``lines`` and each outcome in ``batches``."""
    nodes_df, lines_df = read_tables(spark, data_dir, "entity_nodes", "order_lines")
    changes_df = changes.get_batch_changes(nodes_df)
    with Output(spark, output_dir).commit() as txn:
        batches_df = txn.write(
            "batches", changes.validate_batches(changes_df, lines_df)
        )
        updated_lines_df = txn.write(
            "lines", changes.apply_batches(lines_df, changes_df, batches_df)
        )
    return updated_lines_df.select(
        "line_id", "order_id", "quantity", "applied_graph_id"
    )


def cascade_delete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete cancelled orders with their lines and events, publish all three tables, and list the remaining rows."""
    id_columns = {
        "order_headers": "order_id",
        "order_lines": "line_id",
        "order_events": "delivery_id",
    }
    child_tables = dict(zip(id_columns, read_tables(spark, data_dir, *id_columns)))
    headers_df = child_tables.pop("order_headers")
    headers_df, child_tables = maintenance.cascade_delete(
        headers_df, child_tables, "order_id", col("order_status") == CANCELLED
    )
    published_tables = Output(spark, output_dir).publish(
        {"order_headers": headers_df, **child_tables}
    )
    headers_df, lines_df, deliveries_df = (
        published_tables[table_name].select(
            lit(table_name).alias("table_name"),
            col(id_column).alias("row_id"),
            "order_id",
        )
        for table_name, id_column in id_columns.items()
    )
    return headers_df.union(lines_df).union(deliveries_df)


def audit_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete lines for discontinued products and reprice draft orders. Publish ``lines`` and return the ``audit`` trail."""
    lines_df, headers_df, products_df = read_tables(
        spark, data_dir, "order_lines", "order_headers", "products"
    )
    with_price_df = lookup(
        lines_df, products_df.select("product_id", "price"), "product_id", "inner"
    )
    with_status_df = lookup(
        with_price_df, headers_df.select("order_id", "order_status"), "order_id"
    )
    repriced_df = maintenance.update_where(
        with_status_df, col("order_status") == DRAFT, {"unit_amount": col("price")}
    )
    with Output(spark, output_dir).commit() as txn:
        changes_df = maintenance.capture_row_changes(
            lines_df,
            txn.write("lines", repriced_df.select(*lines_df.columns)),
            ["line_id"],
        )
        amount_columns = col("old.unit_amount").alias("old_amount"), col(
            "new.unit_amount"
        ).alias("new_amount")
        audit_df = maintenance.build_audit_trail(
            changes_df.select("operation", "line_id", *amount_columns),
            ["DELETE", "UPDATE"],
            "lines",
        )
        return txn.write("audit", audit_df)
