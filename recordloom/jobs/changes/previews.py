"""Read-only jobs that preview the changes in submitted entity graphs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recordloom.operators import changes
from recordloom.sources.tables import read_table, read_tables


def classify_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each submitted record's state under all five change-tracking policies, with one column per policy."""
    return read_table(spark, data_dir, "entity_nodes").select(
        *changes.SUBMISSION_ORDER,
        changes.state_by_flags().alias("by_flags"),
        *(
            changes.state_by_mode(mode).alias(f"by_{mode}")
            for mode in ("add", "attach", "update")
        ),
        changes.state_by_key().alias("by_key"),
    )


def classify_by_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each submitted record's state from the flags set by its client."""
    nodes_df = read_table(spark, data_dir, "entity_nodes")
    return nodes_df.select(
        *changes.SUBMISSION_ORDER,
        "entity_type",
        changes.state_by_flags().alias("entity_state"),
    )


def classify_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each submitted record's state from its key, for clients without change tracking."""
    nodes_df = read_table(spark, data_dir, "entity_nodes")
    return nodes_df.select(
        *changes.SUBMISSION_ORDER,
        "entity_type",
        changes.state_by_key().alias("entity_state"),
    )


def traverse_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records reachable from each graph's roots with their minimum depth, once each even if there are cycles."""
    return changes.compute_node_depths(
        read_table(spark, data_dir, "entity_nodes"), "entity_key"
    ).filter(col("depth").isNotNull())


def summarize_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending records by entity type and state, including records unreachable from any root."""
    return changes.summarize_states(
        changes.resolve_entity_states(read_table(spark, data_dir, "entity_nodes"))
    )


def resolve_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records across all graphs, keeping the latest instance of each entity."""
    columns = [
        "graph_id",
        "node_no",
        "entity_type",
        "entity_key",
        "is_deleted",
        "quantity",
        "unit_amount",
    ]
    return changes.resolve_identity(
        read_table(spark, data_dir, "entity_nodes").select(*columns)
    )


def diff_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that differ between submitted and stored order lines, with their old and new values."""
    nodes_df, lines_df = read_tables(spark, data_dir, "entity_nodes", "order_lines")
    submitted_df = changes.get_line_nodes(nodes_df).filter(
        ~col("is_new") & ~col("is_deleted")
    )
    diff_df = changes.diff_columns(
        submitted_df, lines_df, "line_id", changes.LINE_VALUE_COLUMNS
    )
    return diff_df.select(
        "graph_id", "node_no", "column_name", "line_id", "old_value", "new_value"
    )


def diff_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find implicit deletes: stored lines that a client omitted from a submitted order."""
    return changes.diff_children(
        *read_tables(spark, data_dir, "entity_nodes", "order_lines")
    )
