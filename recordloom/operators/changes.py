"""Change tracking: convert client-submitted object graphs into inserts, updates and deletes of order lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from recordloom.functions.rules import first_matching_label, is_not_true
from recordloom.operators.relational import assign_serial_ids
from recordloom.operators.validation import with_reject_reason
from recordloom.plans.graphs import with_depths
from recordloom.plans.joins import join_many_to_many, flag_existing, lookup
from recordloom.plans.picking import last_per_key

ADDED = "Added"
MODIFIED = "Modified"
DELETED = "Deleted"
UNCHANGED = "Unchanged"
DETACHED = "Detached"
ORDER, ORDER_LINE = "Order", "OrderLine"

# Shared lookup data. Clients may reference these entities but not modify them, and saves do not cascade through them.
READ_ONLY_TYPES = ("Category",)
SUBMISSION_ORDER = ["graph_id", "node_no"]
LINE_VALUE_COLUMNS = ["product_id", "quantity", "unit_amount", "unit_currency"]
QUANTITY_RANGE = (1, 100)


def has_key() -> Column:
    """Return whether a node's key is set. Both null and 0 mean that the store has not assigned one yet."""
    return coalesce("entity_key", lit(0)) != 0


def is_read_only() -> Column:
    """Return whether a node is shared lookup data."""
    return col("entity_type").isin(*READ_ONLY_TYPES)


def state_by_flags() -> Column:
    """Derive the entity state from the client's flags, in order of precedence: new, deleted, changed."""
    return first_matching_label(
        {
            ADDED: col("is_new"),
            DELETED: col("is_deleted"),
            MODIFIED: col("is_changed"),
            UNCHANGED: lit(True),
        }
    )


def state_by_mode(mode: str) -> Column:
    """Derive the entity state from a mode that applies to the whole graph: add, attach or update."""
    keyed_state_by_mode = {"add": ADDED, "attach": UNCHANGED, "update": MODIFIED}
    if mode not in keyed_state_by_mode:
        raise ValueError(
            f"the mode is one of {', '.join(keyed_state_by_mode)}, not {mode}"
        )
    return when(has_key(), keyed_state_by_mode[mode]).otherwise(ADDED)


def state_by_key() -> Column:
    """Derive the entity state from the key. Lookup data stays unchanged, and a delete flag overrides the key."""
    return (
        when(is_read_only(), UNCHANGED)
        .when(col("is_deleted"), DELETED)
        .otherwise(state_by_mode("update"))
    )


def get_line_nodes(nodes: DataFrame) -> DataFrame:
    """Return the order line nodes, with their key as ``line_id``."""
    return nodes.filter(col("entity_type") == ORDER_LINE).withColumn(
        "line_id", col("entity_key")
    )


def compute_node_depths(nodes: DataFrame, *columns: str) -> DataFrame:
    """Return all nodes with the given columns and their ``depth`` from a root, which is null if unreachable."""
    links = when(~is_read_only(), col("links.node_no")).alias("_links")
    graph = nodes.select(
        *SUBMISSION_ORDER,
        "entity_type",
        *columns,
        links,
        col("is_root").alias("_is_root"),
    )
    return with_depths(graph, ["graph_id"], "node_no", "_links", "_is_root")


def summarize_states(nodes: DataFrame) -> DataFrame:
    """Count nodes and distinct graphs per entity type and state."""
    per_graph = nodes.groupBy("entity_type", "entity_state", "graph_id").count()
    counts = F.sum("count").alias("node_count"), count("*").alias("graph_count")
    return per_graph.groupBy("entity_type", "entity_state").agg(*counts)


def resolve_entity_states(nodes: DataFrame) -> DataFrame:
    """Return each node with the ``entity_state`` that a save would assign. Unreachable nodes are detached."""
    state = (
        when(col("depth").isNull(), DETACHED)
        .when(is_read_only(), UNCHANGED)
        .otherwise(state_by_flags())
    )
    return compute_node_depths(nodes, "is_new", "is_changed", "is_deleted").withColumn(
        "entity_state", state
    )


def resolve_identity(nodes: DataFrame) -> DataFrame:
    """Deduplicate entities, keeping the latest node and a count of ``instances``. Keyless nodes are never merged."""
    instance_count = count("*").alias("instances")
    deduplicated = last_per_key(
        nodes.filter(has_key()),
        ["entity_type", "entity_key"],
        SUBMISSION_ORDER,
        instance_count,
    )
    return deduplicated.unionByName(
        nodes.filter(~has_key()).withColumn("instances", lit(1))
    )


def diff_columns(
    submitted: DataFrame, stored: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per submitted record and column that differs from the stored one, with both values as strings."""
    joined = lookup(
        submitted, stored.select(key, struct(*columns).alias("_stored")), key, "inner"
    )
    comparisons = (
        struct(
            lit(name).alias("column_name"),
            col("_stored")[name].cast("string").alias("old_value"),
            col(name).cast("string").alias("new_value"),
        )
        for name in columns
    )
    unpivoted = joined.select(
        *submitted.drop(*columns).columns, inline(array(*comparisons))
    )
    return unpivoted.filter(~col("old_value").eqNullSafe(col("new_value")))


def diff_children(nodes: DataFrame, lines: DataFrame) -> DataFrame:
    """Label the stored lines of each submitted order as Kept, or as Deleted if the graph omits them."""
    orders = (
        nodes.filter(col("entity_type") == ORDER)
        .select("graph_id", "order_id")
        .dropna()
        .distinct()
    )
    children = join_many_to_many(
        orders, lines.select("order_id", "line_id"), ["order_id"]
    )
    flagged = flag_existing(
        children, get_line_nodes(nodes), ["graph_id", "line_id"], "_is_kept"
    )
    state = when(col("_is_kept"), "Kept").otherwise(DELETED)
    return flagged.select("graph_id", "line_id", "order_id", state.alias("child_state"))


def validate_line_changes(
    nodes: DataFrame, lines: DataFrame, headers: DataFrame
) -> DataFrame:
    """Return the committed, reachable line nodes that request a change, with their state and any reject reason.

    Flags and ids are untrusted client input, so an existing line's ``order_id`` comes from the store, never the node.
    """
    flags = ["is_committed", "is_new", "is_changed", "is_deleted"]
    reachable = compute_node_depths(
        nodes, "caller_id", "entity_key", "order_id", *flags, *LINE_VALUE_COLUMNS
    ).filter("depth IS NOT NULL")
    with_state = (
        get_line_nodes(reachable)
        .filter("is_committed")
        .withColumn("entity_state", state_by_flags())
    )
    changes = with_state.filter(col("entity_state") != UNCHANGED).drop(
        *flags, "depth", "entity_key"
    )

    is_added = col("entity_state") == ADDED
    with_order = lookup(
        changes,
        lines.select("line_id", col("order_id").alias("_stored_order")),
        "line_id",
    )
    with_order = with_order.withColumn(
        "order_id", when(is_added, col("order_id")).otherwise(col("_stored_order"))
    )
    with_owner = lookup(
        with_order,
        headers.select("order_id", col("customer_id").alias("_owner")),
        "order_id",
    )
    has_null_value = greatest(*(col(name).isNull() for name in LINE_VALUE_COLUMNS))
    reject_conditions = {
        "unknown_line": ~is_added & col("_stored_order").isNull(),
        "unknown_order": col("_owner").isNull(),
        "not_owner": col("caller_id") != col("_owner"),
        "missing_value": (col("entity_state") != DELETED) & has_null_value,
    }
    return with_reject_reason(with_owner, reject_conditions).drop(
        "_stored_order", "_owner"
    )


def apply_line_changes(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply accepted changes to the lines and add each line's ``entity_state``. The latest change to a line wins."""
    is_added = col("entity_state") == ADDED
    merged = _with_latest_change(
        lines, changes.filter(~is_added), ["entity_state", *LINE_VALUE_COLUMNS]
    )
    state = coalesce("_change.entity_state", lit(UNCHANGED))
    updated = _apply_change_values(
        merged, state == MODIFIED, LINE_VALUE_COLUMNS
    ).withColumn("entity_state", state)
    inserted = assign_serial_ids(
        changes.filter(is_added), lines, "line_id", SUBMISSION_ORDER
    )
    columns = [*lines.columns, "entity_state"]
    return (
        updated.filter(col("entity_state") != DELETED)
        .select(*columns)
        .unionByName(inserted.select(*columns))
    )


def upsert_lines(lines: DataFrame, submitted: DataFrame) -> DataFrame:
    """Insert keyless line nodes with serial ids, replace whole rows by key, and flag deleted lines."""
    value_columns = ["order_id", *LINE_VALUE_COLUMNS]
    merged = _with_latest_change(
        lines, submitted.filter(has_key()), ["is_deleted", *value_columns]
    )
    updated = _apply_change_values(merged, ~col("_change.is_deleted"), value_columns)
    updated = updated.withColumn(
        "is_deleted", coalesce("_change.is_deleted", lit(False))
    )
    inserted = assign_serial_ids(
        submitted.filter(~has_key() & ~col("is_deleted")),
        lines,
        "line_id",
        SUBMISSION_ORDER,
    )
    columns = [*lines.columns, "is_deleted"]
    return updated.select(*columns).unionByName(inserted.select(*columns))


def find_unmatched_lines(submitted: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the line nodes whose key matches no stored line."""
    return lookup(
        submitted.filter(has_key()), lines.select("line_id"), "line_id", "anti"
    )


def get_batch_changes(nodes: DataFrame) -> DataFrame:
    """Return the nodes that update or delete an existing line. Each graph's changes form one transaction."""
    return get_line_nodes(nodes).filter(
        ~col("is_new") & (col("is_deleted") | col("is_changed"))
    )


def validate_batches(changes: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each transaction's ``outcome``: not_committed, invalid if any change is invalid, or else applied."""
    is_valid = col("_is_stored") & (
        col("is_deleted") | col("quantity").between(*QUANTITY_RANGE)
    )
    outcome = first_matching_label(
        {
            "not_committed": bool_or(is_not_true(col("is_committed"))),
            "invalid": bool_or(is_not_true(is_valid)),
            "applied": lit(True),
        }
    )
    flagged = flag_existing(changes, lines, "line_id", "_is_stored")
    return flagged.groupBy("graph_id").agg(
        count("*").alias("change_count"), outcome.alias("outcome")
    )


def apply_batches(
    lines: DataFrame, changes: DataFrame, batches: DataFrame
) -> DataFrame:
    """Apply successful transactions to the lines and add the ``applied_graph_id`` that last set each quantity."""
    applied = lookup(
        changes,
        batches.filter(col("outcome") == "applied").select("graph_id"),
        "graph_id",
        "semi",
    )
    merged = _with_latest_change(lines, applied, ["graph_id", "is_deleted", "quantity"])
    updated = _apply_change_values(merged, ~col("_change.is_deleted"), ["quantity"])
    remaining = updated.filter(is_not_true(col("_change.is_deleted")))
    return remaining.select(
        *lines.columns, col("_change.graph_id").alias("applied_graph_id")
    )


def _with_latest_change(
    lines: DataFrame, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    latest_change = max_by(struct(*columns), struct(*SUBMISSION_ORDER)).alias("_change")
    return lines.join(changes.groupBy("line_id").agg(latest_change), "line_id", "left")


def _apply_change_values(
    merged: DataFrame, condition: Column, columns: Sequence[str]
) -> DataFrame:
    return merged.withColumns(
        {c: when(condition, col("_change")[c]).otherwise(col(c)) for c in columns}
    )
