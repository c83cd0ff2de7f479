"""Fold values along parent pointers by pointer jumping, in a number of passes logarithmic in the longest chain."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from recordloom.plans.joins import lookup
from recordloom.plans.lineage import materialize

_MAX_PASSES = 64


def fold_from_roots(
    df: DataFrame,
    keys: Sequence[str],
    node_col: str,
    parent_col: str,
    value_col: str,
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Replace each row's ``value_col`` with the fold of all values on the path from its root to that row.

    ``parent_col`` references another ``node_col`` with the same key, or is null for a root; it is dropped from the
    result. ``combine(ancestor, descendant)`` must be associative. In each pass, a pending row combines its parent's
    accumulated value with its own and adopts the parent's pointer, doubling the path length covered. Pointers only
    move to rows that are already referenced, so each pass joins just the pending rows and their parents, and the
    joins shrink quickly.
    """
    is_pending = col(parent_col).isNotNull()
    parent_projection = [
        *keys,
        col(node_col).alias("_parent"),
        col(parent_col).alias("_next"),
        col(value_col).alias("_upper"),
    ]
    jump_updates = {
        value_col: combine(col("_upper"), col(value_col)),
        parent_col: col("_next"),
    }

    current_df = materialize(df)
    resolved_df = current_df.filter(~is_pending)
    parents_df = current_df.select(*parent_projection)
    for _ in range(_MAX_PASSES):
        pending_df = current_df.filter(is_pending).withColumn(
            "_parent", col(parent_col)
        )
        if pending_df.isEmpty():
            return resolved_df.drop(parent_col)
        jumped_df = materialize(
            lookup(pending_df, parents_df, [*keys, "_parent"]).withColumns(jump_updates)
        )
        current_df = jumped_df.select(*df.columns)
        resolved_df = resolved_df.unionByName(current_df.filter(~is_pending))
        parents_df = current_df.select(*parent_projection).union(
            jumped_df.filter(~is_pending).select(*parents_df.columns).distinct()
        )
    raise ValueError(f"the pointers in {parent_col} form a cycle")
