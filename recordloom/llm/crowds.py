"""Exact similarity bounds that avoid pairwise comparisons between large clusters of similar sets.

A shingle is owned by the component that holds a large majority of the sets containing it; in any other set it is a
foreign shingle. The shingles that a set's own component owns cannot appear in its intersection with an outside set
that has no foreign shingles from that component. This is the prefix filter used in similarity joins, with a
component's shingles in place of the rarest ones:

* A set is pruned if the shingles exclusive to its component already keep it below the threshold against every set of
  another component in its region.
* A set is settled if its component's shingles keep it below the threshold against sets of its own size, and against
  the smallest sets of the components that own its foreign shingles. Two settled sets could then match only if each
  has shingles owned by the other's component, so such sets are not marked as settled.

The bounds hold for any assignment of owners. A good assignment only makes them tighter.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, least, max_by, when

from recordloom.llm import ragged
from recordloom.llm.shingles import SHINGLE_BYTES
from recordloom.llm.words import to_byte_buffer, text_chunk_slices
from recordloom.plans.joins import attach, flag_existing, lookup
from recordloom.plans.lineage import materialize

_COUNT_BUFFER_BYTES = 8 * 1024 * 1024
_OWNERS_PER_BORROWER = 8


def prune_candidate_groups(
    candidates: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Drop ``candidates`` (``region``, ``node``, ``component``) that cannot match, and add an ``is_settled`` flag.

    Within a region, no dropped set matches another component, and no two settled sets of different components match.
    """
    nodes = materialize(
        candidates.select("node", "component")
        .distinct()
        .join(sets.select("node", "n_shingles"), "node")
    )
    shingle_counts = _count_shingles_by_owner(
        attach(
            sets.select("node", "shingles"), nodes.drop("n_shingles"), "node", "inner"
        )
    )
    with_stats = candidates.join(
        materialize(_compute_node_stats(nodes, shingle_counts, min_percent)), "node"
    )
    min_sizes = with_stats.groupBy("region").agg(F.min("n_shingles").alias("smallest"))
    matchable = lookup(with_stats, min_sizes, "region").filter(
        _can_reach_threshold("exclusive", col("smallest"), min_percent)
    )
    return materialize(matchable.select(*candidates.columns, "is_settled"))


def _can_reach_threshold(
    unshared_col: str, min_other_size: Column, min_percent: int
) -> Column:
    """Check whether a set can reach the Jaccard threshold when ``unshared_col`` of its shingles cannot be shared."""
    max_overlap = col("n_shingles") - col(unshared_col)
    return 100 * max_overlap >= min_percent * (
        col(unshared_col) + greatest(min_other_size, max_overlap)
    )


def _compute_node_stats(
    nodes: DataFrame, shingle_counts: DataFrame, min_percent: int
) -> DataFrame:
    """Return each node's size, the number of its shingles ``exclusive`` to its component, and ``is_settled``."""
    min_sizes = nodes.groupBy(col("component").alias("owner")).agg(
        F.min("n_shingles").alias("smallest")
    )
    node_counts = materialize(
        nodes.join(lookup(shingle_counts, min_sizes, "owner"), "node", "left")
    )
    is_own = col("owner") == col("component")
    totals = node_counts.groupBy("node", "n_shingles").agg(
        F.sum(when(is_own, col("held")).otherwise(0)).alias("own"),
        F.sum(when(is_own, col("exclusive")).otherwise(0)).alias("exclusive"),
        F.min(when(~is_own, col("smallest"))).alias("smallest_lender"),
    )
    is_bounded = ~_can_reach_threshold(
        "own", least("n_shingles", "smallest_lender"), min_percent
    )
    foreign_edges = node_counts.filter(~is_own).join(
        totals.filter(is_bounded), "node", "semi"
    )
    reverse_edges = foreign_edges.selectExpr(
        "owner AS component", "component AS owner"
    ).distinct()
    totals = flag_existing(
        totals,
        lookup(foreign_edges, reverse_edges, ["component", "owner"], "semi"),
        "node",
        "is_mutual",
    )
    return totals.select(
        "node",
        "n_shingles",
        "exclusive",
        (is_bounded & ~col("is_mutual")).alias("is_settled"),
    )


def _count_shingles_by_owner(sets: DataFrame) -> DataFrame:
    """Count shingles per ``node`` and ``owner``: in total (``held``) and in no other component (``exclusive``)."""
    postings = sets.mapInArrow(
        _aggregate_shingle_holders,
        "shingle bigint, owner bigint, inside bigint, nodes array<bigint>",
    )
    partial_counts = postings.selectExpr(
        "shingle", "owner", "inside", "size(nodes) AS holders", "nodes[0] AS node"
    )
    count_aggs = F.sum("holders").alias("holders"), F.min("node").alias("node")
    owner_counts = (
        partial_counts.repartition("shingle")
        .groupBy("shingle", "owner")
        .agg(F.sum("inside").alias("inside"), *count_aggs)
    )
    top_owner_aggs = max_by("owner", "inside").alias("owner"), F.max("inside").alias(
        "inside"
    )
    outside_count = col("holders") - col("inside")
    owned = (
        owner_counts.groupBy("shingle")
        .agg(*top_owner_aggs, *count_aggs)
        .filter(col("inside") >= _OWNERS_PER_BORROWER * outside_count)
    )

    # Most shingles occur in one set and are counted for it directly. Only the rest are joined back to the postings.
    is_singleton = col("holders") == 1
    is_exclusive = (outside_count == 0).alias("is_exclusive")
    node = when(is_singleton, col("node"))
    shingle = when(~is_singleton, col("shingle"))
    owned = materialize(
        owned.groupBy(
            "owner", is_exclusive, node.alias("node"), shingle.alias("shingle")
        ).count()
    )
    shared = attach(
        postings.select("shingle", "nodes"),
        owned.drop("node").dropna(),
        "shingle",
        "inner",
    )
    singletons = owned.drop("shingle").dropna()
    by_node = singletons.union(
        shared.withColumn("node", explode("nodes")).select(singletons.columns)
    )
    exclusive_count = F.sum(when(col("is_exclusive"), col("count")).otherwise(0))
    return by_node.groupBy("node", "owner").agg(
        F.sum("count").alias("held"), exclusive_count.alias("exclusive")
    )


def _aggregate_shingle_holders(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build an inverted index from shingles to nodes for each chunk, with a candidate owner per shingle.

    Each posting list is sorted by component, so a component with a majority always includes the median entry.
    """
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in text_chunk_slices(batch["shingles"], _COUNT_BUFFER_BYTES)
    ):
        sets = chunk.sort_by("component")
        data, byte_offsets = to_byte_buffer(sets["shingles"])
        shingles = np.frombuffer(data, np.int64)
        order = np.argsort(shingles, kind="stable")
        shingles = shingles[order]
        set_idx = ragged.segment_ids(np.diff(byte_offsets) // SHINGLE_BYTES)[order]
        offsets = np.append(
            np.flatnonzero(ragged.is_group_start(shingles)), len(shingles)
        )
        components = sets["component"].to_numpy()[set_idx]
        median_components = components[(offsets[:-1] + offsets[1:]) // 2]
        yield pa.record_batch(
            {
                "shingle": shingles[offsets[:-1]],
                "owner": median_components,
                "inside": ragged.sums(
                    components == median_components.repeat(np.diff(offsets)), offsets
                ),
                "nodes": ragged.to_list_array(sets["node"].take(set_idx), offsets),
            }
        )
