"""Connected components by repeated local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from recordloom.plans.graphs import DEFAULT_MAX_LOCAL_GRAPH, MAX_LOCAL_GRAPH_SETTING
from recordloom.plans.joins import lookup
from recordloom.plans.lineage import materialize


def connected_components(edges_df: DataFrame, level: int = 0) -> DataFrame:
    """Label each ``node`` in ``edges_df`` (``node``, ``other``) with its ``component``, the smallest reachable node.

    Each node is merged into the node with the lowest hash among itself and its neighbours, which shrinks any graph by
    a constant factor per level. Once the edge count is within ``MAX_LOCAL_GRAPH_SETTING``, one task solves the rest.
    """
    edges_df = materialize(edges_df.filter("node != other"))
    local_limit = int(
        edges_df.sparkSession.conf.get(
            MAX_LOCAL_GRAPH_SETTING, str(DEFAULT_MAX_LOCAL_GRAPH)
        )
    )
    if edges_df.count() <= local_limit:
        return materialize(
            edges_df.coalesce(1).mapInArrow(
                _compute_partition_components, "node bigint, component bigint"
            )
        )

    endpoints_df = edges_df.select(
        explode(array("node", "other")).alias("end"), "node", "other"
    )
    candidates = (
        struct(xxhash64(lit(level), name).alias("draw"), col(name).alias("id"))
        for name in edges_df.columns
    )
    mapping_df = materialize(
        endpoints_df.groupBy(col("end").alias("node")).agg(
            F.min(least(*candidates))["id"].alias("into")
        )
    )
    relabelled_df = edges_df.join(mapping_df, "node").join(
        mapping_df.toDF("other", "other_into"), "other"
    )
    contracted_df = relabelled_df.select(
        least("into", "other_into").alias("node"),
        greatest("into", "other_into").alias("other"),
    )
    contracted_roots_df = connected_components(
        contracted_df.distinct(), level + 1
    ).toDF("into", "root")

    node_roots_df = mapping_df.join(contracted_roots_df, "into", "left").select(
        "node", coalesce("root", "into").alias("root")
    )
    component_ids_df = node_roots_df.groupBy("root").agg(
        F.min("node").alias("component")
    )
    return materialize(
        lookup(node_roots_df, component_ids_df, "root").select("node", "component")
    )


def compute_local_components(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list and the smallest node in each one's component."""
    node_ids, node_indices = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    left, right = node_indices.reshape(2, -1)
    roots = np.arange(len(node_ids))
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return node_ids, node_ids[roots]


def _compute_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        edges = pa.Table.from_batches(batch_list)
        nodes, components = compute_local_components(
            edges["node"].to_numpy(), edges["other"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "component": components})
