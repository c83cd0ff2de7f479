"""Breadth-first search (BFS) over a table that holds many graphs of very different sizes.

Graphs within the local size limit are searched in memory, many per task, at the cost of one shuffle regardless of
depth. Larger graphs are never loaded into a single task. Their first levels, which usually contain nearly all
nodes, are expanded with one join per level. If the remainder is still large, it is solved by graph contraction.
"""

from collections import deque
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from recordloom.plans import contraction
from recordloom.plans.bundles import map_buckets
from recordloom.plans.joins import lookup
from recordloom.plans.lineage import materialize
from recordloom.session import core_count
from recordloom.sources import folders

MAX_LOCAL_GRAPH_SETTING = "spark.recordloom.maxLocalGraphSize"
DEFAULT_MAX_LOCAL_GRAPH = 250_000

_FIRST_LEVELS, _MOST_LEVELS = 4, 8


def with_depths(
    nodes_df: DataFrame,
    graph_keys: Sequence[str],
    node_col: str,
    targets_col: str,
    is_start_col: str,
) -> DataFrame:
    """Add ``depth``: the minimum number of edges from a start node in the same graph, or null if unreachable.

    ``node_col`` holds an integer ID that is unique within a graph, and ``targets_col`` the array of nodes it links to.
    Null and dangling targets are ignored. ``targets_col`` and ``is_start_col`` are dropped from the result.
    """
    targets = coalesce(array_except(targets_col, array(lit(None))), array()).cast(
        "array<bigint>"
    )
    adjacency_df = nodes_df.withColumns(
        {"_targets": targets, "_is_start": coalesce(is_start_col, lit(False))}
    )
    return _compute_depths(
        adjacency_df.drop(targets_col, is_start_col),
        graph_keys,
        node_col,
        _FIRST_LEVELS,
    )


def _compute_depths(
    adjacency_df: DataFrame, graph_keys: Sequence[str], node_col: str, num_levels: int
) -> DataFrame:
    spark = adjacency_df.sparkSession
    local_limit = int(
        spark.conf.get(MAX_LOCAL_GRAPH_SETTING, str(DEFAULT_MAX_LOCAL_GRAPH))
    )
    sizes_df = adjacency_df.groupBy(*graph_keys).agg(
        F.sum(F.size("_targets") + 1).alias("size")
    )
    total_size, max_size = (
        size or 0 for size in sizes_df.agg(F.sum("size"), F.max("size")).first()
    )
    num_buckets = max(core_count(spark), total_size // DEFAULT_MAX_LOCAL_GRAPH)
    if max_size <= local_limit:
        return _compute_depths_by_bucket(
            adjacency_df, graph_keys, node_col, num_buckets
        )

    large_keys_df = materialize(
        sizes_df.filter(col("size") > local_limit).select(*graph_keys)
    )
    small_depths_df = _compute_depths_by_bucket(
        lookup(adjacency_df, large_keys_df, graph_keys, "anti"),
        graph_keys,
        node_col,
        num_buckets,
    )
    large_graphs_df = lookup(adjacency_df, large_keys_df, graph_keys, "semi")
    if num_levels > _MOST_LEVELS:
        return small_depths_df.unionByName(
            _compute_depths_by_contraction(
                large_graphs_df, graph_keys, node_col, local_limit
            )
        )
    return small_depths_df.unionByName(
        _compute_depths_by_joins(
            materialize(large_graphs_df), graph_keys, node_col, num_levels
        )
    )


def _compute_depths_by_contraction(
    adjacency_df: DataFrame, graph_keys: Sequence[str], node_col: str, local_limit: int
) -> DataFrame:
    """Solve all graphs as one by adding a virtual source with a zero-length edge to every start node."""
    indexed_df = materialize(
        adjacency_df.withColumn("_number", monotonically_increasing_id())
    )
    tails_df = indexed_df.select(
        *graph_keys, explode("_targets").alias(node_col), col("_number").alias("_tail")
    )
    edges_df = tails_df.join(
        indexed_df.select(*graph_keys, node_col, "_number"), [*graph_keys, node_col]
    ).select("_tail", "_number", lit(1))
    source_edges_df = indexed_df.filter("_is_start").select(
        lit(contraction.SOURCE_NODE), "_number", lit(0)
    )
    depths_df = contraction.compute_shortest_distances(
        edges_df.union(source_edges_df).toDF("tail", "head", "length"), local_limit
    ).toDF("_number", "depth")
    result_df = indexed_df.join(depths_df, "_number", "left").withColumn(
        "depth", col("depth").cast("int")
    )
    return result_df.drop("_number", "_targets", "_is_start")


def _compute_depths_by_bucket(
    adjacency_df: DataFrame, graph_keys: Sequence[str], node_col: str, num_buckets: int
) -> DataFrame:
    def append_depths(bucket: pa.Table) -> pa.Table:
        return bucket.append_column("depth", _bfs_bucket(bucket, graph_keys, node_col))

    schema = StructType(
        [
            *adjacency_df.drop("_targets", "_is_start").schema,
            StructField("depth", IntegerType()),
        ]
    )
    return map_buckets(adjacency_df, graph_keys, num_buckets, append_depths, schema)


def _bfs_bucket(bucket: pa.Table, graph_keys: Sequence[str], node_col: str) -> pa.Array:
    """Run BFS on all graphs in a bucket at once, using row indices as node IDs."""
    targets = bucket["_targets"].combine_chunks()
    tails = pc.list_parent_indices(targets)
    exploded_targets = (
        bucket.select(graph_keys)
        .take(tails)
        .append_column(node_col, targets.flatten())
        .append_column("_tail", tails)
    )
    node_index = bucket.select(graph_keys).append_column(
        node_col, bucket[node_col].cast(pa.int64())
    )
    node_index = node_index.append_column("_head", pa.array(np.arange(len(bucket))))
    edges = exploded_targets.join(
        node_index, [*graph_keys, node_col], join_type="inner", use_threads=False
    ).sort_by("_tail")
    heads = edges["_head"].to_numpy().tolist()
    edge_offsets = np.searchsorted(
        edges["_tail"].to_numpy(), np.arange(len(bucket) + 1)
    ).tolist()

    is_start = bucket["_is_start"].to_numpy()
    depths = np.where(is_start, 0, None).tolist()
    queue = deque(np.flatnonzero(is_start).tolist())
    while queue:
        tail = queue.popleft()
        for head in heads[edge_offsets[tail] : edge_offsets[tail + 1]]:
            if depths[head] is None:
                depths[head] = depths[tail] + 1
                queue.append(head)
    return pa.array(depths, pa.int32())


def _compute_depths_by_joins(
    adjacency_df: DataFrame, graph_keys: Sequence[str], node_col: str, num_levels: int
) -> DataFrame:
    """Expand ``num_levels`` BFS levels, then restart the search on the unvisited nodes from the last frontier.

    Spark knows the size of each frontier and its neighbours, so when they are small the graph is scanned but not
    shuffled.
    """
    node_keys = [*graph_keys, node_col]
    scratch_dir = folders.create_scratch_folder(adjacency_df.sparkSession, "levels")
    start_nodes_df = adjacency_df.filter("_is_start").select(
        *graph_keys, col(node_col).cast("bigint")
    )
    reader = adjacency_df.sparkSession.read.schema(start_nodes_df.schema)

    def checkpoint_level(depth: int, level_df: DataFrame) -> DataFrame:
        level_df.write.parquet(f"{scratch_dir}/depth={depth}")
        return reader.parquet(f"{scratch_dir}/depth={depth}")

    def with_known_depths() -> DataFrame:
        return adjacency_df.join(
            reader.parquet(scratch_dir), node_keys, "left"
        ).withColumn("depth", col("depth").cast("int"))

    frontier_df = checkpoint_level(0, start_nodes_df)
    for depth in range(1, num_levels + 1):
        targets_df = adjacency_df.join(frontier_df, node_keys, "semi").select(
            *graph_keys, explode("_targets").alias(node_col)
        )
        neighbours_df = materialize(targets_df.distinct())
        visited_df = reader.parquet(scratch_dir).join(neighbours_df, node_keys, "semi")
        frontier_df = checkpoint_level(
            depth, neighbours_df.join(visited_df, node_keys, "anti")
        )
        if frontier_df.isEmpty():
            return with_known_depths().drop("_targets", "_is_start")

    is_expanded = coalesce(col("depth") < num_levels, lit(False))
    partial_depths_df = materialize(with_known_depths())
    remaining_df = (
        partial_depths_df.filter(~is_expanded)
        .withColumn("_is_start", col("depth").isNotNull())
        .drop("depth")
    )
    remaining_depths_df = _compute_depths(
        remaining_df, graph_keys, node_col, 2 * num_levels
    ).withColumn("depth", col("depth") + num_levels)
    return (
        partial_depths_df.filter(is_expanded)
        .drop("_targets", "_is_start")
        .unionByName(remaining_depths_df)
    )
