"""Shortest distances in a sparse, high-diameter graph, in a number of passes logarithmic in its size.

Each pass contracts a random independent set of low-degree nodes, about a third of every chain, replacing them with
shortcut edges of the same total length. Cycles need no special handling. Once the remaining graph is small or has
almost no removable nodes, its distances are computed and propagated to the removed nodes in reverse order.
"""

import heapq
from collections import defaultdict
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from recordloom.functions.arrow_rows import iter_row_tuples
from recordloom.plans.joins import lookup
from recordloom.plans.lineage import materialize

SOURCE_NODE = -1

_MAX_DEGREE = 16
# A contraction pass that removes at most this many edges costs more than the relaxation passes it saves.
_LOW_DEGREE = 8


def compute_shortest_distances(links: DataFrame, local_limit: int) -> DataFrame:
    """Return the shortest ``distance`` to every ``node`` reachable from ``SOURCE_NODE``.

    ``links`` holds directed edges from ``tail`` to ``head``, each with a non-negative ``length``. Node IDs are longs.
    At most ``local_limit`` edges are loaded into a single task.
    """
    removed_edge_dfs = []
    for seed in count():
        marked_df = materialize(_mark_removable(_deduplicate_edges(links), seed))
        edge_count, removable_count = marked_df.agg(
            F.count("*"), F.count("via")
        ).first()
        if edge_count <= local_limit or removable_count <= _LOW_DEGREE:
            break
        removed_edge_dfs.append(marked_df.filter("head = via"))
        links = (
            marked_df.filter("via IS NULL")
            .drop("via")
            .union(_build_shortcut_edges(marked_df))
        )

    distances_df = (
        _compute_distances_locally(marked_df)
        if edge_count <= local_limit
        else _compute_distances_by_relaxation(marked_df)
    )
    for incoming_df in reversed(removed_edge_dfs):
        distances_df = materialize(distances_df)
        distances_df = distances_df.union(_relax_edges(incoming_df, distances_df))
    return distances_df.filter(col("node") != SOURCE_NODE)


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    return (
        links.filter("tail != head")
        .groupBy("tail", "head")
        .agg(F.min("length").cast("bigint").alias("length"))
    )


def _mark_removable(links: DataFrame, seed: int) -> DataFrame:
    """Add ``via``, the endpoint to contract, if any. A node qualifies only if it hashes lower than its neighbours."""

    def node_hash(node: str | Column) -> Column:
        return xxhash64(lit(seed), node)

    min_hash_node = when(node_hash("tail") < node_hash("head"), col("tail")).otherwise(
        col("head")
    )
    endpoints_df = links.select(
        posexplode(array("head", "tail")).alias("leaves", "node"),
        node_hash(min_hash_node).alias("lot"),
    )
    node_stats_df = (
        endpoints_df.groupBy("node")
        .agg(F.count("*"), F.sum("leaves"), F.min("lot"))
        .toDF("node", "links", "out", "lot")
    )
    adds_few_shortcuts = (col("links") <= _MAX_DEGREE) & expr(
        "(links - out) * out <= 2 * links"
    )
    removable_df = node_stats_df.filter(
        adds_few_shortcuts
        & (col("lot") == node_hash("node"))
        & (col("node") != SOURCE_NODE)
    )
    return lookup(
        links.withColumn("node", min_hash_node),
        removable_df.selectExpr("node", "node AS via"),
        "node",
    ).drop("node")


def _build_shortcut_edges(marked_df: DataFrame) -> DataFrame:
    neighbour_lists = (
        collect_list(when(col(endpoint) != col("via"), struct(endpoint, "length")))
        for endpoint in ("tail", "head")
    )
    neighbours_df = (
        marked_df.dropna(subset="via")
        .groupBy("via")
        .agg(*neighbour_lists)
        .toDF("via", "before", "after")
    )
    pairs_df = neighbours_df.withColumn("before", explode("before")).withColumn(
        "after", explode("after")
    )
    return pairs_df.selectExpr(
        "before.tail", "after.head", "before.length + after.length AS length"
    )


def _relax_edges(links: DataFrame, distances_df: DataFrame) -> DataFrame:
    """Return the minimum distance to each head node over edges whose tail has a known distance."""
    reached_df = links.join(distances_df.withColumnRenamed("node", "tail"), "tail")
    return reached_df.groupBy(col("head").alias("node")).agg(
        F.min(expr("distance + length")).alias("distance")
    )


def _compute_distances_locally(links: DataFrame) -> DataFrame:
    def run_dijkstra(table: pa.Table) -> pa.Table:
        adjacency = defaultdict(list)
        distances = {}
        heap = [(0, SOURCE_NODE)]
        for tail, head, length in iter_row_tuples(table, ["tail", "head", "length"]):
            adjacency[tail].append((head, length))
        while heap:
            distance, node = heapq.heappop(heap)
            distances.setdefault(node, distance)
            for head, length in adjacency.pop(node, ()):
                heapq.heappush(heap, (distance + length, head))
        return pa.table({"node": list(distances), "distance": list(distances.values())})

    return links.groupBy().applyInArrow(run_dijkstra, "node bigint, distance bigint")


def _compute_distances_by_relaxation(links: DataFrame) -> DataFrame:
    """Run Bellman-Ford: one pass per edge of the longest shortest path, which is short if all degrees are high."""
    distances_df = improved_df = links.sparkSession.range(
        SOURCE_NODE, SOURCE_NODE + 1, 1, 1
    ).selectExpr("id AS node", "0L AS distance")
    while True:
        candidates_df = _relax_edges(links, improved_df).join(
            distances_df.toDF("node", "best"), "node", "left"
        )
        improved_df = materialize(
            candidates_df.filter("best IS NULL OR distance < best").drop("best")
        )
        if improved_df.isEmpty():
            return distances_df
        distances_df = materialize(
            distances_df.join(improved_df, "node", "anti").union(improved_df)
        )
