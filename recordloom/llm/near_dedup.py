"""Near-duplicate document detection with an LSH forest (Bawa, Condie and Ganesan, 2005).

Documents with identical shingle sets are merged first. Each tree of the forest then sorts the sets by a different
rotation of their MinHash signature. A bucket (the ``region`` column) is a run of sets that share a prefix of the
minimum depth, at which a similar pair almost certainly collides in some tree. The search depth adapts per bucket:

1. Each set is compared with the neighbours that share its longest prefixes in any tree. Those prefixes are longer
   where the forest is dense. This connects even a very large group of duplicates in linear work.
2. A bucket that is now a single connected component is done. Any other is searched at the minimum depth: the sets
   outside its largest component are filtered by signature against all the others, in tiles of bounded size. In a
   bucket larger than a tile, typically due to a common passage or template, the bounds in ``crowds`` prune pairs first.

No match is therefore lost to a candidate limit. Every edge is verified on the full shingle sets, and pairs are never
materialized as rows. The shingles are hashed with a new random key on each run, so a text cannot be crafted to collide
with another. Signatures use fixed hashes, so every run finds the same candidates.
"""

import secrets
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from recordloom.llm import ragged
from recordloom.llm.crowds import prune_candidate_groups
from recordloom.llm.shingles import (
    HASH_DTYPE,
    NUM_HASHES,
    SHINGLE_BYTES,
    deduplicate_shingles,
    intersection_sizes,
    shingle_hashes,
    minhash_signatures,
)
from recordloom.llm.words import find_words, split_batches, to_byte_buffer
from recordloom.plans.components import connected_components, compute_local_components
from recordloom.plans.joins import attach, lookup
from recordloom.plans.lineage import materialize, materialize_with_count
from recordloom.plans.scans import with_row_number, with_preceding_max

_MAX_DEPTH = 24


@dataclass(frozen=True)
class LSHForestConfig:
    """Similarity threshold and tuning parameters for the LSH forest.

    Documents match if their sets of ``shingle_words``-word shingles have at least ``min_percent`` Jaccard similarity.
    For a pair exactly at that threshold, the trees and the signature filter each have a false negative probability of
    at most ``max_miss``. ``neighbours``, ``tile_size`` and ``batch_bytes`` affect only performance.
    """

    shingle_words: int = 5
    min_percent: int = 80
    max_miss: float = 1e-6
    neighbours: int = 3
    tile_size: int = 256
    batch_bytes: int = 64 * 1024 * 1024

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100 or not self.depth:
            raise ValueError(f"{NUM_HASHES} hashes cannot find the links of {self}")

    @property
    def depth(self) -> int:
        """The longest prefix length at which a matching pair collides in some tree, subject to ``max_miss``."""
        similarity = self.min_percent / 100
        depths = range(1, _MAX_DEPTH + 1)
        return max(
            (
                k
                for k in depths
                if (1 - similarity**k) ** (NUM_HASHES // k) <= self.max_miss
            ),
            default=0,
        )

    @property
    def trees(self) -> int:
        """The number of trees. Their prefixes use disjoint hashes."""
        return NUM_HASHES // self.depth

    @property
    def min_agreement(self) -> int:
        """The minimum number of equal hashes in the signatures of a matching pair, subject to ``max_miss``."""
        similarity = self.min_percent / 100
        binomial_pmf = (
            comb(NUM_HASHES, k) * similarity**k * (1 - similarity) ** (NUM_HASHES - k)
            for k in range(NUM_HASHES + 1)
        )
        return next(
            k for k, cdf in enumerate(accumulate(binomial_pmf)) if cdf > self.max_miss
        )


def group_near_duplicates(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the document's connected component, and the document with that id is kept.
    A null or blank text has no shingles and no matches, and long texts are never truncated. Every row is treated as a
    document, even if its id is duplicated or null; null ids sort last, and only one row per group is kept. Other
    columns are ignored, and an empty input gives no rows.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    if _has_distinct_ids(texts):
        return _group(texts, forest)
    ranked = _with_ranks_as_ids(texts)
    groups = _group(ranked, forest)
    for id_column in ("doc_id", "component_id"):
        id_mapping = ranked.select(col("doc_id").alias(id_column), "given_id")
        groups = (
            lookup(groups, id_mapping, id_column, "inner")
            .withColumn(id_column, col("given_id"))
            .drop("given_id")
        )
    return groups


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, with all their columns."""
    rows = docs.select(col("doc_id").cast("bigint"), "text", struct("*").alias("row"))
    rows = rows if _has_distinct_ids(rows) else _with_ranks_as_ids(rows)
    duplicate_ids = _group(rows, forest).filter(~col("kept")).select("doc_id")
    return attach(rows, duplicate_ids, "doc_id", "anti").select("row.*")


def _has_distinct_ids(rows: DataFrame) -> bool:
    return rows.agg(F.count("*") == count_distinct("doc_id")).first()[0]


def _with_ranks_as_ids(rows: DataFrame) -> DataFrame:
    """Replace ``doc_id`` with a unique rank in id order. Rows are materialized so identical ones get stable ids."""
    materialized = materialize(
        rows.withColumns(
            {"tie": xxhash64("text"), "row_id": monotonically_increasing_id()}
        )
    )
    sort_keys = ["doc_id", "tie", "row_id"]
    ranks = with_row_number(
        materialized.select(sort_keys), [], sort_keys, "rank"
    ).select("row_id", "rank")
    return attach(materialized, ranks, "row_id", "inner").withColumns(
        {"given_id": col("doc_id"), "doc_id": col("rank")}
    )


def _group(rows: DataFrame, forest: LSHForestConfig) -> DataFrame:
    texts = rows.select("doc_id", "text")
    key = secrets.token_bytes(32)
    signatures = materialize(
        _compute_text_signatures(texts, forest, key, with_shingles=False)
    )
    by_shingle_set = signatures.filter("n_shingles > 0").groupBy(
        "fingerprint", "signature"
    )
    nodes = materialize(by_shingle_set.agg(F.min("doc_id").alias("node")))
    members = materialize(_get_bucket_members(nodes, forest))
    candidate_texts = attach(
        texts, members.select(col("node").alias("doc_id")).distinct(), "doc_id", "semi"
    )
    sets = materialize(
        _compute_text_signatures(candidate_texts, forest, key, with_shingles=True)
    ).withColumnRenamed("doc_id", "node")

    components = connected_components(
        _verify_candidates(
            _find_nearest_neighbours(members, sets, forest), sets, forest
        )
    )
    tiles = _build_comparison_tiles(
        _find_cross_component_candidates(members, components, sets, forest), forest
    )
    candidates = materialize(_screen(tiles, sets, forest))
    if not candidates.isEmpty():
        components = connected_components(
            _verify_candidates(candidates, sets, forest).union(components)
        )

    roots = nodes.join(components, "node", "left").select(
        "fingerprint", coalesce("component", "node").alias("root")
    )
    component_id = coalesce("root", "doc_id")
    return lookup(signatures, roots, "fingerprint").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def _compute_text_signatures(
    texts: DataFrame, forest: LSHForestConfig, key: bytes, with_shingles: bool
) -> DataFrame:
    """Compute each text's shingle count, MinHash signature, and either its shingle set or a 128-bit fingerprint."""
    output_column, serialize = (
        ("shingles", np.ndarray.tobytes)
        if with_shingles
        else ("fingerprint", xxhash.xxh3_128_digest)
    )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = find_words(pc.ascii_lower(batch["text"]))
            shingles, offsets = deduplicate_shingles(
                *shingle_hashes(
                    words.keyed_hashes(key), words.bounds, forest.shingle_words
                )
            )
            signatures = minhash_signatures(
                *shingle_hashes(words.hashes(), words.bounds, forest.shingle_words)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "signature": [signature.tobytes() for signature in signatures],
                    output_column: [
                        serialize(shingles[start:end])
                        for start, end in pairwise(offsets)
                    ],
                }
            )

    return texts.mapInArrow(
        compute_signatures,
        f"doc_id bigint, n_shingles bigint, signature binary, {output_column} binary",
    )


def _signature_prefix(tree: Column, depth: int, forest: LSHForestConfig) -> Column:
    """Return the first ``depth`` hashes of the rotation of ``signature`` that ``tree`` sorts by."""
    start = HASH_DTYPE.itemsize * forest.depth * tree + 1
    signature = (
        col("signature") if depth <= forest.depth else concat("signature", "signature")
    )
    return substring(signature, start, HASH_DTYPE.itemsize * depth)


def _get_bucket_members(nodes: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Return the nodes in buckets of two or more, with the bucket's ``size`` and its smallest node as ``anchor``."""
    tree_nodes = nodes.withColumn(
        "tree", explode(sequence(lit(0), lit(forest.trees - 1)))
    )
    bucket_id = xxhash64("tree", _signature_prefix(col("tree"), forest.depth, forest))
    leaves = tree_nodes.select(bucket_id.alias("region"), "tree", "node")
    buckets = leaves.groupBy("region").agg(
        F.min("node").alias("anchor"), F.count("*").alias("size")
    )
    return lookup(leaves, buckets.filter("size > 1"), "region", "inner")


def _band_count(count: Column, forest: LSHForestConfig) -> Column:
    """Return the number of bands (hash partitions) to split ``count`` nodes into.

    Rounding up to a power of two lets a group's buckets in different trees share bands.
    """
    return F.pow(2, ceil(log2(ceil(count / forest.tile_size)))).cast("bigint")


def _band_id(count: Column, forest: LSHForestConfig) -> Column:
    """Return the node's band id. With n bands the ids start at n, so an id also encodes the band count."""
    return _band_count(count, forest) + pmod(
        xxhash64("node"), _band_count(count, forest)
    )


def _find_nearest_neighbours(
    members: DataFrame, sets: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Find each node's ``partners``: the neighbours with the longest common prefixes, plus its smallest anchor."""
    batch_key = struct("anchor", _band_id(col("size"), forest).alias("band")).alias(
        "home"
    )
    prefix = _signature_prefix(col("tree"), _MAX_DEPTH, forest).alias("label")
    leaves = materialize(
        members.join(sets, "node").select("region", "node", prefix, batch_key)
    )
    adjacent = with_preceding_max(
        leaves, ["region"], ["label", "node"], struct("label", "node", "home"), "before"
    )

    def shares_prefix(depth: Column) -> Column:
        length = HASH_DTYPE.itemsize * depth
        return substring("label", 1, length) == substring("before.label", 1, length)

    def directed_edge(src_path: str, dst_path: str) -> Column:
        neighbour = struct(
            (-col("depth")).alias("rank"), col(f"{dst_path}node").alias("partner")
        )
        return struct(
            col(f"{src_path}node").alias("node"),
            col(f"{src_path}home").alias("home"),
            neighbour.alias("choice"),
        )

    depth = F.size(F.filter(sequence(lit(1), lit(_MAX_DEPTH)), shares_prefix))
    pairs = adjacent.dropna(subset="before").withColumn("depth", depth)
    by_node = pairs.select(
        inline(array(directed_edge("", "before."), directed_edge("before.", "")))
    ).groupBy("node")
    ranked = by_node.agg(
        F.min("home").alias("home"), sort_array(collect_list("choice")).alias("choices")
    )
    nearest = F.slice(array_distinct("choices.partner"), 1, forest.neighbours)
    partners = array_except(array_append(nearest, col("home.anchor")), array("node"))
    required_nodes = explode(array_append("partners", col("node")))
    exploded = ranked.withColumn("partners", partners).withColumn(
        "named", required_nodes
    )
    own_partners = when(col("named") == col("node"), col("partners")).alias("partners")
    return exploded.select(
        xxhash64("home").alias("batch"), col("named").alias("node"), own_partners
    )


def _find_cross_component_candidates(
    members: DataFrame, components: DataFrame, sets: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Return the members that may match another ``component`` in their bucket, with an ``is_settled`` flag."""
    labelled = members.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    is_oversized = col("size") > forest.tile_size
    small_bucket_members = labelled.filter(~is_oversized).withColumn(
        "is_settled", lit(False)
    )
    if members.filter(is_oversized).isEmpty():
        return small_bucket_members
    buckets = (
        labelled.filter(is_oversized)
        .groupBy("region")
        .agg((F.min("component") < F.max("component")).alias("split"))
    )
    large_bucket_members, count = materialize_with_count(
        lookup(labelled.filter(is_oversized), buckets.filter("split"), "region", "semi")
    )
    return (
        small_bucket_members.unionByName(
            prune_candidate_groups(large_bucket_members, sets, forest.min_percent)
        )
        if count
        else small_bucket_members
    )


def _build_comparison_tiles(
    candidates: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Tile the comparison matrix of each multi-component bucket into row bands by column bands.

    Every missing edge has an endpoint outside the largest component and an unsettled endpoint. The smaller of those
    two node sets forms the rows, and all nodes form the columns.
    """
    unsettled_count = count_if(~col("is_settled")).alias("unsettled")
    component_sizes = candidates.groupBy("region", "component").agg(
        F.count("*").alias("count"), unsettled_count
    )
    buckets = component_sizes.groupBy("region").agg(
        F.max(struct("count", "component")).alias("largest"),
        F.sum("count").alias("size"),
        F.sum("unsettled").alias("unsettled"),
    )
    num_nodes = col("size")
    num_outside_largest = col("size") - col("largest.count")
    num_rows = least(num_outside_largest, "unsettled")
    unresolved = lookup(
        candidates.drop("size"), buckets.filter(num_rows > 0), "region", "inner"
    )

    def assign_tiles(
        is_row: bool, axis_size: Column, other_axis_size: Column
    ) -> Column:
        def make_tile(other_band: Column) -> Column:
            row, column = (
                (_band_id(axis_size, forest), other_band)
                if is_row
                else (other_band, _band_id(axis_size, forest))
            )
            return struct(
                row.alias("row"), column.alias("column"), lit(is_row).alias("is_row")
            )

        return transform(
            sequence(
                _band_count(other_axis_size, forest),
                2 * _band_count(other_axis_size, forest) - 1,
            ),
            make_tile,
        )

    column_tiles = assign_tiles(False, num_nodes, num_rows)
    row_tiles = assign_tiles(True, num_rows, num_nodes)
    is_outside_largest = col("component") != col("largest.component")
    is_row_node = when(num_rows == num_outside_largest, is_outside_largest).otherwise(
        ~col("is_settled")
    )
    assignments = unresolved.select(
        "*",
        inline(
            when(is_row_node, concat(column_tiles, row_tiles)).otherwise(column_tiles)
        ),
    )
    by_tile_and_node = assignments.groupBy(
        xxhash64("anchor", "row", "column").alias("batch"), "node", "component"
    )
    return by_tile_and_node.agg(
        bool_or("is_row").alias("is_row"), bool_or(~col("is_row")).alias("is_column")
    )


def _screen(tiles: DataFrame, sets: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """For each row node of a tile, find the column nodes in other components that pass the size and signature filters."""
    min_agreement = forest.min_agreement

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *fields, signature_bytes = pc.list_flatten(batch["members"]).flatten()
            is_row, is_column, node, component, size = (
                field.to_numpy(zero_copy_only=False) for field in fields
            )
            signature = np.frombuffer(
                to_byte_buffer(signature_bytes)[0], HASH_DTYPE
            ).reshape(-1, NUM_HASHES)
            is_on_both_axes = is_row & is_column
            offsets = ragged.sizes_to_offsets(
                pc.list_value_length(batch["members"]).to_numpy()
            )
            records = []
            for batch_id, (start, end) in zip(
                batch["batch"].to_pylist(), pairwise(offsets)
            ):
                columns, partner_ids = (
                    start + np.flatnonzero(is_column[start:end]),
                    set(),
                )
                for row in start + np.flatnonzero(is_row[start:end]):
                    is_symmetric_duplicate = (
                        is_on_both_axes[row]
                        & is_on_both_axes[columns]
                        & (columns < row)
                    )
                    is_new_pair = (
                        component[columns] != component[row]
                    ) & ~is_symmetric_duplicate
                    smaller = np.minimum(size[columns], size[row])
                    larger = np.maximum(size[columns], size[row])
                    candidates = columns[
                        is_new_pair & (100 * smaller >= forest.min_percent * larger)
                    ]
                    partners = node[
                        candidates[
                            (signature[candidates] == signature[row]).sum(axis=1)
                            >= min_agreement
                        ]
                    ]
                    if len(partners):
                        records.append(
                            {"batch": batch_id, "node": node[row], "partners": partners}
                        )
                        partner_ids.update(partners.tolist())
                records += (
                    {"batch": batch_id, "node": partner} for partner in partner_ids
                )
            if records:
                yield pa.RecordBatch.from_pylist(records)

    member = struct(
        "is_row", "is_column", "node", "component", "n_shingles", "signature"
    )
    tile_members = (
        tiles.join(sets, "node")
        .groupBy("batch")
        .agg(collect_list(member).alias("members"))
    )
    return tile_members.mapInArrow(
        filter_candidates, "batch bigint, node bigint, partners array<bigint>"
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Verify candidates by exact Jaccard similarity, and return only enough edges to preserve connectivity.

    Every partner has its own row in the batch, and a shingle set is shuffled once to each batch that needs it. A batch
    covers one tile or band of the buckets that share an anchor, so it contains at most one from each tree.
    """

    def verify_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("node")
        nodes, (data, byte_offsets) = batch["node"].to_numpy(), to_byte_buffer(
            batch["shingles"]
        )
        shingles = np.frombuffer(data, np.uint64)
        starts = byte_offsets // SHINGLE_BYTES
        sizes = np.diff(starts)
        partner_ids, partner_counts = ragged.from_list_array(batch["partners"])
        src_indices = ragged.segment_ids(partner_counts)
        dst_indices = np.searchsorted(nodes, partner_ids)
        overlaps = np.zeros(len(dst_indices), np.int64)
        for src, group in ragged.groups(src_indices):
            partner_shingles = shingles[
                ragged.concat_ranges(
                    starts[dst_indices[group]], sizes[dst_indices[group]]
                )
            ]
            offsets = ragged.sizes_to_offsets(sizes[dst_indices[group]])
            overlaps[group] = intersection_sizes(
                shingles[starts[src] : starts[src + 1]], partner_shingles, offsets
            )
        is_match = 100 * overlaps >= forest.min_percent * (
            sizes[src_indices] + sizes[dst_indices] - overlaps
        )
        return pa.table(
            [
                *compute_local_components(
                    nodes[src_indices[is_match]], partner_ids[is_match]
                )
            ],
            ["node", "other"],
        )

    needed = candidates.groupBy("batch", "node").agg(
        flatten(collect_list("partners")).alias("partners")
    )
    batches = attach(
        sets.select("node", "shingles"),
        _cut_by_bytes(needed, sets, forest),
        "node",
        "inner",
    )
    return batches.groupBy("batch").applyInArrow(
        verify_batch, "node bigint, other bigint"
    )


def _cut_by_bytes(
    needed: DataFrame, sets: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Hash an oversized batch's nodes into parts of about ``batch_bytes``, and create one batch per pair of parts."""
    total_bytes = SHINGLE_BYTES * F.sum("n_shingles").over(Window.partitionBy("batch"))
    with_sizes = lookup(needed, sets.select("node", "n_shingles"), "node")
    with_part_counts = with_sizes.withColumn(
        "parts", ceil(total_bytes / forest.batch_bytes)
    )

    def part_id(node: Column) -> Column:
        # Bands already use the plain hash of the node, so salt it to get an independent split.
        return pmod(xxhash64("batch", node), "parts")

    own_part = part_id(col("node"))
    other_part = col("other")
    replicated = with_part_counts.withColumn(
        "other", explode(sequence(lit(0), col("parts") - 1))
    )
    paired = replicated.withColumn(
        "partners", F.filter("partners", lambda partner: part_id(partner) == other_part)
    )
    batch_id = xxhash64(
        "batch", least(own_part, other_part), greatest(own_part, other_part)
    )
    return paired.select(batch_id.alias("batch"), "node", "partners")
