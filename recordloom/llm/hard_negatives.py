"""Mine hard negatives for contrastive training: rows with a different label that score nearly as high as a positive.

Each scan task builds cover trees over its own rows and writes them out, so indexed vectors are never shuffled. Queries
are hash-partitioned into blocks. Each search task runs one block against a band (a subset of the index files), loading
one tree at a time and using the results so far to prune the next tree. Only the top-k rows per query and band are
shuffled. The search is exact; how much the trees prune depends on how clustered the vectors are.
"""

import posixpath
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from recordloom.llm.cover_tree import HIGHEST, LOWEST, CoverTree, Points, KnnQueryBatch
from recordloom.plans.lineage import materialize
from recordloom.session import core_count
from recordloom.sources import folders
from recordloom.sources.task_files import resolve_filesystem

MAX_FILES_PER_BAND = 16


@dataclass(frozen=True)
class MiningConfig:
    """The number of ``positives`` per anchor and ``negatives`` per positive, and the score range for negatives.

    The range runs from ``min_percent`` to ``max_percent`` of the positive's score. Each vector component ``x`` is
    quantized to ``floor(scale * x)``. ``tree_rows`` and ``block_queries`` bound task memory and do not affect results.
    """

    positives: int = 5
    negatives: int = 5
    min_percent: int = 80
    max_percent: int = 100
    scale: int = 256
    tree_rows: int = 10_000
    block_queries: int = 4096

    def __post_init__(self) -> None:
        if (
            min(
                self.positives,
                self.negatives,
                self.scale,
                self.tree_rows,
                self.block_queries,
            )
            < 1
        ):
            raise ValueError(f"{self} needs positive counts and sizes")


@dataclass(frozen=True)
class _TreeIndex:
    folder: str
    files: Sequence[str]


def mine_hard_negatives(
    df: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Build training triplets for the rows matching ``is_anchor``.

    ``df`` has ``vec_id``, ``embedding`` and an integer ``label``. Rows are ranked by descending inner product with the
    anchor, with ties broken by the smaller id. Positives are the top rows with the anchor's label and a different id.
    For each positive, negatives are the top rows with a different label within its score range. The result has
    ``anchor_id``, ``positive_id``, a 1-based ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    If fewer rows qualify than ``config`` requests, all of them are returned.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Shorter vectors are
    zero-padded. Duplicate rows count separately, both as anchors and as candidates. Other columns are ignored, and
    empty input gives no triplets. Vectors whose scores could overflow 64 bits raise an error.
    """
    index = _write_tree_index(_filter_valid_embeddings(df), config)
    anchors = materialize(
        _filter_valid_embeddings(df.filter(is_anchor)).withColumn(
            "anchor_no", monotonically_increasing_id()
        )
    )
    unbounded_queries = anchors.withColumns({"low": lit(LOWEST), "high": lit(HIGHEST)})
    positives = _search_index(
        index, unbounded_queries, ["anchor_no"], True, config.positives, config
    )
    positives = positives.toDF(
        "anchor_no", "positive_no", "positive_id", "positive_score"
    )

    score = col("positive_score")
    score_bounds = {
        "low": -_percent_of(-score, config.min_percent),
        "high": _percent_of(score, config.max_percent),
    }
    pairs = materialize(
        anchors.join(positives, "anchor_no")
        .withColumns(score_bounds)
        .filter("low <= high")
    )
    pair_cols = ["anchor_no", "positive_no", "vec_id", "positive_id", "positive_score"]
    negatives = _search_index(index, pairs, pair_cols, False, config.negatives, config)
    triplets = negatives.withColumnsRenamed(
        {"vec_id": "anchor_id", "found_id": "negative_id", "score": "negative_score"}
    )
    return triplets.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _filter_valid_embeddings(df: DataFrame) -> DataFrame:
    non_null = df.select(
        *(col(name).cast("bigint") for name in ("vec_id", "label")), "embedding"
    ).dropna()
    # Spark orders NaN above infinity, so this comparison rejects NaN too.
    return non_null.filter(
        forall("embedding", lambda component: F.abs(component) < float("inf"))
    )


def _percent_of(score: Column, percent: int) -> Column:
    """Return ``floor(score * percent / 100)`` using exact decimal arithmetic, clamped to 64 bits."""
    scaled = floor(score.cast("decimal(19,0)") * percent / 100)
    return greatest(least(scaled, lit(HIGHEST)), lit(-HIGHEST)).cast("bigint")


def _to_points(table: pa.Table, scale: int) -> Points:
    lengths = pc.list_value_length(table["embedding"]).to_numpy()
    components = np.floor(
        scale * pc.list_flatten(table["embedding"]).to_numpy().astype(np.float64)
    )
    vectors = np.zeros((len(table), lengths.max()), np.int64)
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = components.clip(
        -(2**62), 2**62
    )
    return Points(table["vec_id"].to_numpy(), table["label"].to_numpy(), vectors)


def _write_tree_index(df: DataFrame, config: MiningConfig) -> _TreeIndex:
    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), config.tree_rows):
                tree = CoverTree.build(
                    _to_points(
                        pa.table(batch.slice(start, config.tree_rows)), config.scale
                    )
                )
                yield pa.record_batch({"tree": [tree.to_bytes()]})

    spark = df.sparkSession
    folder = folders.qualified(
        spark, f"{folders.create_scratch_folder(spark, 'trees')}/rows"
    )
    # By default Parquet checks the page size only after 100 rows. These rows are large, so check from the first one.
    df.mapInArrow(build_trees, "tree binary").write.option(
        "parquet.page.size.row.check.min", 1
    ).parquet(folder)
    return _TreeIndex(
        folder,
        [
            name
            for name in folders.list_names(spark, folder)
            if name.endswith(".parquet")
        ],
    )


def _search_index(
    index: _TreeIndex,
    queries: DataFrame,
    identity: Sequence[str],
    same_label: bool,
    k: int,
    config: MiningConfig,
) -> DataFrame:
    """Return the top ``k`` matches per materialized query: ``identity`` columns, ``rank``, ``found_id``, ``score``."""
    blocks = 1 + queries.count() // config.block_queries
    target_bands = max(
        -(-len(index.files) // MAX_FILES_PER_BAND),
        -(-core_count(queries.sparkSession) // blocks),
    )
    bands = max(min(target_bands, len(index.files)), 1)
    first_tile = pmod(xxhash64("anchor_no"), lit(blocks)).cast("int") * bands
    tiles = queries.withColumn(
        "tile", explode(sequence(first_tile, first_tile + bands - 1))
    )

    search = partial(_search_band, index, bands, config.scale, same_label, k, identity)
    schema = (
        queries.select(*identity).schema.add("found_id", "long").add("score", "long")
    )
    grouped_tiles = tiles.repartitionById(blocks * bands, "tile").groupBy("tile")
    matches = grouped_tiles.applyInArrow(lambda tile: search(tile), schema)
    rank = row_number().over(
        Window.partitionBy(*identity).orderBy(desc("score"), "found_id")
    )
    return matches.select(*identity, rank.alias("rank"), "found_id", "score").filter(
        col("rank") <= k
    )


def _search_band(
    index: _TreeIndex,
    bands: int,
    scale: int,
    same_label: bool,
    k: int,
    identity: Sequence[str],
    tile: pa.Table,
) -> pa.Table:
    queries = KnnQueryBatch(
        _to_points(tile, scale),
        tile["low"].to_numpy(),
        tile["high"].to_numpy(),
        same_label,
        k,
    )
    filesystem, base_path = resolve_filesystem(index.folder)
    for name in index.files[tile["tile"][0].as_py() % bands :: bands]:
        with pq.ParquetFile(
            posixpath.join(base_path, name), filesystem=filesystem
        ) as file:
            for batch in file.iter_batches(batch_size=1, use_threads=False):
                CoverTree.from_bytes(batch["tree"][0].as_py()).search(queries)
    is_match = queries.scores > LOWEST
    matches = tile.select(identity).take(np.nonzero(is_match)[0])
    return matches.append_column("found_id", [queries.ids[is_match]]).append_column(
        "score", [queries.scores[is_match]]
    )
