"""Test hard negative mining and cover tree search against brute-force pairwise scoring."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from recordloom.llm.cover_tree import HIGHEST, LOWEST, CoverTree, Points, KnnQueryBatch
from recordloom.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.llm.corpus import generate_edge_case_vectors
from tests.support.tables import assert_same_rows, frame, collect_tuples

SCHEMA = "vec_id bigint, embedding array<double>, label int"
SHAPES = [
    (1, 3, 1),
    (9, 2, 2),
    (3000, 2, 40),
    (3000, 64, 3000),
    (900, 5, 9, 2**28),
    (900, 1, 9, 3),
]


def generate_clustered_points(num_points, dim, num_clusters, scale=256):
    rng = np.random.default_rng(num_points + dim)
    centres = rng.normal(size=(num_clusters, dim)) * rng.uniform(
        0.3, 1, (num_clusters, 1)
    )
    vectors = centres[rng.integers(num_clusters, size=num_points)] + 0.02 * rng.normal(
        size=(num_points, dim)
    )
    vectors[: num_points // 10], vectors[-1] = vectors[0], 0
    return Points(
        rng.permutation(num_points),
        rng.integers(4, size=num_points),
        np.floor(scale * vectors).astype(np.int64),
    )


def every_nth(points, step):
    return Points(points.ids[::step], points.labels[::step], points.vectors[::step])


def mine_by_brute_force(rows, anchor_interval, config):
    points = [
        (vec_id, [math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for anchor_id, anchor, anchor_label in (
        point for point in points if point[0] % anchor_interval == 0
    ):
        ranked = sorted(
            (-sum(x * y for x, y in zip(anchor, vector)), i, label)
            for i, vector, label in points
        )
        positives = [
            (i, -score)
            for score, i, label in ranked
            if label == anchor_label and i != anchor_id
        ]
        for positive_id, positive_score in positives[: config.positives]:
            score_range = range(
                config.min_percent * positive_score,
                config.max_percent * positive_score + 1,
            )
            negatives = [
                (i, -score)
                for score, i, label in ranked
                if label != anchor_label and -100 * score in score_range
            ]
            for rank, (negative_id, score) in enumerate(
                negatives[: config.negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, score


@pytest.mark.parametrize("same_label", [True, False])
@pytest.mark.parametrize("shape", SHAPES)
def test_cover_tree_returns_top_k_within_score_range(shape, same_label):
    points = generate_clustered_points(*shape)
    queries = every_nth(points, 29)
    scores = queries.vectors @ points.vectors.T
    low, high = np.sort(
        scores[:, [len(points.ids) // 2, len(points.ids) // 3]], axis=1
    ).T.copy()
    low[::3], high[::3] = LOWEST, HIGHEST
    batch = KnnQueryBatch(queries, low, high, same_label, 5)
    CoverTree.from_bytes(CoverTree.build(points).to_bytes()).search(batch)

    for query_index, row in enumerate(scores):
        mask = (
            (row >= low[query_index])
            & (row <= high[query_index])
            & ((points.labels == queries.labels[query_index]) == same_label)
        )
        mask &= points.ids != queries.ids[query_index]
        actual = [
            (-score, i)
            for score, i in zip(batch.scores[query_index], batch.ids[query_index])
            if score > LOWEST
        ]
        assert actual == sorted(zip(-row[mask], points.ids[mask]))[:5]


def test_cover_tree_stores_each_point_once_and_satisfies_nesting_covering_and_separation():
    tree = CoverTree.build(generate_clustered_points(1500, 4, 30))
    norms = tree.norms() / tree.norms().max()
    unit_vectors = np.column_stack(
        [tree.vectors / tree.norms().max(), np.sqrt(1 - norms**2)]
    )

    def check_and_collect_descendants(node):
        children = range(*tree.child_starts[node : node + 2])
        descendants = [
            *tree.members[slice(*tree.member_starts[node : node + 2])],
            *tree.centres[children][1:],
        ]
        descendants += [
            point
            for child in children
            for point in check_and_collect_descendants(child)
        ]
        assert all(
            np.linalg.norm(
                unit_vectors[descendants] - unit_vectors[tree.centres[node]], axis=1
            )
            <= tree.radii[node] + 1e-6
        )
        if children:
            assert tree.centres[children[0]] == tree.centres[node]
            distances = [
                np.linalg.norm(a - b)
                for a, b in combinations(unit_vectors[tree.centres[children]], 2)
            ]
            assert min(distances) > tree.radii[children].max() - 1e-6
        return descendants

    assert sorted([tree.centres[0], *check_and_collect_descendants(0)]) == list(
        range(1500)
    )


def test_search_prunes_most_points_in_clustered_data():
    points = generate_clustered_points(10_000, 16, 200)
    tree, scored_pairs = CoverTree.build(points), 0
    for i in range(2000, 2020):
        query = Points(*(column[i : i + 1] for column in vars(points).values()))
        tree.search(
            batch := KnnQueryBatch(
                query, np.array([LOWEST]), np.array([HIGHEST]), False, 5
            )
        )
        scored_pairs += batch.scored_pairs
    assert scored_pairs < 0.1 * 20 * 10_000


@pytest.mark.parametrize(
    "rule",
    [
        MiningConfig(),
        MiningConfig(2, 3, 105, 130, scale=8, tree_rows=40, block_queries=16),
    ],
)
def test_mining_edge_case_rows_matches_brute_force(rng, rule):
    rows = [tuple(row.values()) for row in generate_edge_case_vectors(rng)]
    rows += [
        (None, rows[0][1], 1),
        (5000, [], 1),
        (5010, [1.0], 2),
        (5020, [0.5] * 30, 0),
        *rows[:25],
    ]
    embeddings_df = (
        frame(SCHEMA, rows)
        .repartition(3)
        .selectExpr("*", *(f"1 AS {name}" for name in ("low", "score", "tile")))
    )
    expected = list(mine_by_brute_force(rows, 10, rule))
    assert_same_rows(
        collect_tuples(
            mine_hard_negatives(embeddings_df, col("vec_id") % 10 == 0, rule)
        ),
        expected,
    )
    assert len(expected) > 50


def test_rejects_vectors_whose_scores_overflow_int64():
    with pytest.raises(ValueError, match="id 7 is too long"):
        CoverTree.build(Points(np.array([7]), np.array([0]), np.array([[2**32]])))
