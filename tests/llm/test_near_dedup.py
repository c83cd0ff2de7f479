import string
from itertools import combinations
from unittest import mock

import pytest

from recordloom.llm import near_dedup
from recordloom.llm.near_dedup import (
    LSHForestConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from recordloom.plans.components import connected_components
from tests.llm.corpus import (
    COLLIDING_WORDS,
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_prose,
    with_clashing_columns,
    words_of,
)
from tests.support.tables import assert_same_rows, frame, collect_tuples

ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def group_by_brute_force(texts, config):
    width = config.shingle_words
    word_lists = [words_of((text or "").translate(ASCII_LOWER_TABLE)) for text in texts]
    shingle_sets = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)}
        - {()}
        for words in word_lists
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a
        and 100 * (overlap := len(a & b))
        >= config.min_percent * (len(a) + len(b) - overlap)
    ]
    return [
        (i, len(shingle_sets[i]), root, root == i)
        for i, root in expected_components(range(len(shingle_sets)), edges).items()
    ]


def assert_matches_brute_force(word_lists, config):
    texts = [*map(" ".join, word_lists), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    assert sorted(
        collect_tuples(group_near_duplicates(documents(texts), config))
    ) == group_by_brute_force(texts, config)


@pytest.mark.parametrize(
    "forest",
    [
        LSHForestConfig(),
        LSHForestConfig(3, 85),
        LSHForestConfig(3, 85, neighbours=0, tile_size=16),
    ],
)
def test_finds_all_matches_near_similarity_threshold(rng, forest):
    original = generate_prose(rng, 150)
    passage = generate_prose(rng, 70)
    long_text = generate_prose(rng, 50_000)
    variants = [
        edited(rng, original, rng.choice([0, 1, 2, 3, 4, 5, 6, 9])) for _ in range(250)
    ]
    edit_chain = [generate_prose(rng, 200)]
    for _ in range(30):
        edit_chain.append(edited(rng, edit_chain[-1], 3))
    overlapping_docs = [
        passage + generate_prose(rng, rng.randint(3, 30)) for _ in range(80)
    ]
    word_lists = [
        *variants,
        *edit_chain,
        *overlapping_docs,
        long_text,
        edited(rng, long_text, 500),
        [word.upper() for word in passage],
    ]
    assert_matches_brute_force(rng.sample(word_lists, len(word_lists)), forest)


def test_large_data_code_paths_match_brute_force(rng, as_if_large):
    original = generate_prose(rng, 120)
    assert_matches_brute_force(
        [edited(rng, original, rng.randint(0, 5)) for _ in range(120)],
        LSHForestConfig(3, 85, tile_size=32),
    )


def test_avoids_pairwise_comparison_of_documents_sharing_only_a_passage(rng):
    passage = generate_prose(rng, 100)
    with mock.patch.object(
        near_dedup, "_screen", wraps=near_dedup._screen
    ) as screen_spy:
        assert_matches_brute_force(
            [passage + generate_prose(rng, 30) for _ in range(600)],
            LSHForestConfig(tile_size=16),
        )
    tile_sizes_df = screen_spy.call_args.args[0].groupBy("batch").count()
    assert tile_sizes_df.filter("count > 32").isEmpty() and tile_sizes_df.count() < 600


def make_near_duplicates(template, prefix, count):
    return [[*template, f"{prefix}-{i}"] for i in range(count)]


def numbered(prefix, count):
    return [f"{prefix}{i}" for i in range(count)]


@pytest.mark.parametrize("sizes", [(400, 400), (1000, 100)])
def test_avoids_pairwise_comparison_of_clusters_just_below_threshold(sizes):
    shared_words = numbered("shared", 88)
    cluster_words = {name: numbered(name, 11) for name in "ab"}
    cluster_docs = [
        doc
        for name, size in zip(cluster_words, sizes)
        for doc in make_near_duplicates(shared_words + cluster_words[name], name, size)
    ]
    overlapping_docs = [
        shared_words + words + numbered(f"beside-{name}", 30)
        for name, words in cluster_words.items()
    ]
    with mock.patch.object(
        near_dedup, "_screen", wraps=near_dedup._screen
    ) as screen_spy:
        assert_matches_brute_force(
            [*cluster_docs, *overlapping_docs, shared_words[:75]],
            LSHForestConfig(1, tile_size=16),
        )
    screened_df = screen_spy.call_args.args[0].filter(
        f"is_row AND node < {len(cluster_docs)}"
    )
    assert screened_df.count() < len(cluster_docs) / 10


def test_finds_all_matches_between_overlapping_clusters():
    shared_words = numbered("shared", 80)
    a_words = numbered("a", 20)
    b_words = numbered("b", 20)
    bridge_docs = [
        shared_words + a_words + b_words[:12],
        shared_words + a_words[:12] + b_words,
    ]
    word_lists = [
        *make_near_duplicates(shared_words + a_words, "a", 60),
        *make_near_duplicates(shared_words + b_words, "b", 60),
        *bridge_docs,
    ]
    assert_matches_brute_force(
        word_lists, LSHForestConfig(1, 85, neighbours=0, tile_size=8)
    )


def test_splits_batches_of_long_texts_by_byte_size(rng):
    original = generate_prose(rng, 1000)
    config = LSHForestConfig(batch_bytes=100_000)
    with mock.patch.object(
        near_dedup, "_cut_by_bytes", wraps=near_dedup._cut_by_bytes
    ) as split_spy:
        assert_matches_brute_force(
            [edited(rng, original, rng.randint(1, 25)) for _ in range(120)], config
        )
    batch_sizes_df = (
        near_dedup._cut_by_bytes(*split_spy.call_args_list[0].args)
        .groupBy("batch")
        .count()
    )
    assert batch_sizes_df.filter(f"count * 8000 > {4 * config.batch_bytes}").isEmpty()


def test_similarity_threshold_is_inclusive():
    at_threshold, below_threshold = (
        [f"{prefix}{i}" for i in range(100)] for prefix in "ab"
    )
    grouped_df = group_near_duplicates(
        documents(
            [at_threshold, at_threshold[:85], below_threshold, below_threshold[:84]]
        ),
        LSHForestConfig(1, 85),
    )
    assert sorted(collect_tuples(grouped_df)) == [
        (0, 100, 0, True),
        (1, 85, 0, False),
        (2, 100, 2, True),
        (3, 84, 3, True),
    ]


def test_keeps_one_row_per_group_and_preserves_columns():
    rows = [
        (4, "same text"),
        (2, "SAME  text"),
        (2, "SAME  text"),
        (7, "a"),
        (7, "b"),
        (8, None),
        (8, None),
        (9, None),
    ]
    docs_df = with_clashing_columns(
        frame(
            "doc_id bigint, text string", [*rows, (None, "same text"), (None, "alone")]
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        [row[:2] for row in collect_tuples(deduplicated_df)],
        [*rows[2:], (None, "alone")],
    )
    duplicate_rows = [(4, 2, False), (2, 2, False), (None, 2, False)]
    canonical_rows = [(doc_id, doc_id, True) for doc_id in (2, 7, 7, 8, 8, 9, None)]
    assert_same_rows(
        collect_tuples(group_near_duplicates(docs_df).drop("n_shingles")),
        duplicate_rows + canonical_rows,
    )


def test_hash_collisions_are_not_treated_as_duplicates():
    assert_matches_brute_force(
        [[word] * 20 for word in COLLIDING_WORDS], LSHForestConfig()
    )


def test_graph_contraction_finds_components_of_paths_stars_and_pairs(rng, as_if_large):
    edges = [
        *((i, i + 1) for i in range(150)),
        *((999, i) for i in range(200, 300)),
        (-5, 2**40),
        (2**40, -5),
    ]
    expected = expected_components({node for edge in edges for node in edge}, edges)
    assert (
        dict(
            collect_tuples(
                connected_components(frame("node bigint, other bigint", edges))
            )
        )
        == expected
    )


def test_rejects_threshold_too_low_for_signature():
    with pytest.raises(ValueError, match="cannot find"):
        LSHForestConfig(min_percent=5)
