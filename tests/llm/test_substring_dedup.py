from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from recordloom.llm import substring_dedup
from recordloom.llm.substring_dedup import remove_repeated_passages
from recordloom.llm.words import find_words
from tests.llm.corpus import (
    COLLIDING_WORDS,
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_prose,
    with_clashing_columns,
    words_of,
)
from tests.support.conditions import get_physical_plan
from tests.support.tables import assert_same_rows, frame, collect_tuples


def deduplicate_by_brute_force(texts, width):
    seen = set()
    for doc_id, words in enumerate(map(words_of, texts)):
        removed_positions = set()
        for start in range(len(words) - width + 1):
            if (window := tuple(words[start : start + width])) in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        yield doc_id, len(words), len(removed_positions), " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )


def assert_matches_brute_force(texts, width, **options):
    cleaned_df = remove_repeated_passages(documents(texts), width, **options).drop(
        "removed_spans"
    )
    assert sorted(collect_tuples(cleaned_df)) == list(
        deduplicate_by_brute_force(texts, width)
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"block_bytes": 10_000}, {"counters_per_byte": 0}, {"counters_per_byte": 0.1}],
)
def test_result_is_independent_of_block_size_and_sketch_width(rng, options):
    passage = generate_prose(rng, 60)
    original = generate_prose(rng, 400)
    word_lists = [
        *(
            generate_prose(rng, rng.randint(0, 90))
            + passage[: rng.choice([19, 20, 60])]
            + generate_prose(rng, 5)
            for _ in range(150)
        ),
        *(edited(rng, original, n_edits) for n_edits in range(20)),
        generate_prose(rng, 100_000) + original,
        ["again"] * 500,
        passage[:10],
        passage[10:20],
    ]
    assert_matches_brute_force(
        [*map(" ".join, word_lists), *EDGE_CASE_TEXTS], 20, **options
    )


@given(
    st.lists(st.none() | st.text("abc \n", max_size=60), min_size=150, max_size=150),
    st.integers(1, 4),
)
def test_arbitrary_texts_match_brute_force(texts, width):
    assert_matches_brute_force(texts, width)


def test_many_blocks_stay_bounded_in_size_and_shuffle_through_relays(rng):
    texts = [
        None,
        "",
        *(" ".join(rng.choices("abcdef", k=rng.randint(0, 60))) for _ in range(400)),
    ]
    with mock.patch.object(
        substring_dedup, "_ask_shards", wraps=substring_dedup._ask_shards
    ) as ask_shards_spy:
        cleaned_df = remove_repeated_passages(
            documents(texts), 5, block_bytes=250
        ).drop("removed_spans")
    steps = ask_shards_spy.call_args_list[0].args[2].__self__
    assert steps.width <= 251 and steps.shards > 100 and steps.group >= 10
    assert sorted(map(tuple, cleaned_df.collect())) == list(
        deduplicate_by_brute_force(texts, 5)
    )
    # One shuffle for the texts, plus four per round: to the relays, on to the shards, and both hops back.
    assert get_physical_plan(cleaned_df).count("- Exchange ") == 9


def test_duplicate_rows_count_as_later_occurrences_and_null_ids_sort_last():
    rows = [
        (None, "x a b c"),
        (5, "a b c d"),
        (5, "a b c d"),
        (-3, "c\td e  a b f"),
        (8, None),
    ]
    cleaned_df = remove_repeated_passages(
        with_clashing_columns(frame("doc_id bigint, text string", rows)), 2
    )
    assert_same_rows(
        collect_tuples(cleaned_df),
        [
            (-3, 6, 0, [], "c d e a b f"),
            (5, 4, 4, [(0, 4)], ""),
            (5, 4, 4, [(0, 4)], ""),
            (8, 0, 0, [], ""),
            (None, 4, 3, [(1, 4)], "x"),
        ],
    )
    cleaned_duplicates_df = remove_repeated_passages(
        frame("doc_id bigint, text string", [(1, "a b")] * 2), 2
    )
    assert_same_rows(
        collect_tuples(cleaned_duplicates_df.select("kept_text")), [("a b",), ("",)]
    )


def test_hash_collisions_are_not_treated_as_duplicates():
    assert len(set(find_words(pa.array(COLLIDING_WORDS)).hashes())) == 1
    assert_matches_brute_force([f"{word} " * 20 for word in COLLIDING_WORDS], 20)
