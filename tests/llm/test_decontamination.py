"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from recordloom.llm import decontamination
from recordloom.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    drop_contaminated,
    find_contaminated_pairs,
    flag_contaminated,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_prose,
    with_clashing_columns,
)
from tests.support.tables import assert_same_rows, frame, collect_tuples

SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=12)


def benchmark(items):
    return documents(items).withColumnRenamed("doc_id", "item_id")


def smith_waterman(item, passage):
    prev_row, best_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        row = [0]
        for column, passage_word in enumerate(passage):
            match_score = MATCH if item_word == passage_word else MISMATCH
            row.append(
                max(
                    0,
                    prev_row[column] + match_score,
                    prev_row[column + 1] + GAP,
                    row[-1] + GAP,
                )
            )
        prev_row, best_score = row, max(best_score, *row)
    return best_score


@settings(max_examples=200)
@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1, max_size=6))
def test_batched_alignment_matches_reference_smith_waterman(pairs):
    arrays = [
        array
        for side in zip(*pairs)
        for array in (np.concatenate(side), np.array(list(map(len, side))))
    ]
    assert decontamination.local_alignment_scores(*arrays).tolist() == [
        smith_waterman(*pair) for pair in pairs
    ]


def test_seeded_search_matches_all_pairs_alignment(rng, as_if_large):
    items = [generate_prose(rng, length) for length in (6, 14, 20, 30, 40, 55, 90)]
    copies = [
        edited(rng, item, len(item) * percent // 100)
        for item in items
        for percent in (0, 10, 20, 30)
    ]
    excerpts = [items[-1][30:60], items[-1][70:83], items[-1][10:20], items[3][:7]]
    texts = [
        generate_prose(rng, rng.randint(0, 60))
        + passage
        + generate_prose(rng, rng.randint(0, 60))
        for passage in copies + excerpts
    ]
    texts += [
        rng.sample(items[5], 55),
        items[2] + items[4],
        *(generate_prose(rng, 100) for _ in range(20)),
    ]

    scores = [
        (d, i, smith_waterman(item, text))
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    ]
    thresholds = [
        MATCH * max(min(len(item) / 2, 13), min(len(item), 8)) for item in items
    ]
    expected = [
        (doc_id, item_id, score)
        for doc_id, item_id, score in scores
        if score >= thresholds[item_id]
    ]
    assert len(expected) > len(copies)
    assert (
        sorted(
            collect_tuples(
                find_contaminated_pairs(documents(texts), benchmark(items)).drop(
                    "similarity"
                )
            )
        )
        == expected
    )


def test_detection_is_robust_to_case_punctuation_offset_and_duplicates(rng):
    item = generate_prose(rng, 25)
    texts = [
        "“" + ",\n".join(item).upper() + "”",
        generate_prose(rng, 150_000) + item,
        *[item] * 300,
        *EDGE_CASE_TEXTS,
    ]
    flags = sorted(
        collect_tuples(
            flag_contaminated(
                documents(texts), benchmark([None, "", "the of", item, item])
            )
        )
    )
    assert [row[1:] for row in flags] == [(True, 1, 3, 1.0)] * 302 + [
        (False, 0, None, None)
    ] * len(EDGE_CASE_TEXTS)


def test_template_shared_by_many_items_is_not_flagged(rng):
    template = (
        "which of the following statements about the passage above is true".split()
    )
    items = [template + generate_prose(rng, 8) for _ in range(40)]
    matches_df = find_contaminated_pairs(
        documents([template + generate_prose(rng, 30), items[33]]), benchmark(items)
    )
    assert collect_tuples(matches_df.select("doc_id", "item_id")) == [(1, 33)]


def test_saturated_filter_does_not_change_results(rng, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_CELLS", 1)
    items = [generate_prose(rng, 30) for _ in range(20)]
    matches_df = find_contaminated_pairs(
        documents(
            [
                generate_prose(rng, 500),
                generate_prose(rng, 500) + items[7] + generate_prose(rng, 500),
            ]
        ),
        benchmark(items),
    )
    assert collect_tuples(matches_df) == [(1, 7, 60, 1.0)]


def test_drop_contaminated_preserves_columns_and_drops_by_doc_id(rng):
    item = " ".join(generate_prose(rng, 20))
    rows = [
        (1, item),
        (1, "clean"),
        (None, item),
        (2, "clean"),
        (2, "clean"),
        (3, None),
    ]
    docs_df = with_clashing_columns(frame("doc_id bigint, text string", rows))
    assert_same_rows(
        collect_tuples(drop_contaminated(docs_df, benchmark([item]))),
        collect_tuples(docs_df.filter("doc_id > 1")),
    )
    assert_same_rows(
        collect_tuples(drop_contaminated(docs_df, benchmark([]))),
        collect_tuples(docs_df),
    )


def test_detects_text_without_spaces_and_short_items():
    question = "".join(chr(0x4E00 + 37 * i) for i in range(80))
    items = [
        question,
        "Name three primes",
        "zq-0f3a9c77e1",
        "Supercalifragilistic",
        "to be",
        "NAME three primes!",
    ]
    texts = [
        f"前面的话{question}后面的话",
        question[:30] + "改" + question[31:],
        "Now name three primes, to be sure.",
    ]
    texts += [
        "See ZQ 0F3A9C77E1.",
        "supercalifragilistic",
        "name four primes and name three",
        question[::-1],
    ]
    flags = sorted(
        collect_tuples(
            flag_contaminated(documents(texts), benchmark(items)).select(
                "doc_id", "n_items", "item_id"
            )
        )
    )
    assert [row[1:] for row in flags] == [
        (1, 0),
        (1, 0),
        (2, 1),
        (1, 2),
        (1, 3),
        (0, None),
        (0, None),
    ]


def test_evenly_spaced_edits_have_high_recall_and_no_false_positives(rng):
    edits = {
        "replaced": lambda word: ["zzz"],
        "dropped": lambda word: [],
        "followed": lambda word: [word, "zzz"],
    }
    items = [generate_prose(rng, rng.randint(18, 70)) for _ in range(30)]
    copies = [
        (
            item_id,
            [
                new_word
                for position, word in enumerate(item, 1)
                for new_word in ([word] if position % step else edit(word))
            ],
        )
        for item_id, item in enumerate(items)
        for edit in edits.values()
        for step in (1, 2, 3, 4)
    ]
    texts = [
        generate_prose(rng, 40) + copy + generate_prose(rng, 40) for _, copy in copies
    ]
    thresholds = [MATCH * min(len(item) / 2, 13) for item in items]
    expected = {
        (doc_id, item_id)
        for doc_id, (item_id, _) in enumerate(copies)
        if smith_waterman(items[item_id], texts[doc_id]) >= thresholds[item_id]
    }
    actual = set(
        collect_tuples(
            find_contaminated_pairs(documents(texts), benchmark(items)).select(
                "doc_id", "item_id"
            )
        )
    )
    assert (
        len(expected) > 200
        and actual <= expected
        and len(actual) >= 0.97 * len(expected)
    )


def test_document_containing_entire_benchmark_aligns_only_a_short_span_per_item(
    rng, monkeypatch
):
    span_dfs = []
    original_fn = decontamination._stretches
    monkeypatch.setattr(
        decontamination,
        "_stretches",
        lambda *args: span_dfs.append(original_fn(*args)) or span_dfs[0],
    )
    items = [generate_prose(rng, 30) for _ in range(2000)] + [generate_prose(rng, 1000)]
    matches_df = find_contaminated_pairs(
        documents([[word for item in items for word in item]]), benchmark(items)
    )
    assert sorted(collect_tuples(matches_df.select("item_id", "similarity"))) == [
        (item_id, 1.0) for item_id in range(2001)
    ]
    assert span_dfs[0].selectExpr("sum(size(stretch))").first()[0] < 100 * len(items)
