import re
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from recordloom.llm.quality_rules import QualityThresholds, apply_quality_rules
from tests.llm.corpus import generate_prose, with_clashing_columns, words_of
from tests.support.tables import assert_same_rows, frame, records, collect_tuples

DOCS_SCHEMA = "doc_id bigint, source string, text string"
SMALL_LIMITS = QualityThresholds(min_words=2, max_line_docs=2, min_words_left=2)


def run_quality_rules(rows, *columns, limits=SMALL_LIMITS):
    return collect_tuples(
        apply_quality_rules(
            with_clashing_columns(frame(DOCS_SCHEMA, rows)), limits=limits
        ).select(*columns)
    )


def count_repeated_trigram_words(words):
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return len(
        {
            start + k
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )


def test_removes_boilerplate_per_host_and_rejects_depleted_documents(as_if_large):
    rows = [
        (1, "a", "Page 1 of 20\nfirst own line\n\nPAGE 1 OF 20"),
        (2, "a", "second own line\npage  7 of 3 "),
        (3, "a", "page 2 of 2\nalone"),
        (4, "b", "page 2 of 2\nalone"),
    ]
    assert sorted(
        run_quality_rules(
            rows, "doc_id", "clean_text", "n_removed_lines", "n_removed_words", "kept"
        )
    ) == [
        (1, "first own line\n", 2, 8, False),
        (2, "second own line", 1, 4, True),
        (3, "alone", 1, 4, False),
        (4, "page 2 of 2\nalone", 0, 0, True),
    ]


def test_line_frequency_counts_distinct_documents():
    rows = [(1, "a", "same line\nSame line\nSAME line")] * 3 + [(2, "a", "same line")]
    assert run_quality_rules(rows, "n_removed_lines", "kept") == [(0, True)] * 4


def test_null_hosts_are_grouped_and_null_ids_are_distinguished_by_text():
    rows = [
        *((None, None, f"menu\nown words {name}") for name in "xyz"),
        (None, None, None),
    ]
    expected = [*((f"own words {name}", True) for name in "xyz"), ("", False)]
    assert_same_rows(run_quality_rules(rows, "clean_text", "kept"), expected)


def test_keeps_line_found_in_small_fraction_of_host_documents(rng):
    rows = [
        (i, "a", " ".join(generate_prose(rng, 9)) + "\nthank you" * (i < 4))
        for i in range(100)
    ]
    assert set(
        run_quality_rules(
            rows,
            "n_removed_lines",
            limits=QualityThresholds(max_line_docs=2, max_line_share=0.04),
        )
    ) == {(0,)}


@given(st.lists(st.text("aab \n", max_size=40), min_size=100, max_size=100))
def test_repeated_word_and_line_counts_match_brute_force(texts):
    def count_duplicate_lines(text):
        lines = [line for line in text.split("\n") if words_of(line)]
        return len(lines) - len(set(lines))

    actual = run_quality_rules(
        [(i, "a", text) for i, text in enumerate(texts)],
        "doc_id",
        "n_repeat_words",
        "n_dup_lines",
    )
    assert sorted(actual) == [
        (i, count_repeated_trigram_words(words_of(text)), count_duplicate_lines(text))
        for i, text in enumerate(texts)
    ]


def test_trigram_hash_collisions_in_long_text_are_not_counted_as_repeats(rng):
    words = generate_prose(rng, 400_000)
    (doc,) = records(
        apply_quality_rules(frame(DOCS_SCHEMA, [(1, "a", " ".join(words))]))
    )
    assert (doc.n_words, doc.n_repeat_words) == (
        len(words),
        count_repeated_trigram_words(words),
    )


def test_boilerplate_removal_matches_brute_force(rng):
    def normalize_lines(text):
        return [
            tuple(words_of(re.sub("[0-9]+", "0", line.lower())))
            for line in text.split("\n")
        ]

    def generate_line():
        words = [
            *phrases[int(len(phrases) * rng.random() ** 3)],
            str(rng.randrange(99)),
        ]
        return rng.choice([" ".join(words), "\t".join(words).upper() + " ", ""])

    phrases = [generate_prose(rng, 3) for _ in range(80)]
    limits = QualityThresholds(2, 50, 2, 0.05, 5, 40)
    docs = [
        (
            i,
            rng.choice(["a", "a", "a", "b", None]),
            "\n".join(generate_line() for _ in range(6)),
        )
        for i in range(200)
    ]
    docs_per_line = Counter(
        (host, line_key)
        for _, host, text in docs
        for line_key in set(normalize_lines(text))
        if line_key
    )
    docs_per_host = Counter(host for _, host, text in docs if text.strip())
    expected = []
    for doc_id, host, text in docs:
        max_docs = max(
            limits.max_line_docs, limits.max_line_share * docs_per_host[host]
        )
        clean_text = "\n".join(
            line
            for line, line_key in zip(text.split("\n"), normalize_lines(text))
            if docs_per_line[host, line_key] <= max_docs
        )
        n_remaining = len(words_of(clean_text))
        n_original = len(words_of(text))
        expected.append(
            (
                doc_id,
                clean_text,
                n_remaining < n_original
                and (n_remaining < 5 or 100 * n_remaining < 40 * n_original),
            )
        )
    result_df = apply_quality_rules(frame(DOCS_SCHEMA, docs), limits=limits).select(
        "doc_id", "clean_text", "depleted"
    )
    assert sorted(collect_tuples(result_df)) == expected and {
        row[2] for row in expected
    } == {True, False}
