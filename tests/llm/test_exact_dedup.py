"""Test that streaming deduplication matches a batch group-by regardless of key size, batching and restarts."""

import hashlib
from collections import defaultdict

import pytest

from recordloom.llm.exact_dedup import ExactDeduplicator
from recordloom.plans.joins import MAX_BROADCAST_BYTES_SETTING
from recordloom.session import temporary_settings
from recordloom.sources.outputs import Output
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, with_clashing_columns
from tests.support.conditions import get_shuffle_write_bytes, stop_at_commit
from tests.support.logs import read_state_rows
from tests.support.tables import assert_same_rows, frame, collect_tuples


@pytest.fixture
def corpus(tmp_path):
    return str(tmp_path / "my corpus")


def append_documents(corpus_dir, docs, num_files):
    with_clashing_columns(frame("doc_id bigint, text string", docs)).repartition(
        num_files
    ).write.parquet(corpus_dir, "append")


def expected_duplicate_groups(docs):
    ids_by_text = defaultdict(list)
    for doc_id, text in docs:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        for position, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), not position, hashlib.sha256(
                text.encode()
            ).hexdigest()


def test_edge_case_texts_ids_and_large_group_match_reference(spark, corpus, output_dir):
    long_text = "long " * 400_000
    docs = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS * 2,
                long_text,
                long_text,
                long_text + "!",
                *["A copy."] * 300,
            ]
        )
    )
    docs += [
        (None, "one"),
        (None, "no id"),
        (None, "no id"),
        (5, "same id"),
        (5, "same id"),
        (-(2**63), "A copy."),
    ]
    append_documents(corpus, docs, 3)
    deduplicator = ExactDeduplicator(Output(spark, output_dir))
    deduplicator.ingest(corpus)
    assert_same_rows(
        collect_tuples(deduplicator.decisions().drop("locator")),
        expected_duplicate_groups(docs),
    )

    deduplicated_df = deduplicator.kept_documents(corpus)
    assert deduplicated_df.columns == spark.read.parquet(corpus).columns
    assert_same_rows(
        collect_tuples(deduplicated_df.select("doc_id")),
        [row[:1] for row in expected_duplicate_groups(docs) if row[3]],
    )
    state_df = read_state_rows(spark, output_dir)
    assert (
        state_df.count() == deduplicated_df.count()
        and state_df.selectExpr("max(length(to_json(value)))").first()[0] < 1000
    )


@pytest.mark.parametrize("limit", ["1", "10000"])
def test_shuffles_only_candidate_duplicate_texts_regardless_of_broadcast_limit(
    spark, rng, corpus, output_dir, as_if_large, limit
):
    # Use random synthetic texts so that shuffle compression cannot shrink them.
    texts = [rng.randbytes(4000).hex() for _ in range(1000)]
    docs = list(enumerate(texts + texts[:100]))
    append_documents(corpus, docs, 3)
    deduplicator = ExactDeduplicator(Output(spark, output_dir))
    bytes_before = get_shuffle_write_bytes(spark)
    with temporary_settings(spark, {MAX_BROADCAST_BYTES_SETTING: limit}):
        deduplicator.ingest(corpus)
    assert (
        0.9
        < (get_shuffle_write_bytes(spark) - bytes_before) / (200 * len(texts[0]))
        < 1.5
    )
    assert_same_rows(
        collect_tuples(deduplicator.decisions().drop("locator")),
        expected_duplicate_groups(docs),
    )


def test_detects_hash_collisions_throughout_a_large_file(spark, corpus, output_dir):
    docs = [(doc_id, f"text {doc_id % 15_000}") for doc_id in range(20_000)]
    append_documents(corpus, docs, 1)
    deduplicator = ExactDeduplicator(Output(spark, output_dir), key_bytes=1)
    deduplicator.ingest(corpus)
    assert_same_rows(
        collect_tuples(deduplicator.decisions().drop("locator")),
        expected_duplicate_groups(docs),
    )


@pytest.mark.usefixtures("as_if_large")
def test_resolves_hash_collisions_across_batches_restarts_and_runs(
    spark, rng, corpus, output_dir
):
    texts = [" ".join(generate_prose(rng, 5)) for _ in range(500)]
    docs = [(doc_id, rng.choice(texts)) for doc_id in rng.sample(range(10**6), 1500)]

    def make_deduplicator(key_bytes=1):
        return ExactDeduplicator(Output(spark, output_dir), key_bytes)

    append_documents(corpus, docs[:900], 2)
    with stop_at_commit(1, after=True):
        make_deduplicator().ingest(corpus, files_per_batch=1)
    with stop_at_commit(3, after=False):
        make_deduplicator().ingest(corpus)
    with pytest.raises(ValueError, match="was stopped"):
        make_deduplicator().decisions()
    make_deduplicator().ingest(corpus)
    assert_same_rows(
        collect_tuples(make_deduplicator().decisions().drop("locator")),
        expected_duplicate_groups(docs[:900]),
    )

    append_documents(corpus, docs[900:], 2)
    make_deduplicator().ingest(corpus)
    assert_same_rows(
        collect_tuples(make_deduplicator().decisions().drop("locator")),
        expected_duplicate_groups(docs),
    )
    assert make_deduplicator().output.read_all("false_hits").count() > 500
    with pytest.raises(ValueError, match="the same number in every run"):
        make_deduplicator(key_bytes=2)
