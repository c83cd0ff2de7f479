from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, length

from recordloom.llm import jobs
from recordloom.llm.mixing import (
    MixTarget,
    choose_exponent,
    mix_documents,
    build_mixing_schedule,
)
from recordloom.plans.joins import MAX_BROADCAST_BYTES_SETTING
from recordloom.plans.lineage import materialize
from recordloom.session import temporary_settings
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support.conditions import get_shuffle_write_bytes
from tests.support.tables import assert_same_rows, frame, load, records, collect_tuples

DOCS_SCHEMA = "doc_id bigint, source string, text string"
SIZES = np.array([9000, 900, 100])
ONCE = np.ones(3, np.int64)


@pytest.fixture
def skewed():
    sources = ["big"] * 900 + ["small"] * 90 + [None] * 10
    return frame(
        DOCS_SCHEMA, [(i, source, "word " * 9) for i, source in enumerate(sources)]
    )


def weights(target):
    raw_weights = SIZES ** choose_exponent(SIZES, ONCE, 10_000, target)
    return raw_weights / raw_weights.sum()


def test_exponent_meets_target_entropy_unless_capped_by_max_epochs():
    uncapped_weights = weights(MixTarget(entropy=0.8, max_epochs=100))
    assert -(uncapped_weights @ np.log(uncapped_weights)) / np.log(3) == pytest.approx(
        0.8
    )
    assert (
        weights(MixTarget(entropy=0.8, max_epochs=3)) * 10_000 / SIZES
    ).max() == pytest.approx(3)
    assert weights(MixTarget(entropy=0.1)) == pytest.approx(SIZES / 10_000)
    assert weights(MixTarget(entropy=1, max_epochs=100)) == pytest.approx(
        [1 / 3] * 3, abs=1e-6
    )


def test_rejects_infeasible_token_budget():
    with pytest.raises(ValueError, match="epochs"):
        choose_exponent(SIZES, ONCE, 50_000, MixTarget(max_epochs=4))


def test_budgets_are_filled_by_reshuffled_full_epochs_and_one_partial_epoch(
    skewed, as_if_large
):
    target = MixTarget(entropy=0.8, max_epochs=100, block_tokens=50)
    schedule = sorted(
        records(build_mixing_schedule(skewed, target)), key=lambda row: row.position
    )
    for source, size, weight in zip(["big", "small", None], SIZES, weights(target)):
        source_rows = [row for row in schedule if row.source == source]
        assert (
            -5 < round(weight * 10_000) - sum(row.n_tokens for row in source_rows) <= 5
        )
        full_epochs = int(weight * 10_000 // size)
        assert set(Counter(row.doc_id for row in source_rows).values()) <= {
            full_epochs,
            full_epochs + 1,
        }
        assert [row.epoch for row in source_rows] == [
            i * 10 // size for i in range(len(source_rows))
        ]
        assert np.mean(
            [row.source == source for row in schedule[:200]]
        ) == pytest.approx(weight, abs=0.01)
    first_epoch, second_epoch = (
        [row.doc_id for row in schedule if (row.source, row.epoch) == ("small", k)]
        for k in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)


def test_schedule_depends_on_seed_but_not_partitioning(skewed):
    schedule = collect_tuples(build_mixing_schedule(skewed))
    assert_same_rows(
        collect_tuples(build_mixing_schedule(skewed.repartition(5))), schedule
    )
    assert set(collect_tuples(build_mixing_schedule(skewed, MixTarget(seed=1)))) != set(
        schedule
    )


def test_balanced_corpus_samples_each_document_exactly_once():
    docs_df = frame(
        DOCS_SCHEMA, [(i, str(i % 7), "word " * (i % 5)) for i in range(210)]
    )
    assert_same_rows(collect_tuples(mix_documents(docs_df)), collect_tuples(docs_df))


def test_mixed_rows_match_schedule_with_edge_case_rows(skewed):
    edge_case_rows = [
        (None, "small", "no id"),
        (None, "small", "nor this"),
        *[(5, None, "twice")] * 2,
    ]
    docs_df = with_clashing_columns(
        skewed.union(
            frame(
                DOCS_SCHEMA,
                edge_case_rows
                + [(-i, "odd", t) for i, t in enumerate(EDGE_CASE_TEXTS)],
            )
        )
    )
    args = MixTarget(total_tokens=30_000, block_tokens=500), length("text")
    mixed_df = mix_documents(docs_df, *args)
    assert mixed_df.columns == docs_df.columns
    assert_same_rows(
        [row[:2] for row in collect_tuples(mixed_df)],
        [row[:2] for row in collect_tuples(build_mixing_schedule(docs_df, *args))],
    )


def test_texts_are_shuffled_once_when_schedule_is_too_large_to_broadcast(spark, rng):
    # Use random synthetic texts so that shuffle compression cannot shrink them.
    docs_df = materialize(
        frame(
            DOCS_SCHEMA,
            [(i, "ab"[i % 9 == 0], rng.randbytes(2000).hex()) for i in range(2000)],
        )
    )
    settings = {
        MAX_BROADCAST_BYTES_SETTING: "20000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    bytes_before = get_shuffle_write_bytes(spark)
    with temporary_settings(spark, settings):
        mixed_rows = mix_documents(docs_df).collect()
    assert (
        0.9
        < (get_shuffle_write_bytes(spark) - bytes_before)
        / sum(len(row.text) for row in mixed_rows)
        < 1.3
    )


@pytest.mark.parametrize(
    ("limit", "parts"), [("0", "8"), ("100000", "16"), ("100000", "37")]
)
def test_mixed_rows_preserve_schedule_order_when_oversized_documents_are_skipped(
    spark, rng, limit, parts
):
    sources = ["big"] * 12 + ["small"] * 2 + [None]
    rows = [
        (i, rng.choice(sources), str(rng.randint(1, 40) if i % 7 else 10**6))
        for i in range(900)
    ]
    docs_df = frame(DOCS_SCHEMA, rows + rows[:30])
    args = MixTarget(total_tokens=30_000, block_tokens=10**6, tolerance=0.3), col(
        "text"
    ).cast("int")
    settings = {
        MAX_BROADCAST_BYTES_SETTING: limit,
        "spark.sql.shuffle.partitions": parts,
    }
    with temporary_settings(spark, settings):
        mixed_rows = [row[:2] for row in mix_documents(docs_df, *args).collect()]
    assert mixed_rows == [
        row[:2]
        for row in build_mixing_schedule(docs_df, *args)
        .orderBy("position", "source")
        .collect()
    ]


def test_schedule_matches_sequential_greedy_reference(rng, as_if_large):
    sizes = [
        (f"s{int(rng.random() ** 2 * 16)}", int(3 * rng.paretovariate(0.7)))
        for _ in range(400)
    ]
    docs_df = frame(
        DOCS_SCHEMA, [(i, source, str(size)) for i, (source, size) in enumerate(sizes)]
    )
    target = MixTarget(entropy=0.97, max_epochs=6, block_tokens=200, tolerance=0.001)
    source_tokens = Counter()
    for source, size in sizes:
        source_tokens[source] += size
    raw_weights = np.array([*source_tokens.values()])
    raw_weights = raw_weights ** choose_exponent(
        raw_weights,
        np.ones(len(source_tokens), np.int64),
        source_tokens.total(),
        target,
    )

    expected, num_skipped = [], 0
    for source, weight in zip(source_tokens, raw_weights / raw_weights.sum()):
        budget = remaining = round(weight * source_tokens.total())
        hash_expr = "xxhash64(0, doc_id, text)"
        num_blocks = -(-source_tokens[source] // target.block_tokens)
        epoch_expr = (
            f"explode(sequence(0, {-(-budget // source_tokens[source]) - 1})) AS epoch"
        )
        sort_key = expr(
            f"struct(epoch, xxhash64(0, source, epoch, pmod({hash_expr}, {num_blocks})), {hash_expr})"
        )
        source_rows = []
        for doc_id, _, size, epoch in collect_tuples(
            docs_df.filter(docs_df.source == source)
            .selectExpr("*", epoch_expr)
            .orderBy(sort_key)
        ):
            if abs(remaining - int(size)) < remaining:
                source_rows.append(
                    (
                        doc_id,
                        source,
                        epoch,
                        int(size),
                        budget - (remaining := remaining - int(size)),
                    )
                )
            elif remaining <= target.tolerance * budget:
                break
            else:
                num_skipped += 1
        expected += [
            (*row[:4], row[4] / (budget - remaining), weight, remaining)
            for row in source_rows
        ]
    assert_same_rows(
        collect_tuples(
            build_mixing_schedule(docs_df, target, col("text").cast("int")).drop(
                "share"
            )
        ),
        expected,
    )
    assert num_skipped


@pytest.mark.parametrize(
    ("giant", "total", "share"), [(900_000, None, 0.7), (10**9, 100_000, 0.5)]
)
def test_oversized_document_does_not_starve_its_source(giant, total, share):
    docs_df = frame(
        DOCS_SCHEMA,
        [(i, "ab"[i % 2], "100") for i in range(2000)] + [(-1, "a", str(giant))],
    )
    schedule_df = build_mixing_schedule(
        docs_df, MixTarget(entropy=1, total_tokens=total), col("text").cast("int")
    )
    assert schedule_df.filter("source = 'a'").first()["share"] == pytest.approx(
        share, abs=0.02
    )


def test_mix_sources_resamples_nearly_balanced_corpus(spark, sample_dir):
    sample_counts = Counter(
        row.doc_id for row in records(jobs.mix_sources(spark, sample_dir))
    )
    assert {sample_counts[doc.doc_id] for doc in load(sample_dir, "documents")} >= {
        0,
        1,
        2,
    }
