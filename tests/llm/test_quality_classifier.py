import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from recordloom.llm import attention, jobs
from recordloom.llm.quality_classifier import (
    extract_passage_features,
    quality_score,
    train_quality_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_edge_case_tables,
    documents,
    generate_junk,
    generate_prose,
    with_clashing_columns,
    write_corpus,
)
from tests.support.tables import evaluate_expression, frame, load, records

LABELS_SCHEMA = "doc_id bigint, label int"


def test_gradients_match_finite_differences():
    np_rng = np.random.default_rng(0)
    bag_sizes = np.array([1, 4, 2])
    labels = np.array([1.0, 0.0, 1.0])
    features = np_rng.normal(size=(7, 5))
    model = attention.init_model(np.zeros(5), np.ones(5), np_rng)
    model.weights["score"] += np_rng.normal(size=attention.ENCODING_SIZE)

    def compute_loss():
        return -np.log(
            np.abs(1 - labels - model.forward(features, bag_sizes).score)
        ).mean()

    for name, gradient in model.gradients(features, bag_sizes, labels).items():
        step = 1e-7 * np_rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        model.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_scores_match_reference_gated_attention(rng):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_prose(rng, length)) for length in (1, 64, 65, 1000)),
    ]
    n_features = extract_passage_features(pa.array(["a"]))[0].shape[1]
    np_rng = np.random.default_rng(1)
    model = attention.init_model(np.zeros(n_features), np.ones(n_features), np_rng)
    model.weights["score"] += np_rng.normal(size=attention.ENCODING_SIZE)
    weights, expected = model.weights, []
    for text in texts:
        total_weight, pooled = 0, 0
        for passage in extract_passage_features(pa.array([text], pa.string()))[0]:
            encoded = np.tanh(passage @ weights["encode"] + weights["encode_bias"])
            gated = np.tanh(encoded @ weights["content"]) / (
                1 + np.exp(-encoded @ weights["gate"])
            )
            attention_weight = np.exp(gated @ weights["attend"])
            total_weight = total_weight + attention_weight
            pooled = pooled + attention_weight * encoded
        expected.append(
            1
            / (
                1
                + np.exp(
                    -(pooled / total_weight @ weights["score"] + weights["score_bias"])
                ).item()
            )
        )
    assert evaluate_expression(
        lambda text: quality_score(model, text), texts
    ) == pytest.approx(expected, abs=1e-6)


def test_attention_locates_junk_passage_at_any_position_using_only_document_labels(rng):
    def generate_doc_with_junk(passages_before, passages_after):
        return (
            generate_prose(rng, 64 * passages_before)
            + generate_junk(rng, 66)[:64]
            + generate_prose(rng, 64 * passages_after)
        )

    bad_docs = [
        generate_doc_with_junk(rng.randint(0, 3), rng.randint(0, 3)) for _ in range(150)
    ]
    good_docs = [generate_prose(rng, 64 * rng.randint(1, 7)) for _ in range(150)]
    model = train_quality_model(
        documents(bad_docs + good_docs),
        frame(LABELS_SCHEMA, enumerate([0] * 150 + [1] * 150)),
    )

    unseen_texts = [
        " ".join(words)
        for words in (generate_doc_with_junk(60, 0), generate_prose(rng, 64 * 61))
    ]
    bad_score, good_score = evaluate_expression(
        lambda text: quality_score(model, text), unseen_texts
    )
    assert bad_score < 0.3 and good_score > 0.7
    assert (
        model.forward(
            *extract_passage_features(pa.array(unseen_texts[:1]))
        ).attention.argmax()
        == 60
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_predicts_held_out_labels(spark, sample_dir, scale):
    data_dir = sample_dir.replace("sf0.001", scale)
    scores = {row.doc_id: row for row in records(jobs.score_quality(spark, data_dir))}
    held_out = [
        label for label in load(data_dir, "labels") if scores[label.doc_id].held_out
    ]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    scores[row.doc_id].predicted == quality
                    for row in held_out
                    if row.quality == quality
                ]
            )
            > 0.9
        )


def test_scores_are_independent_of_held_out_labels_sources_and_row_order(
    spark, awkward_corpus, tmp_path
):
    baseline_scores = {
        row.doc_id: row for row in records(jobs.score_quality(spark, awkward_corpus))
    }
    tables = generate_edge_case_tables(seed=1)
    labels = [
        row | {"quality": 0} if baseline_scores[row["doc_id"]].held_out else row
        for row in tables["labels"]
    ]
    docs = [row | {"source": "other"} for row in reversed(tables["documents"])]
    new_scores = records(
        jobs.score_quality(spark, write_corpus(tmp_path, documents=docs, labels=labels))
    )
    assert {row.doc_id: row for row in new_scores} == baseline_scores
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in new_scores
    )


def test_passage_features_are_independent_of_batching():
    batched_features, _ = extract_passage_features(pa.array(EDGE_CASE_TEXTS * 2))
    per_text_features = [
        extract_passage_features(pa.array([text], pa.string()))[0]
        for text in EDGE_CASE_TEXTS * 2
    ]
    assert np.array_equal(batched_features, np.concatenate(per_text_features))


@pytest.mark.parametrize(
    "labels, score",
    [
        ([], 1),
        ([(0, 0), (0, 0), (99, 1)], 0),
        ([(0, 0), (0, 1), (1, 1), (None, 0), (2, None)], 1),
    ],
)
def test_invalid_labels_are_ignored_and_single_class_gives_constant_score(
    labels, score
):
    docs_df = with_clashing_columns(
        documents(EDGE_CASE_TEXTS).union(documents(EDGE_CASE_TEXTS))
    )
    model = train_quality_model(docs_df, frame(LABELS_SCHEMA, labels))
    assert {
        row[0] for row in docs_df.select(quality_score(model, col("text"))).collect()
    } == {score}


@pytest.mark.parametrize(
    "bounds, bags", [({"max_documents": 12}, 12), ({"max_passages": 31}, 15)]
)
def test_training_sample_respects_size_limits(rng, monkeypatch, bounds, bags):
    monkeypatch.setattr(attention, "fit", lambda features, sizes, labels, seed: sizes)
    docs_df = documents([generate_prose(rng, 100) for _ in range(60)])
    labels_df = frame(LABELS_SCHEMA, enumerate([0, 1] * 30))
    assert (
        train_quality_model(docs_df.union(docs_df), labels_df, **bounds).tolist()
        == [2] * bags
    )
