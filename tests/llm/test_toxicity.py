"""Tests for the CNN toxicity classifier and threshold calibration, using made-up toxic words."""

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm import text_cnn
from tablewright.llm.queries import score_document_toxicity
from tablewright.llm.text_cnn import NetworkSettings, train_network
from tablewright.llm.toxicity import (
    SampleLimits,
    calibrate_thresholds,
    fit_toxicity,
    score_toxicity,
)
from tests.helpers import table
from tests.llm.corpus import index_by_id, documents, make_random_text, read_sample_table

LABELLED = "text string, toxic int, lang string"


@pytest.fixture(scope="module")
def model(spark):
    labels = [int(i % 4 == 0) for i in range(400)]
    rows = [
        (make_random_text(i, 30) + " Snarfblat!" * label, label, "xx")
        for i, label in enumerate(labels)
    ]
    edge_case_rows = [
        (None, 0, None),
        ("snarfblat", None, "xx"),
        ("snarfblat", 7, "xx"),
        rows[0],
    ]
    return fit_toxicity(
        table(spark, LABELLED, *rows, *edge_case_rows), sample=SampleLimits(n_texts=50)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    shapes = [(6, 2), (3, 4, 6), (4,), (4,), (1,)]
    network = text_cnn.Network(
        None, None, *[rng.normal(size=shape) / 2 for shape in shapes]
    )
    padding = np.full((3, 4), -1)
    docs = [np.vstack([padding, rng.integers(5, size=(n, 4)), padding]) for n in (9, 5)]
    labels = np.array([0, 1])
    log_odds = np.pad(rng.normal(size=(2, 5)), ((0, 0), (0, 1)))

    def compute_loss() -> float:
        total = 0
        for indices, label in zip(docs, labels):
            max_pooled = network.convolve(
                network.word_vectors(indices, log_odds[label][indices])
            ).max(axis=1)
            logit = (
                np.maximum(max_pooled + network.biases, 0) @ network.output
                + network.intercept[0]
            )
            total += np.logaddexp(0, logit) - label * logit
        return total / len(docs)

    dense_grads, indices, sparse_grads = text_cnn._gradients(
        network, docs, labels, log_odds
    )
    np.add.at(embedding_grads := np.zeros(shapes[0]), indices, sparse_grads)
    for param, gradient in zip(network[2:], [embedding_grads, *dense_grads]):
        base_loss = compute_loss()
        perturbation = 1e-7 * rng.normal(size=param.shape)
        param += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-13
        )


def test_wider_filters_learn_word_order():
    phrases = ["blorp you", "you blorp"]
    texts = [
        f"{make_random_text(i, 5)} {phrases[i % 2]} {make_random_text(-i, 5)}"
        for i in range(500)
    ]
    labels = np.arange(500) % 2
    network = train_network(pa.array(texts[:400]), labels[:400], NetworkSettings())
    assert (
        np.mean((network.probabilities(pa.array(texts[400:])) >= 0.5) == labels[400:])
        >= 0.95
    )


def test_scores_edge_case_rows_and_flags_toxicity_at_end_of_long_text(spark, model):
    long_text = f"{make_random_text(999, 1_000)} " * 500
    texts = [None, "", long_text, long_text + "SNARFBLAT", "snarfblats", "snarfblats"]
    rows = [(i, text, ["xx", None][i % 2], "old") for i, text in enumerate(texts)]
    docs_df = table(spark, "doc_id long, text string, lang string, score string", *rows)
    predictions = index_by_id(score_toxicity(docs_df, model).drop("text"))
    assert [predictions[i]["flagged"] for i in range(6)] == [False] * 3 + [True] * 3
    assert 0 < predictions[0]["score"] == predictions[1]["score"] < 0.5
    assert predictions[4]["score"] == predictions[5]["score"]
    assert [row.language for row in model.thresholds.collect()] == ["xx"]
    assert score_toxicity(docs_df.limit(0), model).collect() == []


def test_empty_training_set_produces_constant_score(spark):
    empty_model = fit_toxicity(table(spark, LABELLED))
    scored_df = score_toxicity(
        documents(spark, "words", None), empty_model, language="text"
    )
    assert [row.score for row in scored_df.collect()] == [0.5, 0.5]


def test_calibrates_decision_threshold_per_language(spark):
    scores = {
        "low": (0.05, 0.205),
        "high": (0.795, 1.0),
        "usual": (0.1, 0.9),
        None: (0.1, 0.2),
    }
    rows = [
        (lang, label_scores[label], label)
        for lang, label_scores in scores.items()
        for label in (0, 1)
    ] * 10
    scored_df = table(
        spark, "language string, score double, label int", *rows, ("rare", 0.9, 1)
    )
    assert dict(calibrate_thresholds(scored_df).collect()) == {
        "low": 0.2,
        "high": 0.8,
        "usual": 0.5,
    }


def test_job_meets_minimum_f1_on_held_out_labels(spark, sample_dir):
    predictions = index_by_id(score_document_toxicity(spark, sample_dir))
    assert len(predictions) == len(read_sample_table(sample_dir, "documents"))
    assert all(
        row["predicted"] == (row["score"] >= 0.5) for row in predictions.values()
    )
    labels = index_by_id(read_sample_table(sample_dir, "labels"))
    held_out_ids = [doc_id for doc_id in labels if predictions[doc_id]["held_out"]]
    label_pred_pairs = [
        (labels[doc_id]["toxic"], predictions[doc_id]["predicted"])
        for doc_id in held_out_ids
    ]
    assert 2 * label_pred_pairs.count((1, 1)) / np.sum(label_pred_pairs) >= 0.85
