"""Test the quality classifier's gradient, attention weights and accuracy on held-out text."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from epitide.llm.passages import NUM_FEATURES, PASSAGE_WORDS, passage_features
from epitide.llm.quality_classifier import (
    TrainingSettings,
    fit,
    gradient,
    predict,
    score_documents,
    train_classifier,
)
from tests.llm.corpora import (
    create_documents_df,
    create_labels_df,
    build_edge_case_rows,
    prose,
)
from tests.results import Rows

PASSAGES_PER_DOC = 8


def build_document_text(doc_id: int) -> str:
    """Generate text; odd IDs get one low-quality passage at a position derived from the ID."""
    words = prose(doc_id, PASSAGES_PER_DOC * PASSAGE_WORDS).split()
    start = doc_id // 2 % PASSAGES_PER_DOC * PASSAGE_WORDS
    for i in range(start, start + PASSAGE_WORDS * (doc_id % 2)):
        words[i] = Random(doc_id).choice(
            [words[i].upper() + "!", words[start], words[i] + "$$"]
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = create_documents_df(
        spark, [(doc_id, build_document_text(doc_id)) for doc_id in range(600)]
    )
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(600)]
    return train_classifier(
        docs_df,
        create_labels_df(spark, [*labels, (0, 0), (1, None), (None, 1), (999, 1)]),
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    batch = rng.random((7, NUM_FEATURES)), np.array([0, 1, 4, 7])
    targets = np.array([1.0, 0.0, 1.0])
    model = fit(*batch, targets, TrainingSettings(steps=3))

    def compute_loss() -> float:
        return -np.log(np.abs(predict(model, *batch) + targets - 1)).mean()

    for weights, grad in zip(model, gradient(model, *batch, targets)):
        delta = rng.normal(size=weights.shape) * 1e-7
        base_loss = compute_loss()
        weights += delta
        assert compute_loss() - base_loss == pytest.approx(
            (grad * delta).sum(), rel=1e-3, abs=1e-15
        )
        weights -= delta


def test_single_low_quality_passage_lowers_score_and_has_highest_attention(
    spark, model
):
    held_out_df = create_documents_df(
        spark, [(doc_id, build_document_text(doc_id)) for doc_id in range(1000, 1100)]
    )
    result = Rows(score_documents(held_out_df, model))
    assert all((row["score"] >= 0.7) == (row["doc_id"] % 2 == 0) for row in result)
    low_quality_rows = [row for row in result if row["doc_id"] % 2]
    assert all(
        np.argmax(row["attention"]) == row["doc_id"] // 2 % PASSAGES_PER_DOC
        for row in low_quality_rows
    )


def test_score_depends_only_on_document_text(spark, model):
    rows = build_edge_case_rows()
    result = Rows(score_documents(create_documents_df(spark, rows), model))
    expected_scores = [
        predict(model, *passage_features(pa.array([text or ""])))[0] for _, text in rows
    ]
    assert result.pick("score") == pytest.approx(sorted(expected_scores))
    assert all(
        0 <= row["score"] <= 1 and abs(sum(row["attention"]) - 1) < 1e-4
        for row in result
    )
    assert max(len(row["attention"]) for row in result) == -(-40_000 // PASSAGE_WORDS)
    assert score_documents(create_documents_df(spark, []), model).isEmpty()


def test_training_respects_max_passages_and_scores_one_half_without_labels(spark):
    docs_df = create_documents_df(
        spark, [(1, prose(1, 10)), (1, prose(1, 10)), (2, prose(2, 500)), (3, None)]
    )
    settings = TrainingSettings(max_passages=5, steps=50)
    short_docs_model = train_classifier(
        docs_df, create_labels_df(spark, [(1, 1), (2, 0), (3, 1)]), settings
    )
    assert min(Rows(score_documents(docs_df, short_docs_model)).pick("score")) > 0.9
    untrained_model = train_classifier(docs_df, create_labels_df(spark, []))
    assert set(Rows(score_documents(docs_df, untrained_model)).pick("score")) == {0.5}
