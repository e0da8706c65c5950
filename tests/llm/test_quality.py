"""Test the quality classifier's features, gradient, and accuracy on held-out texts."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from cabinwise.llm.quality import QualityModel, Settings, fit_quality, score_quality
from cabinwise.llm.quality.features import hashed_features
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, create_test_df

LABELS_SCHEMA = "doc_id bigint, label int"
SMALL_SETTINGS = Settings(bucket_bits=14, epochs=2, workers=2, min_steps=1000)


def generate_sample_text(doc_id):
    """Generate clean text for even IDs and deliberately corrupted text for odd IDs."""
    words = generate_text(doc_id, 40).split()
    corrupted_texts = [
        " | ".join(words),
        " ".join(words).upper(),
        " ".join(sorted(words[:4] * 10)),
    ]
    return corrupted_texts[doc_id % 3] if doc_id % 2 else " ".join(words)


def test_features_include_unigrams_bigrams_and_padded_char_ngrams():
    features = hashed_features(pa.array([None, "éa b", " x"]), 18, range(2, 5))
    counts = [np.diff(offsets).tolist() for _, offsets in features]
    assert counts == [[0, 2, 1], [0, 1, 0], [0, 5, 2], [0, 3, 1], [0, 1, 0]]


def test_sgd_step_matches_numerical_log_loss_gradient():
    weights = np.random.default_rng(0).normal(size=(2**5 + 2, 3))
    model = QualityModel(Settings(bucket_bits=5, dimensions=3), weights.copy())
    text = pa.array(["to be or not to be"])

    def log_loss(trial_weights):
        return -np.log(replace(model, weights=trial_weights).score(text)[0].as_py())

    perturbations = 1e-6 * np.eye(weights.size).reshape(-1, *weights.shape)
    numerical_gradient = [
        (log_loss(weights + delta) - log_loss(weights)) / 1e-6
        for delta in perturbations
    ]
    model.descend(model.bags(text)[0], label=1, rate=0.5)
    np.testing.assert_allclose(
        (weights - model.weights).ravel() / 0.5, numerical_gradient, atol=1e-5
    )


@pytest.fixture(scope="module")
def labels(spark):
    invalid_rows = [(None, 1), (1, None), (2, 7), (9999, 0)]
    return create_test_df(
        spark,
        [*((i, 1 - i % 2) for i in [0, *range(150)]), *invalid_rows],
        LABELS_SCHEMA,
    )


@pytest.mark.parametrize("max_fit_rows", [1000, 60])
def test_classifies_held_out_texts_regardless_of_partitioning(
    spark, labels, max_fit_rows
):
    def fit_and_score(partitions):
        docs = create_test_df(
            spark,
            [(i, generate_sample_text(i)) for i in range(300)],
            partitions=partitions,
        )
        model = fit_quality(
            docs, labels, replace(SMALL_SETTINGS, max_fit_rows=max_fit_rows)
        )
        return [row.score for row in sorted(score_quality(docs, model).collect())]

    scores = fit_and_score(partitions=2)
    assert np.mean([(scores[i] > 0.5) != i % 2 for i in range(150, 300)]) > 0.97
    np.testing.assert_allclose(fit_and_score(partitions=5), scores, atol=1e-6)


def test_edge_case_rows_get_valid_probabilities(spark, labels):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 200_000)]),
        (None, "no id"),
        *[(8, "twice")] * 2,
    ]
    docs = create_test_df(spark, rows)
    scored = score_quality(docs, fit_quality(docs, labels, SMALL_SETTINGS)).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert {row.score for row in scored if row.doc_id in range(4)} == {0.5}


def test_scores_default_to_one_half_without_training_data(spark, labels):
    model = fit_quality(create_test_df(spark, []), labels, SMALL_SETTINGS)
    assert score_quality(create_test_df(spark, [(1, "any text")]), model).collect() == [
        (1, 0.5)
    ]
    assert score_quality(create_test_df(spark, []), model).isEmpty()
