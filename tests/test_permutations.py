"""Tests that permutations rank all rows by random key and boosted trees deduplicate row variants."""

import numpy as np
import pyarrow as pa
import pytest

from cabinwise.functions.probability import argmax
from cabinwise.learning.boosting import BoostedTrees, BoostingSettings, model
from cabinwise.learning.logistic import LogisticModel
from tests.test_learners import LABELS, POINTS, store


@pytest.fixture(scope="module")
def samples(spark):
    return store(spark, POINTS, LABELS)


@pytest.fixture(scope="module")
def boosted(samples):
    return BoostedTrees.fit(samples, BoostingSettings(0.3, 3, 2))


def test_variants_with_the_same_bins_are_scored_once(boosted, monkeypatch):
    def spy_add_scores(scores, rounds, columns, add_scores=model.add_scores):
        batch_sizes.append(columns.shape[1])
        return add_scores(scores, rounds, columns)

    points, batch_sizes = POINTS[POINTS[:, 0] < 0], []
    values = points.T[:, None].repeat(10, axis=1)
    values[0] = 9
    monkeypatch.setattr(model, "add_scores", spy_add_scores)
    predicted = boosted.predict_variants(pa.array(points.tolist()), values)
    assert batch_sizes == [2 * len(points)]
    assert (predicted[1:] == predicted[1, 0]).all() and (
        predicted[0] != predicted[1]
    ).any()
