"""Out-of-fold logistic predictions for all settings and folds are computed in a single pass."""

from dataclasses import replace

import numpy as np
from pyspark.sql.functions import array, col, expr

from cabinwise.functions.probability import argmax
from cabinwise.learning.logistic import LogisticModel, LogisticSettings
from cabinwise.workspace import partition_count
from tests.test_learners import LABELS, POINTS, store


def make_random_model(settings, fold):
    rng = np.random.default_rng([int(settings.c_value), fold])
    return LogisticModel(rng.normal(size=3).tolist(), rng.normal(size=(3, 5)).tolist())


def test_single_pass_predictions_match_per_fold_models(spark, monkeypatch):
    def fake_fit(rotated, axes, size, settings):
        (fold,) = set(range(5)) - {
            row.fold_no for row in rotated.select("fold_no").collect()
        }
        return make_random_model(settings, fold)

    samples = store(spark, POINTS, LABELS)
    grid = [LogisticSettings(1.0), LogisticSettings(2.0)]
    cv_samples = replace(
        samples, rows=samples.rows.withColumn("fold_no", expr("int(row_id % 5)"))
    )
    monkeypatch.setattr(LogisticModel, "_fit", fake_fit)
    actual = LogisticModel.out_of_fold(cv_samples, grid)
    expected = []
    for fold in range(5):
        predictions = array(
            *(argmax(make_random_model(settings, fold).scores()) for settings in grid)
        )
        fold_df = cv_samples.rows.filter(col("fold_no") == fold)
        expected += fold_df.select("fold_no", "label", predictions).collect()
    assert sorted(actual.select("fold_no", "label", "predictions").collect()) == sorted(
        expected
    )
    assert partition_count(actual) == partition_count(cv_samples.rows)
