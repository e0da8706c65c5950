"""Models trained on the same split reuse its cached samples."""

from cabinwise.learning import dataset, logistic
from cabinwise.learning.forest import Forest, ForestSettings
from cabinwise.workspace import map_concurrently
from tests.test_learners import LABELS, POINTS, store


def test_training_trips_are_oversampled_once(spark, awkward_dir, monkeypatch):
    def fake_oversample(trips, sizes):
        calls.append(sizes)
        return trips.withColumnRenamed("travel_code", "row_id")

    calls = []
    monkeypatch.setattr(dataset, "oversample", fake_oversample)
    split = dataset.SplitTrips.of(
        dataset.materialize_modeling_table(spark, awkward_dir)
    )
    assert split.balanced_samples() is split.balanced_samples()
    assert calls == [split.training_sizes]


def test_fits_on_same_samples_reuse_bins(spark):
    samples = store(spark, POINTS, LABELS)
    first, second, coarse = map_concurrently(spark, samples.bins, [256, 256, 4])
    assert first is second and coarse != first
    subsampled = Forest.fit(samples, ForestSettings(2, 2, 1, max_fit_rows=60))
    assert subsampled.bins is samples.at_most(60).bins(256) and subsampled.bins != first


def test_logistic_fits_on_same_samples_reuse_principal_axes(spark, monkeypatch):
    def principal_axes_spy(samples, principal_axes=logistic._principal_axes):
        calls.append(samples.size)
        return principal_axes(samples)

    samples, calls = store(spark, POINTS, LABELS), []
    monkeypatch.setattr(logistic, "_principal_axes", principal_axes_spy)
    for c_value in (0.1, 1.0):
        logistic.LogisticModel.fit(
            samples, logistic.LogisticSettings(c_value, max_iter=1)
        )
    assert calls == [len(POINTS)]
