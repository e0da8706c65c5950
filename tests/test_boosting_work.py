"""Boosting aggregates few rows, keeps histograms on the executors, and runs few Spark jobs."""

import pickle
from dataclasses import replace

import numpy as np
from pyspark import RDD
from pyspark.sql import Row

from cabinwise.learning.boosting import BoostingSettings, gradients, growth
from cabinwise.learning.boosting.rounds import Round
from cabinwise.operators import arrays
from tests.test_learners import LABELS, POINTS, store


def test_sibling_subtraction_matches_full_histogram():
    rng = np.random.default_rng(0)
    bounds = np.arange(0, 41, 8)
    rows = np.vstack([rng.integers(0, 8, (5, 400)), rng.integers(0, 3, 400)]).astype(
        np.uint8
    )
    scores = rng.normal(size=(3, 400))
    row_mask = rng.random(400) < 0.8
    trees, fixed_point = Round.unsplit(3), None
    for depth in range(7):
        leaf_mask = gradients.select_smaller_siblings(trees, rows)
        partial, full = (
            gradients.empty_histogram(trees, bounds, mask) for mask in (leaf_mask, None)
        )
        gradients.add_to_histogram(
            partial, trees, rows, scores, bounds, leaf_mask, row_mask
        )
        gradients.add_to_histogram(
            full, trees, rows[:, row_mask], scores[:, row_mask], bounds
        )
        partial = gradients.to_fixed_point(partial)
        fixed_point = (
            gradients.complete_histogram(trees, leaf_mask, partial, fixed_point)
            if depth
            else partial
        )
        np.testing.assert_array_equal(gradients.from_fixed_point(fixed_point), full)
        assert depth == 0 or leaf_mask[0, trees.leaves(0, rows)].mean() <= 0.5
        trees = gradients.add_tree_level(
            trees, gradients.best_splits(full, bounds, 0.1)
        )


def test_multi_shard_fit_selects_splits_on_executors(spark, monkeypatch):
    samples = store(spark, POINTS, LABELS)
    fits = [growth.Fit(BoostingSettings(0.3, 3, 2))]
    bins = samples.bins(256)
    expected = growth.grow_rounds(samples, bins, fits)
    monkeypatch.setattr("cabinwise.learning.dataset.MAX_SHARD_ROWS", 130)
    # Workers import the library separately, so this removes the function only on the driver.
    monkeypatch.delattr(gradients, "best_splits")
    np.testing.assert_equal(growth.grow_rounds(samples, bins, fits), expected)


def test_small_fit_limits_data_collected_to_driver(spark, monkeypatch):
    def collect_spy(rdd, collect=RDD.collect):
        results = collect(rdd)
        sizes.append(len(pickle.dumps(results)))
        return results

    samples, sizes = store(spark, POINTS, LABELS), []
    monkeypatch.setattr(RDD, "collect", collect_spy)
    fits = [growth.Fit(BoostingSettings(0.3, 3, 2))]
    rounds_by_fit = growth.grow_rounds(samples, samples.bins(256), fits)
    assert 0 < sum(sizes) < 10 * len(pickle.dumps(rounds_by_fit))


def test_empty_shard_does_not_change_trees(spark, monkeypatch):
    samples = store(spark, POINTS, LABELS)
    fits = [growth.Fit(BoostingSettings(0.3, 3, 2))]
    bins = samples.bins(256)
    expected = growth.grow_rounds(samples, bins, fits)
    monkeypatch.setattr(growth, "BLOCK_ROWS", 250)
    skewed = replace(samples, rows=samples.rows.coalesce(1))
    np.testing.assert_equal(growth.grow_rounds(skewed, bins, fits), expected)


def test_grid_with_one_shard_per_fit_avoids_per_level_jobs(spark):
    samples = store(spark, POINTS, LABELS)
    sc = spark.sparkContext
    bins = samples.bins(256)
    get_job_ids = sc.statusTracker().getJobIdsForGroup
    fits = [growth.Fit(BoostingSettings(0.3, 3, 20))] * (sc.defaultParallelism + 1)
    last_job_id = max(get_job_ids())
    rounds_by_fit = growth.grow_rounds(samples, bins, fits)
    assert list(map(len, rounds_by_fit)) == [20] * len(fits)
    assert max(get_job_ids()) - last_job_id < 20


def test_histograms_are_merged_in_one_task_per_tree(spark, monkeypatch):
    def run_pass_spy(blocks, shuffled_rdds, work, run_pass=growth._run_pass):
        splits = run_pass(blocks, shuffled_rdds, work)
        partition_sizes.append(shuffled_rdds[-1].glom().map(len).collect())
        return splits

    samples = store(spark, POINTS, LABELS)
    partition_sizes = []
    monkeypatch.setattr("cabinwise.learning.dataset.MAX_SHARD_ROWS", 130)
    monkeypatch.setattr(growth, "_run_pass", run_pass_spy)
    growth.grow_rounds(
        samples, samples.bins(256), [growth.Fit(BoostingSettings(0.3, 2, 1))]
    )
    assert partition_sizes == [[samples.rows.rdd.getNumPartitions()] * 3] * 2


def test_leaf_lookup_supports_arbitrary_leaf_mappings():
    rng = np.random.default_rng(0)
    columns = rng.integers(0, 8, (5, 2000), np.uint8)
    features, thresholds = rng.integers(0, 5, (2, 1, 255), np.uint8)
    trees = Round(features, thresholds, np.zeros((1, 255)), np.zeros((1, 256)))
    for leaf_mapping in (
        rng.permutation(256),
        rng.integers(0, 2, 256),
        np.full(256, 7),
    ):
        expected = leaf_mapping[trees.leaves(0, columns)]
        np.testing.assert_array_equal(
            trees.leaves(0, columns, leaf_mapping.tolist()), expected
        )


def test_single_task_fit_computes_softmax_once_per_row_per_round(monkeypatch):
    def softmax_spy(scores, softmax=gradients.class_probabilities):
        sizes.append(scores.shape[1])
        return softmax(scores)

    rows = np.random.default_rng(0).integers(0, [8] * 5 + [3, 5], (400, 7), np.uint8).T
    fit = growth.Fit(BoostingSettings(0.3, 4, 3), without_fold=2)
    sizes = []
    layout = growth.TaskLayout([fit], 3, 1, 1, growth.MERGE_FAN_IN, np.arange(0, 41, 8))
    monkeypatch.setattr(gradients, "class_probabilities", softmax_spy)
    (rounds,) = growth._grow_in_one_shard(
        layout, rows, [(fit, Row(rows=arrays.pack(rows)))]
    )
    assert [trees.depth for trees in rounds] == [4] * 3
    assert sizes == [(rows[-1] != 2).sum()] * 3


def test_small_grid_with_spare_cores_avoids_per_level_jobs(spark, monkeypatch):
    samples = store(spark, POINTS, LABELS).in_folds()
    fits = [growth.Fit(BoostingSettings(0.3, 2, 3), fold) for fold in range(5)]
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    monkeypatch.setattr(growth, "MIN_SHARD_ROWS", 100)
    monkeypatch.delattr(growth, "_run_pass")
    assert (
        list(map(len, growth.grow_rounds(samples, samples.bins(256), fits))) == [3] * 5
    )


def test_large_grid_uses_one_shard_per_core():
    assert growth._count_shards(15_000_000, n_fits=5, cores=12) == 12
