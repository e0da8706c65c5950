"""Check logistic regression, random forest and boosting against reference implementations."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier, OneVsRest, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, when

from cabinwise.learning import binning
from cabinwise.learning.boosting import BoostedTrees, BoostingSettings
from cabinwise.learning.boosting import growth as boosting_growth
from cabinwise.learning.boosting.gradients import add_to_histogram, empty_histogram
from cabinwise.learning.boosting.rounds import NO_SPLIT, SPLIT_DTYPE, Round
from cabinwise.learning.dataset import Samples
from cabinwise.learning.forest import Forest, ForestSettings
from cabinwise.learning.forest import growth as forest_growth
from cabinwise.learning.forest.gini import GiniSplitter
from cabinwise.learning.logistic import LogisticModel, LogisticSettings
from cabinwise.operators import arrays, trees
from cabinwise.session import build_iteration_session
from tests.conftest import configured

SMALL_GRIDS = {
    LogisticModel: [LogisticSettings(0.01), LogisticSettings(10.0)],
    Forest: [ForestSettings(3, 2, 4), ForestSettings(0, 5, 6)],
    BoostedTrees: [BoostingSettings(0.3, 2, 3), BoostingSettings(0.3, 2, 6)],
}
parametrize_learners = pytest.mark.parametrize(
    "learner", SMALL_GRIDS, ids=lambda learner: learner.__name__
)


def make_points(size=600):
    """Generate labeled data: two informative features, a near copy of the first, noise and a constant."""
    rng = np.random.default_rng(0)
    x, y, noise = rng.normal(size=(3, size))
    labels = np.digitize(x + y / 2 + rng.normal(0, 0.3, size), [-0.4, 0.7])
    return (
        np.column_stack([x, y.round(1), x + 1e-3 * noise, noise, np.zeros(size)]),
        labels,
    )


POINTS, LABELS = make_points()


def store(spark, points, labels):
    rows = [
        (row_id, *row)
        for row_id, row in enumerate(zip(labels.tolist(), points.tolist()))
    ]
    df = spark.createDataFrame(rows, "row_id bigint, label int, features array<double>")
    return Samples.store(df, dict(Counter(labels.tolist())), points.shape[1])


@pytest.fixture(scope="module")
def samples(spark):
    return store(spark, POINTS, LABELS)


@pytest.fixture(scope="module")
def deep_forest(samples):
    return Forest.fit(samples, ForestSettings(max_depth=0, min_split=2, n_trees=8))


def probabilities(model, df):
    scored = model.with_probabilities(df).select("row_id", "probabilities").collect()
    return np.array([row.probabilities for row in sorted(scored)])


def softmax(scores):
    weights = np.exp(scores - scores.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


@pytest.mark.parametrize("c_value", [0.01, 1.0, 10.0])
def test_logistic_model_matches_newtons_method_optimum(samples, c_value):
    inputs = np.column_stack([np.ones(len(POINTS)), POINTS])
    targets = np.eye(3)[LABELS]
    penalized = np.tile(np.arange(6) > 0, 3)

    def objective(coefs):
        probs = softmax(inputs @ coefs.reshape(3, -1).T)
        return (
            -c_value * np.log(probs[targets == 1]).sum()
            + (coefs[penalized] ** 2).sum() / 2
        )

    optimum = np.zeros(18)
    for _ in range(30):
        probs = softmax(inputs @ optimum.reshape(3, -1).T)
        gradient = (
            c_value * ((probs - targets).T @ inputs).ravel() + penalized * optimum
        )
        jacobian = probs[:, :, None] * (np.eye(3) - probs[:, None, :])
        hessian = c_value * np.einsum(
            "nkl,ni,nj->kilj", jacobian, inputs, inputs
        ).reshape(18, 18)
        optimum -= np.linalg.lstsq(hessian + np.diag(penalized), gradient, rcond=1e-12)[
            0
        ]

    model = LogisticModel.fit(samples, LogisticSettings(c_value))
    fitted = np.column_stack([model.intercepts, model.weights])
    assert objective(fitted.ravel()) == pytest.approx(objective(optimum), rel=1e-4)
    assert sum(model.intercepts) == pytest.approx(0, abs=1e-9)
    np.testing.assert_allclose(
        probabilities(model, samples.rows), softmax(inputs @ fitted.T)
    )


def test_gini_splits_match_exhaustive_search():
    def impurity(labels):
        return len(labels) - (np.bincount(labels) ** 2).sum() / max(len(labels), 1)

    rng = np.random.default_rng(1)
    splitter = GiniSplitter(n_features=9, n_classes=3)
    for n_rows, n_nodes in ((200, 40), (20_000, 2)):
        bins, labels = rng.choice([0, 1, 2, 90, 255], (n_rows, 9)), rng.integers(
            0, 3, n_rows
        )
        node_ids = np.append(0, np.arange(n_rows - 1) % (n_nodes - 1) + 1)
        nodes = trees.create_roots(range(n_nodes), splitter.node_type)
        candidates = splitter.candidates(nodes)
        weights = rng.integers(1, 9, n_rows)
        points = np.column_stack([bins, labels, weights]).astype(np.uint8)
        cells, counts = splitter.tally(points, np.arange(n_rows), node_ids, candidates)
        splitter.split(nodes, candidates, cells, counts)

        assert nodes[0]["feature"] == trees.LEAF
        for i in range(1, n_nodes):
            sample = np.arange(n_rows).repeat(weights * (node_ids == i))
            x, y = bins[sample], labels[sample]

            def gain(feature, cut):
                right = x[:, feature] > cut
                return impurity(y) - impurity(y[right]) - impurity(y[~right])

            best_gain = max(
                gain(feature, cut) for feature in candidates[i] for cut in (0, 1, 2, 90)
            )
            assert gain(nodes[i]["feature"], nodes[i]["cut"]) == pytest.approx(
                best_gain
            )
            assert nodes[i]["gain"] == pytest.approx(best_gain, abs=1e-9)


def collect_trees(forest):
    return {row.tree: arrays.unpack(row.nodes) for row in forest.trees.collect()}


def regrow_with_large_top_trees(forest, samples):
    splitter = GiniSplitter(samples.n_features, samples.n_classes)
    grower = forest_growth.Grower(
        forest.settings, forest.bins, splitter, subtree_rows=120
    )
    return forest_growth.grow_trees(
        samples.rows.repartition(3), grower, forest.settings.n_trees
    )


def test_forest_is_independent_of_partitioning_and_subtree_size(samples, deep_forest):
    regrown = regrow_with_large_top_trees(deep_forest, samples)
    assert sorted(regrown.collect()) == sorted(deep_forest.trees.collect())


def test_impure_node_resamples_features_until_one_is_non_constant(spark):
    padded_samples = store(
        spark, np.pad(LABELS[:, None] * 1.0, ((0, 0), (0, 9))), LABELS
    )
    forest = Forest.fit(
        padded_samples, ForestSettings(max_depth=0, min_split=2, n_trees=8)
    )
    np.testing.assert_array_equal(
        probabilities(forest, padded_samples.rows), np.eye(3)[LABELS]
    )
    regrown = regrow_with_large_top_trees(forest, padded_samples)
    assert sorted(regrown.collect()) == sorted(forest.trees.collect())


def test_subsampled_forest_scores_all_rows_in_one_pass(samples, deep_forest, capsys):
    subset = samples.at_most(60)
    assert subset.class_sizes == {
        label: size // 10 for label, size in samples.class_sizes.items()
    }
    assert Counter(row.label for row in subset.rows.collect()) == subset.class_sizes

    subsampled = Forest.fit(samples, replace(deep_forest.settings, max_fit_rows=60))
    sizes = [
        list(map(len, collect_trees(forest).values()))
        for forest in (subsampled, deep_forest)
    ]
    assert max(sizes[0]) < min(2 * 60, *sizes[1])
    assert (
        probabilities(subsampled, samples.rows).argmax(axis=1) == LABELS
    ).mean() > 0.7
    subsampled.with_probabilities(samples.rows).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_forest_averages_leaf_probabilities(samples, deep_forest):
    def predict_tree(nodes, bins):
        i = 0
        while nodes[i]["feature"] != trees.LEAF:
            n_prior_splits = (nodes["feature"][:i] != trees.LEAF).sum()
            i = 2 * n_prior_splits + 1 + (bins[nodes[i]["feature"]] > nodes[i]["cut"])
        return nodes[i]["counts"] / nodes[i]["counts"].sum()

    forest = collect_trees(deep_forest).values()
    binned = deep_forest.bins.points(pa.array(POINTS.tolist()))
    expected = [
        np.mean([predict_tree(nodes, bins) for nodes in forest], axis=0)
        for bins in binned
    ]
    np.testing.assert_allclose(
        probabilities(deep_forest, samples.rows), expected, atol=1e-9
    )
    assert len({tuple(nodes[0]["counts"]) for nodes in forest}) == 8


@pytest.mark.parametrize(
    "view", [ForestSettings(6, 9, 3), ForestSettings(2, 2, 2)], ids=str
)
def test_pruned_view_matches_forest_fitted_with_same_settings(
    samples, deep_forest, view
):
    expected = probabilities(Forest.fit(samples, view), samples.rows)
    actual = probabilities(replace(deep_forest, settings=view), samples.rows)
    np.testing.assert_array_equal(actual, expected)


def test_histogram_sums_gradients_per_leaf():
    rng = np.random.default_rng(2)
    rows = np.vstack([rng.integers(0, 4, (5, 300)), rng.integers(0, 3, 300)]).astype(
        np.uint8
    )
    scores = rng.normal(size=(3, 300))

    def make_random_round(depth):
        round_trees = Round.unsplit(3)
        for level in range(depth):
            splits = np.zeros((3, 2**level), SPLIT_DTYPE)
            splits["feature"] = rng.integers(0, 5, splits.shape)
            cuts = rng.choice([0, 1, 1, 2, NO_SPLIT], splits.shape)
            splits["cut"] = np.where(round_trees.reachable(), cuts, NO_SPLIT)
            round_trees = round_trees.deepened(splits)
        return round_trees

    def find_leaf(round_trees, label, row):
        leaf = 0
        for level in range(round_trees.depth):
            node = label, 2**level - 1 + leaf
            leaf += 2**level * int(
                row[round_trees.feature[node]] > round_trees.cut[node]
            )
        return leaf

    bounds = np.arange(0, 21, 4)
    in_bin = np.vstack([column == np.arange(4)[:, None] for column in rows[:-1]])
    for round_trees in map(make_random_round, range(8)):
        expected = []
        for label, prob in enumerate(softmax(scores.T).T):
            gradients = 2 * prob * (1 - prob) + 1j * (prob - (rows[-1] == label))
            leaves = np.array([find_leaf(round_trees, label, row) for row in rows.T])
            assert round_trees.reachable()[label, leaves].all()
            for leaf in np.flatnonzero(round_trees.reachable()[label]):
                expected.append((in_bin & (leaves == leaf)) @ gradients)
        histogram = empty_histogram(round_trees, bounds)
        add_to_histogram(histogram, round_trees, rows, scores, bounds)
        np.testing.assert_allclose(histogram, expected, atol=1e-7)


def test_histogram_accumulates_small_gradients():
    rows = np.zeros((2, 10_000), np.uint8)
    scores = np.repeat([[14.0], [0.0]], 10_000, axis=1)
    round_trees = Round.unsplit(2)
    bounds = np.array([0, 1])
    histogram = empty_histogram(round_trees, bounds)
    add_to_histogram(histogram, round_trees, rows, scores, bounds)
    assert histogram[1, 0].imag == pytest.approx(10_000 * np.exp(-14), rel=1e-3)


def reference_tree(bins, gradient, hessian, settings):
    """Fit one tree and return its splits by node index and the leaf value for each row."""
    splits, values = {}, np.zeros(len(bins))

    def structure_score(rows):
        return gradient[rows].sum() ** 2 / (hessian[rows].sum() + 1)

    def grow(rows, level, node):
        best_gain, best_split = 1e-6, None
        for feature, column in enumerate(
            bins[rows].T if level < settings.max_depth else []
        ):
            for cut in np.unique(column):
                children = rows[column <= cut], rows[column > cut]
                gain = sum(map(structure_score, children)) - structure_score(rows)
                if (
                    gain > best_gain + 1e-9
                    and min(hessian[child].sum() for child in children) >= 1
                ):
                    best_gain = gain
                    best_split = (feature, cut, children)
        if best_split is None:
            values[rows] = (
                -settings.learning_rate
                * gradient[rows].sum()
                / (hessian[rows].sum() + 1)
            )
            return
        feature, cut, (left, right) = best_split
        splits[2**level - 1 + node] = (
            feature,
            cut,
            pytest.approx(best_gain, rel=1e-4, abs=1e-5),
        )
        grow(left, level + 1, node)
        grow(right, level + 1, node + 2**level)

    grow(np.arange(len(bins)), 0, 0)
    return splits, values


@pytest.mark.parametrize("depth", [1, 4])
def test_boosting_splits_gains_and_leaves_match_sequential_reference(samples, depth):
    settings = BoostingSettings(learning_rate=0.3, max_depth=depth, n_rounds=12)
    model = BoostedTrees.fit(samples, settings)
    bins = model.bins.points(pa.array(POINTS.tolist()))
    scores = np.zeros((len(POINTS), 3))
    assert [round_trees.depth for round_trees in model.rounds] == [depth] * 12
    for round_trees in model.rounds:
        for label, prob in enumerate(softmax(scores).T):
            gradient = prob - (LABELS == label)
            hessian = 2 * prob * (1 - prob)
            splits, values = reference_tree(bins, gradient, hessian, settings)
            nodes = enumerate(
                zip(
                    round_trees.feature[label],
                    round_trees.cut[label],
                    round_trees.gain[label],
                )
            )
            assert {i: split for i, split in nodes if split[1] != NO_SPLIT} == splits
            leaves = round_trees.leaves(label, bins.T.copy())
            np.testing.assert_allclose(
                round_trees.value[label, leaves], values, atol=1e-6
            )
            scores[:, label] += values
    np.testing.assert_allclose(
        probabilities(model, samples.rows), softmax(scores), atol=1e-5
    )


def test_boosting_is_independent_of_partitioning_and_fit_batching(samples, monkeypatch):
    cv_samples = samples.in_folds()
    bins = samples.bins(256)
    fits = [
        boosting_growth.Fit(
            BoostingSettings(learning_rate=0.3, max_depth=3, n_rounds=2)
        ),
        boosting_growth.Fit(
            BoostingSettings(learning_rate=0.1, max_depth=2, n_rounds=2), 4
        ),
    ]
    expected = [boosting_growth.grow_rounds(cv_samples, bins, [fit])[0] for fit in fits]
    np.testing.assert_equal(
        boosting_growth.grow_rounds(cv_samples, bins, fits * 6), expected * 6
    )

    monkeypatch.setattr("cabinwise.learning.dataset.MAX_SHARD_ROWS", 130)
    monkeypatch.setattr(boosting_growth, "BLOCK_ROWS", 50)
    monkeypatch.setattr(boosting_growth, "PASSES_PER_WRITE", 4)
    monkeypatch.setattr(boosting_growth, "MERGE_FAN_IN", 2)
    repartitioned = replace(cv_samples, rows=cv_samples.rows.repartition(5))
    np.testing.assert_equal(
        boosting_growth.grow_rounds(repartitioned, bins, fits), expected
    )
    np.testing.assert_equal(
        boosting_growth.grow_rounds(repartitioned, bins, fits[:1]), expected[:1]
    )


def test_boosting_is_unaffected_by_cache_eviction(spark, samples, monkeypatch):
    def clear_cache_and_run_pass(*args, run_pass=boosting_growth._run_pass):
        spark.catalog.clearCache()
        return run_pass(*args)

    settings = BoostingSettings(learning_rate=0.3, max_depth=2, n_rounds=6)
    baseline = BoostedTrees.fit(samples, settings)
    monkeypatch.setattr(boosting_growth, "PASSES_PER_WRITE", 3)
    monkeypatch.setattr(boosting_growth, "_run_pass", clear_cache_and_run_pass)
    np.testing.assert_equal(BoostedTrees.fit(samples, settings).rounds, baseline.rounds)
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("state-*"))


def test_iteration_session_inherits_config_without_modifying_parent(spark):
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "12345"}):
        original_conf = spark.conf.getAll
        iteration_session = build_iteration_session(spark, n_partitions=3)
        assert spark.conf.getAll == original_conf
    assert iteration_session.conf.get("spark.sql.files.maxPartitionBytes") == "12345"
    assert iteration_session.range(9).repartition("id").rdd.getNumPartitions() == 3
    for session in (SparkSession.active(), SparkSession.builder.getOrCreate()):
        assert session.conf.get("spark.sql.adaptive.enabled") == "true"


def test_tree_learners_match_spark_ml_accuracy(spark):
    points, labels = make_points(6000)
    training = store(spark, points[:3000], labels[:3000])
    holdout = store(spark, points[3000:], labels[3000:])

    def accuracy(learner, settings):
        probs = probabilities(learner.fit(training, settings), holdout.rows)
        return (probs.argmax(axis=1) == labels[3000:]).mean()

    def spark_ml_accuracy(estimator):
        vectors = {"features": array_to_vector("features")}
        model = estimator.fit(training.rows.withColumns(vectors))
        correct = model.transform(holdout.rows.withColumns(vectors)).filter(
            "prediction = label"
        )
        return correct.count() / holdout.size

    forest = RandomForestClassifier(
        numTrees=30, maxDepth=6, featureSubsetStrategy="2", seed=1
    )
    assert (
        accuracy(Forest, ForestSettings(6, 2, 30)) > spark_ml_accuracy(forest) - 0.015
    )
    boosted = OneVsRest(
        classifier=GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=1)
    )
    assert (
        accuracy(BoostedTrees, BoostingSettings(0.3, 3, 12))
        > spark_ml_accuracy(boosted) - 0.015
    )


@pytest.mark.parametrize("n_rows", [40_000, 1_000_000])
def test_rare_categories_get_separate_bins_regardless_of_row_count(spark, n_rows):
    df = spark.range(n_rows).selectExpr(
        "array(if(id < 400, id % 40 + 1D, 0)) AS features"
    )
    bins = binning.Bins.fit(df, n_rows, binning.MAX_BINS)
    assert bins.columns(pa.array([[code] for code in range(41)]))[0].tolist() == list(
        range(41)
    )


def test_bins_have_equal_frequency_despite_outliers(spark, many_partitions):
    with_outlier = np.append(1e12, 5 + 1e-9 * POINTS[1:, 0])
    points = np.column_stack([with_outlier, LABELS * 0.5, np.zeros(len(LABELS))])
    bins = store(spark, points, LABELS).bins(6)
    expected_edges = [(label + binning.EDGE_POSITION) * 0.5 for label in (0, 1)]
    assert bins.edges[1:] == [expected_edges, []]
    bin_counts = np.bincount(bins.columns(pa.array(points.tolist()))[0])
    assert bin_counts.tolist() == [100] * 6


def test_price_bins_are_stable_under_scaling_rounding_error(spark):
    def bin_prices(noise):
        scaled = (np.arange(200)[:, None] / 100 - 0.77 * noise) / (0.31 * noise)
        every_other_cent = store(spark, scaled[::2], LABELS[:100])
        return every_other_cent.bins(256).columns(pa.array(scaled.tolist()))

    np.testing.assert_array_equal(bin_prices(1 + 1e-15), bin_prices(1))


@parametrize_learners
def test_save_and_load_preserves_predictions(spark, samples, learner, tmp_path):
    model = learner.fit(samples, SMALL_GRIDS[learner][-1])
    model.save(spark, str(tmp_path))
    expected = probabilities(model, samples.rows)
    actual = probabilities(learner.load(spark, str(tmp_path)), samples.rows)
    np.testing.assert_array_equal(actual, expected)
    assert (expected.argmax(axis=1) == LABELS).mean() > 0.75
    if (gains := model.importances()) is not None:
        assert gains[4] == 0 and gains[3] < gains[0] + gains[2]


@parametrize_learners
def test_out_of_fold_predictions_have_no_label_leakage(samples, learner):
    def count_predictions_by_fold(cv_samples):
        rows = learner.out_of_fold(cv_samples, SMALL_GRIDS[learner]).collect()
        return [
            Counter(tuple(r.predictions) for r in rows if r.fold_no == i)
            for i in range(5)
        ]

    cv_samples = samples.in_folds()
    corrupted_label = when(col("fold_no") == 2, 0).otherwise(col("label"))
    before = count_predictions_by_fold(cv_samples)
    after = count_predictions_by_fold(
        replace(cv_samples, rows=cv_samples.rows.withColumn("label", corrupted_label))
    )
    assert [fold.total() for fold in before] == cv_samples.fold_sizes
    assert [old == new for old, new in zip(before, after)] == [i == 2 for i in range(5)]


@parametrize_learners
@pytest.mark.parametrize("labels", [[0, 0, 0], [0, 1]], ids=["one class", "two rows"])
def test_minimal_training_sets_yield_normalized_probabilities(spark, learner, labels):
    tiny = store(spark, POINTS[: len(labels)], np.array(labels))
    settings = SMALL_GRIDS[learner][-1]
    np.testing.assert_allclose(
        probabilities(learner.fit(tiny, settings), tiny.rows).sum(axis=1), 1
    )
    assert len(learner.out_of_fold(tiny.in_folds(), [settings]).collect()) == len(
        labels
    )
