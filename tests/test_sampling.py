"""Tests for stratified splits and folds, nearest-neighbor search and SMOTE oversampling."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import desc

from cabinwise.learning.oversampling import (
    SEARCH_REACH,
    _sample_base_points,
    oversample,
)
from cabinwise.operators import neighbors, sampling
from cabinwise.plans import preparation
from cabinwise.plans.preparation_sql import CLASS_IMBALANCE, FEATURE_MATRIX
from tests.comparing import run_sql

CLASS_SIZES = {"huge": 20_003, "one": 1, "three": 3, "two": 2, "usual": 48}


@pytest.fixture(scope="module")
def labelled(spark):
    labels = [name for name, size in CLASS_SIZES.items() for _ in range(size)]
    return spark.createDataFrame(
        list(enumerate(labels, start=-5)), "id bigint, label string"
    )


def test_holdout_is_20_percent_per_class_regardless_of_partitioning(labelled):
    def collect_holdout(df):
        split_df = sampling.with_held_out(df, "label", "id", CLASS_SIZES)
        return sorted(split_df.filter("held_out").collect())

    holdout = collect_holdout(labelled)
    assert Counter(row.label for row in holdout) == {
        "huge": 4001,
        "three": 1,
        "usual": 10,
    }
    assert holdout == collect_holdout(
        labelled.repartition(3).sortWithinPartitions(desc("id"))
    )
    ids = np.array([row.id for row in holdout if 0 <= row.id < 20_000])
    for buckets in (ids // 4000, ids % 5):
        assert np.abs(np.bincount(buckets) - 800).max() < 100


def test_fold_sizes_differ_by_at_most_one_row(labelled):
    rows = sampling.with_folds(labelled, "label", "id", CLASS_SIZES).collect()
    for subset in [
        rows,
        *([row for row in rows if row.label == name] for name in CLASS_SIZES),
    ]:
        sizes = np.bincount([row.fold_no for row in subset], minlength=5)
        assert len(sizes) == 5 and np.ptp(sizes) <= 1


def test_split_and_folds_cover_all_usable_trips(spark, awkward_dir, empty_dir):
    class_counts = run_sql(awkward_dir, CLASS_IMBALANCE)
    split = preparation.stratified_split(spark, awkward_dir).collect()
    folds = preparation.stratified_folds(spark, awkward_dir).collect()
    assert sorted(row[:2] for row in split) == sorted(row[:2] for row in folds)
    assert Counter((row.flight_type, row.held_out) for row in split) == {
        (counts["flight_type"], held_out): counts["n_test" if held_out else "n_train"]
        for counts in class_counts
        for held_out in (False, True)
    }
    for job in (preparation.stratified_split, preparation.stratified_folds):
        assert job(spark, empty_dir).isEmpty()


def create_points_df(spark, labels, points, id_col="id"):
    rows = [(i, *row) for i, row in enumerate(zip(labels.tolist(), points.tolist()))]
    return spark.createDataFrame(
        rows, f"{id_col} bigint, label int, features array<double>"
    )


def test_nearest_neighbors_match_brute_force_search(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(neighbors, "CELL_POINTS", 64)
    monkeypatch.setattr(neighbors, "SAMPLED_POINTS", 200)
    monkeypatch.setattr(neighbors, "VISITS_PER_TASK", 150)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2400, 6)).astype("f4").astype(float)
    points[:800] = points[0]
    points[800:1200] = points[800:1200].round()
    points[1200] = 1e6
    labels = np.append(rng.choice([0, 3], 2396, p=[0.8, 0.2]), [1, 1, 1, 2])
    points_df = create_points_df(spark, labels, points)

    index = neighbors.NeighborIndex.build(points_df, Counter(labels.tolist()), count=5)
    assert max(Counter(row.cell for row in index.residents.collect()).values()) <= 64
    neighbors_by_id = dict(index.nearest(points_df).collect())
    assert set(neighbors_by_id) == set(range(2399))
    for point_id, neighbor_ids in neighbors_by_id.items():
        distances = np.linalg.norm(points - points[point_id], axis=1)
        distances[
            (labels != labels[point_id]) | (np.arange(len(points)) == point_id)
        ] = np.inf
        expected = np.sort(distances)[:5]
        assert len(set(neighbor_ids)) == len(neighbor_ids)
        np.testing.assert_allclose(
            distances[neighbor_ids], expected[expected < np.inf], atol=1e-9
        )


def test_approximate_search_probes_fewer_cells_with_high_recall(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(neighbors, "CELL_POINTS", 64)
    trips = sorted(list(trip.values()) for trip in run_sql(sample_dir, FEATURE_MATRIX))
    points = np.array([trip[3:] for trip in trips], "f4").astype(float)
    points_df = create_points_df(spark, np.zeros(len(points), int), points)
    index = neighbors.NeighborIndex.build(points_df, {0: len(points)}, 5)
    n_probes = [
        index.plan_visits(points_df, factor)[1].count()
        for factor in (SEARCH_REACH, 1.0)
    ]
    assert n_probes[0] < 0.7 * n_probes[1]

    distance_ratios = []
    for point_id, neighbor_ids in index.nearest(points_df, SEARCH_REACH).collect():
        distances = np.linalg.norm(points - points[point_id], axis=1)
        distance_ratios.extend(distances[neighbor_ids] / np.sort(distances)[5])
    assert (
        np.mean(np.array(distance_ratios) > 1) < 0.05
        and max(distance_ratios) < 1 / SEARCH_REACH
    )


def test_base_points_are_sampled_without_reading_features(spark):
    failing_expr = "array(double(raise_error('read'))) AS features"
    points_df = spark.range(5).selectExpr("id", "0 AS label", failing_expr)
    base_points = _sample_base_points(points_df, {0: 5}, target=12).collect()
    assert len(base_points) == 7 and {row.id for row in base_points} <= set(range(5))


def test_trip_in_singleton_class_is_its_own_neighbor(spark):
    labels = np.array([0] * 9 + [1, 2, 2])
    points = np.arange(24.0).reshape(12, 2)
    rows = oversample(
        create_points_df(spark, labels, points, "travel_code"), {0: 9, 1: 1, 2: 2}
    ).collect()
    assert Counter(row.label for row in rows) == {0: 9, 1: 9, 2: 9}
    assert len({row.row_id for row in rows}) == 27
    pairs = {(row.base_code, row.neighbor_code) for row in rows if row.synthetic}
    assert pairs == {(9, 9), (10, 11), (11, 10)}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_smote_interpolates_between_neighboring_training_trips(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    trips = run_sql(data_dir, FEATURE_MATRIX)
    features = {trip["travel_code"]: list(trip.values())[3:] for trip in trips}
    rows = preparation.smote_balance(spark, data_dir).collect()
    for expected in run_sql(data_dir, CLASS_IMBALANCE):
        class_rows = [row for row in rows if row.flight_type == expected["flight_type"]]
        training = {
            row.base_code: np.array(row[5:]) for row in class_rows if not row.synthetic
        }
        synthetic = [row for row in class_rows if row.synthetic]
        assert (len(training), len(synthetic)) == (
            expected["n_train"],
            expected["n_to_add"],
        )
        points = np.array(list(training.values()))
        np.testing.assert_allclose(
            points, [features[code] for code in training], atol=1e-9
        )
        for row in synthetic:
            base = training[row.base_code]
            neighbor = training[row.neighbor_code]
            kth_distance = np.sort(np.linalg.norm(points - base, axis=1))[5]
            assert row.base_code != row.neighbor_code and 0 <= row.gap < 1
            assert np.linalg.norm(neighbor - base) <= kth_distance + 1e-6
            np.testing.assert_allclose(
                row[5:], base + row.gap * (neighbor - base), atol=1e-12
            )


def test_smote_interpolation_weights_average_one_half(spark, sample_dir):
    synthetic = (
        preparation.smote_balance(spark, sample_dir).filter("synthetic").collect()
    )
    assert np.mean([row.gap for row in synthetic]) == pytest.approx(0.5, abs=0.07)


def test_smote_returns_no_rows_for_empty_input(spark, empty_dir):
    assert preparation.smote_balance(spark, empty_dir).isEmpty()
