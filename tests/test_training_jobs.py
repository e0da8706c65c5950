"""End-to-end tests for the training jobs, from raw bookings to saved models, using small ensembles."""

import json
from dataclasses import replace
from statistics import fmean

import pytest
from pyspark.ml import PipelineModel
from cabinwise.learning import families
from cabinwise.learning.boosting import BoostingSettings
from cabinwise.learning.forest import ForestSettings
from cabinwise.learning.logistic import LogisticSettings
from cabinwise.operators.trips import build_trip_facts
from cabinwise.plans import pricing, serving
from cabinwise.plans.preparation_sql import (
    CATEGORY_CODES,
    CLASS_IMBALANCE,
    SCALER_STATISTICS,
)
from cabinwise.plans.serving_sql import ANSWER_TRIP_REQUESTS
from cabinwise.sources.tables import read_bookings, table_path
from tests import bookings
from tests.comparing import run_sql

CLASS_SIZES = {"economic": 150, "premium": 63, "firstClass": 87}
N_TRAIN, N_TEST = 360, 60
GRIDS = {
    "logistic_regression": [LogisticSettings(0.001), LogisticSettings(1.0)],
    "random_forest": [ForestSettings(1, 5, 3), ForestSettings(0, 2, 20)],
    "boosted_trees": [BoostingSettings(0.3, 3, 2), BoostingSettings(0.3, 3, 6)],
}


@pytest.fixture(autouse=True)
def few_trees(monkeypatch):
    for name, grid in GRIDS.items():
        family = replace(
            families.FAMILIES[name], production=grid[1], baseline=grid[1], grid=grid
        )
        monkeypatch.setitem(families.FAMILIES, name, family)
        monkeypatch.setattr(families, name.upper(), family)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    tables = bookings.make_edge_case_tables() | bookings.make_learnable_bookings(
        CLASS_SIZES
    )
    tables["flights"].append(bookings.make_flight_leg(-1, -1, flight_date="never"))
    return bookings.write_input_tables(tmp_path_factory.mktemp("learnable"), **tables)


def read_output_rows(spark, output_dir, name):
    return spark.read.parquet(table_path(str(output_dir), name)).collect()


def test_newly_trained_forest_returns_response_for_every_request(
    spark, data_dir, tmp_path
):
    rows = serving.score_trip_requests(spark, data_dir, str(tmp_path)).collect()
    reference_rows = run_sql(data_dir, ANSWER_TRIP_REQUESTS)
    expected = {record["request_id"]: record["outcome"] for record in reference_rows}
    assert sorted(row[:2] for row in rows) == sorted(expected.items())
    for row in rows:
        if row.outcome == "scored":
            assert (row.confidence, row.model_used) == (max(row[4:7]), "random_forest")
            assert sum(row[4:7]) == pytest.approx(1, abs=2e-4)
        else:
            assert set(row[2:]) == {None}
    rejected_ids = {row.request_id for row in rows if row.outcome == "rejected"}
    assert {
        row.request_id for row in read_output_rows(spark, tmp_path, "quarantine")
    } == rejected_ids


def test_price_model_outperforms_class_mean_baseline(spark, sample_dir, tmp_path):
    rows = pricing.train_price_model(spark, sample_dir, str(tmp_path)).collect()
    (metrics,) = read_output_rows(spark, tmp_path, "held_out_error")
    residuals = [row.price - row.predicted_price for row in rows if row.held_out]
    assert metrics.mean_absolute_error == pytest.approx(fmean(map(abs, residuals)))
    assert metrics.mean_absolute_error < 0.25 * metrics.class_mean_absolute_error

    usable_df = build_trip_facts(**read_bookings(spark, sample_dir)).filter("usable")
    rescored_df = PipelineModel.load(f"{tmp_path}/price_model").transform(usable_df)
    predictions = dict(rescored_df.select("travel_code", "predicted_price").collect())
    assert predictions == {row.travel_code: row.predicted_price for row in rows}


def test_holdout_prices_do_not_leak_into_edge_case_predictions(
    spark, awkward_dir, tmp_path
):
    before = sorted(pricing.train_price_model(spark, awkward_dir).collect())
    repriced_codes = {
        row.travel_code for row in before if row.held_out and row.price > 0
    }
    tables = bookings.make_edge_case_tables()
    tables["flights"] = [
        (*leg[:6], leg[6] and 2 * leg[6], *leg[7:]) if leg[1] in repriced_codes else leg
        for leg in tables["flights"]
    ]
    repriced_dir = bookings.write_input_tables(tmp_path, **tables)
    after = sorted(pricing.train_price_model(spark, repriced_dir).collect())
    assert [row[3:5] for row in after] == [
        row[3:5] for row in before
    ] and after != before
    assert all(-1 <= row.predicted_price < 1e6 for row in before)
