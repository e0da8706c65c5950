"""Tests for job side outputs, options and error handling."""

import csv
import os
import re

import pytest
from pyspark.errors import AnalysisException

from cabinwise import cli
from cabinwise.learning.features import FeatureSpace
from cabinwise.learning.logistic import LogisticModel
from cabinwise.learning.models import Model, NoSavedModel
from cabinwise.learning.registry import ModelRegistry
from cabinwise.operators import joins, travellers
from cabinwise.plans import (
    drift,
    history,
    preparation,
    preparation_sql,
    serving,
    views,
)
from cabinwise.sources.tables import read_bookings, stream_table, table_path
from cabinwise.streaming.requests import stream_score_published
from cabinwise.streaming.responder import RequestScorer
from tests import bookings
from tests.comparing import assert_same_rows, collect_records, run_sql
from tests.conftest import configured


def read_output_rows(spark, output_dir, name):
    return spark.read.parquet(table_path(str(output_dir), name)).collect()


@pytest.fixture(scope="module")
def space(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("space"))
    preparation.scaler_statistics(spark, awkward_dir, output_dir)
    return FeatureSpace.load(spark, output_dir)


def make_constant_model(predicted_class, space):
    intercepts = [5.0 * (label == predicted_class) for label in space.classes]
    return Model(
        "logistic_regression", space, LogisticModel(intercepts, [[0.0] * 16] * 3)
    )


def test_existing_table_is_not_overwritten(spark, awkward_dir, tmp_path):
    profiles = views.user_profile(spark, awkward_dir, str(tmp_path)).collect()
    with pytest.raises(AnalysisException, match="already exists"):
        views.user_profile(spark, awkward_dir, str(tmp_path))
    assert len(read_output_rows(spark, tmp_path, "user_profile")) == len(profiles)


def test_stays_without_flights_are_excluded_by_default(spark, awkward_dir):
    def get_hotel_spend(**options):
        profiles = travellers.build_user_profiles(
            **read_bookings(spark, awkward_dir), **options
        )
        return profiles.filter("user_code = 14").first().total_hotel_spend

    assert (
        get_hotel_spend() is None
        and get_hotel_spend(flyers_stays_only=False) is not None
    )


def test_missing_age_groups_and_undated_trips_are_reported(
    spark, awkward_dir, tmp_path
):
    imputed_df = views.impute_age_group_median(spark, awkward_dir, str(tmp_path))
    assert read_output_rows(spark, tmp_path, "missing_age_groups") == [
        (imputed_df.filter("imputed").count(), 0)
    ]
    modeling_df = views.build_modeling_table(spark, awkward_dir, str(tmp_path))
    undated_df = modeling_df.filter("travel_year IS NULL")
    assert len(read_output_rows(spark, tmp_path, "undated_trips")) == undated_df.count()


def test_feature_matrix_is_unchanged_when_codes_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 3)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matrix = collect_records(preparation.feature_matrix(spark, awkward_dir))
    assert_same_rows(matrix, run_sql(awkward_dir, preparation_sql.FEATURE_MATRIX))


def test_only_high_cardinality_column_uses_shuffle_join(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 20)
    low_cardinality = ["flight_type", "agency", "gender", "origin", "destination"]
    exprs = [
        "string(id) AS company",
        *(f"string(id % 3) AS {name}" for name in low_cardinality),
    ]
    trips_df = spark.range(100).selectExpr(*exprs)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        FeatureSpace.fit(trips_df, ["company", *low_cardinality[1:]]).with_features(
            trips_df
        ).explain()
    plan = capsys.readouterr().out
    assert re.findall(r"SortMergeJoin \[(\w+)", plan) == ["company"]
    assert plan.count("BroadcastHashJoin") == 4


def test_drift_report_compares_requested_years(spark, awkward_dir, tmp_path):
    pairs = {
        row[:2]: row
        for row in drift.price_drift_year_pairs(spark, awkward_dir).collect()
    }
    (report,) = drift.drift_report(
        spark, awkward_dir, str(tmp_path), ref_year=2024
    ).collect()
    assert report[:2] == (2024, 2022)
    assert report.ks_statistic == pairs[2022, 2024].ks_statistic
    assert "2/29/2023" in {
        row.flight_date for row in read_output_rows(spark, tmp_path, "unreadable_dates")
    }
    with pytest.raises(ValueError, match="1999"):
        drift.drift_report(spark, awkward_dir, cmp_year=1999)


def test_accepted_batches_return_predictions_in_order(spark, awkward_dir, tmp_path):
    serving.score_batch_requests(spark, awkward_dir, str(tmp_path))
    responses = {
        row.batch_id: row for row in read_output_rows(spark, tmp_path, "responses")
    }
    assert {batch_id: row.total for batch_id, row in responses.items()} == {
        1: 0,
        2: 1,
        5: 3,
        6: 1,
    }
    assert responses[1].predictions == []
    assert [pred.model_used for pred in responses[5].predictions] == [
        "error",
        *["linear_9"] * 2,
    ]
    assert {
        row.batch_id for row in read_output_rows(spark, tmp_path, "quarantine")
    } == {0, 3, 4, 7}


def test_every_request_is_either_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    results = serving.validate_trip_requests(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    accepted, quarantined = (
        read_output_rows(spark, tmp_path, name) for name in ("accepted", "quarantine")
    )
    assert sorted(row[0] for row in accepted + quarantined) == sorted(
        row[0] for row in results
    )
    assert min(accepted).asDict().items() >= (bookings.TRIP | {"hotel_days": 0}).items()


def test_payload_validation_handles_duplicate_keys_and_overflow(spark, tmp_path):
    # Synthetic payloads: a duplicate key takes its last value, and 1e400 overflows a double.
    suffixes = [', "age": 7}', ', "hotel_total": 1e400}', ', "note": 1, "note": 2}']
    payloads = [bookings.make_payload()[:-1] + suffix for suffix in suffixes]
    requests = [(i, bookings.NEW_YEAR, payload) for i, payload in enumerate(payloads)]
    data_dir = bookings.write_input_tables(tmp_path, trip_requests=requests)
    results = sorted(serving.validate_trip_requests(spark, data_dir).collect())
    assert [row.bad_fields for row in results] == ["age", "hotel_total", ""]


def test_run_history_export_is_standard_csv(spark, awkward_dir, tmp_path):
    exported_df = history.run_history_export(spark, awkward_dir, str(tmp_path))
    (part_file,) = (tmp_path / "run_history.csv").glob("*.csv")
    with part_file.open(newline="") as csv_file:
        names = [row["model_name"] for row in csv.DictReader(csv_file)]
    assert names == [row.model_name for row in exported_df.collect()]
    unreadable = {
        row.file_name for row in read_output_rows(spark, tmp_path, "unreadable_files")
    }
    assert unreadable == {"metrics_5.json", "metrics_6.json", "metrics_7.json"}


@pytest.mark.parametrize(
    "job",
    [
        serving.model_info,
        serving.request_features,
        serving.score_batch_requests,
        serving.score_booked_trips,
        history.model_performance_report,
    ],
)
def test_jobs_raise_when_model_is_missing(spark, tmp_path, job):
    with pytest.raises(NoSavedModel, match="no saved model"):
        job(spark, bookings.write_input_tables(tmp_path))


def test_failed_publish_keeps_previous_model(spark, space, tmp_path, monkeypatch):
    def fail(*_):
        raise OSError("made-up failure")

    registry = ModelRegistry(spark, str(tmp_path))
    first_model = make_constant_model("premium", space)
    with pytest.raises(NoSavedModel):
        registry.load()
    version = registry.publish(first_model)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(LogisticModel, "save", fail)
        registry.publish(make_constant_model("economic", space))
    assert registry.load().classifier == first_model.classifier

    assert registry.publish(make_constant_model("economic", space)) > version
    assert (
        registry.load().classifier
        != registry.load(version).classifier
        == first_model.classifier
    )


def test_stream_scores_with_latest_published_model(spark, space, tmp_path):
    data_dir, models_dir, out_dir = (
        str(tmp_path / name) for name in ("in", "models", "out")
    )
    for request_id, label in enumerate(["premium", "economic"]):
        ModelRegistry(spark, models_dir).publish(make_constant_model(label, space))
        request = (
            request_id,
            bookings.NEW_YEAR,
            bookings.make_payload(agency="unheard of"),
        )
        bookings.append_rows(data_dir, "trip_requests", [request])
        responses = stream_score_published(
            spark, data_dir, models_dir, out_dir
        ).collect()
    assert [row.predicted_class for row in sorted(responses)] == ["premium", "economic"]


def test_running_stream_reloads_model_and_tolerates_load_failure(
    spark, space, tmp_path, caplog
):
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    output_dir = str(tmp_path / "out")
    with pytest.raises(NoSavedModel):
        RequestScorer(registry, output_dir)
    registry.publish(make_constant_model("premium", space))
    scorer = RequestScorer(registry, output_dir)
    bookings.append_rows(tmp_path, "trip_requests", [])

    def score_request(request_id):
        request = (request_id, bookings.NEW_YEAR, bookings.make_payload())
        bookings.append_rows(tmp_path, "trip_requests", [request] * 2)
        while not (
            responses := scorer.responses()
            .filter(f"request_id = {request_id}")
            .collect()
        ):
            query.processAllAvailable()
        return [row.predicted_class for row in responses]

    request_stream = stream_table(spark, str(tmp_path), "trip_requests")
    with scorer.serving(request_stream, every="100 milliseconds") as query:
        assert score_request(1) == ["premium"]
        registry.publish(make_constant_model("economic", space))
        assert score_request(2) == ["economic"]
        registry.promote("29991231_000000")
        assert score_request(3) == ["economic"]
    assert "Could not load the latest model" in caplog.text


def test_model_info_and_request_features_use_published_model(
    spark, space, awkward_dir, tmp_path
):
    models_dir = str(tmp_path)
    ModelRegistry(spark, models_dir).publish(make_constant_model("premium", space))
    (info,) = serving.model_info(spark, awkward_dir, models_dir).collect()
    assert info[:4] == (None, "logistic_regression", space.classes, 16)

    features_df = serving.request_features(spark, awkward_dir, models_dir)
    assert features_df.dtypes == serving.request_features(spark, awkward_dir).dtypes
    first_row = min(features_df.collect())
    stats = space.scaling["price"]
    assert first_row.z_price == pytest.approx(
        (900 - stats["mean_value"]) / stats["scale_value"]
    )
    assert first_row.n_unseen == 2


def test_cli_passes_options_to_job(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "top_hotels",
            awkward_dir,
            "--count",
            "2",
            "--result",
            table_path(tmp_path, "top"),
        ]
    )
    assert [row.revenue_rank for row in read_output_rows(spark, tmp_path, "top")] == [
        1,
        2,
    ]
    assert all(name in cli.build_parser().format_help() for name in cli.discover_jobs())
    with pytest.raises(SystemExit, match="no saved model"):
        cli.main(["score_booked_trips", awkward_dir, "--models-dir", str(tmp_path)])
