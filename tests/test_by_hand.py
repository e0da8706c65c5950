"""Check jobs against hand-computed values for five synthetic trips, and verify report tables."""

from datetime import date
from functools import partial

import pytest
from pytest import approx

from cabinwise.plans import (
    distributions,
    drift,
    evaluation,
    exploration,
    inference,
    quality,
    report,
    serving,
    views,
)
from cabinwise.sources.tables import table_path
from tests import bookings
from tests.bookings import make_flight_leg
from tests.comparing import assert_same_rows, collect_records


def make_price_bundle():
    """Build a model bundle scoring economic 0, firstClass (price - 250) / 100, and premium -10."""
    *leading_fields, _, features = bookings.make_bundle(1, bookings.NEW_YEAR)
    features = [entry | {"weights": [0.0] * 3} for entry in features]
    features[0] |= {"mean": 250.0, "scale": 100.0, "weights": [0.0, 1.0, 0.0]}
    return *leading_fields, [0.0, 0.0, -10.0], features


@pytest.fixture(scope="module")
def result_of(spark, tmp_path_factory):
    first_class = {"flight_type": "firstClass"}
    next_year = {"flight_date": "1/5/2023"}
    return_route = {"origin": "b", "destination": "a"}
    requested_trips = [bookings.TRIP | {"price": price} for price in (350, 2000)]
    label_pairs = ["ee", "ee", "ep", "pp", "pe"]
    input_dir = bookings.write_input_tables(
        tmp_path_factory.mktemp("by_hand"),
        users=[
            (1, "x", "Al", "male", 25),
            (2, "x", "Bo", "none", 45),
            (3, "y", "Cy", "none", 45),
        ],
        flights=[
            make_flight_leg(1, 1, price=100.0),
            make_flight_leg(2, 1, price=150.0, **return_route),
            make_flight_leg(3, 2, price=200.0),
            make_flight_leg(4, 3, price=300.0, user_code=2, agency="b"),
            make_flight_leg(5, 4, price=400.0, user_code=2, **first_class, **next_year),
            make_flight_leg(
                6,
                5,
                price=1000.0,
                user_code=2,
                **first_class,
                **next_year,
                **return_route,
            ),
        ],
        hotels=[
            (1, 1, "Inn", "b", 2, 50.0, 100.0, "3/4/2022"),
            (1, 1, "Inn", "b", 1, 50.0, 50.0, "3/6/2022"),
            (3, 2, "Hut", "b", 0, 150.0, 150.0, "3/4/2022"),
            (4, 2, None, "b", 1, 7.0, 7.0, "1/5/2023"),
        ],
        batch_requests=[(1, bookings.NEW_YEAR, requested_trips)],
        holdout_predictions=[
            (i, "run", "model", *pair) for i, pair in enumerate(label_pairs)
        ],
        model_bundles=[make_price_bundle()],
    )

    def collect_sorted_rows(job, *columns):
        return sorted(
            map(tuple, job(spark, input_dir).select(*columns or "*").collect())
        )

    return collect_sorted_rows


def test_route_and_hotel_aggregates(result_of):
    assert result_of(exploration.top_routes) == [("a → b", 4, 1), ("b → a", 1, 2)]
    assert result_of(exploration.top_hotels) == [("Hut", 150, 1), ("Inn", 150, 2)]
    assert result_of(exploration.route_hotel_packages) == [
        ("a", "b", 4, 2, 0.5, 307, "Hut", 150),
        ("b", "a", 1, 0, 0, 0, None, None),
    ]


def test_class_agency_and_monthly_aggregates(result_of):
    assert result_of(exploration.flight_class_share) == [
        ("economic", 4, approx(200 / 3), 1),
        ("firstClass", 2, approx(100 / 3), 2),
    ]
    assert result_of(exploration.agency_class_prices) == [
        ("a", 5, 150, None, 700),
        ("b", 1, 300, None, None),
    ]
    assert result_of(exploration.monthly_bookings_revenue) == [
        (date(2022, 3, 1), 2022, 3, "2022-03", 4, 750),
        (date(2023, 1, 1), 2023, 1, "2023-01", 2, 1400),
    ]
    assert result_of(exploration.company_class_mix) == [("x", 3, 0, 2, 5, 400, 1)]
    assert result_of(exploration.class_trip_summary) == [
        ("economic", 1, 3, 60, 200, 800),
        ("firstClass", 3, 2, 40, 700, 800),
        ("premium", 2, 0, 0, None, None),
    ]
    assert result_of(drift.class_share_by_year) == [
        (2022, "economic", 4, 1),
        (2022, "firstClass", 0, 0),
        (2023, "economic", 0, 0),
        (2023, "firstClass", 2, 1),
    ]


def test_user_spend_aggregates(result_of):
    assert result_of(views.user_flight_stats) == [
        (1, 2, 450, 150, "a", "economic"),
        (2, 3, 1700, approx(1700 / 3), "a", "firstClass"),
    ]
    assert result_of(views.user_hotel_stats) == [(1, 150, 3, 1), (2, 157, 1, 2)]
    profiles = result_of(views.user_profile, "user_code", "total_spend")
    assert profiles == [(1, 600), (2, 1857), (3, 0)]
    assert result_of(
        exploration.spend_by_segment, "segment", "n_users", "total_spend"
    ) == [
        ("21-30", 1, 600),
        ("41-50", 2, 1857),
        ("male", 1, 600),
        ("none", 2, 1857),
        ("x", 2, 2457),
        ("y", 1, 0),
    ]


def test_drift_ks_statistics(result_of):
    assert result_of(
        drift.request_drift, "feature", "n_ref", "n_cmp", "ks_statistic"
    ) == [
        ("age", 5, 2, approx(0.6)),
        ("distance", 5, 2, 1),
        ("flight_hours", 5, 2, 1),
        ("price", 5, 2, approx(0.6)),
    ]
    assert result_of(drift.drift_report) == [
        (2022, 2023, 4, 2, 1, approx(0.13892, 1e-4), False)
    ]


def test_classification_report_and_confusion_matrix(result_of):
    metrics = ("precision_score", "recall_score", "f1_score", "support")
    assert result_of(
        evaluation.classification_report, "row_kind", "class_name", *metrics
    ) == [
        ("class", "e", *[approx(2 / 3)] * 3, 3),
        ("class", "p", 0.5, 0.5, 0.5, 2),
        ("macro", "all", *[approx(7 / 12)] * 3, 5),
        ("weighted", "all", *[approx(0.6)] * 3, 5),
    ]
    cells = result_of(
        evaluation.confusion_matrix, "actual_class", "predicted_class", "n_samples"
    )
    assert cells == [("e", "e", 2), ("e", "p", 1), ("p", "e", 1), ("p", "p", 1)]


def age_densities(spark, data_dir):
    return distributions.densities_by_class(spark, data_dir).filter("measure = 'age'")


def unreadable_dates(spark, data_dir):
    invalid_dates = views.parse_flight_dates(spark, data_dir).filter(
        "date_state <> 'ok'"
    )
    flights = spark.read.parquet(table_path(data_dir, "flights"))
    return flights.join(invalid_dates, "line_no").select("line_no", "flight_date")


# Maps each report's output tables to the standalone jobs that compute them.
VIEWS_BY_REPORT = {
    report.booking_exploration_report: {
        "trips_with_users": views.trips_with_users,
        "hotels_with_users": views.hotels_with_users,
        "trips_with_hotels": views.full_trip_view,
        "user_profile": views.user_profile,
        "column_profile": quality.profile_columns,
        "numeric_summary": quality.describe_numeric,
        "text_summary": quality.describe_text,
        "duplicate_rows": quality.duplicate_row_counts,
        "distinct_values": quality.distinct_value_profile,
        "class_shares": exploration.flight_class_share,
        "agency_prices": exploration.agency_class_prices,
        "company_mix": exploration.company_class_mix,
        "segment_mix": exploration.segment_class_mix,
        "age_group_mix": exploration.age_group_class_summary,
        "monthly_series": exploration.monthly_bookings_revenue,
        "top_routes": exploration.top_routes,
        "top_hotels": exploration.top_hotels,
        "class_boxes": distributions.boxplots_by_class,
        "age_densities": age_densities,
        "price_violins": distributions.violin_price_by_class,
        "price_histograms": distributions.price_histogram_by_class,
        "fare_scatter": distributions.distance_price_grid,
        "hotel_cost_scatter": distributions.hotel_cost_grid,
        "hotel_cost_trend": distributions.hotel_cost_trend,
        "correlations": inference.correlation_listwise,
    },
    drift.drift_report: {
        "price_drift": partial(drift.drift_report, ref_year=2021, cmp_year=2024),
        "monthly_volume": exploration.monthly_bookings_revenue,
        "price_density_by_year": drift.price_density_by_year,
        "class_share_by_year": drift.class_share_by_year,
        "unreadable_dates": unreadable_dates,
    },
}


@pytest.mark.parametrize("job", VIEWS_BY_REPORT, ids=lambda job: job.__name__)
def test_report_tables_match_standalone_jobs(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, str(tmp_path))
    assert {path.stem for path in tmp_path.iterdir()} == set(VIEWS_BY_REPORT[job])
    for name, table_job in VIEWS_BY_REPORT[job].items():
        stored = spark.read.parquet(table_path(str(tmp_path), name))
        assert_same_rows(
            collect_records(stored), collect_records(table_job(spark, awkward_dir))
        )
