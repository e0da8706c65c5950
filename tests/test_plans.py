"""Query plan tests for column pruning, predicate pushdown, shuffles and JVM-only execution."""

import re

import pytest

from cabinwise.operators import trips
from cabinwise.plans import (
    distributions,
    exploration,
    inference,
    quality,
    serving,
    views,
)
from cabinwise.sources.tables import read_bookings
from tests.conftest import configured


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def parse_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (exploration.agency_class_prices, "agency flight_type price"),
        (exploration.top_routes, "line_no travel_code origin destination"),
        (exploration.top_hotels, "hotel_name total"),
        (
            exploration.segment_class_mix,
            "line_no travel_code user_code flight_type agency gender",
        ),
        (inference.ttest_hotel_price, "line_no travel_code price nights"),
        (distributions.hotel_cost_trend, "nights total"),
    ],
)
def test_unused_columns_are_pruned(spark, sample_dir, capsys, job, columns):
    assert parse_scanned_columns(capture_plan(job(spark, sample_dir), capsys)) == set(
        columns.split()
    )


def test_filters_are_pushed_down(spark, sample_dir, capsys):
    plan = capture_plan(distributions.distance_price_grid(spark, sample_dir), capsys)
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan)
    assert "In(flight_type" in pushed_filters and "IsNotNull(price)" in pushed_filters


def test_hotel_totals_join_reuses_existing_partitioning(spark, sample_dir, capsys):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = capture_plan(
            trips.build_trip_facts(**read_bookings(spark, sample_dir)), capsys
        )
    shuffle_keys = re.findall(r"Arguments: hashpartitioning\((\w+)", plan)
    assert sorted(shuffle_keys) == ["travel_code"] * 2 + ["user_code"] * 2


@pytest.mark.parametrize(
    "job",
    [
        views.full_trip_view,
        quality.booking_integrity_report,
        distributions.densities_by_class,
        inference.anova_distance_by_class,
        serving.saved_model_quality_by_year,
    ],
)
def test_analyses_avoid_python_udfs_and_cross_joins(spark, sample_dir, capsys, job):
    plan = capture_plan(job(spark, sample_dir), capsys)
    assert not re.search(
        "EvalPython|InArrow|InPandas|CartesianProduct|NestedLoop", plan
    )
