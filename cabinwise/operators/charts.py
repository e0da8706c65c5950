"""Compute the data for the booking distribution charts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cabinwise.domain import CABIN_CLASSES
from cabinwise.functions.measures import is_cabin_class
from cabinwise.operators import distributions
from cabinwise.operators.correlation import compute_correlations
from cabinwise.operators.joins import fill_missing_groups
from cabinwise.operators.ordering import SortedSlices
from cabinwise.operators.quantiles import (
    compute_box_plots,
    build_frequency_table,
    unpivot_measures,
)
from cabinwise.sources.tables import create_literal_table

# Density curves have 1000 points and extend half the data range beyond the minimum and maximum.
CURVE_POINTS = 1000
CURVE_MARGIN = 0.5
VIOLIN_POINTS = 100
CLASS_HISTOGRAM_BINS = 30
TREND_POINTS = 100
SCATTER_CELL_SIZE = 50

TRIP_MEASURES = (
    "price",
    "flight_hours",
    "distance",
    "age",
    "price_per_km",
    "speed_kmh",
)
MEASURE_CLASS_KEYS = ("measure", "flight_type")


def unpivot_class_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    return unpivot_measures(df.filter(is_cabin_class()), measures, ["flight_type"])


def select_class_prices(flights: DataFrame) -> DataFrame:
    return flights.filter(is_cabin_class()).select(
        "flight_type", col("price").alias("value")
    )


def compute_price_frequencies(flights: DataFrame) -> SortedSlices:
    return build_frequency_table(select_class_prices(flights), ["flight_type"])


def class_boxes(trips: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute box plot statistics per measure and class, including classes with no values."""
    expected_groups = create_literal_table(
        trips.sparkSession,
        [(measure, name) for measure in measures for name in CABIN_CLASSES],
        "measure string, flight_type string",
    )
    box_plots = compute_box_plots(
        unpivot_class_measures(trips, measures), MEASURE_CLASS_KEYS
    )
    filled = fill_missing_groups(expected_groups, box_plots, ["n_values", "n_outliers"])
    return filled.drop("lower_fence", "upper_fence")


def compute_class_densities(trips: DataFrame, measures: Sequence[str]) -> DataFrame:
    frequencies = build_frequency_table(
        unpivot_class_measures(trips, measures), MEASURE_CLASS_KEYS
    )
    curves = distributions.compute_kde(frequencies, CURVE_POINTS, CURVE_MARGIN)
    return curves.select(*MEASURE_CLASS_KEYS, "point_no", "x", "density", "n_values")


def price_violins(frequencies: SortedSlices) -> DataFrame:
    curves = distributions.compute_kde(frequencies, VIOLIN_POINTS, margin=0)
    return curves.select(
        "flight_type",
        "point_no",
        "x",
        "density",
        col("min_value").alias("min_price"),
        col("q2").alias("median_price"),
        col("max_value").alias("max_price"),
    )


def price_histograms(prices: DataFrame, weight: Column | int = 1) -> DataFrame:
    bins = distributions.compute_histograms(
        prices, ["flight_type"], CLASS_HISTOGRAM_BINS, weight
    )
    return bins.withColumnRenamed("n", "n_legs")


def fare_scatter(flights: DataFrame) -> DataFrame:
    legs = flights.filter(is_cabin_class())
    return distributions.count_by_grid_cell(
        legs, ["flight_type"], ["distance", "price"], SCATTER_CELL_SIZE, "n_legs"
    )


def compute_stay_scatter(hotels: DataFrame) -> DataFrame:
    return distributions.count_by_grid_cell(
        hotels, ["nights"], ["total"], SCATTER_CELL_SIZE, "n_stays"
    )


def compute_stay_trend(hotels: DataFrame) -> DataFrame:
    trend_line = distributions.fit_trend_line(hotels, "nights", "total", TREND_POINTS)
    return trend_line.withColumnsRenamed(
        {"x": "nights_at", "fitted": "fitted_total", "n": "n_stays"}
    )


def compute_listwise_correlations(trips: DataFrame) -> DataFrame:
    """Compute the lower triangle of the correlation matrix over trips with no missing measures."""
    pairs = [(a, b) for i, a in enumerate(TRIP_MEASURES) for b in TRIP_MEASURES[:i]]
    complete_trips = trips.dropna(subset=list(TRIP_MEASURES))
    return compute_correlations(complete_trips, pairs).withColumnRenamed("n", "n_trips")
