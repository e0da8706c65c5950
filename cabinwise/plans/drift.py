"""Drift monitoring: detect distribution shift of recent bookings and requests from training data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    when,
)

from cabinwise.functions.dates import parse_booking_date
from cabinwise.operators import breakdowns, charts
from cabinwise.operators.distributions import compute_binned_kde
from cabinwise.operators.joins import fill_missing_groups
from cabinwise.operators.quantiles import unpivot_measures
from cabinwise.operators.significance import ks_tests
from cabinwise.plans.views import trips_with_users
from cabinwise.sources.requests import read_batches
from cabinwise.sources.tables import create_literal_table, read_table, write_tables
from cabinwise.workspace import checkpoint, resolve_output_dir, run_concurrently

REQUEST_MEASURES = ("price", "distance", "flight_hours", "age")


def _count_prices_by_year(flights: DataFrame) -> DataFrame:
    """Checkpoint leg counts (`n`) per year and price (`value`); later passes need only these."""
    year = F.year(parse_booking_date("flight_date"))
    grouped = flights.groupBy(year.alias("travel_year"), col("price").alias("value"))
    return checkpoint(grouped.agg(count("*").alias("n"))).dropna()


def _collect_years(prices: DataFrame) -> list[int]:
    """Return the sorted distinct years. Four-digit years are few enough to collect safely."""
    return sorted(year for (year,) in prices.select("travel_year").distinct().collect())


def _compute_price_densities(prices: DataFrame) -> DataFrame:
    curves = compute_binned_kde(
        prices, ["travel_year"], charts.CURVE_POINTS, charts.CURVE_MARGIN
    )
    return curves.select("travel_year", "point_no", "x", "density", "n_values")


def _compare_years(prices: DataFrame, ref_year: Column, cmp_year: Column) -> DataFrame:
    year = col("travel_year")
    counts = prices.filter(
        year.isin(ref_year, cmp_year) & (ref_year != cmp_year)
    ).select(
        ref_year.alias("ref_year"),
        cmp_year.alias("cmp_year"),
        "value",
        when(year == ref_year, col("n")).otherwise(0).alias("in_ref"),
        when(year == cmp_year, col("n")).otherwise(0).alias("in_cmp"),
    )
    return ks_tests(counts, ["ref_year", "cmp_year"])


def class_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight class's share of legs per year."""
    flights = read_table(spark, data_dir, "flights")
    totals = breakdowns.aggregate_legs(flights, "flight_date", "flight_type")
    return breakdowns.compute_yearly_class_shares(totals)


def price_density_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price density curve per year, with error well under 0.5% of its peak."""
    return _compute_price_densities(
        _count_prices_by_year(read_table(spark, data_dir, "flights"))
    )


def price_drift_year_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test every pair of years for a shift in the price distribution."""
    prices = _count_prices_by_year(read_table(spark, data_dir, "flights"))
    paired = prices.withColumn(
        "other_year", explode(lit(_collect_years(prices)).cast("array<int>"))
    )
    year_cols = ("travel_year", "other_year")
    return _compare_years(paired, least(*year_cols), greatest(*year_cols))


def drift_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ref_year: int | None = None,
    cmp_year: int | None = None,
) -> DataFrame:
    """Test for price drift between two years, by default the earliest and the latest.

    Writes the result as `price_drift`, along with `monthly_volume`, `price_density_by_year`,
    `class_share_by_year` and `unreadable_dates`. The result is empty if there is only one year.
    """
    flights = read_table(spark, data_dir, "flights")
    prices, totals = run_concurrently(
        spark,
        lambda: _count_prices_by_year(flights),
        lambda: checkpoint(
            breakdowns.aggregate_legs(flights, "flight_date", "flight_type")
        ),
    )
    years = _collect_years(prices)
    if missing_years := {ref_year, cmp_year} - {None, *years}:
        raise ValueError(
            f"There are no prices for {sorted(missing_years)}, only for {years}."
        )
    ref_year = ref_year or min(set(years) - {cmp_year}, default=None)
    cmp_year = cmp_year or max(set(years) - {ref_year}, default=None)
    invalid_dates = flights.filter(parse_booking_date("flight_date").isNull())
    outputs = {
        "price_drift": _compare_years(
            prices, lit(ref_year).cast("int"), lit(cmp_year).cast("int")
        ),
        "monthly_volume": breakdowns.monthly_series(totals),
        "price_density_by_year": _compute_price_densities(prices),
        "class_share_by_year": breakdowns.compute_yearly_class_shares(totals),
        "unreadable_dates": invalid_dates.select("line_no", "flight_date"),
    }
    return write_tables(outputs, resolve_output_dir(spark, out_dir))["price_drift"]


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for feature drift between booked trips and scoring requests."""

    def build_ks_input(trips: DataFrame, in_ref: int) -> DataFrame:
        samples = unpivot_measures(trips, REQUEST_MEASURES, name="feature")
        return samples.withColumns({"in_ref": lit(in_ref), "in_cmp": lit(1 - in_ref)})

    booked = build_ks_input(trips_with_users(spark, data_dir), in_ref=1)
    requested = build_ks_input(
        read_batches(spark, data_dir).select(inline("trips")), in_ref=0
    )
    features = create_literal_table(spark, zip(REQUEST_MEASURES), "feature string")
    results = ks_tests(booked.unionByName(requested), ["feature"])
    return fill_missing_groups(features, results, ["n_ref", "n_cmp"])
