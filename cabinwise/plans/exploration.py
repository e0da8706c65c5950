"""Exploratory analysis jobs: bookings and spend by traveller segment, class, route and month."""

from pyspark.sql import DataFrame, SparkSession

from cabinwise.operators import breakdowns, packages, travellers
from cabinwise.plans.views import trips_with_users, unique_trips
from cabinwise.sources.tables import read_bookings, read_table


def _load_leg_totals(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return breakdowns.aggregate_legs(read_table(spark, data_dir, "flights"), *keys)


def flight_class_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leg count, share and rank of each class."""
    totals = _load_leg_totals(spark, data_dir, "flight_type")
    return breakdowns.compute_value_shares(totals, "flight_type", "n_legs")


def agency_class_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agency's booking volume and its mean price per class."""
    return breakdowns.agency_prices(
        _load_leg_totals(spark, data_dir, "agency", "flight_type")
    )


def top_routes(
    spark: SparkSession, data_dir: str, count: int = breakdowns.TOP_ROUTES
) -> DataFrame:
    """Return the routes with the most trips."""
    return breakdowns.get_top_routes(unique_trips(spark, data_dir), count)


def top_hotels(
    spark: SparkSession, data_dir: str, count: int = breakdowns.TOP_HOTELS
) -> DataFrame:
    """Return the hotels with the highest revenue."""
    return breakdowns.get_top_hotels_by_revenue(
        read_table(spark, data_dir, "hotels"), count
    )


def company_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each company's trips per class and rank companies by mean flight price."""
    return breakdowns.company_mix(trips_with_users(spark, data_dir))


def segment_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per class for each gender and each agency."""
    return breakdowns.segment_mix(
        trips_with_users(spark, data_dir), ["gender", "agency"]
    )


def age_group_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count and mean price for every age group and class."""
    return breakdowns.age_group_mix(trips_with_users(spark, data_dir))


def class_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the target variable: trip count, share, mean price and mean distance per class."""
    return breakdowns.summarize_classes(unique_trips(spark, data_dir))


def monthly_bookings_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flight bookings and revenue per month, omitting months with no bookings."""
    return breakdowns.monthly_series(_load_leg_totals(spark, data_dir, "flight_date"))


def spend_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize user travel spend for each company, gender and age group."""
    profiles = travellers.build_user_profiles(**read_bookings(spark, data_dir))
    return travellers.compute_segment_spend(
        profiles, ["company", "gender", "age_group"]
    )


def route_hotel_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's hotel attach rate, the resulting revenue and its top partner hotel."""
    hotels = read_table(spark, data_dir, "hotels")
    return packages.summarize_route_packages(unique_trips(spark, data_dir), hotels)
