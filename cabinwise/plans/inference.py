"""Statistical jobs: correlations and significance tests on trip measures."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cabinwise.domain import CLASS_SLUGS
from cabinwise.operators import charts
from cabinwise.operators.correlation import compute_correlations
from cabinwise.operators.significance import one_way_anova, t_test
from cabinwise.operators.trips import build_trip_facts, with_hotel_totals
from cabinwise.plans.views import trips_with_users, unique_trips
from cabinwise.sources.tables import read_bookings, read_table


def correlation_listwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between six trip measures, excluding trips missing any of them."""
    return charts.compute_listwise_correlations(trips_with_users(spark, data_dir))


def correlation_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of trip and hotel measures to detect collinear features."""
    pairs = list(
        product((*charts.TRIP_MEASURES, "hotel_days", "hotel_total"), repeat=2)
    )
    trip_facts = build_trip_facts(**read_bookings(spark, data_dir))
    return compute_correlations(trip_facts, pairs).withColumnRenamed("n", "n_trips")


def ttest_class_price(
    spark: SparkSession, data_dir: str, welch: bool = False
) -> DataFrame:
    """Test whether first-class trips have a higher mean price than economy trips."""
    cabin_class = col("flight_type")
    trips = unique_trips(spark, data_dir)
    return t_test(
        trips, "price", cabin_class == "firstClass", cabin_class == "economic", welch
    )


def ttest_hotel_price(
    spark: SparkSession, data_dir: str, welch: bool = False
) -> DataFrame:
    """Test whether trips with a hotel have a higher mean flight price than trips without."""
    has_hotel = col("hotel_booked") == 1
    trips = with_hotel_totals(
        unique_trips(spark, data_dir), read_table(spark, data_dir, "hotels")
    )
    return t_test(trips, "price", has_hotel, ~has_hotel, welch)


def anova_distance_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether mean trip distance differs between cabin classes."""
    class_filters = {
        slug: col("flight_type") == name for name, slug in CLASS_SLUGS.items()
    }
    result = one_way_anova(unique_trips(spark, data_dir), "distance", class_filters)
    return result.withColumnRenamed("n_values", "n_trips")
