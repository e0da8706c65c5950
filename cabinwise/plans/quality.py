"""Data quality jobs: profiling and integrity checks for the three booking tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    explode,
    inline,
    lit,
    map_from_arrays,
    struct,
)

from cabinwise.functions.measures import is_cabin_class
from cabinwise.operators import profiling
from cabinwise.operators.integrity import run_integrity_checks
from cabinwise.operators.joins import fill_missing_groups
from cabinwise.operators.ordering import get_top_n
from cabinwise.operators.quantiles import QUARTILES, compute_box_plots, unpivot_measures
from cabinwise.operators.trips import build_trip_facts
from cabinwise.sources.tables import create_literal_table, read_bookings, read_table

FLIGHT_MEASURES = ("price", "flight_hours", "distance")
OUTLIER_MEASURES = (
    "price",
    "distance",
    "flight_hours",
    "age",
    "hotel_days",
    "hotel_total",
)

# Target half the documented 0.1% rank error to leave headroom for merging many sketches.
QUANTILE_ACCURACY = 2000


def _read_booking_fields(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: df.drop("line_no") for name, df in read_bookings(spark, data_dir).items()
    }


def _read_columns_of_type(
    spark: SparkSession, data_dir: str, *types: str
) -> dict[str, DataFrame]:
    return {
        name: df.select(
            *(column for column, data_type in df.dtypes if data_type in types)
        )
        for name, df in read_bookings(spark, data_dir).items()
    }


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each booking table's shape and each column's data type and null count."""
    return profiling.column_profile(read_bookings(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for non-ID numeric columns."""
    return profiling.numeric_summary(
        _read_columns_of_type(spark, data_dir, "int", "double")
    )


def describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and most frequent value of each string column."""
    return profiling.text_summary(_read_columns_of_type(spark, data_dir, "string"))


def duplicate_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows in each table, ignoring `line_no`."""
    return profiling.count_duplicates(_read_booking_fields(spark, data_dir))


def distinct_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts per column and list the values of low-cardinality columns."""
    return profiling.profile_distinct_values(_read_booking_fields(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count without shuffling the raw values."""
    return profiling.estimate_distinct_counts(read_bookings(spark, data_dir))


def approx_flight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price, duration and distance quartiles per class.

    Runs in a single pass, with a rank error of at most 0.1%.
    """
    quantiles = list(QUARTILES.values())
    sketches = [
        struct(
            lit(name).alias("measure"),
            F.count(name).alias("n_values"),
            approx_percentile(name, quantiles, QUANTILE_ACCURACY).alias("estimates"),
        )
        for name in FLIGHT_MEASURES
    ]
    percentile_map = map_from_arrays(
        lit([round(100 * q) for q in quantiles]), "estimates"
    )
    return (
        read_table(spark, data_dir, "flights")
        .filter(is_cabin_class())
        .groupBy("flight_type")
        .agg(array(*sketches).alias("sketches"))
        .select("flight_type", inline("sketches"))
        .select("*", explode(percentile_map).alias("pct", "estimate"))
        .select("flight_type", "measure", "pct", "n_values", "estimate")
    )


def preview_flights(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first `count` rows of the flight export."""
    flights = read_table(spark, data_dir, "flights")
    return get_top_n(flights, ["line_no"], count, "row_no").select(
        "row_no", *flights.columns
    )


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report IQR outlier counts and box plot statistics for six trip measures."""
    samples = unpivot_measures(
        build_trip_facts(**read_bookings(spark, data_dir)), OUTLIER_MEASURES
    )
    measures = create_literal_table(spark, zip(OUTLIER_MEASURES), "measure string")
    return fill_missing_groups(
        measures, compute_box_plots(samples, ["measure"]), ["n_values", "n_outliers"]
    )


def booking_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the key, date and value range constraints that the analyses rely on."""
    return run_integrity_checks(**read_bookings(spark, data_dir))
