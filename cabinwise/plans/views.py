"""Jobs that clean and join the bookings into views of trips, stays and travellers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, month, trunc, when, year

from cabinwise.functions.dates import parse_booking_date, month_label, month_name
from cabinwise.functions.measures import age_group_number
from cabinwise.operators import travellers, trips
from cabinwise.operators.quantiles import fill_with_median
from cabinwise.sources.tables import read_bookings, read_table, write_table
from cabinwise.workspace import checkpoint, resolve_output_dir


def parse_flight_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each leg's date, derive calendar fields and flag missing or unparseable dates."""
    travel_date = col("travel_date")
    date_state = (
        when(travel_date.isNotNull(), "ok")
        .when(col("flight_date").isNull(), "missing")
        .otherwise("unreadable")
    )
    return (
        read_table(spark, data_dir, "flights")
        .withColumn("travel_date", parse_booking_date("flight_date"))
        .select(
            "line_no",
            date_state.alias("date_state"),
            travel_date,
            year(travel_date).alias("travel_year"),
            month(travel_date).alias("travel_month"),
            month_name(travel_date).alias("month_name"),
            trunc(travel_date, "month").alias("month_start"),
            month_label(travel_date).alias("month_label"),
        )
    )


def unique_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate flights to one record per trip, keeping the first exported leg."""
    return trips.get_first_legs(read_table(spark, data_dir, "flights"))


def trips_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip to its traveller and add price per kilometre, speed and age group."""
    flights_df, users_df = (
        read_table(spark, data_dir, name) for name in ("flights", "users")
    )
    return trips.build_traveller_trips(flights_df, users_df)


def hotels_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each hotel stay to its traveller."""
    hotels_df, users_df = (
        read_table(spark, data_dir, name) for name in ("hotels", "users")
    )
    return trips.build_traveller_stays(hotels_df, users_df)


def full_trip_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join trips, travellers and hotel stays: one row per stay, or one for a trip with no stays."""
    hotels_df = read_table(spark, data_dir, "hotels")
    return trips.join_trips_with_stays(trips_with_users(spark, data_dir), hotels_df)


def user_flight_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's trip count, flight spend, mean price, and favourite agency and class."""
    return travellers.compute_flight_stats(read_table(spark, data_dir, "flights"))


def user_hotel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's hotel spend, total nights and number of trips with a hotel."""
    return travellers.compute_hotel_stats(read_table(spark, data_dir, "hotels"))


def user_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build one profile per user with demographics, flight and hotel statistics and total spend.

    Writes `user_profile`.
    """
    profiles_df = travellers.build_user_profiles(**read_bookings(spark, data_dir))
    return write_table(profiles_df, resolve_output_dir(spark, out_dir), "user_profile")


def impute_age_group_median(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each trip's numeric age group, imputing missing groups with the median.

    Writes `missing_age_groups`, the null counts before and after imputation.
    """
    ages_df = checkpoint(trips_with_users(spark, data_dir).select("travel_code", "age"))
    age_group = age_group_number()
    imputed_df = ages_df.withColumns(
        {
            "age_group": fill_with_median(ages_df, age_group),
            "imputed": age_group.isNull(),
        }
    )
    null_counts_df = imputed_df.agg(
        count_if("imputed").alias("missing_before"),
        count_if(col("age_group").isNull()).alias("missing_after"),
    )
    write_table(
        null_counts_df, resolve_output_dir(spark, out_dir), "missing_age_groups"
    )
    return imputed_df


def build_modeling_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the modeling dataset: one row per trip, with a `usable` flag.

    Writes `modeling_table`, and `undated_trips` for trips with a missing or unparseable date.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    modeling_df = trips.build_modeling_dataset(**read_bookings(spark, data_dir))
    written_df = write_table(modeling_df, output_dir, "modeling_table")
    undated_df = written_df.filter(col("travel_month").isNull()).select(
        "travel_code", "user_code"
    )
    write_table(undated_df, output_dir, "undated_trips")
    return written_df
