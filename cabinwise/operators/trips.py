"""Deduplicate flight legs into trips and join them to travellers and hotel stays.

Trips are shuffled by trip code before the join to users. This spreads a hot user key over all
tasks, so adaptive query execution can split the skewed partition. Stays are read directly from
files with no prior shuffle, so their join is salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, month, year

from cabinwise.functions.dates import parse_booking_date
from cabinwise.functions.measures import (
    age_group_label,
    derived_features,
    has_valid_log_inputs,
    is_cabin_class,
    trip_ratios,
)
from cabinwise.operators.joins import left_join_many, left_join_one
from cabinwise.operators.ordering import get_top_n_per_group
from cabinwise.operators.quantiles import clip_outliers

ROUTE_COLUMNS = ("origin", "destination")
TRAVELLER_COLUMNS = ("company", "user_name", "gender", "age")
MODELING_COLUMNS = (
    "travel_code",
    "user_code",
    "flight_type",
    "price",
    "distance",
    "flight_hours",
    "agency",
    "origin",
    "destination",
    "age",
    "gender",
    "company",
    "travel_year",
    "travel_month",
    "hotel_days",
    "hotel_total",
    "hotel_booked",
    "price_per_km",
    "speed_kmh",
    "age_group",
    "price_log",
    "hotel_total_log",
    "usable",
)


def get_first_legs(flights: DataFrame) -> DataFrame:
    """Deduplicate to one row per trip, keeping the first leg in export order (`line_no`)."""
    legs = flights.filter(col("travel_code").isNotNull())
    non_key_cols = legs.drop("travel_code").columns
    return get_top_n_per_group(legs, ["travel_code"], ["line_no"]).select(
        "travel_code", *non_key_cols
    )


def with_traveller(df: DataFrame, users: DataFrame) -> DataFrame:
    return df.join(users, "user_code", "left")


def with_hotel_totals(trips: DataFrame, hotels: DataFrame) -> DataFrame:
    """Add each trip's total hotel nights and cost, defaulting to 0 for trips with no stays."""
    totals = hotels.groupBy("travel_code").agg(
        F.sum("nights").alias("hotel_days"), F.sum("total").alias("hotel_total")
    )
    return (
        trips.join(totals, "travel_code", "left")
        .fillna(0, ["hotel_days", "hotel_total"])
        .withColumn("hotel_booked", (col("hotel_days") > 0).cast("int"))
    )


def build_traveller_trips(flights: DataFrame, users: DataFrame) -> DataFrame:
    """Return each trip with its traveller attributes, price per kilometre, speed and age group."""
    return (
        with_traveller(get_first_legs(flights), users)
        .select(
            "travel_code",
            "user_code",
            *ROUTE_COLUMNS,
            "flight_type",
            "price",
            "flight_hours",
            "distance",
            "agency",
            *TRAVELLER_COLUMNS,
        )
        .withColumns({**trip_ratios(), "age_group": age_group_label()})
    )


def build_traveller_stays(hotels: DataFrame, users: DataFrame) -> DataFrame:
    """Return each hotel stay with its traveller attributes."""
    return left_join_one(hotels, users, "user_code").select(
        "travel_code",
        "user_code",
        "hotel_name",
        "place",
        "nights",
        "price",
        "total",
        parse_booking_date("checkin_date").alias("checkin_day"),
        *TRAVELLER_COLUMNS,
    )


def join_trips_with_stays(trips: DataFrame, hotels: DataFrame) -> DataFrame:
    """Left join `build_traveller_trips` output to stays: one row per stay or unmatched trip."""
    trip_details = trips.select(
        "travel_code",
        "user_code",
        *ROUTE_COLUMNS,
        "flight_type",
        "agency",
        col("price").alias("price_flight"),
        "user_name",
        "company",
        "gender",
        "age",
    )
    stays = hotels.select(
        "travel_code",
        "hotel_name",
        "place",
        "nights",
        col("price").alias("price_hotel"),
        "total",
    )
    has_hotel = col("hotel_name").isNotNull().cast("int")
    return left_join_many(trip_details, stays, "travel_code").withColumn(
        "hotel_booked", has_hotel
    )


def build_trip_facts(
    users: DataFrame, flights: DataFrame, hotels: DataFrame
) -> DataFrame:
    """Build the trip fact table, flagging rows with valid model inputs as `usable`.

    Hotel totals are joined first, while the trips are still partitioned by `travel_code`.
    """
    date = parse_booking_date("flight_date")
    is_usable = is_cabin_class() & has_valid_log_inputs()
    for name in ("travel_month", "distance", "flight_hours", "age"):
        is_usable &= col(name).isNotNull()
    return (
        with_traveller(
            with_hotel_totals(get_first_legs(flights), hotels), users.drop("user_name")
        )
        .withColumns(
            {"travel_year": year(date), "travel_month": month(date), **trip_ratios()}
        )
        .withColumn("usable", coalesce(is_usable, lit(False)))
    )


def with_model_inputs(facts: DataFrame, hotel_totals: DataFrame) -> DataFrame:
    """Clip hotel spend to the outlier fences of `hotel_totals`; add age group and log features."""
    clipped = facts.withColumn(
        "hotel_total", clip_outliers(hotel_totals, "hotel_total")
    )
    return clipped.withColumns(derived_features())


def build_modeling_dataset(
    users: DataFrame, flights: DataFrame, hotels: DataFrame
) -> DataFrame:
    """Build the model training dataset from the output of `build_trip_facts`.

    Clipping bounds are precomputed from just the trip codes and their hotel totals, so the wide
    rows are built only once.
    """
    trip_codes = (
        flights.select("travel_code").filter(col("travel_code").isNotNull()).distinct()
    )
    dataset = with_model_inputs(
        build_trip_facts(users, flights, hotels), with_hotel_totals(trip_codes, hotels)
    )
    return dataset.select(*MODELING_COLUMNS)
