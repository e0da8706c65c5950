"""Identify routes and hotels that are booked together and could be sold as a package."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, grouping, struct, when

from cabinwise.functions.measures import sum_or_zero
from cabinwise.operators.trips import ROUTE_COLUMNS


def summarize_route_packages(trips: DataFrame, hotels: DataFrame) -> DataFrame:
    """Return each route's trip count, hotel attach rate, hotel revenue and top partner hotel.

    Grouping sets aggregate stays by trip and by (trip, hotel), so one scan and one join suffice.
    Hotels are ranked by revenue rounded to whole cents, with ties broken by ascending name.
    """
    stays = hotels.groupingSets(
        [["travel_code"], ["travel_code", "hotel_name"]], "travel_code", "hotel_name"
    ).agg(
        (grouping("hotel_name") == 0).alias("per_hotel"),
        F.sum("nights").alias("nights"),
        F.sum("total").alias("total"),
    )
    is_trip_level = ~col("per_hotel").eqNullSafe(True)
    route_hotel_stats = (
        trips.select("travel_code", *ROUTE_COLUMNS)
        .dropna()
        .join(stays.filter(col("travel_code").isNotNull()), "travel_code", "left")
        .groupBy(*ROUTE_COLUMNS, "hotel_name")
        .agg(
            count_if(is_trip_level).alias("n_trips"),
            count_if(is_trip_level & (col("nights") > 0)).alias("hotel_trips"),
            sum_or_zero(when(col("per_hotel"), col("total"))).alias("revenue"),
        )
    )
    candidate = struct(-F.round(col("revenue") * 100), "hotel_name", "revenue")
    top_partner = F.min(when(col("hotel_name").isNotNull(), candidate))
    return route_hotel_stats.groupBy(*ROUTE_COLUMNS).agg(
        F.sum("n_trips").alias("n_trips"),
        F.sum("hotel_trips").alias("hotel_trips"),
        (F.sum("hotel_trips") / F.sum("n_trips")).alias("attach_rate"),
        F.sum("revenue").alias("hotel_revenue"),
        top_partner["hotel_name"].alias("partner_hotel"),
        top_partner["revenue"].alias("partner_revenue"),
    )
