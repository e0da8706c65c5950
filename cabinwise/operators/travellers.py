"""Per-traveller aggregates.

Distinct counts and modes are pre-aggregated by user and value to limit skew: a shared booking
account is spread over many tasks, and only a few partial rows reach the final aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    struct,
    when,
    zeroifnull,
)

from cabinwise.functions.measures import age_group_label, sum_or_zero
from cabinwise.operators.quantiles import describe
from cabinwise.workspace import checkpoint


def compute_modes(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the non-null mode of each string column per key, breaking ties by lowest value."""
    counts = (
        df.unpivot(key, list(columns), "column", "value")
        .dropna()
        .groupBy(key, "column", "value")
        .count()
    )
    sort_key = struct(-col("count"), "value")
    return counts.groupBy(key).agg(
        *(
            F.min(when(col("column") == name, sort_key))["value"].alias(
                f"favorite_{name}"
            )
            for name in columns
        )
    )


def compute_flight_stats(flights: DataFrame) -> DataFrame:
    """Compute trip count, spend, mean price and favourite agency and class per user with flights."""
    legs = flights.filter(col("user_code").isNotNull())
    totals = legs.groupBy("user_code").agg(
        count_distinct("travel_code").alias("total_trips"),
        sum_or_zero("price").alias("total_flight_spend"),
        avg("price").alias("avg_flight_price"),
    )
    return totals.join(
        compute_modes(legs, "user_code", ["agency", "flight_type"]), "user_code", "left"
    )


def compute_hotel_stats(hotels: DataFrame) -> DataFrame:
    """Aggregate hotel stays by user into total spend, total nights and distinct trip count."""
    return (
        hotels.filter(col("user_code").isNotNull())
        .groupBy("user_code")
        .agg(
            sum_or_zero("total").alias("total_hotel_spend"),
            sum_or_zero("nights").alias("total_hotel_nights"),
            count_distinct("travel_code").alias("hotels_booked"),
        )
    )


def build_user_profiles(
    users: DataFrame,
    flights: DataFrame,
    hotels: DataFrame,
    flyers_stays_only: bool = True,
) -> DataFrame:
    """Enrich every row of `users` with age group, flight and hotel statistics and total spend.

    A stay belongs to a trip, so stays of users with no flights are excluded by default.
    """
    join_type = "left" if flyers_stays_only else "full"
    activity = compute_flight_stats(flights).join(
        compute_hotel_stats(hotels), "user_code", join_type
    )
    spend = zeroifnull("total_flight_spend") + zeroifnull("total_hotel_spend")
    return (
        users.withColumn("age_group", age_group_label())
        .join(activity, "user_code", "left")
        .withColumn("total_spend", spend)
    )


def compute_segment_spend(
    user_profiles: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute user counts and total, mean and exact median spend per value of each dimension."""
    keys = ["dimension", "segment"]
    user_spend = checkpoint(
        user_profiles.select(
            *dimensions,
            col("total_flight_spend").isNotNull().alias("travels"),
            col("total_spend").alias("value"),
        )
    )
    user_spend = user_spend.unpivot(
        ["travels", "value"], list(dimensions), *keys
    ).dropna()
    traveller_counts = user_spend.groupBy(*keys).agg(
        count_if("travels").alias("n_travellers")
    )
    return (
        describe(user_spend, keys)
        .join(traveller_counts, keys)
        .select(
            *keys,
            col("n_values").alias("n_users"),
            "n_travellers",
            col("sum_value").alias("total_spend"),
            col("mean_value").alias("mean_spend"),
            col("q2").alias("median_spend"),
        )
    )
