"""Integrity checks on the booking data the analyses rely on. A null rule result is a failure."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from cabinwise.domain import GENDERS
from cabinwise.functions.dates import parse_booking_date
from cabinwise.functions.measures import age_group_number, is_cabin_class, sum_or_zero

LEGS_PER_TRIP = 2


def _count_key_occurrences(*keys: str, **tables: DataFrame) -> DataFrame:
    """Count the rows per key in each table.

    A single aggregation over the union avoids joining the tables, and partial aggregation reduces
    a hot key to one row per task before the shuffle.
    """
    tagged_dfs = (
        df.select(*keys, lit(name).alias("table")) for name, df in tables.items()
    )
    counts = (count_if(col("table") == name).alias(name) for name in tables)
    return reduce(DataFrame.union, tagged_dfs).groupBy(*keys).agg(*counts)


def _evaluate_rules(key_counts: DataFrame, **rules: tuple[Column, Column]) -> DataFrame:
    """Return one row per rule with the number of checked and failed cases.

    Each rule is a pair: the number of cases an input row represents and the condition to check.
    """
    outcomes = [
        struct(
            lit(name).alias("check_name"),
            sum_or_zero(n_cases).alias("n_checked"),
            sum_or_zero(when(condition, 0).otherwise(n_cases)).alias("n_failed"),
        )
        for name, (n_cases, condition) in rules.items()
    ]
    return key_counts.agg(array(*outcomes).alias("outcomes")).select(inline("outcomes"))


def run_integrity_checks(
    users: DataFrame, flights: DataFrame, hotels: DataFrame
) -> DataFrame:
    """Run all integrity checks and return the number of checked and failed cases for each."""
    n_legs = col("legs")
    n_stays = col("stays")
    n_users = col("listed")
    has_travel_code = col("travel_code").isNotNull()
    is_trip = has_travel_code & (n_legs > 0)
    checks = [
        _evaluate_rules(
            _count_key_occurrences("travel_code", legs=flights, stays=hotels),
            leg_without_trip=(n_legs, has_travel_code),
            trip_not_two_legs=(is_trip.cast("int"), n_legs == LEGS_PER_TRIP),
            stay_unknown_trip=(n_stays, is_trip),
        ),
        _evaluate_rules(
            _count_key_occurrences(
                "user_code", legs=flights, stays=hotels, listed=users
            ),
            leg_unknown_user=(n_legs, n_users > 0),
            stay_unknown_user=(n_stays, n_users > 0),
        ),
        _evaluate_rules(
            _count_key_occurrences("flight_date", "flight_type", legs=flights),
            leg_bad_date=(n_legs, parse_booking_date("flight_date").isNotNull()),
            leg_unknown_class=(n_legs, is_cabin_class()),
        ),
        _evaluate_rules(
            _count_key_occurrences("checkin_date", stays=hotels),
            stay_bad_date=(n_stays, parse_booking_date("checkin_date").isNotNull()),
        ),
        _evaluate_rules(
            _count_key_occurrences("age", "gender", listed=users),
            user_bad_age=(n_users, age_group_number().isNotNull()),
            user_unknown_gender=(n_users, col("gender").isin(*GENDERS)),
        ),
    ]
    return reduce(DataFrame.unionByName, checks)
