"""DuckDB reference queries for the final output of the booking streams."""

from cabinwise.plans.ingestion_sql import parsed_records_sql
from cabinwise.plans.views_sql import (
    DATED_FLIGHTS,
    UNIQUE_TRIPS,
    USER_FLIGHT_STATS,
    USER_HOTEL_STATS,
)

_FLIGHT_FIELDS = (
    """travel_code user_code origin destination flight_type price flight_hours distance
    agency travel_date""".split()
)
_LOADED_FIELDS = ", ".join(
    f"if(outcome = 'loaded', v{i}, NULL) AS {name}"
    for i, name in enumerate(_FLIGHT_FIELDS, 1)
)
FLIGHT_EXPORTS = (
    f"SELECT line_id, outcome, {_LOADED_FIELDS} FROM {parsed_records_sql('flights')}"
)

BOOKING_VOLUME = f"""
    SELECT grain, date_trunc(grain, travel_date)::DATE AS period_start, count(*) AS bookings,
           coalesce(sum(price), 0) AS revenue
    FROM (SELECT *, unnest(['day', 'month']) AS grain FROM {DATED_FLIGHTS})
    WHERE travel_date IS NOT NULL GROUP BY ALL"""

TRIPS_WITH_LEG_COUNTS = f"""
    SELECT * FROM ({UNIQUE_TRIPS})
    JOIN (SELECT travel_code, count(*) AS n_legs FROM flights GROUP BY ALL) USING (travel_code)"""

USER_SPEND = f"""
    SELECT user_code, coalesce(total_trips, 0) AS total_trips,
           coalesce(total_flight_spend, 0) AS flight_spend,
           coalesce(total_hotel_spend, 0) AS hotel_spend,
           coalesce(total_hotel_nights, 0) AS hotel_nights,
           flight_spend + hotel_spend AS total_spend
    FROM ({USER_FLIGHT_STATS}) FULL JOIN ({USER_HOTEL_STATS}) USING (user_code)"""
