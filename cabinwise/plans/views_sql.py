"""DuckDB SQL equivalents of the `views` jobs, and SQL fragments shared with other queries."""

CLASSES = "('economic', 'premium', 'firstClass')"
CLASS_ROWS = "(SELECT unnest(['economic', 'premium', 'firstClass']) AS flight_type)"
AGE_GROUP_LABEL = """
    CASE WHEN age BETWEEN 21 AND 30 THEN '21-30' WHEN age BETWEEN 31 AND 40 THEN '31-40'
         WHEN age BETWEEN 41 AND 50 THEN '41-50' WHEN age BETWEEN 51 AND 65 THEN '51-65' END"""
AGE_GROUP_INDEX = (
    "CASE WHEN age BETWEEN 21 AND 65 THEN least((age::INT - 21) // 10, 3) END"
)


def parse_date_sql(text_expr: str) -> str:
    return f"""
        CASE WHEN regexp_full_match({text_expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
              AND right({text_expr}, 4) <> '0000'
             THEN try_strptime({text_expr}, '%m/%d/%Y')::DATE END"""


def log1p_sql(expr: str) -> str:
    return f"CASE WHEN {expr} > -1 THEN ln(1 + {expr}) END"


DATED_FLIGHTS = (
    f"(SELECT *, {parse_date_sql('flight_date')} AS travel_date FROM flights)"
)

PARSE_FLIGHT_DATES = f"""
    SELECT line_no,
           CASE WHEN flight_date IS NULL THEN 'missing' WHEN travel_date IS NULL THEN 'unreadable'
                ELSE 'ok' END AS date_state,
           travel_date, year(travel_date)::INT AS travel_year,
           month(travel_date)::INT AS travel_month, strftime(travel_date, '%b') AS month_name,
           date_trunc('month', travel_date)::DATE AS month_start,
           strftime(travel_date, '%Y-%m') AS month_label
    FROM {DATED_FLIGHTS}"""

UNIQUE_TRIPS = """
    SELECT travel_code, * EXCLUDE (travel_code) FROM flights
    WHERE line_no IN (
        SELECT min(line_no) FROM flights WHERE travel_code IS NOT NULL GROUP BY travel_code)"""

TRIPS_WITH_USERS = f"""
    SELECT travel_code, user_code, origin, destination, flight_type, price, flight_hours, distance,
           agency, company, user_name, gender, age, price / nullif(distance, 0) AS price_per_km,
           distance / nullif(flight_hours, 0) AS speed_kmh, {AGE_GROUP_LABEL} AS age_group
    FROM ({UNIQUE_TRIPS}) LEFT JOIN users USING (user_code)"""

HOTELS_WITH_USERS = f"""
    SELECT travel_code, user_code, hotel_name, place, nights, price, total,
           {parse_date_sql('checkin_date')} AS checkin_day, company, user_name, gender, age
    FROM hotels LEFT JOIN users USING (user_code)"""

FULL_TRIP_VIEW = f"""
    SELECT travel_code, t.user_code, origin, destination, flight_type, agency,
           t.price AS price_flight, user_name, company, gender, age, hotel_name, place, nights,
           h.price AS price_hotel, total, (hotel_name IS NOT NULL)::INT AS hotel_booked
    FROM ({TRIPS_WITH_USERS}) t LEFT JOIN hotels h USING (travel_code)"""


def _mode_sql(column: str) -> str:
    return f"""(
        SELECT user_code, {column} AS favorite_{column} FROM flights WHERE {column} IS NOT NULL
        GROUP BY user_code, {column}
        QUALIFY row_number() OVER (PARTITION BY user_code ORDER BY count(*) DESC, {column}) = 1)"""


USER_FLIGHT_STATS = f"""
    SELECT * FROM (
        SELECT user_code, count(DISTINCT travel_code) AS total_trips,
               coalesce(sum(price), 0) AS total_flight_spend, avg(price) AS avg_flight_price
        FROM flights WHERE user_code IS NOT NULL GROUP BY user_code)
    LEFT JOIN {_mode_sql('agency')} USING (user_code)
    LEFT JOIN {_mode_sql('flight_type')} USING (user_code)"""

USER_HOTEL_STATS = """
    SELECT user_code, coalesce(sum(total), 0) AS total_hotel_spend,
           coalesce(sum(nights), 0)::BIGINT AS total_hotel_nights,
           count(DISTINCT travel_code) AS hotels_booked
    FROM hotels WHERE user_code IS NOT NULL GROUP BY user_code"""

USER_PROFILE = f"""
    SELECT u.*, {AGE_GROUP_LABEL} AS age_group, f.* EXCLUDE (user_code), h.* EXCLUDE (user_code),
           coalesce(total_flight_spend, 0) + coalesce(total_hotel_spend, 0) AS total_spend
    FROM users u
    LEFT JOIN ({USER_FLIGHT_STATS}) f ON f.user_code = u.user_code
    LEFT JOIN ({USER_HOTEL_STATS}) h ON h.user_code = f.user_code"""

IMPUTE_AGE_GROUP_MEDIAN = f"""
    SELECT travel_code, age, coalesce(known, median(known) OVER ()) AS age_group,
           known IS NULL AS imputed
    FROM (SELECT *, ({AGE_GROUP_INDEX})::DOUBLE AS known FROM ({TRIPS_WITH_USERS}))"""

TRIP_FACTS = f"""(
    SELECT *, (hotel_days > 0)::INT AS hotel_booked,
           coalesce(flight_type IN {CLASSES} AND travel_month IS NOT NULL AND distance IS NOT NULL
                    AND flight_hours IS NOT NULL AND age IS NOT NULL AND price > -1
                    AND hotel_total > -1, false) AS usable
    FROM (
        SELECT t.*, age, gender, company, coalesce({AGE_GROUP_INDEX}, 1) AS age_group,
               year({parse_date_sql('flight_date')})::INT AS travel_year,
               month({parse_date_sql('flight_date')})::INT AS travel_month,
               price / nullif(distance, 0) AS price_per_km,
               distance / nullif(flight_hours, 0) AS speed_kmh, {log1p_sql('price')} AS price_log,
               coalesce(nights, 0)::BIGINT AS hotel_days, coalesce(total, 0) AS hotel_total
        FROM ({UNIQUE_TRIPS}) t
        LEFT JOIN users USING (user_code)
        LEFT JOIN (SELECT travel_code, sum(nights) AS nights, sum(total) AS total
                   FROM hotels GROUP BY travel_code) USING (travel_code)))"""

MODELING_TABLE = f"""
    SELECT travel_code, user_code, flight_type, price, distance, flight_hours, agency, origin,
           destination, age, gender, company, travel_year, travel_month, hotel_days,
           capped AS hotel_total, hotel_booked, price_per_km, speed_kmh, age_group, price_log,
           {log1p_sql('capped')} AS hotel_total_log, usable
    FROM (
        SELECT *, least(greatest(hotel_total, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1)) AS capped
        FROM (SELECT *, quantile_cont(hotel_total, 0.25) OVER () AS q1,
                     quantile_cont(hotel_total, 0.75) OVER () AS q3
              FROM {TRIP_FACTS}))"""
