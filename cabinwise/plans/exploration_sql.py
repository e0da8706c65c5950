"""DuckDB reference queries for the `exploration` and `report` jobs."""

from cabinwise.plans.views_sql import (
    CLASS_ROWS,
    CLASSES,
    DATED_FLIGHTS,
    TRIPS_WITH_USERS,
    UNIQUE_TRIPS,
    USER_PROFILE,
)

_CLASS_COUNT_COLUMNS = """
    count(*) FILTER (flight_type = 'economic') AS economic_trips,
    count(*) FILTER (flight_type = 'premium') AS premium_trips,
    count(*) FILTER (flight_type = 'firstClass') AS first_class_trips"""

FLIGHT_CLASS_SHARE = """
    SELECT flight_type, count(*) AS n_legs, 100 * n_legs / sum(n_legs) OVER () AS share_pct,
           (row_number() OVER (ORDER BY n_legs DESC, flight_type))::INT AS count_rank
    FROM flights WHERE flight_type IS NOT NULL GROUP BY flight_type"""

AGENCY_CLASS_PRICES = """
    SELECT agency, count(*) AS n_legs,
           avg(price) FILTER (flight_type = 'economic') AS economic_price,
           avg(price) FILTER (flight_type = 'premium') AS premium_price,
           avg(price) FILTER (flight_type = 'firstClass') AS first_class_price
    FROM flights WHERE agency IS NOT NULL GROUP BY agency"""

TOP_ROUTES = f"""
    SELECT origin || ' → ' || destination AS route, count(*) AS n_trips,
           (row_number() OVER (ORDER BY n_trips DESC, route))::INT AS route_rank
    FROM ({UNIQUE_TRIPS}) WHERE route IS NOT NULL GROUP BY route QUALIFY route_rank <= 15"""

TOP_HOTELS = """
    SELECT hotel_name, coalesce(sum(total), 0) AS revenue,
           (row_number() OVER (ORDER BY round(revenue * 100) DESC, hotel_name))::INT AS revenue_rank
    FROM hotels WHERE hotel_name IS NOT NULL GROUP BY hotel_name QUALIFY revenue_rank <= 10"""

COMPANY_CLASS_MIX = f"""
    SELECT company, {_CLASS_COUNT_COLUMNS}, count(*) AS n_trips, avg(price) AS mean_price,
           (row_number() OVER (ORDER BY mean_price DESC NULLS LAST, company))::INT AS price_rank
    FROM ({TRIPS_WITH_USERS}) WHERE company IS NOT NULL GROUP BY company"""

SEGMENT_CLASS_MIX = f"""
    SELECT dimension, segment, {_CLASS_COUNT_COLUMNS}
    FROM ({TRIPS_WITH_USERS}) UNPIVOT (segment FOR dimension IN (gender, agency))
    WHERE flight_type IN {CLASSES} GROUP BY dimension, segment"""

AGE_GROUP_CLASS_SUMMARY = f"""
    SELECT age_group, flight_type, group_order, count(travel_code) AS n_trips,
           avg(price) AS mean_price
    FROM (SELECT flight_type, unnest(['21-30', '31-40', '41-50', '51-65']) AS age_group,
                 unnest([0, 1, 2, 3]) AS group_order FROM {CLASS_ROWS})
    LEFT JOIN ({TRIPS_WITH_USERS}) USING (age_group, flight_type) GROUP BY ALL"""

CLASS_TRIP_SUMMARY = f"""
    SELECT flight_type, class_order, count(travel_code) AS n_trips,
           100 * n_trips / nullif(sum(n_trips) OVER (), 0) AS share_pct, avg(price) AS mean_price,
           avg(distance) AS mean_distance
    FROM (VALUES ('economic', 1), ('premium', 2), ('firstClass', 3)) c(flight_type, class_order)
    LEFT JOIN ({UNIQUE_TRIPS}) USING (flight_type) GROUP BY flight_type, class_order"""

MONTHLY_BOOKINGS_REVENUE = f"""
    SELECT date_trunc('month', travel_date)::DATE AS month_start,
           year(travel_date)::INT AS travel_year, month(travel_date)::INT AS travel_month,
           strftime(travel_date, '%Y-%m') AS month_label, count(*) AS bookings,
           coalesce(sum(price), 0) AS revenue
    FROM {DATED_FLIGHTS} WHERE travel_date IS NOT NULL GROUP BY ALL"""

SPEND_BY_SEGMENT = f"""
    SELECT dimension, segment, count(*) AS n_users, count(total_trips) AS n_travellers,
           sum(spend) AS total_spend, avg(spend) AS mean_spend, median(spend) AS median_spend
    FROM (SELECT *, total_spend AS spend FROM ({USER_PROFILE}))
    UNPIVOT (segment FOR dimension IN (company, gender, age_group)) GROUP BY dimension, segment"""

EXPLORATION_HEADLINES = " UNION ALL ".join(
    f"SELECT '{section}' AS section, {label_col} AS label, {value_col}::DOUBLE AS figure FROM ({query})"
    for section, label_col, value_col, query in (
        ("class_legs", "flight_type", "n_legs", FLIGHT_CLASS_SHARE),
        ("agency_legs", "agency", "n_legs", AGENCY_CLASS_PRICES),
        ("month_legs", "month_label", "bookings", MONTHLY_BOOKINGS_REVENUE),
        ("month_revenue", "month_label", "revenue", MONTHLY_BOOKINGS_REVENUE),
        ("route_trips", "route", "n_trips", TOP_ROUTES),
        ("company_mean_price", "company", "mean_price", COMPANY_CLASS_MIX),
        ("hotel_revenue", "hotel_name", "revenue", TOP_HOTELS),
    )
)

ROUTE_HOTEL_PACKAGES = f"""
    WITH stays AS (
        SELECT origin, destination, travel_code, hotel_name, nights, total
        FROM ({UNIQUE_TRIPS}) LEFT JOIN hotels USING (travel_code)
        WHERE origin IS NOT NULL AND destination IS NOT NULL)
    SELECT * FROM (
        SELECT origin, destination, count(*) AS n_trips,
               count(*) FILTER (nights > 0) AS hotel_trips, hotel_trips / n_trips AS attach_rate,
               coalesce(sum(total), 0) AS hotel_revenue
        FROM (SELECT origin, destination, travel_code, sum(nights) AS nights, sum(total) AS total
              FROM stays GROUP BY ALL)
        GROUP BY origin, destination)
    LEFT JOIN (
        SELECT origin, destination, hotel_name AS partner_hotel,
               coalesce(sum(total), 0) AS partner_revenue
        FROM stays WHERE hotel_name IS NOT NULL GROUP BY origin, destination, hotel_name
        QUALIFY row_number() OVER (
            PARTITION BY origin, destination
            ORDER BY round(partner_revenue * 100) DESC, hotel_name) = 1
    ) USING (origin, destination)"""
