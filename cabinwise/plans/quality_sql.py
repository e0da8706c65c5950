"""DuckDB reference queries for the `quality` jobs."""

from cabinwise.plans.distributions_sql import box_plot_sql, samples_sql
from cabinwise.plans.views_sql import CLASSES, TRIP_FACTS, parse_date_sql
from cabinwise.sources.tables import BOOKING_TABLES, SCHEMAS

# One (table, position, column name, data type) tuple per column.
_COLUMNS = [
    (table, position, *field.split())
    for table in BOOKING_TABLES
    for position, field in enumerate(SCHEMAS[table].split(","), start=1)
]
_union_all = " UNION ALL ".join

_COLUMN_COUNTS = _union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS column_position,
               '{data_type}' AS data_type, count(*) AS n_rows, count({name}) AS non_null FROM {table}"""
    for table, position, name, data_type in _COLUMNS
)
PROFILE_COLUMNS = f"""
    SELECT * EXCLUDE (non_null), (count(*) OVER whole)::INT AS n_columns, non_null,
           n_rows - non_null AS missing, 100 * missing / nullif(n_rows, 0) AS missing_pct,
           (sum(missing) OVER whole)::BIGINT AS table_missing
    FROM ({_COLUMN_COUNTS}) WINDOW whole AS (PARTITION BY table_name)"""

DESCRIBE_NUMERIC = _union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(v) AS n_values,
               avg(v) AS mean_value, stddev_samp(v) AS std_dev, min(v) AS min_value,
               quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2,
               quantile_cont(v, 0.75) AS q3, max(v) AS max_value
        FROM (SELECT {name}::DOUBLE AS v FROM {table})"""
    for table, _, name, data_type in _COLUMNS
    if data_type in ("int", "double")
)

DESCRIBE_TEXT = _union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name,
               coalesce(sum(n), 0)::BIGINT AS n_values, count(*) AS n_distinct,
               first(v ORDER BY n DESC, v) AS top_value, max(n) AS top_count
        FROM (SELECT {name} AS v, count(*) AS n FROM {table} WHERE v IS NOT NULL GROUP BY v)"""
    for table, _, name, data_type in _COLUMNS
    if data_type == "string"
)

DUPLICATE_ROW_COUNTS = _union_all(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS n_rows,
               count(*) AS distinct_rows,
               (SELECT count(*) FROM {table}) - count(*) AS duplicate_rows
        FROM (SELECT DISTINCT COLUMNS(lambda name: name <> 'line_no') FROM {table})"""
    for table in BOOKING_TABLES
)

DISTINCT_VALUE_PROFILE = _union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(v) AS n_distinct,
               count(v) < count(*) AS has_null,
               CASE WHEN count(v) <= 15 AND '{data_type}' <> 'double' THEN
                   coalesce(list_sort(list(v::VARCHAR) FILTER (v IS NOT NULL)), [])
               END AS value_list
        FROM (SELECT DISTINCT {name} AS v FROM {table})"""
    for table, _, name, data_type in _COLUMNS
    if name != "line_no"
)

PREVIEW_FLIGHTS = """
    SELECT (row_number() OVER (ORDER BY line_no))::INT AS row_no, * FROM flights
    QUALIFY row_no <= 5"""

_MEASURES = ["price", "distance", "flight_hours", "age", "hotel_days", "hotel_total"]
OUTLIER_REPORT = box_plot_sql(
    f"(SELECT unnest({_MEASURES}) AS measure)",
    samples_sql(TRIP_FACTS, _MEASURES),
    "measure",
)

_LEG_COUNTS = """(
    SELECT count(*) AS n FROM flights WHERE travel_code IS NOT NULL GROUP BY travel_code)"""
BOOKING_INTEGRITY_REPORT = _union_all(
    f"""SELECT '{check_name}' AS check_name, count(*) AS n_checked,
               count(*) FILTER (({condition}) IS NOT TRUE) AS n_failed FROM {relation}"""
    for check_name, relation, condition in (
        ("leg_without_trip", "flights", "travel_code IS NOT NULL"),
        ("leg_unknown_user", "flights", "user_code IN (SELECT user_code FROM users)"),
        ("leg_bad_date", "flights", f"{parse_date_sql('flight_date')} IS NOT NULL"),
        ("leg_unknown_class", "flights", f"flight_type IN {CLASSES}"),
        ("trip_not_two_legs", _LEG_COUNTS, "n = 2"),
        ("stay_unknown_user", "hotels", "user_code IN (SELECT user_code FROM users)"),
        (
            "stay_unknown_trip",
            "hotels",
            "travel_code IN (SELECT travel_code FROM flights)",
        ),
        ("stay_bad_date", "hotels", f"{parse_date_sql('checkin_date')} IS NOT NULL"),
        ("user_bad_age", "users", "age BETWEEN 21 AND 65"),
        ("user_unknown_gender", "users", "gender IN ('male', 'female', 'none')"),
    )
)
