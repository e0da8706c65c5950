"""DuckDB reference queries for the deterministic `preparation` jobs."""

from cabinwise.domain import FEATURES, TEXT_FEATURES
from cabinwise.plans.views_sql import MODELING_TABLE, TRIP_FACTS

CATEGORY_CODES = f"""
    SELECT feature, coalesce(raw, 'nan') AS label,
           (row_number() OVER (PARTITION BY feature ORDER BY label) - 1)::INT AS label_code,
           count(*) AS n_trips
    FROM {TRIP_FACTS}
    UNPIVOT INCLUDE NULLS (raw FOR feature IN (flight_type, {', '.join(TEXT_FEATURES)}))
    WHERE usable GROUP BY feature, label"""

_LABEL_ENCODINGS = ", ".join(
    f"dense_rank() OVER (ORDER BY coalesce({name}, 'nan')) - 1 AS {name}"
    for name in TEXT_FEATURES
)
_ENCODED_CTE = f"""
    WITH coded AS MATERIALIZED (SELECT * REPLACE ({_LABEL_ENCODINGS}) FROM ({MODELING_TABLE}) WHERE usable)"""

SCALER_STATISTICS = _ENCODED_CTE + " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, {position} AS feature_position, count(*) AS n_trips,
           avg({name}) AS mean_value,
           if(min({name}) = max({name}), 1, stddev_pop({name})) AS scale_value,
           (min({name}) - mean_value) / scale_value AS z_min,
           (max({name}) - mean_value) / scale_value AS z_max
    FROM coded HAVING n_trips > 0""" for position, name in enumerate(FEATURES, start=1))

_Z_SCORES = ", ".join(
    f"""coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0), 0)
        AS z_{name}"""
    for name in FEATURES
)
FEATURE_MATRIX = f"""{_ENCODED_CTE}
    SELECT travel_code, flight_type, (dense_rank() OVER (ORDER BY flight_type) - 1)::INT AS label,
           {_Z_SCORES}
    FROM coded"""

DESCRIBE_FEATURES = f"WITH matrix AS MATERIALIZED ({FEATURE_MATRIX})" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature, count(z) AS n_values, avg(z) AS mean_value,
           stddev_samp(z) AS std_dev, min(z) AS min_value, quantile_cont(z, 0.25) AS q1,
           quantile_cont(z, 0.5) AS q2, quantile_cont(z, 0.75) AS q3, max(z) AS max_value
    FROM (SELECT z_{name} AS z FROM matrix)""" for name in FEATURES
)

CLASS_IMBALANCE = f"""
    SELECT flight_type, n_trips, n_trips - n_test AS n_train, n_test,
           max(n_train) OVER () - n_train AS n_to_add,
           max(n_train) OVER () / min(n_train) OVER () AS imbalance_ratio
    FROM (SELECT flight_type, count(*) AS n_trips, round(n_trips / 5)::BIGINT AS n_test
          FROM {TRIP_FACTS} WHERE usable GROUP BY flight_type)"""
