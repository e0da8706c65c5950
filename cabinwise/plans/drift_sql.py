"""DuckDB SQL equivalents of the `drift` jobs."""

from cabinwise.plans.views_sql import DATED_FLIGHTS, TRIP_FACTS


def _ks_tests_sql(samples: str, keys: str) -> str:
    """Build SQL for per-group KS tests over values `v` flagged as `in_ref` or `in_cmp`."""
    return f"""
        SELECT {keys}, n_ref, n_cmp, ks_statistic, CASE WHEN p < 1e-12 THEN 0 ELSE p END AS p_value,
               p < 0.05 AS drift
        FROM (
            SELECT *, if(z < 0.01, 1, 2 * list_sum(list_transform(range(1, 1000), lambda j:
                       pow(-1, j - 1) * exp(-2 * j * j * z * z)))) AS p
            FROM (
                SELECT {keys}, sum(in_ref)::BIGINT AS n_ref, sum(in_cmp)::BIGINT AS n_cmp,
                       max(abs(gap)) AS ks_statistic,
                       ks_statistic * sqrt(n_ref * n_cmp / nullif(n_ref + n_cmp, 0)) AS z
                FROM (SELECT *, sum(in_ref) OVER upto / nullif(sum(in_ref) OVER whole, 0)
                              - sum(in_cmp) OVER upto / nullif(sum(in_cmp) OVER whole, 0) AS gap
                      FROM ({samples})
                      WINDOW whole AS (PARTITION BY {keys}),
                             upto AS (PARTITION BY {keys} ORDER BY v))
                GROUP BY {keys}))"""


CLASS_SHARE_BY_YEAR = f"""
    WITH legs AS (
        SELECT year(travel_date)::INT AS travel_year, flight_type, line_no FROM {DATED_FLIGHTS}
        WHERE travel_date IS NOT NULL AND flight_type IS NOT NULL)
    SELECT travel_year, flight_type, count(line_no) AS n_legs,
           n_legs / sum(n_legs) OVER (PARTITION BY travel_year) AS share
    FROM (SELECT flight_type, unnest((SELECT list(DISTINCT travel_year) FROM legs)) AS travel_year
          FROM (SELECT DISTINCT flight_type FROM legs))
    LEFT JOIN legs USING (travel_year, flight_type) GROUP BY travel_year, flight_type"""

_PRICES = f"""(
    SELECT year(travel_date)::INT AS own, price AS v FROM {DATED_FLIGHTS}
    WHERE travel_date IS NOT NULL AND price IS NOT NULL)"""

PRICE_DRIFT_YEAR_PAIRS = _ks_tests_sql(
    f"""SELECT least(own, other) AS ref_year, greatest(own, other) AS cmp_year, v,
               (own < other)::INT AS in_ref, (own > other)::INT AS in_cmp
        FROM (SELECT *, unnest((SELECT list(DISTINCT own) FROM {_PRICES})) AS other FROM {_PRICES})
        WHERE own <> other""",
    "ref_year, cmp_year",
)

FIRST_TO_LAST_YEAR_DRIFT = f"""
    SELECT * FROM ({PRICE_DRIFT_YEAR_PAIRS})
    QUALIFY ref_year = min(ref_year) OVER () AND cmp_year = max(cmp_year) OVER ()"""

_REQUEST_TRIPS = "(SELECT unnest(trips, max_depth := 2) FROM (SELECT DISTINCT * FROM batch_requests))"
REQUEST_DRIFT = _ks_tests_sql(
    " UNION ALL ".join(
        f"""SELECT '{name}' AS feature, NULL::DOUBLE AS v, 0 AS in_ref, 0 AS in_cmp
            UNION ALL SELECT '{name}', {name}, 1, 0 FROM {TRIP_FACTS} WHERE {name} IS NOT NULL
            UNION ALL SELECT '{name}', {name}, 0, 1 FROM {_REQUEST_TRIPS} WHERE {name} IS NOT NULL"""
        for name in ("price", "distance", "flight_hours", "age")
    ),
    "feature",
)
