"""DuckDB reference queries for the `inference` jobs."""

from collections.abc import Iterable
from itertools import combinations, product

from cabinwise.plans.views_sql import CLASSES, TRIP_FACTS

_MEASURES = ["price", "flight_hours", "distance", "age", "price_per_km", "speed_kmh"]


def _correlations_sql(pairs: Iterable[tuple[str, str]], condition: str) -> str:
    pair_queries = (
        f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n_trips,
                   CASE WHEN min({a}) < max({a}) AND min({b}) < max({b})
                        THEN corr({a}, {b}) END AS correlation
            FROM trips WHERE {a} IS NOT NULL AND {b} IS NOT NULL""" for a, b in pairs
    )
    trips_query = f"SELECT * FROM {TRIP_FACTS} WHERE {condition}"
    return (
        f"WITH trips AS MATERIALIZED ({trips_query}) {' UNION ALL '.join(pair_queries)}"
    )


def _significance_sql(test_query: str) -> str:
    return f"""
        SELECT * EXCLUDE (p), CASE WHEN p < 1e-12 THEN 0 ELSE p END AS p_value,
               p < 0.05 AS reject_null
        FROM ({test_query})"""


def _t_test_sql(condition_a: str, condition_b: str) -> str:
    """Build a one-sided Student's t-test query.

    The tail probability is an integral of a power of cosine, approximated with Simpson's rule.
    """
    return _significance_sql(f"""
        SELECT n_a, n_b, mean_a, mean_b, t_statistic, dof,
               exp(lgamma((dof + 1) / 2) - lgamma(dof / 2)) / sqrt(pi()) * step / 3 * list_sum(
                   list_transform(range(20001), lambda i:
                       pow(sin(i * step), dof - 1) * if(i % 20000 = 0, 1, 2 + 2 * (i % 2)))) AS p
        FROM (
            SELECT *, CASE WHEN squares > 0 THEN n_a + n_b - 2 END AS dof,
                   (mean_a - mean_b) / sqrt(squares / dof * (1 / n_a + 1 / n_b)) AS t_statistic,
                   (pi() / 2 - atan(t_statistic / sqrt(dof))) / 20000 AS step
            FROM (SELECT count(a) AS n_a, count(b) AS n_b, avg(a) AS mean_a, avg(b) AS mean_b,
                         n_a * var_pop(a) + n_b * var_pop(b) AS squares
                  FROM (SELECT if({condition_a}, price, NULL) AS a, if({condition_b}, price, NULL) AS b
                        FROM {TRIP_FACTS})))""")


CORRELATION_LISTWISE = _correlations_sql(
    combinations(reversed(_MEASURES), 2),
    " AND ".join(f"{name} IS NOT NULL" for name in _MEASURES),
)

CORRELATION_PAIRWISE = _correlations_sql(
    product([*_MEASURES, "hotel_days", "hotel_total"], repeat=2), "true"
)

TTEST_CLASS_PRICE = _t_test_sql(
    "flight_type = 'firstClass'", "flight_type = 'economic'"
)

TTEST_HOTEL_PRICE = _t_test_sql("hotel_days > 0", "hotel_days <= 0")

# With two between-group degrees of freedom, the F-distribution tail probability has a closed form.
ANOVA_DISTANCE_BY_CLASS = _significance_sql(
    f"""
    SELECT n_trips, mean_economic, mean_premium, mean_first_class,
           (between_squares / 2) / (within_squares / dof) AS f_statistic,
           CASE WHEN dof IS NOT NULL THEN 2 END AS dof_between, dof AS dof_within,
           pow(1 + 2 * f_statistic / dof, -dof / 2) AS p
    FROM (
        SELECT count(*) AS n_trips,
               avg(distance) FILTER (flight_type = 'economic') AS mean_economic,
               avg(distance) FILTER (flight_type = 'premium') AS mean_premium,
               avg(distance) FILTER (flight_type = 'firstClass') AS mean_first_class,
               sum(pow(own - overall, 2)) AS between_squares,
               sum(pow(distance - own, 2)) AS within_squares,
               if(count(DISTINCT flight_type) = 3 AND within_squares > 0, n_trips - 3, NULL) AS dof
        FROM (SELECT *, avg(distance) OVER (PARTITION BY flight_type) AS own,
                     avg(distance) OVER () AS overall
              FROM {TRIP_FACTS} WHERE flight_type IN {CLASSES} AND distance IS NOT NULL))"""
)
