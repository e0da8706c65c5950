"""DuckDB SQL equivalents of the `distributions` jobs."""

from collections.abc import Sequence

from cabinwise.plans.views_sql import CLASS_ROWS, CLASSES, TRIP_FACTS


def samples_sql(source: str, measures: Sequence[str]) -> str:
    """Build SQL that unpivots `measures` into (measure, flight_type, v) rows with non-null `v`."""
    selects = (
        f"SELECT '{name}' AS measure, flight_type, {name}::DOUBLE AS v FROM {source}"
        for name in measures
    )
    return f"(SELECT * FROM ({' UNION ALL '.join(selects)}) WHERE v IS NOT NULL)"


def box_plot_sql(groups: str, samples: str, keys: str) -> str:
    return f"""
        SELECT {keys}, count(v) AS n_values, q1, q2, q3, lower_fence, upper_fence,
               min(v) FILTER (v >= lower_fence) AS whisker_low,
               max(v) FILTER (v <= upper_fence) AS whisker_high,
               count(*) FILTER (v < lower_fence OR v > upper_fence) AS n_outliers
        FROM (
            SELECT *, quantile_cont(v, 0.25) OVER box AS q1, quantile_cont(v, 0.5) OVER box AS q2,
                   quantile_cont(v, 0.75) OVER box AS q3, q1 - 1.5 * (q3 - q1) AS lower_fence,
                   q3 + 1.5 * (q3 - q1) AS upper_fence
            FROM {groups} LEFT JOIN {samples} USING ({keys}) WINDOW box AS (PARTITION BY {keys}))
        GROUP BY ALL"""


def _kde_sql(samples: str, keys: str, n_points: int, x_expr: str) -> str:
    return f"""(
        SELECT * REPLACE (CASE WHEN density < 1e-12 THEN 0 ELSE density END AS density)
        FROM (
            SELECT {keys}, point_no, x, n, lo, middle, hi,
                   sum(copies * exp(-pow((x - v) / h, 2) / 2) / (n * h * sqrt(2 * pi()))) AS density
            FROM (SELECT *, {x_expr} AS x FROM (
                SELECT {keys}, count(*) AS n, min(v) AS lo, median(v) AS middle, max(v) AS hi,
                       stddev_samp(v) * pow(n, -0.2) AS h, unnest(range({n_points}))::INT AS point_no
                FROM {samples} WHERE flight_type IN {CLASSES} GROUP BY {keys} HAVING lo < hi))
            JOIN (SELECT {keys}, v, count(*) AS copies FROM {samples} GROUP BY ALL) USING ({keys})
            GROUP BY ALL))"""


def _histograms_sql(samples: str, key: str, bins: int, count_col: str) -> str:
    return f"""
        SELECT b.{key}, bin_no, lo + bin_no * width AS bin_low, bin_low + width AS bin_high,
               count(v) AS {count_col}
        FROM (SELECT {key}, if(min(v) = max(v), 0.5, 0) AS pad, min(v) - pad AS lo,
                     (max(v) + pad - lo) / {bins} AS width, unnest(range({bins}))::INT AS bin_no
              FROM {samples} GROUP BY {key}) b
        LEFT JOIN {samples} s
          ON s.{key} = b.{key} AND least({bins} - 1, floor((v - lo) / width)) = bin_no
        GROUP BY b.{key}, bin_no, lo, width"""


_BOX_PLOTS = box_plot_sql(
    f"(SELECT unnest(['age', 'price']) AS measure, flight_type FROM {CLASS_ROWS})",
    samples_sql(TRIP_FACTS, ["age", "price"]),
    "measure, flight_type",
)
BOXPLOTS_BY_CLASS = f"SELECT * EXCLUDE (lower_fence, upper_fence) FROM ({_BOX_PLOTS})"

_DENSITY_CURVES = _kde_sql(
    samples_sql(TRIP_FACTS, ["age", "distance"]),
    "measure, flight_type",
    1000,
    "lo - (hi - lo) / 2 + point_no * 2 * (hi - lo) / 999",
)
DENSITIES_BY_CLASS = f"""
    SELECT measure, flight_type, point_no, x, density, n AS n_values FROM {_DENSITY_CURVES}"""

_CLASS_PRICES = samples_sql(f"flights WHERE flight_type IN {CLASSES}", ["price"])
VIOLIN_PRICE_BY_CLASS = f"""
    SELECT flight_type, point_no, x, density, lo AS min_price, middle AS median_price,
           hi AS max_price
    FROM {_kde_sql(_CLASS_PRICES, 'flight_type', 100, 'lo + point_no * (hi - lo) / 99')}"""

PRICE_HISTOGRAM_BY_CLASS = _histograms_sql(_CLASS_PRICES, "flight_type", 30, "n_legs")

PRICE_LOG_HISTOGRAMS = _histograms_sql(
    samples_sql(TRIP_FACTS, ["price", "price_log"]), "measure", 40, "n_trips"
)

DISTANCE_PRICE_GRID = f"""
    SELECT flight_type, floor(distance / 50)::BIGINT AS distance_cell,
           floor(price / 50)::BIGINT AS price_cell, count(*) AS n_legs
    FROM flights WHERE flight_type IN {CLASSES} AND distance IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL"""

HOTEL_COST_GRID = """
    SELECT nights, floor(total / 50)::BIGINT AS total_cell, count(*) AS n_stays
    FROM hotels WHERE nights IS NOT NULL AND total IS NOT NULL GROUP BY ALL"""

HOTEL_COST_TREND = """
    SELECT point_no, lo + point_no * (hi - lo) / 99 AS nights_at,
           intercept + slope * nights_at AS fitted_total, slope, intercept, n_stays
    FROM (SELECT regr_slope(total, nights) AS slope, regr_intercept(total, nights) AS intercept,
                 count(*) AS n_stays, min(nights)::DOUBLE AS lo, max(nights)::DOUBLE AS hi,
                 unnest(range(100))::INT AS point_no
          FROM hotels WHERE nights IS NOT NULL AND total IS NOT NULL)
    WHERE lo < hi"""
