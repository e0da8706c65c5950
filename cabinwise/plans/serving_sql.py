"""DuckDB SQL equivalents of the `serving` jobs when run with the model bundles."""

from cabinwise.domain import FEATURES, TEXT_FEATURES
from cabinwise.plans.views_sql import AGE_GROUP_INDEX, TRIP_FACTS, log1p_sql

# Validation rules for the numeric request fields.
_NUMBER_RULES = {
    "price": "isfinite(price)",
    "distance": "isfinite(distance)",
    "flight_hours": "isfinite(flight_hours)",
    "hotel_total": "isfinite(hotel_total)",
    "age": "age % 1 = 0 AND age BETWEEN 18 AND 100",
    "travel_month": "travel_month % 1 = 0 AND travel_month BETWEEN 1 AND 12",
    "hotel_days": "hotel_days % 1 = 0",
    "hotel_booked": "hotel_booked % 1 = 0",
}
_RULES = _NUMBER_RULES | {name: f"{name} IS NOT NULL" for name in TEXT_FEATURES}
_LATEST_BUNDLE_ID = "(SELECT max(bundle_id) FROM model_bundles)"


def _payload_field_sql(name: str) -> str:
    type_expr = f"json_type(body, '$.{name}')"
    text_expr = f"(body ->> '$.{name}')"
    if name in TEXT_FEATURES:
        return f"if({type_expr} = 'VARCHAR', {text_expr}, NULL) AS {name}"
    return f"""
        CASE WHEN {type_expr} IS NULL AND '{name}' LIKE 'hotel%' THEN 0
             WHEN {type_expr} IN ('DOUBLE', 'BIGINT', 'UBIGINT')
               OR regexp_full_match({text_expr}, '-?[0-9]+([.][0-9]+)?')
             THEN {text_expr}::DOUBLE END AS {name}"""


def _z_score_sql(name: str) -> str:
    feature_params = f"features[{FEATURES.index(name) + 1}]"
    if name in TEXT_FEATURES:
        value = f"coalesce(list_position({feature_params}.labels, {name}) - 1, 0)"
    elif name.endswith("_log"):
        value = log1p_sql(name.removesuffix("_log"))
    else:
        value = f"coalesce({AGE_GROUP_INDEX}, 1)" if name == "age_group" else name
    return f"({value} - {feature_params}.mean) / {feature_params}.scale"


def scored_trips_sql(trips_query: str) -> str:
    """Build SQL that scores each trip with the bundle given by its `bundle_id`.

    Adds standardized features `z`, class probabilities `p` and the predicted class `best`.
    """
    return f"""(
        SELECT *, classes[list_position(s, list_max(s))] AS best,
               list_transform(s, lambda own: round(
                   1 / list_sum(list_transform(s, lambda other: exp(other - own))), 4)) AS p
        FROM (
            SELECT *, list_transform(intercepts, lambda intercept, k: intercept + list_sum(
                       list_transform(features, lambda f, i: f.weights[k] * z[i]))) AS s
            FROM (SELECT *, [{', '.join(map(_z_score_sql, FEATURES))}] AS z
                  FROM ({trips_query}) LEFT JOIN model_bundles USING (bundle_id))))"""


_INVALID_FIELD_EXPRS = ", ".join(
    f"if({rule}, NULL, '{name}')" for name, rule in sorted(_RULES.items())
)
VALIDATED_REQUESTS = f"""(
    SELECT *, if(json_type(body) = 'OBJECT', concat_ws(',', {_INVALID_FIELD_EXPRS}), 'payload') AS bad_fields,
           bad_fields = '' AS accepted
    FROM (SELECT *, {', '.join(map(_payload_field_sql, _RULES))}
          FROM (SELECT DISTINCT *, try_cast(payload AS JSON) AS body FROM trip_requests)))"""

VALIDATE_TRIP_REQUESTS = (
    f"SELECT request_id, accepted, bad_fields FROM {VALIDATED_REQUESTS}"
)

_HAS_REQUIRED_FIELDS = " AND ".join(
    f"t.{name} IS NOT NULL" for name in _RULES if "hotel" not in name
)
_VALIDATED_BATCHES = f"""(
    SELECT batch_id, len(trips)::INT AS n_trips,
           coalesce(len(list_filter(faulty, lambda f: f)), 0)::INT AS n_invalid,
           list_position(faulty, true) - 1 AS first_invalid,
           trips IS NOT NULL AND n_invalid = 0 AS accepted, trips
    FROM (SELECT DISTINCT *, list_transform(trips, lambda t: ({_HAS_REQUIRED_FIELDS}
              AND t.age BETWEEN 18 AND 100 AND t.travel_month BETWEEN 1 AND 12) IS NOT TRUE
          ) AS faulty
          FROM batch_requests))"""

VALIDATE_BATCH_REQUESTS = f"SELECT * EXCLUDE (trips) FROM {_VALIDATED_BATCHES}"

MODEL_INFO = f"""
    SELECT bundle_id, model_name, classes, len(features)::INT AS n_features,
           list_transform(features, lambda f: f.feature) AS feature_names
    FROM model_bundles WHERE bundle_id = {_LATEST_BUNDLE_ID}"""

_SCORED_REQUESTS = scored_trips_sql(
    f"SELECT *, {_LATEST_BUNDLE_ID} AS bundle_id FROM {VALIDATED_REQUESTS}"
)
_UNSEEN_LABEL_COUNT = " + ".join(
    f"(NOT list_contains(features[{FEATURES.index(name) + 1}].labels, {name}))::INT"
    for name in TEXT_FEATURES
)
REQUEST_FEATURES = f"""
    SELECT request_id, bundle_id, {_UNSEEN_LABEL_COUNT} AS n_unseen,
           {', '.join(f'z[{index}] AS z_{name}' for index, name in enumerate(FEATURES, start=1))}
    FROM {_SCORED_REQUESTS} WHERE accepted AND price > -1 AND hotel_total > -1"""


def _prediction_columns_sql(error_label: str, error_confidence: str) -> str:
    return f"""
        CASE WHEN NOT accepted THEN 'rejected' WHEN price <= -1 OR hotel_total <= -1 THEN 'error'
             ELSE 'scored' END AS outcome,
        CASE outcome WHEN 'scored' THEN best WHEN 'error' THEN {error_label} END AS predicted_class,
        CASE outcome WHEN 'scored' THEN list_max(p) WHEN 'error' THEN {error_confidence} END
            AS confidence,
        if(outcome = 'scored', p[1], NULL) AS p_economic,
        if(outcome = 'scored', p[2], NULL) AS p_first_class,
        if(outcome = 'scored', p[3], NULL) AS p_premium,
        CASE outcome WHEN 'scored' THEN model_name WHEN 'error' THEN {error_label} END
            AS model_used"""


ANSWER_TRIP_REQUESTS = f"SELECT request_id, {_prediction_columns_sql('NULL', 'NULL')} FROM {_SCORED_REQUESTS}"

_BATCH_TRIPS = f"""
    SELECT * REPLACE (coalesce(hotel_days, 0) AS hotel_days,
                      coalesce(hotel_total, 0) AS hotel_total,
                      coalesce(hotel_booked, 0) AS hotel_booked), {_LATEST_BUNDLE_ID} AS bundle_id
    FROM (SELECT batch_id, accepted, unnest(range(n_trips))::INT AS trip_index,
                 unnest(trips, max_depth := 2) FROM {_VALIDATED_BATCHES})"""
SCORE_BATCH_REQUESTS = f"""
    SELECT batch_id, trip_index, {_prediction_columns_sql("'error'", '0')} FROM {scored_trips_sql(_BATCH_TRIPS)}"""

SCORE_BOOKED_TRIPS = f"""
    SELECT travel_code, flight_type, best AS predicted_class, list_max(p) AS confidence,
           best = flight_type AS is_hit
    FROM {scored_trips_sql(f'SELECT *, {_LATEST_BUNDLE_ID} AS bundle_id FROM {TRIP_FACTS} WHERE usable')}"""

_BACKTEST_PREDICTIONS = scored_trips_sql(f"""
    SELECT *, unnest((SELECT list(bundle_id) FROM model_bundles)) AS bundle_id
    FROM {TRIP_FACTS} WHERE usable""")
SAVED_MODEL_QUALITY_BY_YEAR = f"""
    SELECT bundle_id, travel_year, count(*) AS n_trips, avg(hit) AS accuracy,
           avg(hit * 2 * support / (support + claimed)) AS f1_score
    FROM (SELECT bundle_id, travel_year, (best = flight_type)::INT AS hit,
                 count(*) OVER (PARTITION BY bundle_id, travel_year, flight_type) AS support,
                 count(*) OVER (PARTITION BY bundle_id, travel_year, best) AS claimed
          FROM {_BACKTEST_PREDICTIONS})
    GROUP BY bundle_id, travel_year"""
