"""DuckDB SQL that computes Shapley values for the latest model bundle's predictions."""

from cabinwise.domain import FEATURES
from cabinwise.plans.serving_sql import scored_trips_sql
from cabinwise.plans.views_sql import TRIP_FACTS

_PREDICTIONS = scored_trips_sql(f"""
    SELECT *, (SELECT max(bundle_id) FROM model_bundles) AS bundle_id
    FROM {TRIP_FACTS} WHERE usable""")
_FEATURES_BY_POSITION = dict(enumerate(FEATURES, start=1))
_SHAPLEY_EXPRS = (
    f"features[{pos}].weights[k] * (z[{pos}] - avg(z[{pos}]) OVER ())"
    for pos in _FEATURES_BY_POSITION
)

TRIP_SHAPLEY_VALUES = f"""
    SELECT travel_code, best AS predicted_class, s[k] AS class_score, means[k] AS base_value,
           features[list_position(sizes, list_max(sizes))].feature AS top_feature,
           {', '.join(f'shap[{pos}] AS shap_{name}' for pos, name in _FEATURES_BY_POSITION.items())}
    FROM (
        SELECT *, list_transform(shap, lambda value: abs(value)) AS sizes
        FROM (
            SELECT *, list_transform(raw, lambda value: if(abs(value) < 1e-9, 0, value)) AS shap
            FROM (
                SELECT *, [{', '.join(_SHAPLEY_EXPRS)}] AS raw,
                       [avg(s[1]) OVER (), avg(s[2]) OVER (), avg(s[3]) OVER ()] AS means
                FROM (SELECT *, list_position(classes, best) AS k FROM {_PREDICTIONS}))))"""
