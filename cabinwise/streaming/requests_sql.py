"""DuckDB reference queries for the final output of the request streams."""

from cabinwise.plans.serving_sql import VALIDATED_REQUESTS, scored_trips_sql

DAILY_REQUEST_COUNTS = f"""
    SELECT received_at::DATE AS received_day, count(*) AS n_requests,
           count(*) FILTER (accepted) AS n_accepted,
           count(*) FILTER (bad_fields = 'payload') AS n_malformed,
           n_requests - n_accepted - n_malformed AS n_invalid
    FROM {VALIDATED_REQUESTS} GROUP BY received_day"""

_WITH_BUNDLE = f"""
    SELECT *, (SELECT max(bundle_id) FROM model_bundles WHERE saved_at <= received_at) AS bundle_id
    FROM {VALIDATED_REQUESTS}"""
PREDICTIONS_BY_CURRENT_BUNDLE = f"""
    SELECT request_id, bundle_id,
           CASE WHEN NOT accepted THEN 'rejected' WHEN bundle_id IS NULL THEN 'no_model'
                WHEN price <= -1 OR hotel_total <= -1 THEN 'error' ELSE 'scored' END AS outcome,
           if(outcome = 'scored', best, NULL) AS predicted_class,
           if(outcome = 'scored', list_max(p), NULL) AS confidence
    FROM {scored_trips_sql(_WITH_BUNDLE)}"""
