"""DuckDB reference queries for the `history` jobs."""


def _score_sql(key: str) -> str:
    return f"""
        CASE WHEN json_type(entry.value, '$.{key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN json_extract(entry.value, '$.{key}')::DOUBLE END"""


_RESULTS = f"""(
    SELECT file_name, entry.key AS model_name, record ->> '$.timestamp' AS run_stamp,
           coalesce(entry.key = (record ->> '$.best'), false) AS is_best,
           {_score_sql('accuracy')} AS accuracy, {_score_sql('f1')} AS f1_score,
           {_score_sql('precision')} AS precision_score, {_score_sql('recall')} AS recall_score
    FROM (SELECT file_name, try_cast(file_text AS JSON) AS record FROM run_files
          WHERE file_name GLOB 'metrics_*.json'),
         LATERAL json_each(record, '$.models') entry
    WHERE json_type(record, '$.models') = 'OBJECT')"""

RUN_HISTORY = (
    f"SELECT * REPLACE (coalesce(run_stamp, 'unknown') AS run_stamp) FROM {_RESULTS}"
)

F1_TREND = f"""
    SELECT model_name, file_name, run_stamp, (row_number() OVER runs)::INT AS run_no, f1_score,
           round(f1_score - lag(f1_score) OVER runs, 4) AS f1_change
    FROM {_RESULTS} WHERE run_stamp IS NOT NULL AND f1_score IS NOT NULL
    WINDOW runs AS (PARTITION BY model_name ORDER BY run_stamp, file_name)
    QUALIFY min(run_stamp) OVER () < max(run_stamp) OVER ()"""

LATEST_RUN_PERFORMANCE = f"""
    SELECT * EXCLUDE (is_best), (accuracy = max(accuracy) OVER ()) IS TRUE AS best_accuracy,
           (f1_score = max(f1_score) OVER ()) IS TRUE AS best_f1,
           (precision_score = max(precision_score) OVER ()) IS TRUE AS best_precision,
           (recall_score = max(recall_score) OVER ()) IS TRUE AS best_recall,
           (SELECT arg_max(model_name, bundle_id) FROM model_bundles) AS production_model
    FROM (SELECT * FROM {_RESULTS} QUALIFY run_stamp = max(run_stamp) OVER ())"""

_SIZE_COLUMNS = ", ".join(
    f"""max(try_cast(text_value AS BIGINT)) FILTER (entry_kind = 'param' AND entry_key = '{key}'
            AND regexp_full_match(text_value, '[0-9]+')) AS {key}"""
    for key in ("train_size", "test_size")
)
_METRIC_KEYS = (
    "accuracy",
    "f1_weighted",
    "precision_weighted",
    "recall_weighted",
    "cv_f1_mean",
    "cv_f1_std",
)
_METRIC_COLUMNS = ", ".join(
    f"max(metric_value) FILTER (entry_kind = 'metric' AND entry_key = '{key}') AS {key}"
    for key in _METRIC_KEYS
)
EXPERIMENT_RUN_COMPARISON = f"""
    SELECT *, CASE WHEN model_type IS NOT NULL AND f1_weighted IS NOT NULL THEN row_number() OVER (
                  PARTITION BY model_type ORDER BY f1_weighted DESC NULLS LAST, run_id
              ) END AS f1_rank
    FROM (
        SELECT run_id,
               max(text_value) FILTER (entry_kind = 'tag' AND entry_key = 'model_type')
                   AS model_type,
               {_SIZE_COLUMNS}, {_METRIC_COLUMNS}
        FROM (SELECT DISTINCT ON (run_id, entry_kind, entry_key) * FROM tracking_entries
              ORDER BY logged_at DESC, entry_id DESC)
        GROUP BY run_id)"""
