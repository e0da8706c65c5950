"""DuckDB SQL equivalents of the `evaluation` jobs."""

_WITH_SCORES = """
    WITH samples AS (
        SELECT DISTINCT * REPLACE (coalesce(predicted_class, 'error') AS predicted_class)
        FROM holdout_predictions WHERE actual_class IS NOT NULL),
    classes AS (
        SELECT DISTINCT run_label, model_name, unnest([actual_class, predicted_class]) AS class_name
        FROM samples),
    scores AS (
        SELECT run_label, model_name, class_name,
               count(*) FILTER (actual_class = class_name) AS support,
               count(*) FILTER (actual_class = class_name AND predicted_class = class_name) AS hits,
               coalesce(hits / nullif(count(*) FILTER (predicted_class = class_name), 0), 0) AS p,
               coalesce(hits / nullif(support, 0), 0) AS r,
               coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
        FROM classes JOIN samples USING (run_label, model_name)
        GROUP BY run_label, model_name, class_name)"""

WEIGHTED_METRICS = f"""{_WITH_SCORES}
    SELECT run_label, model_name, sum(support)::BIGINT AS n_samples,
           sum(hits) / n_samples AS accuracy, sum(p * support) / n_samples AS precision_score,
           sum(r * support) / n_samples AS recall_score, sum(f * support) / n_samples AS f1_score,
           row_number() OVER (
               PARTITION BY run_label
               ORDER BY round(f1_score, 4) DESC, model_name <> 'logistic_regression',
                        model_name <> 'random_forest', model_name <> 'boosted_trees', model_name
           ) = 1 AS is_best
    FROM scores GROUP BY run_label, model_name"""

CLASSIFICATION_REPORT = f"""{_WITH_SCORES}
    SELECT run_label, model_name, 'class' AS row_kind, class_name, p AS precision_score,
           r AS recall_score, f AS f1_score, support
    FROM scores
    UNION ALL
    SELECT run_label, model_name, 'macro', 'all', avg(p), avg(r), avg(f), sum(support)::BIGINT
    FROM scores GROUP BY run_label, model_name
    UNION ALL
    SELECT run_label, model_name, 'weighted', 'all', weighted_avg(p, support),
           weighted_avg(r, support), weighted_avg(f, support), sum(support)::BIGINT
    FROM scores GROUP BY run_label, model_name"""

CONFUSION_MATRIX = f"""{_WITH_SCORES}
    SELECT run_label, model_name, actual_class, predicted_class, count(sample_id) AS n_samples
    FROM (SELECT run_label, model_name, a.class_name AS actual_class,
                 p.class_name AS predicted_class
          FROM classes a JOIN classes p USING (run_label, model_name))
    LEFT JOIN samples USING (run_label, model_name, actual_class, predicted_class) GROUP BY ALL"""
