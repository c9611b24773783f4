"""DuckDB reference queries for the results that the jobs in `evaluation` compute or estimate."""

from classmill.plans.inputs_sql import (
    LATEST_IDENTIFICATIONS,
    LATEST_MODEL,
    SCORABLE_SPECIMENS,
    SCORED_OBSERVATIONS,
    FEATURE_VECTOR,
    report_averages_sql,
    class_report,
    prediction,
    class_scores_sql,
)

LABELLED_OBSERVATIONS = f"""
SELECT * FROM ({SCORED_OBSERVATIONS}) JOIN ({LATEST_IDENTIFICATIONS}) USING (observation_id) WHERE target IS NOT NULL"""

SCORED_SPECIMENS = f"""
SELECT s.*, m.classes, {class_scores_sql("m", FEATURE_VECTOR)} AS scores, {prediction("m", FEATURE_VECTOR)} AS prediction
FROM ({SCORABLE_SPECIMENS}) s, ({LATEST_MODEL}) m"""

EVALUATE_STORED_MODEL = f"""
WITH pairs AS (SELECT 0 AS grp, target AS true_label, prediction AS predicted_label FROM ({LABELLED_OBSERVATIONS})),
    report AS ({class_report("FROM pairs")})
SELECT label::VARCHAR AS entry, precision, recall, f1, support FROM report
UNION ALL SELECT * EXCLUDE (grp) FROM ({report_averages_sql("FROM report")})
UNION ALL SELECT 'accuracy', share, share, share, n
FROM (SELECT sum(hits) / sum(support) AS share, sum(support)::BIGINT AS n FROM report GROUP BY grp)"""

COMPARE_MODEL_VERSIONS = f"""
WITH pairs AS (
    SELECT model_id AS grp, target AS true_label, {prediction("m", FEATURE_VECTOR)} AS predicted_label
    FROM ({SCORABLE_SPECIMENS}), model_versions m
)
SELECT model_id, prefix, sum(support)::BIGINT AS n, sum(hits) / sum(support) AS accuracy, avg(f1) AS macro_f1,
    (rank() OVER (PARTITION BY prefix ORDER BY sum(hits) DESC))::INT AS place
FROM ({class_report("FROM pairs")}) JOIN model_versions ON grp = model_id GROUP BY model_id, prefix"""

EVALUATE_BY_SITE = f"""
WITH pairs AS (SELECT site_id AS grp, target AS true_label, prediction AS predicted_label FROM ({SCORED_SPECIMENS}))
SELECT grp AS site_id, sum(support)::BIGINT AS n, sum(hits)::BIGINT AS n_correct, n_correct / n AS accuracy,
    avg(f1) AS macro_f1
FROM ({class_report("FROM pairs")}) GROUP BY grp"""

MOST_CONFIDENT_ERRORS = f"""
WITH errors AS (
    SELECT *, list_max(scores) - scores[list_position(classes, target)] AS margin
    FROM ({SCORED_SPECIMENS}) WHERE prediction != target AND list_contains(classes, target)
)
SELECT target, (row_number() OVER (PARTITION BY target ORDER BY margin DESC, specimen_id))::INT AS place,
    specimen_id, prediction, margin
FROM errors QUALIFY place <= 20"""

SAMPLED_MODEL_ACCURACY = f"""
WITH drawn AS (
    SELECT *, count(*) OVER () AS n FROM ({SCORABLE_SPECIMENS}) ORDER BY md5('42:' || specimen_id) LIMIT 10000
)
SELECT model_id, n, count(*) AS n_sampled, avg((target = {prediction("m", FEATURE_VECTOR)})::INT) AS accuracy
FROM drawn, model_versions m GROUP BY ALL"""

EXACT_CLASS_AUC = f"""
WITH chances AS (
    SELECT target, unnest(classes) AS label, unnest(odds) / list_sum(odds) AS p
    FROM (SELECT *, [exp(score - list_max(scores)) FOR score IN scores] AS odds FROM ({SCORED_SPECIMENS}))
), ranked AS (
    SELECT label, target = label AS positive,
        rank() OVER (PARTITION BY label ORDER BY p) + (count(*) OVER (PARTITION BY label, p) - 1) / 2 AS mid_rank
    FROM chances
)
SELECT label, count(*) FILTER (positive) AS n_positive, count(*) FILTER (NOT positive) AS n_negative,
    (sum(mid_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM ranked GROUP BY label"""
