"""DuckDB reference queries for the jobs in `reports`."""

from classmill.plans.inputs_sql import report_averages_sql, class_report

_PAIRS = """
SELECT classifier_id AS grp, true_label, predicted_label FROM label_pairs
WHERE true_label IS NOT NULL AND predicted_label IS NOT NULL"""

_REPORT = class_report(_PAIRS)

CONFUSION_COUNTS = f"""
SELECT grp AS classifier_id, true_label, predicted_label, count(*) AS n FROM ({_PAIRS}) GROUP BY ALL"""

CONFUSION_MATRIX = f"""
WITH grid AS (
    SELECT grp AS classifier_id, a.label AS true_label, b.label AS predicted_label
    FROM ({_REPORT}) a JOIN ({_REPORT}) b USING (grp)
)
SELECT grid.*, coalesce(n, 0) AS n
FROM grid LEFT JOIN ({CONFUSION_COUNTS}) USING (classifier_id, true_label, predicted_label)"""

CONFUSION_HEATMAP = f"""
SELECT classifier_id,
    (dense_rank() OVER (classifier ORDER BY true_label) - 1)::INT AS row_no,
    (dense_rank() OVER (classifier ORDER BY predicted_label) - 1)::INT AS column_no,
    true_label, predicted_label,
    coalesce((n - min(n) OVER classifier) / nullif(max(n) OVER classifier - min(n) OVER classifier, 0), 0) AS intensity
FROM ({CONFUSION_MATRIX}) WINDOW classifier AS (PARTITION BY classifier_id)"""

CONFUSION_GRID = f"""
SELECT classifier_id, row_no, true_label, list(n ORDER BY column_no) AS counts,
    list(intensity ORDER BY column_no) AS intensities
FROM ({CONFUSION_HEATMAP}) JOIN ({CONFUSION_MATRIX}) USING (classifier_id, true_label, predicted_label) GROUP BY ALL"""

ACCURACY_BY_CLASSIFIER = """
SELECT classifier_id, count(hit) AS n, count(*) FILTER (hit) AS n_correct, count(*) - count(hit) AS n_skipped,
    avg(hit::INT) AS accuracy
FROM (SELECT classifier_id, true_label = predicted_label AS hit FROM label_pairs) GROUP BY ALL"""

CLASSIFICATION_REPORT = f"SELECT grp AS classifier_id, label, precision, recall, f1, support FROM ({_REPORT})"

REPORT_AVERAGES = f"SELECT grp AS classifier_id, * EXCLUDE (grp) FROM ({report_averages_sql(_REPORT)})"

WRITE_METRICS_REPORTS = f"""
WITH entries AS (
    SELECT grp, label::VARCHAR AS entry, precision, recall, f1, support FROM ({_REPORT})
    UNION ALL SELECT * FROM ({report_averages_sql(_REPORT)})
)
SELECT grp AS classifier_id, entry, unnest(['precision', 'recall', 'f1-score', 'support']) AS metric,
    unnest([precision, recall, f1, support]) AS value
FROM entries
UNION ALL SELECT grp, 'accuracy', 'accuracy', avg((true_label = predicted_label)::INT) FROM ({_PAIRS}) GROUP BY grp"""
