"""DuckDB reference queries for the jobs in `scoring`."""

from classmill.plans.inputs_sql import LATEST_MODEL, SCORED_OBSERVATIONS, utc_time

PREDICT_CLASSES = f"""
SELECT observation_id, (SELECT model_id FROM ({LATEST_MODEL})) AS model_id, prediction
FROM (SELECT DISTINCT observation_id FROM observations) LEFT JOIN ({SCORED_OBSERVATIONS}) USING (observation_id)"""

PREDICT_PROBABILITIES = f"""
SELECT observation_id, unnest(classes) AS label, unnest(odds) / list_sum(odds) AS probability
FROM ({SCORED_OBSERVATIONS})"""

PREDICT_WITH_EXPORTED_MODEL = f"""
SELECT observation_id, prediction, 1 / list_sum(odds) AS probability FROM ({SCORED_OBSERVATIONS})"""

INCREMENTAL_BATCH_SCORING = f"""
SELECT *, n / sum(n) OVER (PARTITION BY day) AS share
FROM (
    SELECT {utc_time("observed_at")}::DATE AS day, prediction, count(*) AS n
    FROM ({SCORED_OBSERVATIONS}) GROUP BY ALL)"""
