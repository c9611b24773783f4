"""DuckDB reference queries for the jobs in `models` that do not train a model."""

from classmill.plans.inputs_sql import utc_time

PUBLISH_MODEL_VERSIONS = f"""
WITH named AS (
    SELECT *, prefix || '/model_' || strftime({utc_time("published_at")}, '%Y%m%d_%H%M%S') AS model_path
    FROM model_versions
), claimed AS (
    SELECT *, row_number() OVER (PARTITION BY model_path ORDER BY published_at, model_id) = 1 AS published FROM named
)
SELECT model_id, model_path, published, if(published, len(classes)::INT, NULL) AS n_classes,
    if(published, sqrt(list_sum([w * w FOR w IN flatten(weights)])), NULL) AS weight_norm
FROM claimed"""
