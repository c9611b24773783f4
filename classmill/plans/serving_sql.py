"""DuckDB reference queries for the jobs in `serving`."""

from classmill.plans.inputs_sql import (
    VALIDATED_REQUESTS,
    FEATURE_NAMES,
    INSTANCES,
    SERVED_MODELS,
    format_per_feature,
    prediction,
)

PARSE_INSTANCES = f"SELECT request_id, instance_no, {format_per_feature('x[{no}] AS {name}')} FROM ({INSTANCES})"

SCORE_REQUESTS = f"""
WITH answers AS (
    SELECT request_id, string_agg({prediction("m", "x")}, ',' ORDER BY instance_no) AS predictions
    FROM ({INSTANCES}) JOIN ({SERVED_MODELS}) m USING (service_name) GROUP BY request_id
), checked AS (
    SELECT request_id, service_name, if(model_id IS NULL, 'no_model', error) AS error
    FROM ({VALIDATED_REQUESTS}) LEFT JOIN ({SERVED_MODELS}) USING (service_name)
)
SELECT request_id, service_name,
    if(error IS NULL, '{{"predictions":[' || coalesce(predictions, '') || ']}}', NULL) AS response, error
FROM checked LEFT JOIN answers USING (request_id)"""

SHADOW_SCORE_REQUESTS = f"""
WITH candidates AS (
    SELECT * FROM model_versions
    QUALIFY row_number() OVER (PARTITION BY prefix ORDER BY published_at DESC, model_id DESC) = 1
)
SELECT service_name, {prediction("m", "x")} AS served_class, {prediction("c", "x")} AS candidate_class,
    c.model_id AS candidate_model_id, count(*) AS n
FROM ({INSTANCES}) JOIN ({SERVED_MODELS}) m USING (service_name) JOIN candidates c USING (prefix) GROUP BY ALL"""

REPLAY_REQUESTS_BY_VERSION = f"""
SELECT request_id, instance_no, m.model_id, {prediction("m", "x")} AS prediction
FROM ({INSTANCES}) JOIN ({SERVED_MODELS}) served USING (service_name)
    JOIN model_versions m ON m.prefix = served.prefix AND m.published_at <= received_at
QUALIFY row_number() OVER (PARTITION BY request_id, instance_no ORDER BY m.published_at DESC, m.model_id DESC) = 1"""

REQUEST_FEATURE_DRIFT = f"""
WITH standardized AS (
    SELECT service_name, unnest({FEATURE_NAMES}) AS feature_name, (unnest(x) - unnest(means)) / unnest(scales) AS z
    FROM ({INSTANCES}) JOIN ({SERVED_MODELS}) USING (service_name)
)
SELECT service_name, feature_name, count(*) AS n, avg(z) AS mean_z, stddev_pop(z) AS std_z
FROM standardized GROUP BY ALL"""
