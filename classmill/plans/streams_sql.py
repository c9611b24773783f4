"""DuckDB reference queries for the output of the jobs in `streams` after all rows are processed."""

from classmill.plans.inputs_sql import (
    ALL_FINITE,
    VALIDATED_REQUESTS,
    FEATURE_NAMES,
    SCORED_OBSERVATIONS,
    USABLE_LABELLED_LINES,
    FEATURE_VECTOR,
    utc_time,
)
from classmill.plans.reports_sql import CONFUSION_COUNTS
from classmill.plans.serving_sql import SCORE_REQUESTS

SERVE_REQUEST_STREAM = f"SELECT request_id, response, error FROM ({SCORE_REQUESTS})"

STREAM_SCORE_OBSERVATIONS = f"""
SELECT observation_id, prediction, 1 / list_sum(odds) AS probability FROM ({SCORED_OBSERVATIONS})"""

STREAM_CSV_INGEST = USABLE_LABELLED_LINES

STREAM_CONFUSION_MATRIX = CONFUSION_COUNTS

STREAM_SCALER_STATISTICS = f"""
WITH cells AS (
    SELECT *, if(trainable, value, NULL) AS x
    FROM (
        SELECT specimen_id, unnest({FEATURE_NAMES}) AS feature_name, unnest({FEATURE_VECTOR}) AS value,
            {ALL_FINITE} AND target IS NOT NULL AS trainable
        FROM specimens)
)
SELECT feature_name, count(specimen_id) FILTER (value IS NULL OR isnan(value)) AS n_missing, count(x) AS n,
    avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS scale
FROM unnest({FEATURE_NAMES}) features(feature_name) LEFT JOIN cells USING (feature_name) GROUP BY ALL"""

STREAM_DELAYED_LABEL_ACCURACY = f"""
SELECT {utc_time("observed_at")}::DATE AS day, count(*) AS n, count(*) FILTER (target = prediction) AS n_correct,
    n_correct / n AS accuracy
FROM ({SCORED_OBSERVATIONS}) JOIN (SELECT DISTINCT * FROM identifications) USING (observation_id)
WHERE target IS NOT NULL AND epoch_us(identified_at) - epoch_us(observed_at) BETWEEN 0 AND 168 * 3600000000
GROUP BY day"""

STREAM_REQUEST_HEALTH = f"""
SELECT service_name, {utc_time("received_at")}::DATE AS day, hour({utc_time("received_at")})::INT AS hour,
    count(*) AS n_requests, count(error) AS n_invalid, sum(if(error IS NULL, len(instances), 0))::BIGINT AS n_instances
FROM ({VALIDATED_REQUESTS}) GROUP BY ALL"""
