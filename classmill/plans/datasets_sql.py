"""DuckDB reference queries for the jobs in `datasets`."""

from classmill.plans.inputs_sql import (
    FEATURE_COLUMNS,
    COMPLETE_SPECIMENS,
    LATEST_IDENTIFICATIONS,
    SCAN_READINGS,
    FEATURE_VECTOR,
    format_per_feature,
)

LOAD_DATASET = f"""
SELECT scan_id, feature_name, if(isnan(reading), NULL, reading) AS value, nullif(target, '') AS target
FROM ({SCAN_READINGS})"""

WRITE_CSV_ROUND_TRIP = f"""
SELECT observation_id, site_id, {format_per_feature("if(isnan({name}), NULL, {name}) AS {name}")} FROM observations"""

ASSEMBLE_FEATURES = f"SELECT specimen_id, {FEATURE_VECTOR} AS features, target FROM ({COMPLETE_SPECIMENS})"

ATTACH_LABELS = f"""
WITH labels AS (
    SELECT observation_id, count(DISTINCT identification_id) AS n, max(target) AS label
    FROM identifications GROUP BY ALL
)
SELECT observation_id,
    CASE
        WHEN observed_at IS NULL THEN 'no_features' WHEN n IS NULL THEN 'no_label'
        WHEN n > 1 THEN 'several_labels' ELSE 'paired'
    END AS status,
    coalesce(n, 0) AS n_labels, {FEATURE_COLUMNS}, if(status = 'paired', label, NULL) AS target
FROM (SELECT DISTINCT * FROM observations) FULL JOIN labels USING (observation_id)"""

ENCODE_LABELS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {key} AS row_id, (dense_rank() OVER (ORDER BY target) - 1)::INT AS class_index,
        target::VARCHAR AS label
    FROM {table} WHERE target IS NOT NULL"""
    for table, key in (("specimens", "specimen_id"), ("scans", "scan_id"))
)

UPSERT_LABELS = (
    f"SELECT observation_id, identification_id, target FROM ({LATEST_IDENTIFICATIONS})"
)
