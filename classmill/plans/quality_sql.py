"""DuckDB reference queries for the jobs in `quality`."""

from classmill.plans.inputs_sql import (
    ALL_PRESENT,
    FEATURE_COLUMNS,
    COMPLETE_SPECIMENS,
    utc_time,
    with_split,
)

_SPLIT = with_split(COMPLETE_SPECIMENS, "specimen_id")

TABLE_SHAPES = f"""
SELECT 'raw' AS dataset, count(*) AS n_rows, 5 AS n_columns FROM specimens
UNION ALL SELECT 'complete', count(*), 5 FROM ({COMPLETE_SPECIMENS})
UNION ALL
SELECT side || '_' || part, (SELECT count(*) FROM ({_SPLIT}) WHERE split = side), width
FROM (VALUES ('train'), ('test')) sides(side), (VALUES ('features', 4), ('labels', 1)) parts(part, width)"""

MISSING_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, (SELECT count(*) FROM {table}) AS n_rows, n_missing
    FROM (
        UNPIVOT (SELECT count(*) - count(nullif(COLUMNS(*)::VARCHAR, 'nan')) AS '\\0' FROM {table})
        ON COLUMNS(*) INTO NAME column_name VALUE n_missing)"""
    for table in ("specimens", "observations", "identifications")
)

HAS_MISSING_BY_SITE_DAY = f"""
SELECT site_id, {utc_time("observed_at")}::DATE AS day, count(*) AS n_rows,
    bool_or(({ALL_PRESENT}) IS NOT TRUE) AS has_missing
FROM observations GROUP BY ALL"""

ASSERT_LABELS_PRESENT = f"""
WITH staged AS (
    SELECT 'raw' AS stage, specimen_id, target FROM specimens
    UNION ALL SELECT unnest(['complete', split]), specimen_id, target FROM ({_SPLIT})
)
SELECT stage, count(specimen_id) AS n_rows, n_rows - count(target) AS n_missing_labels, n_missing_labels = 0 AS passed
FROM unnest(['raw', 'complete', 'train', 'test']) stages(stage) LEFT JOIN staged USING (stage) GROUP BY stage"""

DROP_MISSING_ROWS = f"""
SELECT observation_id, site_id, {FEATURE_COLUMNS} FROM observations WHERE site_id IS NOT NULL AND {ALL_PRESENT}"""

PREVIEW_TABLE = f"""
SELECT specimen_id, row_number() OVER (ORDER BY specimen_id) - 1 AS row_no, {FEATURE_COLUMNS}, target,
    count(*) OVER () AS n_rows
FROM specimens QUALIFY n_rows <= 60 OR row_no < 5 OR row_no >= n_rows - 5"""
