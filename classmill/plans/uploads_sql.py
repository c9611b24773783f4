"""DuckDB reference queries for the results of the jobs in `uploads`."""

from classmill.plans.inputs_sql import (
    ALL_FINITE,
    DATA_LINES,
    LABELLED_LINES,
    MISSING_FIELDS,
    LATEST_MODEL,
    FEATURE_VECTOR,
    format_per_feature,
    parse_double_sql,
    prediction,
    parse_bigint_sql,
)

READ_CSV_UPLOADS = f"""
WITH flagged AS (
    SELECT *,
        len(fields) > 5
        OR {format_per_feature(f"({{name}} IS NULL AND coalesce(fields[{{no}}], '') NOT IN {MISSING_FIELDS})", " OR ")}
        OR (target IS NULL AND coalesce(fields[5], '') NOT IN {MISSING_FIELDS}) AS malformed
    FROM ({LABELLED_LINES})
)
SELECT upload_id, line_no, {format_per_feature("if(malformed, NULL, {name}) AS {name}")},
    if(malformed, NULL, target) AS target, malformed
FROM flagged"""

INFER_CSV_SCHEMA = f"""
WITH headers AS (
    SELECT upload_id, file_kind, len(names) AS width, generate_subscripts(names, 1) AS place, unnest(names) AS name
    FROM (SELECT *, string_split(line_text, ',') AS names FROM csv_lines WHERE line_no = 1)
), cells AS (
    SELECT h.*, d.line_no, if(d.fields[h.place] IN {MISSING_FIELDS}, NULL, d.fields[h.place]) AS cell
    FROM headers h LEFT JOIN ({DATA_LINES}) d
        ON h.upload_id = d.upload_id AND h.file_kind = d.file_kind AND len(d.fields) <= h.width
)
SELECT upload_id, file_kind, (place - 1)::INT AS column_no, trim(name, ' ') AS column_name,
    CASE count(cell)
        WHEN 0 THEN 'double'
        WHEN count(try_cast(cell AS BIGINT)) FILTER (regexp_full_match(cell, '[+-]?[0-9]+')) THEN 'bigint'
        WHEN count({parse_double_sql("cell")}) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(line_no) AS n_rows, count(line_no) - count(cell) AS n_missing
FROM cells GROUP BY upload_id, file_kind, place, name"""

UPLOAD_LENGTHS = """
SELECT upload_id,
    count(*) FILTER (file_kind = 'features' AND line_no != 1 AND trim(line_text, ' ') != '') AS n_features,
    count(*) FILTER (file_kind = 'labels' AND line_no != 1 AND trim(line_text, ' ') != '') AS n_labels
FROM csv_lines WHERE file_kind != 'labelled' GROUP BY ALL"""

_PAIRED_LINES = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY upload_id, file_kind ORDER BY line_no) - 1 AS row_no
    FROM ({DATA_LINES}) WHERE upload_id IN (SELECT upload_id FROM ({UPLOAD_LENGTHS}) WHERE n_features = n_labels)
)
SELECT upload_id, row_no, f.line_text AS features_text, l.line_text AS label_text, f.fields, l.fields AS label_fields
FROM numbered f JOIN numbered l USING (upload_id, row_no) WHERE f.file_kind = 'features' AND l.file_kind = 'labels'"""

PAIR_CSV_BY_POSITION = (
    f"SELECT upload_id, row_no, features_text, label_text FROM ({_PAIRED_LINES})"
)

USABLE_PAIRS = f"""
SELECT upload_id, {format_per_feature(parse_double_sql("fields[{no}]") + " AS {name}")}, {parse_bigint_sql("label_fields[1]")} AS target
FROM ({_PAIRED_LINES}) WHERE len(fields) = 4 AND len(label_fields) = 1 AND {ALL_FINITE} AND target IS NOT NULL"""

EVALUATE_CSV_PAIRS = f"""
WITH scored AS (SELECT upload_id, target = {prediction("m", FEATURE_VECTOR)} AS hit FROM ({USABLE_PAIRS}), ({LATEST_MODEL}) m)
SELECT upload_id, n_features != n_labels AS refused, count(hit) AS n_scored, count(*) FILTER (hit) AS n_correct,
    avg(hit::INT) AS accuracy
FROM ({UPLOAD_LENGTHS}) LEFT JOIN scored USING (upload_id) GROUP BY ALL"""
