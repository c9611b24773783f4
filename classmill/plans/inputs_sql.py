"""DuckDB SQL for the inputs shared by multiple jobs. Expects each table to be registered as a view of the same name."""

from classmill.functions.csv_fields import MISSING_TOKENS
from classmill.sources.tables import FEATURES


def format_per_feature(template: str, separator: str = ", ") -> str:
    """Format `template` with each feature's `{name}` and 1-based index `{no}`, and join the results."""
    return separator.join(
        template.format(name=name, no=index) for index, name in enumerate(FEATURES, 1)
    )


def class_scores_sql(model_alias: str, features: str) -> str:
    """Build SQL for the list of class scores of `features`, using the `model_versions` row `model_alias`."""
    term = f"{model_alias}.weights[k][{{no}}] * ({features}[{{no}}] - {model_alias}.means[{{no}}]) / {model_alias}.scales[{{no}}]"
    terms = format_per_feature(term, " + ")
    return f"[{model_alias}.intercepts[k] + ({terms}) FOR k IN generate_series(1, len({model_alias}.classes))]"


def prediction(model_alias: str, features: str) -> str:
    return f"{model_alias}.classes[list_position({class_scores_sql(model_alias, features)}, list_max({class_scores_sql(model_alias, features)}))]"


def utc_time(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def with_split(query: str, key: str) -> str:
    """Add a train/test `split` column to `query`; `key` is the SQL expression appended to the seed before hashing."""
    row_number = f"row_number() OVER (ORDER BY md5('42:' || {key}))"
    return f"SELECT *, if({row_number} <= (count(*) OVER () + 4) // 5, 'test', 'train') AS split FROM ({query})"


def z_score(value: str, fit_condition: str = "true", window: str = "") -> str:
    over = f"FILTER ({fit_condition}) OVER ({window})"
    return f"""if(
        min({value}) {over} = max({value}) {over},
        {value} - min({value}) {over},
        ({value} - avg({value}) {over}) / stddev_pop({value}) {over})"""


def class_report(predictions_query: str) -> str:
    """Build SQL for per-class metrics by `grp` from a query returning (grp, true_label, predicted_label)."""
    return f"""
    SELECT grp, label, hits, support,
        if(predicted = 0, 0, hits / predicted) AS precision,
        if(support = 0, 0, hits / support) AS recall,
        2 * hits / (predicted + support) AS f1
    FROM (
        SELECT grp, label,
            count(*) FILTER (true_label = label) AS support,
            count(*) FILTER (predicted_label = label) AS predicted,
            count(*) FILTER (true_label = predicted_label) AS hits
        FROM (SELECT *, unnest(list_distinct([true_label, predicted_label])) AS label FROM ({predictions_query}))
        GROUP BY ALL)"""


def report_averages_sql(report_query: str) -> str:
    return f"""
    SELECT grp, 'macro avg' AS average, avg(precision) AS precision, avg(recall) AS recall, avg(f1) AS f1,
        sum(support)::BIGINT AS support
    FROM ({report_query}) GROUP BY grp
    UNION ALL
    SELECT grp, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
        sum(f1 * support) / sum(support), sum(support)::BIGINT
    FROM ({report_query}) GROUP BY grp"""


FEATURE_COLUMNS = format_per_feature("{name}")
FEATURE_VECTOR = f"([{FEATURE_COLUMNS}])"
FEATURE_NAMES = str(list(FEATURES))
ALL_PRESENT = format_per_feature("NOT isnan({name})", " AND ")
ALL_FINITE = format_per_feature("isfinite({name})", " AND ")

COMPLETE_SPECIMENS = (
    f"SELECT * FROM specimens WHERE {ALL_PRESENT} AND target IS NOT NULL"
)
SCORABLE_SPECIMENS = (
    f"SELECT * FROM specimens WHERE {ALL_FINITE} AND target IS NOT NULL"
)
SCORABLE_OBSERVATIONS = f"SELECT DISTINCT * FROM observations WHERE {ALL_FINITE}"
LATEST_MODEL = (
    "SELECT * FROM model_versions ORDER BY published_at DESC, model_id DESC LIMIT 1"
)

SCORED_OBSERVATIONS = f"""
SELECT *, [exp(score - list_max(scores)) FOR score IN scores] AS odds
FROM (
    SELECT o.*, m.classes, {class_scores_sql("m", FEATURE_VECTOR)} AS scores, {prediction("m", FEATURE_VECTOR)} AS prediction
    FROM ({SCORABLE_OBSERVATIONS}) o, ({LATEST_MODEL}) m)"""

LATEST_IDENTIFICATIONS = """
SELECT * FROM identifications
QUALIFY row_number() OVER (PARTITION BY observation_id ORDER BY identified_at DESC, identification_id DESC) = 1"""

SCAN_READINGS = """
SELECT scan_id, feature_no, feature_name, readings[feature_no + 1] AS reading, target
FROM scans, scan_features WHERE len(readings) = (SELECT count(*) FROM scan_features)"""

COMPLETE_SCAN_READINGS = f"""
SELECT * FROM ({SCAN_READINGS}) WHERE target IS NOT NULL
QUALIFY bool_and(reading IS NOT NULL AND NOT isnan(reading)) OVER (PARTITION BY scan_id)"""

MISSING_FIELDS = str(MISSING_TOKENS)
DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

DATA_LINES = """
SELECT *, [trim(field, ' ') FOR field IN string_split(line_text, ',')] AS fields
FROM csv_lines WHERE line_no != 1 AND trim(line_text, ' ') != ''"""


def parse_double_sql(field: str) -> str:
    return f"if(regexp_full_match({field}, {DECIMAL_PATTERN}) OR {field} IN ('inf', '-inf'), try_cast({field} AS DOUBLE), NULL)"


def parse_bigint_sql(field: str) -> str:
    return f"if({parse_double_sql(field)} = floor({parse_double_sql(field)}), try_cast({field} AS BIGINT), NULL)"


LABELLED_LINES = f"""
SELECT upload_id, line_no, fields, {format_per_feature(parse_double_sql("fields[{no}]") + " AS {name}")},
    {parse_bigint_sql("fields[5]")} AS target
FROM ({DATA_LINES}) WHERE file_kind = 'labelled'"""

USABLE_LABELLED_LINES = f"""
SELECT * EXCLUDE (fields) FROM ({LABELLED_LINES}) WHERE len(fields) = 5 AND {ALL_FINITE} AND target IS NOT NULL"""

# DuckDB's JSON parser accepts unquoted NaN, infinities and trailing commas, so a separate regex rejects them.
VALIDATED_REQUESTS = r"""
WITH documents AS (
    SELECT *, if(
        json_valid(body)
            AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]'),
        body, NULL)::JSON -> '$.instances' AS member
    FROM (SELECT DISTINCT * FROM scoring_requests)
), lists AS (
    SELECT *, if(json_type(member) = 'ARRAY', json_extract(member, '$[*]'), NULL) AS items,
        [json_extract(item, '$[*]') FOR item IN items] AS cells
    FROM documents
)
SELECT request_id, service_name, received_at,
    [[try_cast(cell::VARCHAR AS DOUBLE) FOR cell IN instance] FOR instance IN cells] AS instances,
    CASE
        WHEN items IS NULL OR len([1 FOR item IN items IF json_type(item) IS DISTINCT FROM 'ARRAY']) > 0
            THEN 'unreadable'
        WHEN len([1 FOR cell IN flatten(cells)
            IF cell::VARCHAR != 'null' AND isfinite(try_cast(cell::VARCHAR AS DOUBLE)) IS NOT TRUE]) > 0
            THEN 'unreadable'
        WHEN len([1 FOR instance IN cells IF len(instance) != 4]) > 0 THEN 'wrong_width'
        WHEN len([1 FOR cell IN flatten(instances) IF cell IS NULL]) > 0 THEN 'missing_value'
    END AS error
FROM lists"""

INSTANCES = f"""
SELECT request_id, service_name, received_at, (generate_subscripts(instances, 1) - 1)::INT AS instance_no,
    unnest(instances) AS x
FROM ({VALIDATED_REQUESTS}) WHERE error IS NULL"""

SERVED_MODELS = "SELECT * FROM model_services JOIN model_versions USING (model_id)"
