"""Strict parsing of a scoring request's JSON body."""

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"
_ENVELOPE_SCHEMA = (
    "parts ARRAY<STRUCT<instances: ARRAY<ARRAY<DOUBLE>>>>, corrupt STRING"
)


def envelope_sql(body: str) -> str:
    """Wrap a request body in a JSON envelope and parse it. Use `instances_sql` to extract the payload.

    `from_json` stops after the first value and ignores trailing content. To detect such content, the
    body's hash is appended as a sentinel, which is parsed as the second and last element of `parts`
    only if the body is exactly one JSON value.
    """
    envelope_json = f"""concat('{{"parts":[', {body}, ',{{"instances":[[', string(xxhash64({body})), ']]}}]}}')"""
    return f"from_json({envelope_json}, '{_ENVELOPE_SCHEMA}', {_STRICT_JSON_OPTIONS})"


def instances_sql(envelope: str, body: str) -> str:
    """Extract `instances` from a parsed envelope, or null unless the body is strict JSON matching the schema."""
    sentinel = f"array(array(double(xxhash64({body}))))"
    is_valid = f"{envelope}.corrupt IS NULL AND size({envelope}.parts) = 2"
    return f"IF({is_valid} AND get({envelope}.parts, 1).instances = {sentinel}, get({envelope}.parts, 0).instances, NULL)"
