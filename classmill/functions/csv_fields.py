"""Strict parsing and type inference for CSV fields.

Spark's built-in casts are too lenient (`5.2d`, `0x1p3`) and its CSV reader supports only one null
token, so fields are validated before they are cast.
"""

# Missing-value tokens that DataFrame libraries read and write. Matching is case-sensitive.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Column types in widening order: each can represent the fields of the preceding types.
FIELD_TYPES = ("bigint", "double", "string")

# Uploads use only the first two infinity tokens. Files from other tools, including Spark, may use any of them.
UPLOAD_INFINITIES = "'inf', '-inf'"
FILE_INFINITIES = f"{UPLOAD_INFINITIES}, '+inf', 'Infinity', '-Infinity', '+Infinity'"

_TRUE = "'True', 'TRUE', 'true'"
_FALSE = "'False', 'FALSE', 'false'"
_INTEGER = r"r'^[+-]?[0-9]+\z'"
_DECIMAL = r"r'^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z'"


def is_missing_sql(field: str) -> str:
    """Check whether a field is null or a missing-value token. Never evaluates to null."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return f"(coalesce({field}, '') IN ({tokens}))"


def number_sql(field: str, infinity_tokens: str = UPLOAD_INFINITIES) -> str:
    """Parse a decimal number or one of `infinity_tokens` as a double. Anything else becomes null."""
    return f"CASE WHEN {field} RLIKE {_DECIMAL} OR {field} IN ({infinity_tokens}) THEN double({field}) END"


def whole_number_sql(field: str) -> str:
    """Parse a whole number that fits in 64 bits (`2`, `2.0`, `2e3`) as a bigint. Anything else becomes null.

    A double cannot distinguish `2.0` from `2.00000000000000000001`, so the field is rounded to the
    nearest integer as a decimal and accepted only if its significant digits are unchanged.
    """
    rounded = f"try_cast(try_cast({field} AS DECIMAL(38, 0)) AS BIGINT)"
    return f"""CASE
        WHEN {field} RLIKE {_INTEGER} THEN try_cast({field} AS BIGINT)
        WHEN NOT {field} RLIKE {_DECIMAL} THEN NULL
        WHEN {_significant_digits_sql(field)} = '' THEN 0L
        WHEN abs(double({field})) < 1 OR abs(double({field})) > 1e19 THEN NULL
        WHEN {_significant_digits_sql(field)} = {_significant_digits_sql(f"string({rounded})")} THEN {rounded}
    END"""


def boolean_sql(field: str) -> str:
    """Parse `True` or `False` in title, upper or lower case. Anything else becomes null."""
    return f"CASE WHEN {field} IN ({_TRUE}) THEN true WHEN {field} IN ({_FALSE}) THEN false END"


def value_sql(
    field: str, field_type: str, infinity_tokens: str = UPLOAD_INFINITIES
) -> str:
    """Parse a field as a boolean or one of `FIELD_TYPES`. Missing or unparseable values become null."""
    if field_type == "boolean":
        return boolean_sql(field)
    if field_type == "bigint":
        return whole_number_sql(field)
    if field_type == "double":
        return number_sql(field, infinity_tokens)
    if field_type == "string":
        return f"IF({is_missing_sql(field)}, NULL, {field})"
    raise ValueError(
        f"CSV columns must be boolean or one of {FIELD_TYPES}, not {field_type}"
    )


def type_rank_sql(field: str, infinity_tokens: str = UPLOAD_INFINITIES) -> str:
    """Infer a field's narrowest type as an index into `FIELD_TYPES`, or null if the field is missing."""
    return f"""CASE
        WHEN {is_missing_sql(field)} THEN NULL
        WHEN {field} RLIKE {_INTEGER} THEN IF(try_cast({field} AS BIGINT) IS NULL, 1, 0)
        WHEN {field} RLIKE {_DECIMAL} OR {field} IN ({infinity_tokens}) THEN 1
        ELSE 2
    END"""


def type_name_sql(rank: str) -> str:
    """Map a column's highest type rank to a type name. A column with no values defaults to double."""
    type_names = ", ".join(f"'{name}'" for name in FIELD_TYPES)
    return f"coalesce(get(array({type_names}), {rank}), 'double')"


def _significant_digits_sql(number: str) -> str:
    return f"btrim(regexp_replace({number}, '[eE].*|[^0-9]', ''), '0')"
