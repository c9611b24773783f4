"""Parse and validate CSV uploads stored as one row per line: (upload_id, file_kind, line_no, line_text).

Line 1 of each file is the header. Fields are unquoted, and surrounding spaces are ignored.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    row_number,
    size,
    split,
    trim,
    when,
)

from classmill.functions.csv_fields import (
    is_missing_sql,
    type_name_sql,
    type_rank_sql,
    value_sql,
)
from classmill.functions.sql import quoted
from classmill.functions.values import invalid_reason
from classmill.storage import store

FILE_KEY = ("upload_id", "file_kind")
LINE_KEY = ("upload_id", "line_no")
LINES_PER_BLOCK = 32_768

# Validation failures that dropping incomplete rows would not resolve.
UNTRAINABLE_REASONS = ("malformed", "infinite_value")

_IS_HEADER = "line_no = 1"
_IS_DATA = "line_no != 1 AND trim(line_text) != ''"


class PairingResult(NamedTuple):
    """`pairs` holds (upload_id, row_no, features_text, label_text) for accepted uploads.

    `uploads` holds (upload_id, n_features, n_labels, refused) for every upload with a features or labels file.
    """

    pairs: DataFrame
    uploads: DataFrame


def filter_data_lines(lines: DataFrame, file_kind: str) -> DataFrame:
    """Return the lines for `file_kind`, excluding headers and blank lines."""
    return lines.filter(col("file_kind") == file_kind).filter(_IS_DATA)


def parse_fields(
    df: DataFrame, text_col: str, schema: Mapping[str, str], flag_col: str = "malformed"
) -> DataFrame:
    """Parse the CSV line in `text_col`, adding one typed column per entry of `schema` (name to type).

    Missing-value tokens and missing trailing fields become null. If a line has too many fields or
    a field cannot be parsed as its type, `flag_col` is set and all parsed columns are null.
    """
    fields = {
        f"_field{i}": expr(f"trim(get(_fields, {i}))") for i in range(len(schema))
    }
    values = {
        f"_value{i}": expr(value_sql(f"_field{i}", dtype))
        for i, dtype in enumerate(schema.values())
    }
    parse_failures = [
        f"({value} IS NULL AND NOT {is_missing_sql(field)})"
        for field, value in zip(fields, values)
    ]
    return (
        df.withColumn("_fields", split(text_col, ",", len(schema) + 1))
        .withColumns(fields)
        .withColumns(values)
        .withColumn(
            flag_col,
            expr(" OR ".join([f"size(_fields) > {len(schema)}", *parse_failures])),
        )
        .withColumns(
            {
                name: expr(f"IF({flag_col}, NULL, {value})")
                for name, value in zip(schema, values)
            }
        )
        .drop("_fields", *fields, *values)
    )


def validate_labelled_lines(
    lines: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Parse and validate the 'labelled' files into (upload_id, line_no, features, label, reason, line_text).

    `reason` is 'malformed', 'infinite_value', 'missing_value', 'missing_label', or null for a valid
    training row. The raw text is retained only for invalid rows.
    """
    schema = {**dict.fromkeys(features, "double"), label: "bigint"}
    parsed = parse_fields(filter_data_lines(lines, "labelled"), "line_text", schema)
    validated = _with_reason(parsed, col("malformed"), features, label, ["line_text"])
    return validated.select(
        "upload_id", "line_no", *map(quoted, schema), "reason", "line_text"
    )


def validate_pairs(pairs: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Parse and validate pairs from `pair_by_position` using the same rules as `validate_labelled_lines`."""
    parsed = parse_fields(
        pairs, "features_text", dict.fromkeys(features, "double"), "bad_features"
    )
    parsed = parse_fields(parsed, "label_text", {label: "bigint"}, "bad_label")
    is_malformed = col("bad_features") | col("bad_label")
    validated = _with_reason(
        parsed, is_malformed, features, label, ["features_text", "label_text"]
    )
    return validated.drop("bad_features", "bad_label")


def _with_reason(
    parsed: DataFrame,
    is_malformed: Column,
    features: Sequence[str],
    label: str,
    text_cols: Sequence[str],
) -> DataFrame:
    validated = parsed.withColumn(
        "reason",
        when(is_malformed, "malformed").otherwise(invalid_reason(features, label)),
    )
    return validated.withColumns(
        {name: expr(f"IF(reason IS NULL, NULL, {name})") for name in text_cols}
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer (upload_id, file_kind, column_no, column_name, inferred_type, n_rows, n_missing) from all lines.

    Lines with more fields than their header are ignored. Joining each line to its header to detect
    this would shuffle all the text, so fields are pre-aggregated by their line's field count and
    only the aggregates are compared with the header.
    """
    split_lines = lines.filter(f"{_IS_HEADER} OR {_IS_DATA}").withColumn(
        "fields", split("line_text", ",")
    )
    fields = split_lines.withColumn("width", size("fields")).select(
        *FILE_KEY, "line_no", "width", posexplode("fields").alias("column_no", "field")
    )
    ranked = fields.withColumn("field", trim("field")).withColumn(
        "rank", expr(type_rank_sql("field"))
    )
    field_stats = ranked.groupBy(
        *FILE_KEY,
        "width",
        "column_no",
        expr(f"IF({_IS_HEADER}, field, NULL)").alias("name"),
    ).agg(
        count("*").alias("n_fields"),
        count("rank").alias("n_values"),
        F.max("rank").alias("rank"),
    )

    file_window = Window.partitionBy(*FILE_KEY)
    is_data = col("name").isNull()
    header_width = F.max(when(~is_data, col("width"))).over(file_window)
    valid_stats = field_stats.withColumn("header_width", header_width).filter(
        "width <= header_width"
    )
    n_rows = F.sum(
        when(is_data & (col("column_no") == 0), col("n_fields")).otherwise(0)
    ).over(file_window)
    return (
        valid_stats.withColumn("n_rows", n_rows)
        .groupBy(*FILE_KEY, "column_no")
        .agg(
            F.max("name").alias("column_name"),
            expr(type_name_sql("max(IF(name IS NULL, rank, NULL))")).alias(
                "inferred_type"
            ),
            F.max("n_rows").alias("n_rows"),
            (
                F.max("n_rows") - F.sum(when(is_data, col("n_values")).otherwise(0))
            ).alias("n_missing"),
        )
    )


def pair_by_position(
    lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> PairingResult:
    """Join each upload's 'features' and 'labels' files on data row number.

    Uploads with mismatched row counts are rejected. To avoid numbering a whole file in one task, rows
    are numbered within blocks of line numbers, then offset by the row count of the preceding blocks.
    """
    lines = lines.filter("file_kind IN ('features', 'labels')").withColumn(
        "block", expr(f"line_no div {lines_per_block}")
    )
    upload_window = Window.partitionBy("upload_id")
    preceding_window = upload_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    file_kinds = ("features", "labels")
    block_offsets = store(
        lines.groupBy("upload_id", "block")
        .agg(
            *(
                expr(f"count_if(file_kind = '{kind}' AND {_IS_DATA})").alias(kind)
                for kind in file_kinds
            )
        )
        .select(
            "upload_id",
            "block",
            *(
                coalesce(F.sum(kind).over(preceding_window), lit(0)).alias(
                    f"{kind}_before"
                )
                for kind in file_kinds
            ),
            *(
                F.sum(kind).over(upload_window).alias(f"n_{kind}")
                for kind in file_kinds
            ),
        )
        .withColumn("refused", col("n_features") != col("n_labels"))
    )

    def index_lines(kind: str, text_col: str) -> DataFrame:
        block_row_no = row_number().over(
            Window.partitionBy("upload_id", "block").orderBy("line_no")
        )
        accepted = filter_data_lines(lines, kind).join(
            block_offsets.filter("NOT refused"), ["upload_id", "block"]
        )
        row_no = col(f"{kind}_before") + block_row_no - 1
        return accepted.select(
            "upload_id", row_no.alias("row_no"), col("line_text").alias(text_col)
        )

    return PairingResult(
        index_lines("features", "features_text").join(
            index_lines("labels", "label_text"), ["upload_id", "row_no"]
        ),
        block_offsets.select(
            "upload_id", "n_features", "n_labels", "refused"
        ).distinct(),
    )
