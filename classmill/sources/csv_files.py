"""I/O for CSV files with headers: lossless export, import from other tools, and reading as numbered lines."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, from_csv
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType

from classmill.errors import DataError
from classmill.frames import union_all
from classmill.functions.csv_fields import (
    FILE_INFINITIES,
    boolean_sql,
    is_missing_sql,
    type_name_sql,
    type_rank_sql,
    value_sql,
)
from classmill.functions.sql import quoted
from classmill.operators.csv_lines import pair_by_position
from classmill.storage import exists, make_unique_name, move, staged, store, write_json

# RFC 4180 quoting, preserving leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# On import, this column holds the raw text of each line that has more or fewer fields than the header.
_CORRUPT_RECORD_COLUMN = "_misfit"
_CSV_IMPORT_OPTIONS = {
    **_CSV_OPTIONS,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_EXTRA_FIELDS_MESSAGE = "more fields than the header"

# Multiline CSV files are not splittable and are each read by a single task, so cap their size.
_ROWS_PER_FILE = 1_000_000

_EXPORT_MARKER = "_EXPORT"


def write_csv(
    df: DataFrame,
    path: str,
    line_sep: str = "\n",
    append: bool = False,
    by: str | None = None,
) -> None:
    """Write CSV files with a header and no index column. Null and NaN are written as empty fields.

    The folder must not exist unless `append` is set. If `by` is given, partition the output by that column.
    """
    select_exprs = [
        (
            f"nanvl({quoted(field.name)}, NULL) AS {quoted(field.name)}"
            if isinstance(field.dataType, (DoubleType, FloatType))
            else quoted(field.name)
        )
        for field in df.schema
    ]
    writer = df.selectExpr(*select_exprs).write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.partitionBy([by] if by else []).csv(
        path, "append" if append else "error", lineSep=line_sep
    )


def export_csv(df: DataFrame, folder: str) -> None:
    """Export `df` to `folder`, replacing any previous export.

    The new files are fully staged before the folders are swapped, so readers never see a mix of both
    and a failed export leaves the previous one in place. The previous export is moved to a hidden
    sibling folder rather than deleted. Raises `FileExistsError` if `folder` exists but is not an export.
    """
    spark = df.sparkSession
    folder = folder.rstrip("/")
    folder_exists = exists(spark, folder)
    if folder_exists and not exists(spark, f"{folder}/{_EXPORT_MARKER}"):
        raise FileExistsError(f"{folder} holds something else than an export")
    with staged(spark, folder) as staging_dir:
        write_csv(df, staging_dir)
        write_json(spark, f"{staging_dir}/{_EXPORT_MARKER}", df.schema.jsonValue())
        if folder_exists:
            parent, name = posixpath.split(folder)
            move(
                spark,
                folder,
                posixpath.join(parent, make_unique_name(f"_{name}-replaced")),
            )


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by `write_csv`, failing on any header or value that does not match `schema`.

    Only empty fields are read as null, so a label such as `NA` is preserved.
    """
    line_breaks = any(
        isinstance(field.dataType, StringType) or {"\r", "\n"} & set(field.name)
        for field in schema
    )
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, lineSep="\n", multiLine=line_breaks
    )
    return reader.options(enforceSchema=False, mode="FAILFAST").csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    line_breaks: bool = False,
    lenient: bool = True,
) -> DataFrame:
    """Read CSV files with headers from any tool, converting missing-value tokens to null.

    Without a `schema`, one full scan infers each column as bigint, double, boolean or string. With
    one, a value that does not match its column's type fails the job. In both cases, lines with too
    many fields fail the job and short lines are padded with nulls. Set `line_breaks` if quoted fields
    may span lines; this makes files non-splittable. If `lenient` is false, booleans and numbers with
    surrounding spaces are inferred as strings.
    """
    reader = spark.read.options(
        **_CSV_IMPORT_OPTIONS, multiLine=line_breaks, enforceSchema=False
    )
    if schema is None:
        header_df = reader.csv(path)
        names = header_df.columns
        # Headers must match across files. A single file may have blank or duplicate names, which Spark numbers.
        raw_df = reader.schema(_text_schema(names)).csv(
            path, enforceSchema=len(header_df.inputFiles()) == 1
        )
        types = _infer_types(
            raw_df, names, _has_extra_fields_sql(_CORRUPT_RECORD_COLUMN, names), lenient
        )
    else:
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        names = declared_schema.names
        types = [field.dataType.simpleString() for field in declared_schema]
        # Reference every column in the error, because Spark skips the field count check once a column is pruned.
        error_sql = f"raise_error(concat_ws(',', '{_EXTRA_FIELDS_MESSAGE}', {', '.join(map(quoted, names))}))"
        raw_df = (
            reader.schema(_text_schema(names))
            .csv(path)
            .filter(
                f"IF({_has_extra_fields_sql(_CORRUPT_RECORD_COLUMN, names)}, {error_sql}, true)"
            )
        )
    return raw_df.selectExpr(*map(_typed_column_sql, names, types))


def _text_schema(names: Sequence[str]) -> str:
    return ", ".join(
        f"{quoted(name)} string" for name in (*names, _CORRUPT_RECORD_COLUMN)
    )


def _has_extra_fields_sql(corrupt_record_column: str, names: Sequence[str]) -> str:
    """Build a SQL predicate that detects extra fields in a corrupt record by counting its unquoted commas."""
    return f"""regexp_count(regexp_replace({corrupt_record_column}, '"[^"]*"', ''), ',') >= {len(names)}"""


def _infer_types(
    raw_df: DataFrame, names: Sequence[str], extra_fields_sql: str, lenient: bool = True
) -> list[str]:
    """Infer each string column's narrowest type in one scan. Raise `DataError` if a row matches `extra_fields_sql`."""

    def infer_type_sql(name: str) -> str:
        field = f"trim({quoted(name)})" if lenient else quoted(name)
        narrowest_type = type_name_sql(f"max({type_rank_sql(field, FILE_INFINITIES)})")
        all_boolean = f"bool_and({boolean_sql(field)} IS NOT NULL) FILTER (WHERE NOT {is_missing_sql(field)})"
        return (
            f"IF({all_boolean}, 'boolean', {narrowest_type})"
            if lenient
            else narrowest_type
        )

    n_malformed, *types = raw_df.selectExpr(
        f"count_if({extra_fields_sql})", *map(infer_type_sql, names)
    ).first()
    if n_malformed:
        raise DataError(f"{n_malformed} lines have {_EXTRA_FIELDS_MESSAGE}")
    return types


def _typed_column_sql(name: str, column_type: str) -> str:
    field = quoted(name) if column_type == "string" else f"trim({quoted(name)})"
    null_or_error_sql = f"IF({is_missing_sql(field)}, NULL, raise_error(concat('not a {column_type}: ', {field})))"
    return f"coalesce({value_sql(field, column_type, FILE_INFINITIES)}, {null_or_error_sql}) AS {quoted(name)}"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all text files under `path` as (file, line_no, line_text), with 1-based line numbers.

    Large files are still read in parallel: lines are numbered within each file split, then offset
    by the line counts of the preceding splits.
    """
    split_key = ["file", "split_start"]
    lines_df = spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS serial",
        "value AS line_text",
    )
    splits_df = lines_df.groupBy(*split_key).agg(
        count("*").alias("n"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("n").over(Window.partitionBy("file").orderBy("split_start"))
    offsets_df = splits_df.select(
        *split_key, (last_line_no - col("last_serial")).alias("offset")
    )
    return lines_df.join(offsets_df, split_key).selectExpr(
        "file", "serial + offset AS line_no", "line_text"
    )


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of CSV files with headers into the schema of the `csv_lines` table.

    For `<upload_id>/features.csv`, `<upload_id>/labels.csv` and `<upload_id>/labelled.csv`, the path gives the
    upload id and file kind. Any other file is a separate labelled upload, identified by a hash of its path.
    """
    path_pattern = r"r'/([0-9]{1,18})/(features|labels|labelled)\.csv$'"
    return read_lines(spark, folder).selectExpr(
        f"IF(file RLIKE {path_pattern}, bigint(regexp_extract(file, {path_pattern}, 1)), xxhash64(file)) AS upload_id",
        f"IF(file RLIKE {path_pattern}, regexp_extract(file, {path_pattern}, 2), 'labelled') AS file_kind",
        "line_no",
        "line_text",
    )


def read_csv_pair(
    spark: SparkSession, features_file: str, labels_file: str
) -> DataFrame:
    """Join two CSV files with headers but no key by row position, returning one table keyed by `row_no`.

    Types are inferred, and multiline rows are not supported. Raises `DataError` if the row counts differ,
    a line has too many fields, or a path contains multiple files, whose row order would be undefined.
    """
    file_dfs, headers = [], {}
    for kind, path, text_column in (
        ("features", features_file, "features_text"),
        ("labels", labels_file, "label_text"),
    ):
        lines_df = read_lines(spark, path)
        if len(lines_df.inputFiles()) != 1:
            raise DataError(f"{path} must be a single file to be paired by position")
        file_dfs.append(
            lines_df.selectExpr(
                "0L AS upload_id", f"'{kind}' AS file_kind", "line_no", "line_text"
            )
        )
        headers[text_column] = (
            spark.read.options(**_CSV_OPTIONS)
            .csv(path, recursiveFileLookup=True)
            .columns
        )
    names = [name for header in headers.values() for name in header]
    if not all(headers.values()) or len(
        {name.lower() for name in ("row_no", *names)}
    ) <= len(names):
        raise DataError(
            f"both files need a header, with names that differ from each other and from row_no: {names}"
        )
    pairs_df, uploads_df = pair_by_position(store(union_all(file_dfs)))
    upload_stats = uploads_df.first()
    if upload_stats.refused:
        raise DataError(
            f"{upload_stats.n_features} feature rows do not pair with {upload_stats.n_labels} labels"
        )

    parsed_df = pairs_df.withColumns(
        {
            text_column: from_csv(
                text_column, _text_schema(header), _CSV_IMPORT_OPTIONS
            )
            for text_column, header in headers.items()
        }
    )
    extra_fields_sql = " OR ".join(
        _has_extra_fields_sql(f"{text_column}.{_CORRUPT_RECORD_COLUMN}", header)
        for text_column, header in headers.items()
    )
    fields = [
        f"{text_column}.{quoted(name)}"
        for text_column, header in headers.items()
        for name in header
    ]
    flattened_df = parsed_df.selectExpr(
        "row_no", f"{extra_fields_sql} AS {_CORRUPT_RECORD_COLUMN}", *fields
    )
    return flattened_df.selectExpr(
        "row_no",
        *map(
            _typed_column_sql,
            names,
            _infer_types(flattened_df, names, _CORRUPT_RECORD_COLUMN),
        ),
    )
