"""Labelled input sources for the training workflow.

Each source is read as a table of (key, features, label) and writes rows it cannot parse to a
quarantine folder.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from classmill.errors import DataError
from classmill.functions.sql import quoted
from classmill.operators.csv_lines import (
    LINE_KEY,
    UNTRAINABLE_REASONS,
    validate_labelled_lines,
)
from classmill.operators.features import feature_columns, load_labeled_table
from classmill.operators.pairing import attach_labels
from classmill.operators.splitting import require_unique_key, with_content_key
from classmill.sources.csv_files import read_csv, read_csv_pair
from classmill.sources.quarantine import (
    REASON_COLUMN,
    restrict_quarantine_reasons,
    quarantine_invalid_rows,
)
from classmill.sources.tables import SCHEMAS, read_feature_names

CONTENT_KEY = "row_key"

FileFormat = Literal["csv", "parquet"]


def read_dataset(
    spark: SparkSession,
    path: str,
    file_format: FileFormat,
    labels_path: str | None = None,
    key: Sequence[str] = (),
) -> DataFrame:
    """Read a table, joining its labels if they are stored separately at `labels_path`.

    `key` is the join key. Without one, both paths are read as single CSV files, since only those can
    be joined by row position. Raises `DataError` unless features and labels match one-to-one.
    """
    if labels_path is None:
        return (
            read_csv(spark, path) if file_format == "csv" else spark.read.parquet(path)
        )
    if key:
        features_df, labels_df = (
            read_dataset(spark, input_path, file_format)
            for input_path in (path, labels_path)
        )
        return attach_labels(features_df, labels_df, key, strict=True).drop(
            "status", "n_labels"
        )
    return read_csv_pair(spark, path, labels_path).drop("row_no")


@dataclass(frozen=True)
class TableInput:
    """A labelled table. `features` defaults to all columns except the key and the label.

    If `key` is empty, a surrogate key is derived from the row values alone. A declared key is validated,
    which requires a shuffle; set `trust_key` to skip this if it is known to be unique and non-null.
    Labels may be stored separately at `labels_path`.
    """

    path: str
    key: tuple[str, ...]
    label: str
    features: tuple[str, ...] | None = None
    file_format: FileFormat = "parquet"
    trust_key: bool = False
    labels_path: str | None = None

    @property
    def paths(self) -> list[str]:
        return [self.path, self.labels_path] if self.labels_path else [self.path]

    def read(self, spark: SparkSession, quarantine_path: str) -> DataFrame:
        df = read_dataset(
            spark, self.path, self.file_format, self.labels_path, self.key
        )
        columns = (
            *self.key,
            *(self.features or feature_columns(df, self.key, self.label)),
            self.label,
        )
        if missing_columns := [name for name in columns if name not in df.columns]:
            raise DataError(f"{self.path} lacks the columns {missing_columns}")
        if not self.key and CONTENT_KEY in columns:
            raise DataError(
                f"{self.path} has a column {CONTENT_KEY!r}; declare it as the key or leave it out"
            )
        if self.key and not self.trust_key:
            require_unique_key(df, self.key)
        df = df.select(*map(quoted, columns))
        return df if self.key else with_content_key(df, CONTENT_KEY)


@dataclass(frozen=True)
class MatrixInput:
    """A Parquet table with features in the array column `vector` and feature names in the table at `names_path`.

    The key is validated unless `trust_key` is set.
    """

    path: str
    names_path: str
    key: tuple[str, ...]
    vector: str
    label: str
    trust_key: bool = False

    @property
    def paths(self) -> list[str]:
        return [self.path, self.names_path]

    def read(self, spark: SparkSession, quarantine_path: str) -> DataFrame:
        feature_names = read_feature_names(spark, self.names_path)
        matrix_df = spark.read.parquet(self.path)
        if not self.trust_key:
            require_unique_key(matrix_df, self.key)
        valid_df, invalid_df = load_labeled_table(
            matrix_df, self.key, self.vector, feature_names, self.label
        )
        invalid_df.withColumn(REASON_COLUMN, lit("wrong_width")).write.parquet(
            quarantine_path
        )
        return valid_df


@dataclass(frozen=True)
class UploadInput:
    """All 'labelled' files in a table of uploaded CSV lines, as one dataset keyed by upload and line."""

    path: str
    features: tuple[str, ...]
    label: str

    key: ClassVar[tuple[str, ...]] = LINE_KEY

    @property
    def paths(self) -> list[str]:
        return [self.path]

    def read(self, spark: SparkSession, quarantine_path: str) -> DataFrame:
        lines_df = spark.read.schema(SCHEMAS["csv_lines"]).parquet(self.path)
        validated_df = restrict_quarantine_reasons(
            validate_labelled_lines(lines_df, self.features, self.label),
            UNTRAINABLE_REASONS,
        )
        return quarantine_invalid_rows(validated_df, quarantine_path).drop("line_text")


LabelledInput = TableInput | MatrixInput | UploadInput
