"""Input tables for the built-in jobs, each stored as `<name>.parquet` in a data folder."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from classmill.errors import DataError
from classmill.frames import collect_at_most

FEATURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")
LABEL = "target"

MAX_FEATURES = 100_000

FEATURES_SCHEMA = ", ".join(f"{name} double" for name in FEATURES)

SCHEMAS = {
    "specimens": f"specimen_id bigint, site_id bigint, measured_at timestamp, {FEATURES_SCHEMA}, target bigint",
    "scans": "scan_id bigint, site_id bigint, readings array<double>, target string",
    "scan_features": "feature_no bigint, feature_name string",
    "observations": f"observation_id bigint, site_id bigint, observed_at timestamp, {FEATURES_SCHEMA}",
    "identifications": "identification_id bigint, observation_id bigint, identified_at timestamp, target bigint",
    "label_pairs": (
        "pair_id bigint, classifier_id bigint, logged_at timestamp, true_label bigint, predicted_label bigint"
    ),
    "csv_lines": "upload_id bigint, file_kind string, line_no bigint, line_text string",
    "scoring_requests": "request_id bigint, service_name string, received_at timestamp, body string",
    "model_versions": (
        "model_id bigint, prefix string, published_at timestamp, classes array<bigint>, means array<double>, "
        "scales array<double>, weights array<array<double>>, intercepts array<double>"
    ),
    "model_services": "service_name string, model_id bigint",
}


class ParquetTable(NamedTuple):
    """A table's path (a single file or a folder) and its declared schema."""

    path: str
    schema: str


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def locate_table(data_dir: str, name: str) -> ParquetTable:
    return ParquetTable(table_path(data_dir, name), SCHEMAS[name])


def read_table(
    spark: SparkSession, data_dir: str, name: str, verify: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    Spark returns nulls for declared columns that are missing from the files. With `verify`, the file
    schema is validated first, and a missing column or type mismatch raises `DataError`.
    """
    path = table_path(data_dir, name)
    if verify:
        actual_types = dict(spark.read.parquet(path).dtypes)
        for field in StructType.fromDDL(SCHEMAS[name]):
            expected_type = field.dataType.simpleString()
            if actual_types.get(field.name) != expected_type:
                raise DataError(
                    f"{path} has no column {field.name} of type {expected_type}"
                )
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_feature_names(spark: SparkSession, path: str) -> list[str]:
    """Read the column names of a feature matrix from a table with the `scan_features` schema."""
    features_df = spark.read.schema(SCHEMAS["scan_features"]).parquet(path)
    rows = sorted(collect_at_most(features_df, MAX_FEATURES, "feature names"))
    if [row.feature_no for row in rows] != list(range(len(rows))):
        raise DataError(f"the features in {path} are not numbered from 0 without gaps")
    return [row.feature_name for row in rows]
