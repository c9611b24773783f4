"""Views of the input tables shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from classmill.frames import run_concurrently
from classmill.functions.values import all_finite
from classmill.operators.features import load_labeled_table
from classmill.operators.pairing import latest_per_key
from classmill.operators.preprocessing import PreparedDataset, preprocess
from classmill.operators.profiling import drop_missing
from classmill.operators.requests import validate_requests
from classmill.plans.steps import join_features_and_labels, report_profile
from classmill.sources.quarantine import REASON_COLUMN, quarantine_invalid_rows
from classmill.sources.tables import (
    FEATURES,
    LABEL,
    read_feature_names,
    read_table,
    table_path,
)

SPECIMEN_KEY = ("specimen_id",)
SCAN_KEY = ("scan_id",)
OBSERVATION_KEY = ("observation_id",)


def labelled_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the specimens as (specimen_id, features, target). Fails if the files lack any of these columns."""
    return read_table(spark, data_dir, "specimens", verify=True).select(
        *SPECIMEN_KEY, *FEATURES, LABEL
    )


def complete_specimens(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Return the specimens with no missing values in the features, the target or `extra_cols`."""
    specimens = read_table(spark, data_dir, "specimens").select(
        *SPECIMEN_KEY, *extra_cols, *FEATURES, LABEL
    )
    return drop_missing(specimens, [*extra_cols, *FEATURES, LABEL])


def prepare_specimens(spark: SparkSession, data_dir: str) -> PreparedDataset:
    """Fit a scaler on all complete specimens and split them 80/20 into training and test sets."""
    return preprocess(
        labelled_specimens(spark, data_dir), SPECIMEN_KEY, LABEL, trust_key=True
    )


def scorable_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the specimens valid for model evaluation: those with finite features and a non-null target."""
    return read_table(spark, data_dir, "specimens").filter(
        all_finite(FEATURES) & col(LABEL).isNotNull()
    )


def scan_feature_names(spark: SparkSession, data_dir: str) -> list[str]:
    return read_feature_names(spark, table_path(data_dir, "scan_features"))


def complete_scans(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Return the scans with no missing values as (scan_id, feature columns, target), and the feature names."""
    feature_names = scan_feature_names(spark, data_dir)
    scans = drop_missing(read_table(spark, data_dir, "scans"), ["readings", LABEL])
    wide_df, _ = load_labeled_table(scans, SCAN_KEY, "readings", feature_names, LABEL)
    return wide_df, feature_names


def latest_identifications(identifications: DataFrame) -> DataFrame:
    """Return the latest identification for each observation."""
    return latest_per_key(
        identifications, OBSERVATION_KEY, ["identified_at", "identification_id"]
    )


def labelled_observations(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Join each valid observation to its latest label; quarantine unmatched and invalid rows."""
    observations = read_table(spark, data_dir, "observations").select(
        *OBSERVATION_KEY, *FEATURES
    )
    identifications = read_table(spark, data_dir, "identifications")
    features = observations.dropDuplicates(list(OBSERVATION_KEY))
    labels = latest_identifications(identifications)
    valid_df, _, _ = run_concurrently(
        spark,
        lambda: join_features_and_labels(
            features, labels, OBSERVATION_KEY, LABEL, folder
        ),
        lambda: report_profile(
            observations, FEATURES, f"{folder}/features_profile.json"
        ),
        lambda: report_profile(
            identifications, [LABEL], f"{folder}/labels_profile.json"
        ),
    )
    return valid_df


def validated_requests(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Deduplicate and validate the requests, returning (request_id, `extra_cols`, body, instances, error)."""
    requests = read_table(spark, data_dir, "scoring_requests").select(
        "request_id", *extra_cols, "body"
    )
    return validate_requests(requests.distinct(), len(FEATURES))


def valid_requests(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Return (request_id, instances) for each valid request; quarantine invalid requests with their body."""
    validated = validated_requests(spark, data_dir).selectExpr(
        "request_id",
        "instances",
        f"error AS {REASON_COLUMN}",
        "IF(error IS NULL, NULL, body) AS body",
    )
    return quarantine_invalid_rows(validated, f"{folder}/requests").drop("body")
