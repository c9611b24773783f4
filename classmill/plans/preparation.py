"""Jobs for feature scaling and train/test splitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from classmill.frames import create_local_df
from classmill.functions.values import all_finite
from classmill.operators import scaling, splitting
from classmill.operators.features import unpivot_features
from classmill.operators.preprocessing import preprocess
from classmill.plans.inputs import (
    OBSERVATION_KEY,
    SCAN_KEY,
    SPECIMEN_KEY,
    complete_scans,
    labelled_specimens,
)
from classmill.plans.steps import (
    resolve_job_folder,
    preprocess_and_store,
    rejoin_datasets,
)
from classmill.sources.catalog import Catalog
from classmill.sources.model_store import save_scaler
from classmill.sources.tables import FEATURES, LABEL, read_table
from classmill.storage import store


def preprocess_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile, clean, standardise and split the specimens into four CSV datasets, and read them back."""
    folder = resolve_job_folder(spark, output_dir, "preprocess_dataset")
    _, datasets = preprocess_and_store(
        labelled_specimens(spark, data_dir), SPECIMEN_KEY, LABEL, folder, "csv"
    )
    return rejoin_datasets(datasets, SPECIMEN_KEY)


def preprocess_scale_on_train(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split and standardise the complete specimens, fitting the scaler on the training set to avoid data leakage."""
    folder = resolve_job_folder(spark, output_dir, "preprocess_scale_on_train")
    prepared = preprocess(
        labelled_specimens(spark, data_dir),
        SPECIMEN_KEY,
        LABEL,
        trust_key=True,
        scale_on="train",
    )
    save_scaler(spark, prepared.scaler, f"{folder}/scaler.json")
    return prepared.standardized().select(*SPECIMEN_KEY, "split", *FEATURES, LABEL)


def fit_scaler(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the mean and scale of each feature of the complete scans."""
    folder = resolve_job_folder(spark, output_dir, "fit_scaler")
    scans, feature_names = complete_scans(spark, data_dir)
    rows = [
        (i, feature_names[i], moments.n, moments.mean, moments.scale)
        for i, moments in enumerate(scaling.feature_moments(scans, feature_names))
        if moments.n
    ]
    scaler_df = create_local_df(
        spark,
        rows,
        "feature_no bigint, feature_name string, n bigint, mean double, scale double",
    )
    return store(scaler_df.coalesce(1), f"{folder}/scaler")


def standardize_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the complete scans as a wide, standardised table; return one z-score per scan and feature."""
    folder = resolve_job_folder(spark, output_dir, "standardize_matrix")
    scans, feature_names = complete_scans(spark, data_dir)
    wide_df = store(
        scaling.standardize(scans, scaling.fit_scaler(scans, feature_names)),
        f"{folder}/standardized",
    )
    return unpivot_features(wide_df, SCAN_KEY, feature_names, "z")


def apply_stored_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each observation with the latest stored model's scaler; non-finite values become null."""
    scaler = Catalog.read(spark, data_dir).newest().model.scaler
    observations = read_table(spark, data_dir, "observations").select(
        *OBSERVATION_KEY, *FEATURES
    )
    cleaned = observations.withColumns(
        {name: when(all_finite([name]), col(name)) for name in FEATURES}
    )
    return scaling.standardize(cleaned.dropDuplicates(list(OBSERVATION_KEY)), scaler)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all specimens exactly 80/20, deterministically by specimen ID."""
    return splitting.train_test_split(
        read_table(spark, data_dir, "specimens").select(*SPECIMEN_KEY), SPECIMEN_KEY
    )


def split_keyless_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the specimens' measurements exactly 80/20 without using their IDs."""
    return splitting.split_keyless(
        read_table(spark, data_dir, "specimens").select(*FEATURES, LABEL)
    )


def stable_approx_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the specimens approximately 80/20, keeping assignments stable when rows are added or removed."""
    return splitting.stable_split(
        read_table(spark, data_dir, "specimens").select(*SPECIMEN_KEY), SPECIMEN_KEY
    )
