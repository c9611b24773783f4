"""Jobs that build, export and maintain labelled datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from classmill.frames import run_concurrently, union_all
from classmill.operators import features, labels, pairing
from classmill.operators.profiling import drop_missing
from classmill.plans.inputs import (
    OBSERVATION_KEY,
    SCAN_KEY,
    SPECIMEN_KEY,
    labelled_specimens,
    latest_identifications,
    scan_feature_names,
)
from classmill.plans.steps import resolve_job_folder, write_and_read_back
from classmill.sources.csv_files import export_csv, read_exported_csv
from classmill.sources.quarantine import REASON_COLUMN
from classmill.sources.stored_tables import KeyedTable
from classmill.sources.tables import LABEL, SCHEMAS, locate_table, read_table
from classmill.streaming.replay import replay_in_loads


def load_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Expand scan readings into named feature columns and write them with their labels as a wide CSV table.

    Scans with the wrong number of readings are quarantined. Returns the written data, one row per scan and feature.
    """
    folder = resolve_job_folder(spark, output_dir, "load_dataset")
    scans = read_table(spark, data_dir, "scans")
    feature_names = scan_feature_names(spark, data_dir)
    valid_scans, invalid_scans = features.load_labeled_table(
        scans, SCAN_KEY, "readings", feature_names, LABEL
    )
    stored, _ = run_concurrently(
        spark,
        lambda: write_and_read_back(valid_scans, f"{folder}/table", "csv"),
        lambda: invalid_scans.withColumn(
            REASON_COLUMN, lit("wrong_width")
        ).write.parquet(f"{folder}/quarantine"),
    )
    unpivoted = features.unpivot_features(
        stored, [*SCAN_KEY, LABEL], feature_names, "value"
    )
    return unpivoted.select(*SCAN_KEY, "feature_name", "value", LABEL)


def write_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the observations as CSV with a header, overwriting any previous export, and read them back."""
    path = (
        f"{resolve_job_folder(spark, output_dir, 'write_csv_round_trip')}/observations"
    )
    observations = read_table(spark, data_dir, "observations").drop("observed_at")
    export_csv(observations, path)
    return read_exported_csv(spark, path, observations.schema)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vector and label of each specimen with no missing values."""
    return features.assemble_features(
        drop_missing(labelled_specimens(spark, data_dir)), SPECIMEN_KEY, LABEL
    )


def attach_labels(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Join observations to identifications, with a `status` that flags keys without a one-to-one match.

    With `strict`, any observation id that is not 'paired' fails the job.
    """
    observations = read_table(spark, data_dir, "observations").drop(
        "site_id", "observed_at"
    )
    identifications = read_table(spark, data_dir, "identifications").dropDuplicates(
        ["identification_id"]
    )
    pairs = pairing.attach_labels(
        observations.dropDuplicates(list(OBSERVATION_KEY)),
        identifications.select(*OBSERVATION_KEY, LABEL),
        OBSERVATION_KEY,
        strict,
    )
    return pairs.select(
        *OBSERVATION_KEY, "status", "n_labels", *observations.columns[1:], LABEL
    )


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class index and decoded label of every labelled specimen and scan."""

    def encode_table(table_name: str, key: str) -> DataFrame:
        labelled = (
            read_table(spark, data_dir, table_name)
            .select(col(key).alias("row_id"), LABEL)
            .dropna()
        )
        label_index = labels.build_label_index(labelled, LABEL)
        decoded = labels.decode_labels(
            labels.encode_labels(labelled, LABEL, label_index), "label", label_index
        )
        return decoded.select(
            lit(table_name).alias("table_name"),
            "row_id",
            "class_index",
            col("label").cast("string"),
        )

    return union_all(
        run_concurrently(
            spark,
            lambda: encode_table("specimens", "specimen_id"),
            lambda: encode_table("scans", "scan_id"),
        )
    )


def upsert_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the identifications in batches into a table of each observation's current label.

    One batch is applied twice to simulate a retry; the upsert is idempotent.
    """
    folder = resolve_job_folder(spark, output_dir, "upsert_labels")
    table = KeyedTable(
        spark, f"{folder}/labels", SCHEMAS["identifications"], latest_identifications
    )
    replay_in_loads(spark, locate_table(data_dir, "identifications"), table.upsert)
    return table.read().select("observation_id", "identification_id", LABEL)
