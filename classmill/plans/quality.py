"""Data profiling and quality check jobs that run before model training."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_append, col, explode, lit, when

from classmill.errors import DataError
from classmill.frames import create_local_df, union_all
from classmill.functions.calendar import utc_day
from classmill.functions.values import any_missing
from classmill.operators import profiling
from classmill.operators.splitting import find_split, count_test_rows
from classmill.plans.inputs import SPECIMEN_KEY
from classmill.plans.steps import resolve_job_folder, report
from classmill.sources.tables import FEATURES, LABEL, read_table

_MODELLED = (*FEATURES, LABEL)


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for the raw specimens, cleaned specimens and four train/test datasets.

    The split size is exact, so all counts can be derived from a single scan.
    """
    specimens = read_table(spark, data_dir, "specimens").select(*_MODELLED)
    shapes = profiling.table_shape(
        specimens.withColumn("complete", ~any_missing(specimens)), ["complete"]
    )
    row_counts = {row.complete: row.n_rows for row in shapes.collect()}
    n_complete = row_counts.get(True, 0)
    n_test = count_test_rows(n_complete)
    rows = [
        ("raw", sum(row_counts.values()), len(_MODELLED)),
        ("complete", n_complete, len(_MODELLED)),
    ]
    for split_name, n_rows in (("train", n_complete - n_test), ("test", n_test)):
        rows += [
            (f"{split_name}_features", n_rows, len(FEATURES)),
            (f"{split_name}_labels", n_rows, 1),
        ]
    return create_local_df(spark, rows, "dataset string, n_rows bigint, n_columns int")


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and NaNs per column in the specimens, observations and identifications tables."""
    return union_all(
        profiling.missing_counts(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("specimens", "observations", "identifications")
    )


def has_missing_by_site_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag, per site and UTC day, whether the observations have missing feature values and need cleaning."""
    observations = read_table(spark, data_dir, "observations")
    return profiling.has_missing(
        observations, FEATURES, ["site_id", utc_day("observed_at").alias("day")]
    )


def assert_labels_present(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the raw, cleaned, train and test specimens for missing labels.

    A failed check aborts a training run. Here it is recorded as `passed` = false, so
    that one failing stage does not hide the results of the others.
    """
    job_folder = resolve_job_folder(spark, output_dir, "assert_labels_present")
    specimens = read_table(spark, data_dir, "specimens")
    split = find_split(profiling.drop_missing(specimens, _MODELLED), SPECIMEN_KEY)
    row_stages = when(any_missing(specimens, _MODELLED), lit(["raw"])).otherwise(
        array_append(lit(["raw", "complete"]), split.side())
    )
    profiles = profiling.profile_parts(
        specimens.withColumn("stage", explode(row_stages)), [LABEL], col("stage")
    )

    results = {}
    for stage in ("raw", "complete", "train", "test"):
        results[stage] = {
            "n_rows": profiles[stage].n_rows,
            "n_missing_labels": profiles[stage].n_missing[LABEL],
        }
        results[stage]["passed"] = _passes_label_check(profiles[stage], stage)
    report(spark, f"{job_folder}/label_checks.json", results)
    rows = [(stage, *result.values()) for stage, result in results.items()]
    return create_local_df(
        spark,
        rows,
        "stage string, n_rows bigint, n_missing_labels bigint, passed boolean",
    )


def drop_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations with no null or NaN in any column."""
    return profiling.drop_missing(read_table(spark, data_dir, "observations")).drop(
        "observed_at"
    )


def preview_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five specimens by ID, with their row numbers and the total row count."""
    specimens = read_table(spark, data_dir, "specimens").select(
        "specimen_id", *_MODELLED
    )
    return profiling.preview(specimens, "specimen_id").select(
        "specimen_id", "row_no", *_MODELLED, "n_rows"
    )


def _passes_label_check(labels: profiling.TableProfile, stage: str) -> bool:
    try:
        labels.require_complete(f"the {stage} stage")
    except DataError as error:
        logging.getLogger(__name__).warning("%s", error)
        return False
    return True
