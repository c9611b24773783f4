"""Tests that per-task memory use during training stays bounded for both long and wide tables."""

from contextlib import ExitStack

import numpy as np
import pytest
from pyspark.accumulators import AccumulatorParam
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    randn,
    spark_partition_id,
    timestamp_seconds,
)

from classmill import frames
from classmill.model import Scaler
from classmill.plans import deployment, experiments, models
from classmill.sources.tables import FEATURES
from classmill.streaming.runtime import session_settings
from classmill.training import blocks, fit_logistic_regression, fitting, groups, newton
from tests.awkward_tables import SERVICES, model_versions, write_tables
from tests.brute_force import solve

MAX_BYTES = 9 << 20


class MaxAccumulatorParam(AccumulatorParam):
    def zero(self, value):
        return 0

    def addInPlace(self, value1, value2):
        return max(value1, value2)


@pytest.fixture
def held_bytes(spark, monkeypatch):
    """Return an accumulator tracking the size in bytes of the largest Arrow batch or matrix in any training task."""
    peak_bytes = spark.sparkContext.accumulator(0, MaxAccumulatorParam())
    original_unpack = blocks.unpack

    def track_sizes(batches):
        for batch in batches:
            peak_bytes.add(batch.nbytes)
            yield batch

    monkeypatch.setattr(
        fitting,
        "unpack",
        lambda batches, strata: track_sizes(
            original_unpack(track_sizes(batches), strata)
        ),
    )
    return peak_bytes


def labelled(spark, n_rows, feature_names):
    """Build a single-partition DataFrame with an `id`, a binary `target` and features correlated with the target."""
    df = spark.range(n_rows, numPartitions=1).withColumn("target", col("id") % 2)
    return df.withColumns(
        {
            name: randn(seed) + col("target") / (seed + 1)
            for seed, name in enumerate(feature_names)
        }
    )


def test_wide_table_fit_processes_all_rows_in_bounded_batches(spark, held_bytes):
    feature_names = [f"x{i}" for i in range(24)]
    df = labelled(spark, 70_000, feature_names)
    fit = fit_logistic_regression(df, Scaler.identity(feature_names), "target")
    table = df.toArrow()
    expected = solve(
        np.column_stack([table[name] for name in feature_names]),
        table["target"].to_numpy(),
    )
    assert 0 < held_bytes.value <= MAX_BYTES
    assert fit.n_rows == 70_000
    assert fit.model.matrix == pytest.approx(expected.matrix, abs=1e-5)


def test_warm_start_refits_only_when_new_class_appears(monkeypatch):
    max_class_per_fit = []
    original_fit = newton.WarmStart._fit
    monkeypatch.setattr(
        newton.WarmStart,
        "_fit",
        lambda self, rows: max_class_per_fit.append(rows.classes.max())
        or original_fit(self, rows),
    )
    warm_start = newton.WarmStart(np.zeros((2, 2)), 500, 1.0)
    rng = np.random.default_rng(0)
    for n_classes in (2, 2, 3, 2, 3):
        classes = np.arange(100) % n_classes
        warm_start.sums(
            newton.Rows.standardized(
                rng.normal(classes)[None], [0], [1], classes, np.ones(100)
            )
        )
    assert max_class_per_fit == [1, 2]


def test_arrow_batch_size_is_restored_when_last_overlapping_context_exits(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    for user_settings in ({}, {config_key: "50000000"}):
        with session_settings(spark, user_settings):
            with ExitStack() as stack:
                with frames.small_arrow_batches(spark):
                    stack.enter_context(frames.small_arrow_batches(spark))
                assert spark.conf.get(config_key) == str(frames.ARROW_BATCH_BYTES)
            assert spark.conf.get(config_key, None) == user_settings.get(config_key)


def make_data_dir(spark, folder, table_name, df, **extra_tables):
    """Create a data directory with the test model catalog, any small `extra_tables`, and `df` saved as `table_name`."""
    tables = {
        "model_versions": model_versions(),
        "model_services": list(SERVICES.items()),
        **extra_tables,
    }
    data_dir = write_tables(folder, tables)
    df.write.mode("append").parquet(f"{data_dir}/{table_name}.parquet")
    return data_dir


@pytest.fixture(scope="module")
def long_dir(spark, tmp_path_factory):
    df = labelled(spark, 280_000, FEATURES).withColumnRenamed("id", "specimen_id")
    df = df.withColumns(
        {"site_id": lit(1).cast("bigint"), "measured_at": timestamp_seconds(lit(0))}
    )
    return make_data_dir(spark, tmp_path_factory.mktemp("long"), "specimens", df)


def test_long_table_refit_uses_bounded_batches(spark, long_dir, held_bytes):
    assert models.warm_start_refit(spark, long_dir).count() == len(FEATURES) + 1
    assert 0 < held_bytes.value <= MAX_BYTES


def test_deployed_scan_model_is_fitted_in_bounded_batches(spark, tmp_path, held_bytes):
    feature_names = [f"x{i}" for i in range(24)]
    df = labelled(spark, 60_000, feature_names).withColumn(
        "readings", array(feature_names)
    )
    scans_df = df.selectExpr("id AS scan_id", "readings", "string(target) AS target")
    data_dir = make_data_dir(
        spark,
        tmp_path / "data",
        "scans",
        scans_df,
        scan_features=list(enumerate(feature_names)),
    )
    catalog = deployment.deploy_all_models(
        spark, data_dir, str(tmp_path / "out"), "scans"
    )
    assert list(catalog.read().newest().model.scaler.features) == feature_names
    assert 0 < held_bytes.value <= MAX_BYTES


def test_group_and_shard_partition_counts_scale_with_data_size(spark, monkeypatch):
    def record_partition_count(shards_df, *args):
        shard_partition_counts.append(shards_df.rdd.getNumPartitions())
        return original_fit_large_groups(shards_df, *args)

    shard_partition_counts = []
    original_fit_large_groups = groups._fit_large_groups
    n_tasks = spark.sparkContext.defaultParallelism + 2
    monkeypatch.setattr(groups, "_fit_large_groups", record_partition_count)
    monkeypatch.setattr(groups, "_TASK_BYTES", 100 * (groups._ROW_BYTES + 8))
    site = expr(f"IF(id < {100 * n_tasks}, id DIV 10, -1)")
    df = labelled(spark, 200 * n_tasks, ["x"]).withColumn("site", site)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        models_df, _ = groups.fit_per_group(
            df, ["id"], "site", ["x"], "target", shard_rows=50
        )
        task_assignments = models_df.select(
            "site", "n_train", spark_partition_id().alias("task")
        ).collect()
    assert shard_partition_counts == [n_tasks]
    assert len({row.task for row in task_assignments if row.site >= 0}) == n_tasks
    assert sum(row.n_train for row in task_assignments) == 200 * n_tasks


def test_long_table_feature_ablation_uses_bounded_batches(spark, long_dir, held_bytes):
    results = experiments.feature_ablation(spark, long_dir).collect()
    assert {row.left_out: row.n_test for row in results} == dict.fromkeys(
        ["none", *FEATURES], 56_000
    )
    assert 0 < held_bytes.value <= MAX_BYTES
