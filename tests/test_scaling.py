import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from classmill.errors import DataError
from classmill.frames import create_local_df
from classmill.operators.preprocessing import preprocess
from classmill.operators.scaling import Moments, fit_scaler, standardize


def test_scaler_uses_population_variance(spark):
    df = create_local_df(spark, [(1,), (2,), (3,)], "`x.1` int")
    scaled = standardize(df, fit_scaler(df, ["x.1"])).collect()
    assert [row[0] for row in scaled] == pytest.approx(
        [-math.sqrt(1.5), 0, math.sqrt(1.5)]
    )


def test_scaler_handles_constants_large_offsets_and_tiny_variances(spark):
    df = spark.range(0, 3_000, numPartitions=7).selectExpr(
        "0.1D AS constant",
        "id % 3 AS plain",
        "1e9 + id % 3 AS shifted",
        "1e-30 * (id % 3) AS tiny",
    )
    scaler = fit_scaler(df, df.columns)
    stddev = math.sqrt(2 / 3)
    assert (scaler.means[0], scaler.scales[0]) == (0.1, 1.0)
    assert scaler.scales[1:] == pytest.approx(
        [stddev, stddev, 1e-30 * stddev], rel=1e-7, abs=0
    )
    assert standardize(df, scaler).select("constant").distinct().collect() == [(0.0,)]


def test_mean_retains_precision_with_large_offset(spark):
    df = spark.range(0, 300_000, numPartitions=1).selectExpr("1e9 + id % 3 / 10 AS x")
    assert fit_scaler(df, ["x"]).means[0] == pytest.approx(1e9 + 0.1, abs=2e-7, rel=0)


@pytest.mark.parametrize(
    "values", [[1.0, math.inf], [-math.inf, -math.inf], [1.0, math.nan]]
)
def test_fit_scaler_rejects_non_finite_values(spark, values):
    with pytest.raises(DataError, match="'x'"):
        fit_scaler(create_local_df(spark, zip(values), "x double"), ["x"])


@given(st.lists(st.lists(st.floats(-1e3, 1e3), max_size=5), min_size=1).filter(any))
def test_merged_partition_moments_match_global_moments(partitions):
    merged = sum(
        (
            Moments(len(part), np.mean(part), np.std(part)) if part else Moments()
            for part in partitions
        ),
        Moments(),
    )
    values = np.concatenate(partitions)
    assert (merged.n, merged.mean, merged.deviation) == pytest.approx(
        (len(values), values.mean(), values.std()), abs=1e-9
    )


def test_scale_on_train_ignores_test_rows_but_rejects_infinite_values(spark):
    def fit_train_scaler(test_row_value):
        rows = [(i, test_row_value if i == 5 else float(i), i % 2) for i in range(12)]
        df = create_local_df(spark, rows, "id bigint, x double, target bigint")
        return preprocess(df, ["id"], "target", scale_on="train").scaler

    assert fit_train_scaler(1e300) == fit_train_scaler(5.0)
    with pytest.raises(DataError, match="infinite"):
        fit_train_scaler(math.inf)
