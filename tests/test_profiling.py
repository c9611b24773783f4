from math import inf, nan

import pytest

from classmill.errors import DataError
from classmill.frames import create_local_df
from classmill.operators.profiling import (
    assert_no_missing,
    drop_missing,
    has_missing,
    missing_counts,
    preview,
    table_shape,
)


@pytest.fixture
def gaps(spark):
    rows = [
        (1, 1.5, "a"),
        (2, None, "a"),
        (3, nan, "NaN"),
        (4, inf, ""),
        (5, 0.0, None),
    ]
    return create_local_df(spark, rows, "id bigint, `x.y` double, label string")


def test_only_null_and_numeric_nan_count_as_missing(gaps):
    assert sorted(missing_counts(gaps).collect()) == [
        ("id", 5, 0),
        ("label", 5, 1),
        ("x.y", 5, 2),
    ]
    assert [row.id for row in drop_missing(gaps).collect()] == [1, 4]
    assert [row.id for row in drop_missing(gaps, ["label"]).collect()] == [1, 2, 3, 4]


def test_has_missing_is_never_null(gaps):
    assert has_missing(gaps).collect() == [(5, True)]
    assert has_missing(drop_missing(gaps)).collect() == [(2, False)]
    assert has_missing(gaps.limit(0)).collect() == [(0, False)]


def test_assert_no_missing_reports_columns_with_missing_values(gaps):
    assert_no_missing(gaps, ["id"])
    with pytest.raises(DataError, match="'label': 1"):
        assert_no_missing(gaps, ["id", "label"])


def test_table_shape_does_not_count_grouping_columns(gaps):
    assert table_shape(gaps).collect() == [(5, 3)]
    assert ("a", 2, 2) in table_shape(gaps, ["label"]).collect()


@pytest.mark.parametrize(
    "n_rows, shown", [(0, []), (60, list(range(60))), (61, [*range(5), *range(56, 61)])]
)
def test_preview_truncates_only_long_tables(spark, n_rows, shown):
    df = spark.range(n_rows).selectExpr("id * 3 - 50 AS key").repartition(4)
    assert sorted(preview(df, "key").collect()) == [
        (i * 3 - 50, i, n_rows) for i in shown
    ]
