import math

import pytest

from classmill.errors import DataError
from classmill.frames import create_local_df
from classmill.operators.features import (
    assemble_features,
    name_features,
    separate_features_label,
)
from classmill.operators.labels import decode_labels, encode_labels, build_label_index
from classmill.operators.pairing import attach_labels, latest_per_key
from classmill.plans import datasets, preparation
from classmill.sources.tables import read_table, table_path


@pytest.fixture
def table(spark):
    rows = [(1, 0.0, "a", 7), (2, -math.inf, "b", 0)]
    return create_local_df(
        spark, rows, "id bigint, `x.1 (cm)` double, target string, `a``b` int"
    )


def test_separate_features_label_preserves_key_and_feature_order(table):
    features_df, labels_df = separate_features_label(table, ["id"], "target")
    assert (features_df.columns, labels_df.columns) == (
        ["id", "x.1 (cm)", "a`b"],
        ["id", "target"],
    )


def test_name_features_inverts_assemble_features(table):
    assembled_df = assemble_features(table, ["id"], "target")
    assert assembled_df.collect() == [(1, [0.0, 7.0], "a"), (2, [-math.inf, 0.0], "b")]
    expanded_df = name_features(assembled_df, "features", ["x.1 (cm)", "a`b"])
    assert expanded_df.columns == ["id", "x.1 (cm)", "a`b", "target"]
    assert expanded_df.collect() == [(1, 0.0, 7.0, "a"), (2, -math.inf, 0.0, "b")]


def test_assemble_features_rejects_missing_label_column_or_non_numeric_feature(table):
    with pytest.raises(DataError, match="lacks the columns"):
        assemble_features(table.drop("target"), ["id"], "target")
    with pytest.raises(DataError, match="not numeric"):
        assemble_features(table, ["id"], "a`b")


@pytest.mark.parametrize(
    "job", [datasets.assemble_features, preparation.preprocess_dataset]
)
def test_jobs_reject_files_without_label_column(spark, awkward_dir, tmp_path, job):
    read_table(spark, awkward_dir, "specimens").drop("target").write.parquet(
        table_path(tmp_path, "specimens")
    )
    with pytest.raises(DataError, match="target"):
        job(spark, str(tmp_path))


@pytest.mark.parametrize("broadcast_up_to", [2, 1_000])
@pytest.mark.parametrize(
    "kind, ordered",
    [
        ("bigint", [-1, 2, *range(10, 200)]),
        ("string", ["", "B", "a", "a ", "é", "￮", "\U0001f33c"]),
    ],
)
def test_labels_are_indexed_in_sorted_order_and_round_trip(
    spark, kind, ordered, broadcast_up_to
):
    labels = [None, *reversed(ordered), *ordered[:2]]
    df = create_local_df(
        spark, enumerate(labels), f"id bigint, target {kind}"
    ).repartition(5)
    label_index = build_label_index(df, "target", broadcast_up_to)
    result_df = decode_labels(
        encode_labels(df, "target", label_index), "target", label_index
    )
    expected = [
        (i, None if label is None else ordered.index(label), label)
        for i, label in enumerate(labels)
    ]
    assert sorted(result_df.select("id", "class_index", "target").collect()) == expected


def test_attach_labels_reports_unmatched_and_duplicate_keys(spark):
    features_df = create_local_df(
        spark, [(1, 0.5), (2, 1.5), (3, 2.5), (5, 1.0), (5, 2.0)], "id bigint, x double"
    )
    labels_df = create_local_df(
        spark, [(1, 7), (3, 7), (3, 7), (4, 8), (5, 9)], "id bigint, y bigint"
    )
    assert sorted(
        attach_labels(features_df, labels_df, ["id"])
        .select("id", "status", "n_labels", "x", "y")
        .collect()
    ) == [
        (1, "paired", 1, 0.5, 7),
        (2, "no_label", 0, 1.5, None),
        (3, "several_labels", 2, 2.5, None),
        (4, "no_features", 1, None, None),
        (5, "several_features", 1, None, None),
    ]
    assert (
        attach_labels(
            features_df.filter("id = 1"),
            labels_df.filter("id = 1"),
            ["id"],
            strict=True,
        ).count()
        == 1
    )
    with pytest.raises(DataError, match="'no_label': 1"):
        attach_labels(
            features_df.filter("id < 3"),
            labels_df.filter("id < 3"),
            ["id"],
            strict=True,
        )


def test_latest_per_key_keeps_latest_row_even_with_null_value(spark):
    df = create_local_df(
        spark,
        [(1, 9, 1, 5), (1, None, 2, 2), (1, 9, 2, 1)],
        "id int, value int, time int, serial int",
    )
    assert latest_per_key(df, ["id"], ["time", "serial"]).collect() == [(1, None, 2, 2)]
