"""Tests for parsing, reading and writing CSV. All malformed input here is synthetic."""

import math
import re
import struct
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import raise_error

from classmill.errors import DataError
from classmill.frames import create_local_df
from classmill.functions.csv_fields import MISSING_TOKENS, whole_number_sql
from classmill.operators.csv_lines import pair_by_position, parse_fields
from classmill.plans import datasets, uploads
from classmill.plans.datasets_sql import WRITE_CSV_ROUND_TRIP
from classmill.plans.steps import import_csv
from classmill.plans.uploads_sql import PAIR_CSV_BY_POSITION, UPLOAD_LENGTHS
from classmill.sources.csv_files import (
    export_csv,
    read_csv,
    read_csv_pair,
    read_exported_csv,
    read_upload_folder,
    write_csv,
)
from classmill.sources.tables import read_table
from classmill.streaming.runtime import session_settings
from tests.sql_support import assert_matches_sql

DECIMAL_STRINGS = st.from_regex(
    r"[+-]?([019]{1,20}\.?0{0,25}[05]?|\.[05]{1,3})([eE][+-]?[0-2]?[0-9])?",
    fullmatch=True,
)
EDGE_CASE_DECIMALS = [
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808.0",
    "9007199254740993.0",
    "2." + "0" * 45 + "1",
    "0." + "9" * 25,
    "0" * 60 + "7.0",
    "1" + "0" * 50 + "e-50",
]


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(DECIMAL_STRINGS, min_size=30, max_size=60))
def test_integers_are_parsed_without_precision_loss(spark, texts):
    def parse_bigint(text):
        value = Fraction(re.sub(r"\.(?!\d)", "", text))
        return (
            int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None
        )

    fields_df = create_local_df(
        spark, zip([*texts, *EDGE_CASE_DECIMALS]), "field string"
    )
    for text, value in fields_df.selectExpr(
        "field", whole_number_sql("field")
    ).collect():
        assert value == parse_bigint(text), text


def test_extreme_fields_are_parsed_quickly(spark):
    lines = [
        "1e999,0e999999999",
        "1,1e-999999999",
        "1,1e999999999",
        "9" * 200_000 + "x,1",
        "1,2\n",
        "," * 100_000,
    ]
    parsed_df = parse_fields(
        create_local_df(spark, zip(lines), "line string"),
        "line",
        {"x": "double", "y": "bigint"},
    )
    assert (
        parsed_df.select("x", "y", "malformed").collect()
        == [(math.inf, 0, False)] + [(None, None, True)] * 5
    )


def test_read_csv_schema_inference_ignores_missing_value_tokens(spark, tmp_path):
    null_lines = [f"{token},{token},{token},{token}" for token in MISSING_TOKENS]
    data_lines = ['7,1.5,"a, ""b""",', " 8 ,inf,5.2d,"]
    (tmp_path / "gaps.csv").write_text(
        "\n".join(["n,x.y (cm),name,void", *null_lines, *data_lines])
    )
    df = read_csv(spark, f"{tmp_path}/gaps.csv")
    assert df.dtypes == [
        ("n", "bigint"),
        ("x.y (cm)", "double"),
        ("name", "string"),
        ("void", "double"),
    ]
    assert df.collect() == [(None,) * 4] * len(null_lines) + [
        (7, 1.5, 'a, "b"', None),
        (8, math.inf, "5.2d", None),
    ]


def test_read_csv_infers_boolean_columns(spark, tmp_path):
    (tmp_path / "flags.csv").write_text(
        "thorny,note\nTrue,true\n FALSE,maybe\nNA,false\n"
    )
    df = read_csv(spark, f"{tmp_path}/flags.csv")
    assert df.dtypes == [("thorny", "boolean"), ("note", "string")]
    assert df.collect() == [(True, "true"), (False, "maybe"), (None, "false")]


def test_read_csv_allows_unnamed_column_but_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "indexed.csv").write_text(",x,y\n0,2,3\n")
    assert read_csv(spark, f"{tmp_path}/indexed.csv").first().asDict() == {
        "_c0": 0,
        "x": 2,
        "y": 3,
    }
    (tmp_path / "part-1.csv").write_text("x,y\n1,2\n")
    (tmp_path / "part-2.csv").write_text("y,x\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, f"{tmp_path}/part-*.csv")


def test_read_csv_enforces_explicit_schema(spark, tmp_path):
    (tmp_path / "table.csv").write_text("x,y\n1,2.0\nNA,junk\n")
    assert read_csv(spark, str(tmp_path), "x double, y string").collect() == [
        (1.0, "2.0"),
        (None, "junk"),
    ]
    with pytest.raises(Exception, match="not a bigint: junk"):
        read_csv(spark, str(tmp_path), "x double, y bigint").collect()
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), "y string, x string").collect()


@pytest.mark.parametrize("line_breaks", [False, True])
def test_read_csv_pads_missing_fields_but_rejects_extra_fields(
    spark, tmp_path, line_breaks
):
    (tmp_path / "short.csv").write_text('name,x,y\n"a,b,c,d"\ne,1,2\n')
    padded_df = read_csv(spark, f"{tmp_path}/short.csv", line_breaks=line_breaks)
    assert padded_df.collect() == [("a,b,c,d", None, None), ("e", 1, 2)]

    # A decimal comma is read as a delimiter and shifts the remaining fields on that line.
    (tmp_path / "long.csv").write_text("x,y\n1.5,2\n1,5,2\n")
    with pytest.raises(DataError, match="more fields"):
        read_csv(spark, f"{tmp_path}/long.csv", line_breaks=line_breaks)
    with pytest.raises(Exception, match="more fields"):
        read_csv(
            spark, f"{tmp_path}/long.csv", "x double, y bigint", line_breaks
        ).select("y").collect()


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rng = np.random.default_rng(5)
    numbers = [
        x for x in struct.unpack("400d", rng.bytes(3_200)) if not math.isnan(x)
    ] + [-0.0, 2e23, -math.inf]
    texts = [
        "".join(rng.choice(list("a ,\"\\\n\r\t#é'﻿"), rng.integers(1, 5)))
        for _ in numbers[2:]
    ]
    df = create_local_df(
        spark,
        zip([*texts, "NA", " #text, `1`"], numbers),
        '` #text, ``1``` string, `x."y"` double',
    )
    write_csv(df, f"{tmp_path}/table")
    reloaded_df = read_exported_csv(spark, f"{tmp_path}/table", df.schema)
    assert sorted(map(repr, reloaded_df.collect())) == sorted(map(repr, df.collect()))
    assert reloaded_df.count() == len(numbers)


def test_export_overwrites_previous_export_only_on_success(
    spark, awkward_dir, sample_dir, tmp_path
):
    datasets.write_csv_round_trip(spark, sample_dir, str(tmp_path))
    reexported_df = datasets.write_csv_round_trip(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(reexported_df, awkward_dir, WRITE_CSV_ROUND_TRIP, tolerance=0)

    export_path = f"{tmp_path}/observations"
    with pytest.raises(Exception, match="disk full"):
        export_csv(
            spark.range(3).select(raise_error("disk full").cast("string")), export_path
        )
    reloaded_df = spark.read.csv(export_path, header=True)
    assert (reloaded_df.columns, reloaded_df.count()) == (
        reexported_df.columns,
        reexported_df.count(),
    )


def test_export_does_not_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        export_csv(spark.range(3), str(tmp_path))


def test_exported_infinities_are_read_back_as_doubles(spark, tmp_path):
    df = create_local_df(
        spark,
        [(1, math.inf), (2, -math.inf), (3, 0.5), (4, None)],
        "id bigint, x double",
    )
    write_csv(df, f"{tmp_path}/table")
    for schema in (None, df.schema):
        assert (
            sorted(read_csv(spark, f"{tmp_path}/table", schema).collect())
            == df.collect()
        )


def test_import_handles_mixed_line_endings_and_preserves_strings(spark, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files/a.csv").write_bytes(
        b'id,"x, y",flag,code\n1,+inf,True,"7 "\n2,"NA",False,8\n'
    )
    (tmp_path / "files/b.csv").write_bytes(b'id,"x, y",flag,code\r\n3,2,True,9\r\n')
    df = import_csv(spark, f"{tmp_path}/files", str(tmp_path))
    assert df.dtypes == [
        ("id", "bigint"),
        ("x, y", "double"),
        ("flag", "string"),
        ("code", "string"),
    ]
    assert sorted(df.collect()) == [
        (1, math.inf, "True", "7 "),
        (2, None, "False", "8"),
        (3, 2.0, "True", "9"),
    ]
    assert '"x, y": 1' in (tmp_path / "profile.json").read_text()


def test_pair_by_position_preserves_line_order_across_input_splits(spark, tmp_path):
    (tmp_path / "12").mkdir()
    (tmp_path / "12/features.csv").write_text(
        "a,b,c,d\n" + "".join(f"{i},0,0,0\n" for i in range(5_000))
    )
    (tmp_path / "12/labels.csv").write_bytes(
        b"target\r\n" + b"".join(b"%d\r\n\r\n" % i for i in range(5_000))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        pairs_df, _ = pair_by_position(
            read_upload_folder(spark, str(tmp_path)), lines_per_block=700
        )
        assert sorted(pairs_df.collect()) == [
            (12, i, f"{i},0,0,0", str(i)) for i in range(5_000)
        ]


def test_read_csv_pair_joins_by_position_and_infers_schema(spark, tmp_path):
    files = {
        "x": "size (cm),n.spots\n1.5,3\n\nNA,4\n",
        "y": "kind\nlow\nhigh",
        "short": "k\n1",
        "wide": "k\n1\n1,2",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_text(text)
    df = read_csv_pair(spark, f"{tmp_path}/x.csv", f"{tmp_path}/y.csv")
    assert df.dtypes == [
        ("row_no", "bigint"),
        ("size (cm)", "double"),
        ("n.spots", "bigint"),
        ("kind", "string"),
    ]
    assert sorted(df.collect()) == [(0, 1.5, 3, "low"), (1, None, 4, "high")]
    for labels_file, message in (
        ("short.csv", "do not pair"),
        ("wide.csv", "more fields"),
        ("", "single file"),
    ):
        with pytest.raises(DataError, match=message):
            read_csv_pair(spark, f"{tmp_path}/x.csv", f"{tmp_path}/{labels_file}")


@pytest.mark.parametrize("labels", ["", "X\n1\n"])
def test_read_csv_pair_requires_distinct_column_names(spark, tmp_path, labels):
    (tmp_path / "x.csv").write_text("x\n1\n")
    (tmp_path / "y.csv").write_text(labels)
    with pytest.raises(DataError, match="need a header"):
        read_csv_pair(spark, f"{tmp_path}/x.csv", f"{tmp_path}/y.csv")


def test_read_csv_pair_handles_quoted_headers_and_labels(spark, tmp_path):
    (tmp_path / "x.csv").write_text('"width, dry",height\n"1.5",3\n2.5,4\n')
    (tmp_path / "y.csv").write_text('kind\n"red, ""tall"""\n""\n')
    df = read_csv_pair(spark, f"{tmp_path}/x.csv", f"{tmp_path}/y.csv")
    assert df.columns == ["row_no", "width, dry", "height", "kind"]
    assert sorted(df.collect()) == [(0, 1.5, 3, 'red, "tall"'), (1, 2.5, 4, None)]


def test_pair_by_position_is_independent_of_block_size(spark, awkward_dir):
    pairs_df, _ = pair_by_position(
        read_table(spark, awkward_dir, "csv_lines"), lines_per_block=16
    )
    assert_matches_sql(pairs_df, awkward_dir, PAIR_CSV_BY_POSITION)


def test_rejected_uploads_are_reported_with_row_counts(spark, awkward_dir, tmp_path):
    uploads.pair_csv_by_position(spark, awkward_dir, str(tmp_path))
    rejected_df = spark.read.parquet(f"{tmp_path}/refused_uploads")
    assert_matches_sql(
        rejected_df,
        awkward_dir,
        f"FROM ({UPLOAD_LENGTHS}) WHERE n_features != n_labels",
    )


def test_read_csv_uploads_reads_from_directory(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/monday.csv").write_text(
        "a,b,c,d,target\n1,2,3,NA,2.0\n\n1,2,3,torn,2\n"
    )
    df = uploads.read_csv_uploads(
        spark, "", f"{tmp_path}/out", csv_folder=f"{tmp_path}/in"
    )
    assert sorted(df.drop("upload_id").collect()) == [
        (2, 1.0, 2.0, 3.0, None, 2, False),
        (4, *[None] * 5, True),
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/lines/outcome=quarantined")
    assert quarantined_df.select("line_text", "reason").collect() == [
        ("1,2,3,torn,2", "malformed")
    ]
