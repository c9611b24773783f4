import math
from collections import Counter

import pytest

from classmill.errors import DataError
from classmill.frames import create_local_df
from classmill.operators import shuffling
from classmill.operators.shuffling import find_split_boundaries
from classmill.operators.splitting import (
    find_folds,
    count_test_rows,
    split_keyless,
    stable_split,
    train_test_split,
    with_content_key,
)
from classmill.plans import preparation, uploads
from classmill.plans.inputs_sql import FEATURE_COLUMNS, USABLE_LABELLED_LINES
from classmill.sources.tables import FEATURES
from tests.brute_force import draw, standardized
from tests.sql_support import (
    assert_matches_sql,
    assert_same_rows,
    table_to_rows,
    run_sql,
)


def held_out(split_df):
    return {row.id for row in split_df.where("split = 'test'").collect()}


@pytest.mark.parametrize(
    "n_rows, n_test",
    [(0, 0), (2, 1), (5, 1), (12, 3), (150, 30), (151, 31), (5 * 10**17, 10**17)],
)
def test_count_test_rows_returns_20_percent_rounded_up(n_rows, n_test):
    assert count_test_rows(n_rows) == n_test


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_split_is_independent_of_partitioning(spark, n_partitions):
    assert held_out(
        train_test_split(spark.range(12).repartition(n_partitions), ["id"])
    ) == {5, 6, 8}


def test_composite_keys_containing_colons_do_not_collide(spark):
    keys_df = create_local_df(
        spark,
        [("a:b", "c"), ("a", "b:c"), ("a%3Ab", "c"), ("7", "2")],
        "first string, second string",
    )
    hashes = [
        row[0] for row in keys_df.select(shuffling.draw(keys_df.columns)).collect()
    ]
    assert len(set(hashes)) == 4 and hashes[-1] == draw("7:2")


def test_split_size_and_seed_are_configurable(spark):
    expected = set(sorted(range(100), key=lambda key: draw(key, seed=7))[:7])
    assert (
        held_out(train_test_split(spark.range(100), ["id"], test_size=0.07, seed=7))
        == expected
    )


@pytest.mark.parametrize(
    "keys, message",
    [
        ([1, 2, 2], "null or repeated"),
        ([1, 2, None], "null or repeated"),
        ([1], "train side empty"),
    ],
)
def test_split_rejects_invalid_keys_or_too_few_rows(spark, keys, message):
    with pytest.raises(DataError, match=message):
        train_test_split(create_local_df(spark, zip(keys), "id bigint"), ["id"])


def test_split_boundaries_are_exact_with_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(shuffling, "DIGITS_PER_PASS", 1)
    positions = [0, 1, 1_234, 1_235, 4_999, 5_000]
    boundaries = find_split_boundaries(
        spark.range(5_000), ["id"], lambda n_rows: positions
    )
    assert [
        sum(draw(key) < bound for key in range(5_000)) for bound in boundaries.bounds
    ] == positions


@pytest.mark.parametrize(
    "keep", ["true", "_draw_42 < '1'", "_draw_42 > 'c'"], ids=["uniform", "low", "high"]
)
def test_split_boundary_from_stored_hashes_is_exact_even_when_skewed(spark, keep):
    df = shuffling.with_hash_prefix(spark.range(40_000), ["id"]).where(keep)
    n_rows = df.count()
    bound = shuffling.find_split_boundary(df, ["id"], n_rows // 5, n_rows)
    for use_stored_prefix in (True, False):
        assert (
            df.where(
                shuffling.is_hash_below(bound, ["id"], 42, use_stored_prefix)
            ).count()
            == n_rows // 5
        )


@pytest.mark.parametrize("n_rows", [3, 5, 1_003])
def test_folds_are_balanced_contiguous_ranges_in_hash_order(spark, n_rows):
    df = spark.range(n_rows)
    folds = dict(df.select("id", find_folds(df, ["id"], 5).part()).collect())
    assert folds == {
        key: 5 * position // n_rows
        for position, key in enumerate(sorted(range(n_rows), key=draw))
    }


def test_sample_has_requested_size_when_lowest_hashes_are_held_out(spark):
    train_df = train_test_split(spark.range(5_000), ["id"]).where("split = 'train'")
    sample_df = shuffling.sample_rows(train_df, ["id"], size=100, n_rows=4_000)
    assert {row.id for row in sample_df.collect()} == set(
        sorted(range(5_000), key=draw)[1_000:1_100]
    )


def test_stable_split_preserves_assignments_as_table_grows(spark):
    small_test_ids, large_test_ids = (
        held_out(stable_split(spark.range(n_rows), ["id"]))
        for n_rows in (1_000, 10_000)
    )
    assert small_test_ids == {key for key in large_test_ids if key < 1_000}
    assert abs(len(large_test_ids) - 2_000) < 2 * math.sqrt(10_000)


def test_keyless_split_is_exact_deterministic_and_distributes_duplicates(spark):
    rows = (
        [(1.0, None)] * 300
        + [(None, 1.0), (-0.0, math.nan), (0.0, math.nan)]
        + [(float(i), 2.0) for i in range(98)]
    )
    df = create_local_df(spark, rows, "a double, b double")
    first, second = (
        Counter(map(repr, split_keyless(df.repartition(n)).collect())) for n in (1, 6)
    )
    assert first == second
    assert sum(count for row, count in first.items() if "test" in row) == 81
    assert 40 < first["Row(a=1.0, b=None, split='test')"] < 80
    assert sum("a=-0.0" in row for row in first) == 1


def test_content_keys_for_duplicates_are_independent_of_chunk_size(spark):
    df = create_local_df(
        spark, [("hot",)] * 100 + [("even",)] * 14 + [("few",)] * 7, "value string"
    )
    unchunked, chunked = (
        sorted(with_content_key(df, "key", chunk_size).collect())
        for chunk_size in (1_000, 7)
    )
    assert unchunked == chunked
    assert len({row.key for row in unchunked}) == 121


def test_split_keyless_rows_keeps_every_row(spark, data_dir):
    split_df = preparation.split_keyless_rows(spark, data_dir)
    assert_matches_sql(
        split_df.drop("split"),
        data_dir,
        f"SELECT {FEATURE_COLUMNS}, target FROM specimens",
        tolerance=0,
    )
    assert split_df.where("split = 'test'").count() == -(-split_df.count() // 5)


def test_preprocess_csv_uploads(spark, data_dir, tmp_path):
    lines = run_sql(data_dir, USABLE_LABELLED_LINES).to_pandas()
    lines[list(FEATURES)] = standardized(lines[list(FEATURES)].to_numpy())
    hash_rank = (
        (lines["upload_id"].astype(str) + ":" + lines["line_no"].astype(str))
        .map(draw)
        .rank()
    )
    lines.insert(
        2,
        "split",
        (hash_rank <= -(-len(lines) // 5)).map({True: "test", False: "train"}),
    )
    result_df = uploads.preprocess_csv_uploads(spark, data_dir, str(tmp_path))
    assert_same_rows(
        table_to_rows(result_df.toArrow()),
        list(lines.itertuples(index=False, name=None)),
        1e-9,
    )
    quarantined = spark.read.parquet(f"{tmp_path}/lines/outcome=quarantined").collect()
    assert {row.reason for row in quarantined} == {"malformed", "infinite_value"}
    assert all(row.line_text for row in quarantined)
