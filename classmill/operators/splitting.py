"""Train/test splits and folds.

`DataFrame.randomSplit` does not give exact sizes and depends on the file layout, so splits
are defined as ranges of the seeded hash order from `shuffling`.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    first,
    lit,
    md5,
    struct,
    to_json,
    when,
)

from classmill.errors import DataError
from classmill.frames import run_concurrently
from classmill.functions.sql import column, quoted
from classmill.functions.values import any_missing
from classmill.operators.shuffling import (
    SEED,
    SplitBoundaries,
    boundary_for_fraction,
    draw,
    find_split_boundary,
    find_split_boundaries,
    is_hash_below,
)
from classmill.storage import store

TEST_SIZE = 0.2
SMALL_COPY_COUNT = 8
COPIES_PER_CHUNK = 16_384

_COPIES_PER_TASK = 4_000_000


class Split(NamedTuple):
    """An exact train/test split: rows with a hash below `bound` belong to the test set.

    If `stored_draw` is set, rows must have the column added by `with_hash_prefix`.
    """

    key: Sequence[str]
    seed: int
    bound: str
    n_train: int
    n_test: int
    stored_draw: bool = False

    @property
    def is_test(self) -> Column:
        return is_hash_below(self.bound, self.key, self.seed, self.stored_draw)

    def side(self) -> Column:
        """Return a column that marks each row as 'train' or 'test'."""
        return _side(self.is_test)

    def require_train_rows(self) -> "Split":
        if not self.n_train:
            raise DataError(f"splitting {self.n_test} rows leaves the train side empty")
        return self


def count_test_rows(n_rows: int, test_size: float = TEST_SIZE) -> int:
    """Compute ceil(test_size * n_rows) without floating-point error."""
    return math.ceil(_share(test_size) * n_rows)


def find_split(
    df: DataFrame, key: Sequence[str], test_size: float = TEST_SIZE, seed: int = SEED
) -> Split:
    """Find the split that assigns the rows with the lowest hashes to the test set. Assumes a unique key."""
    boundaries = find_split_boundaries(
        df, key, lambda n_rows: [count_test_rows(n_rows, test_size)], seed
    )
    return Split(
        tuple(key),
        seed,
        boundaries.bounds[0],
        boundaries.n_rows - boundaries.positions[0],
        boundaries.positions[0],
    )


def find_stored_split(
    df: DataFrame, key: Sequence[str], n_rows: int, test_size: float, seed: int
) -> Split:
    """Find the same split as `find_split` in a single scan, given the output of `with_hash_prefix` and its row count."""
    n_test = count_test_rows(n_rows, test_size)
    return Split(
        tuple(key),
        seed,
        find_split_boundary(df, key, n_test, n_rows, seed),
        n_rows - n_test,
        n_test,
        stored_draw=True,
    )


def find_folds(
    df: DataFrame, key: Sequence[str], n_folds: int, seed: int = SEED
) -> SplitBoundaries:
    """Find fold boundaries whose `part()` is floor(n_folds * position / n_rows) for a row's position in hash order."""
    return find_split_boundaries(
        df,
        key,
        lambda n: [
            math.ceil(Fraction(fold * n, n_folds)) for fold in range(1, n_folds)
        ],
        seed,
    )


def require_unique_key(df: DataFrame, key: Sequence[str]) -> None:
    """Raise `DataError` for a null or repeated key. This shuffles the key columns."""
    key_counts = df.groupBy(*map(column, key)).agg(count("*").alias("_rows"))
    n_invalid = key_counts.agg(
        count_if((col("_rows") > 1) | any_missing(df, key))
    ).first()[0]
    if n_invalid:
        raise DataError(
            f"{n_invalid} values of the key {list(key)} are null or repeated"
        )


def train_test_split(
    df: DataFrame, key: Sequence[str], test_size: float = TEST_SIZE, seed: int = SEED
) -> DataFrame:
    """Add a `split` column: 'test' for exactly ceil(test_size * n) rows, 'train' for the rest."""
    _, split = run_concurrently(
        df.sparkSession,
        lambda: require_unique_key(df, key),
        lambda: find_split(df, key, test_size, seed),
    )
    return df.withColumn("split", split.require_train_rows().side())


def stable_split(
    df: DataFrame, key: Sequence[str], test_size: float = TEST_SIZE, seed: int = SEED
) -> DataFrame:
    """Add a `split` column based only on each row's key, so assignments stay stable as the table changes.

    The test fraction is approximate. Assignments differ from the exact split only near the boundary.
    """
    return df.withColumn(
        "split", _side(draw(key, seed) < boundary_for_fraction(_share(test_size)))
    )


def with_content_key(
    df: DataFrame, key_column: str, copies_per_chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Add a deterministic unique key made of the row's content hash and its index among duplicates.

    Duplicate rows are counted before the shuffle and exploded again after it. Heavily duplicated
    rows are exploded in chunks that are repartitioned across the cluster to avoid skew.
    """
    row_json = to_json(
        struct("*"),
        {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC"},
    )
    values = [first(column(name)).alias(name) for name in df.columns]
    hashed = df.withColumn(key_column, md5(row_json))
    counted = store(
        hashed.groupBy(column(key_column)).agg(count("*").alias("_copies"), *values)
    )

    is_small_group = col("_copies") <= min(SMALL_COPY_COUNT, copies_per_chunk)
    small_groups = counted.filter(is_small_group).withColumn(
        "_first", lit(1).cast("bigint")
    )
    large_groups = counted.filter(~is_small_group)
    n_copies = large_groups.agg(F.sum("_copies")).first()[0] or 0
    n_partitions = max(
        n_copies // _COPIES_PER_TASK, df.sparkSession.sparkContext.defaultParallelism
    )
    chunks = large_groups.withColumn(
        "_first", expr(f"explode(sequence(1L, _copies, {copies_per_chunk}L))")
    )
    exploded = small_groups.union(
        chunks.repartition(n_partitions, column(key_column), "_first")
    ).withColumn(
        "_copy",
        expr(
            f"explode(sequence(_first, least(_first + {copies_per_chunk - 1}, _copies)))"
        ),
    )
    return exploded.select(
        *map(quoted, df.columns),
        concat_ws("#", column(key_column), "_copy").alias(key_column),
    )


def split_keyless(
    df: DataFrame, test_size: float = TEST_SIZE, seed: int = SEED
) -> DataFrame:
    """Split a table that has no key, like `train_test_split`. Duplicate rows may be assigned to different splits."""
    keyed = with_content_key(df, "_key")
    split = find_split(keyed, ["_key"], test_size, seed)
    return keyed.withColumn("split", split.side()).drop("_key")


def _share(test_size: float) -> Fraction:
    if not 0 < test_size < 1:
        raise ValueError(f"test_size must lie between 0 and 1, not {test_size}")
    return Fraction(str(test_size))


def _side(is_test: Column) -> Column:
    return when(is_test, "test").otherwise("train")
