"""A reproducible shuffle that moves no rows.

Each row gets a *draw*: the hex MD5 of `<seed>:<key>`. Ordering by it shuffles the table in a way
that anyone can recompute, whatever the row order and file layout. Splits, folds and samples are
ranges of that order. They need no sort, only the draws at which the ranges meet, and those are
found by counting draws by their leading digits.
"""

import math
from bisect import bisect_right
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, substring, when

from classmill.errors import DataError
from classmill.functions.sql import quoted
from classmill.storage import scratch_folder, store

SEED = 42
DRAW_DIGITS = 32

# Each pass tells draws apart by three more hex digits, so it returns at most 4,096 counts per cut.
DIGITS_PER_PASS = 3
STORED_DIGITS = 3
_ABOVE_ALL_DRAWS = "g"


class SplitBoundaries(NamedTuple):
    """Exactly `positions[i]` of the `n_rows` rows have a draw below `bounds[i]`."""

    draw: Column
    n_rows: int
    positions: list[int]
    bounds: list[str]

    def before(self, cut: int = 0) -> Column:
        return self.draw < self.bounds[cut]

    def part(self) -> Column:
        """How many cuts a row lies behind: 0 before the first, 1 up to the second, and so on."""
        return sum(((self.draw >= bound).cast("int") for bound in self.bounds), lit(0))


class _HashBucket(NamedTuple):
    """The `size` draws that start with `prefix`, of which `offset` lie before the cut."""

    prefix: str
    size: int
    offset: int


def draw(key: Sequence[str], seed: int = SEED) -> Column:
    """Colons part the columns of a key. Those within a column are escaped, so no two keys read alike."""
    *leading, last = (f"string({quoted(name)})" for name in key)
    parts = [
        *(f"replace(replace({part}, '%', '%25'), ':', '%3A')" for part in leading),
        last,
    ]
    return expr(f"md5(concat_ws(':', '{seed:d}', {', '.join(parts)}))")


def stored_draw(seed: int) -> str:
    """The name of the column that `with_stored_draw` adds."""
    return f"_draw_{seed:d}"


def with_hash_prefix(df: DataFrame, key: Sequence[str], seed: int = SEED) -> DataFrame:
    """Add the first digits of each draw. They take 12 bits to store, and spare nearly all rows hashing again."""
    return df.withColumn(
        stored_draw(seed), substring(draw(key, seed), 1, STORED_DIGITS)
    )


def is_hash_below(
    bound: str, key: Sequence[str], seed: int, stored: bool = False
) -> Column:
    """Whether a row's draw lies below `bound`, going by its `stored` digits where those decide."""
    if not stored:
        return draw(key, seed) < bound
    digits = col(stored_draw(seed))
    return when(digits == bound[:STORED_DIGITS], draw(key, seed) < bound).otherwise(
        digits < bound
    )


def boundary_for_fraction(share: Fraction) -> str:
    """The draw below which about `share` of all rows lie."""
    return (
        format(math.floor(share * 16**DRAW_DIGITS), f"0{DRAW_DIGITS}x")
        if share < 1
        else _ABOVE_ALL_DRAWS
    )


def sample_rows(
    df: DataFrame, key: Sequence[str], size: int, n_rows: int, seed: int = SEED
) -> DataFrame:
    """A uniform sample of a table of `n_rows`: its first `size` rows in the shuffled order.

    Only about `2 * size + 100` rows compete for a place, so tasks pass on few however many they are.
    Too few do only if the table was itself chosen by these draws, like a train side; then all compete.
    """

    def first_of(rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("_draw", draw(key, seed))
            .orderBy("_draw")
            .limit(size)
            .drop("_draw")
        )

    contenders = df.filter(
        draw(key, seed)
        < boundary_for_fraction(Fraction(2 * size + 100, max(n_rows, 1)))
    )
    sample = store(first_of(contenders))
    return sample if sample.count() == min(size, n_rows) else first_of(df)


def find_split_boundaries(
    df: DataFrame,
    key: Sequence[str],
    positions: Callable[[int], list[int]],
    seed: int = SEED,
) -> SplitBoundaries:
    """Cut the shuffled order after `positions(n_rows)` rows. The key must be unique.

    The key columns are scanned twice, however large the table.
    """
    draws = df.select(draw(key, seed).alias("draw"), lit(1).alias("count"))
    counts = _count_by_prefix(draws, DIGITS_PER_PASS)
    n_rows = sum(size for _, size in counts)
    wanted = positions(n_rows)
    return SplitBoundaries(
        draw(key, seed), n_rows, wanted, _refine_boundaries(draws, counts, wanted, key)
    )


def find_split_boundary(
    df: DataFrame, key: Sequence[str], position: int, n_rows: int, seed: int = SEED
) -> str:
    """The bound of one cut in a table `with_stored_draw` that is known to have `n_rows`, from one scan.

    Draws are uniform, so the cut lies within ten standard deviations of where it is expected. Only
    the draws there are told apart. Should it lie elsewhere after all, `find_cuts` takes over.
    """
    slack = 5 * math.isqrt(n_rows) + 5
    low, high = (
        boundary_for_fraction(Fraction(max(position + way * slack, 0), max(n_rows, 1)))
        for way in (-1, 1)
    )
    told_apart = (
        when(is_hash_below(low, key, seed, stored=True), "")
        .otherwise(draw(key, seed))
        .alias("draw")
    )
    with scratch_folder(df.sparkSession, "draws") as folder:
        draws = store(
            df.filter(is_hash_below(high, key, seed, stored=True))
            .groupBy(told_apart)
            .count(),
            folder,
        )
        counts = _count_by_prefix(draws, DIGITS_PER_PASS)
        if dict(counts).get("", 0) <= position < sum(size for _, size in counts):
            return _refine_boundaries(draws, counts, [position], key)[0]
    return find_split_boundaries(df, key, lambda _: [position], seed).bounds[0]


def _refine_boundaries(
    draws: DataFrame,
    counts: list[tuple[str, int]],
    positions: list[int],
    key: Sequence[str],
) -> list[str]:
    """The bound of each cut, given the first pass's `counts`."""
    digits, buckets = DIGITS_PER_PASS, [
        _narrow_bucket(_HashBucket("", 0, position), counts) for position in positions
    ]
    with scratch_folder(draws.sparkSession, "draws") as folder:
        while undecided := [bucket for bucket in buckets if bucket.offset]:
            if digits == DRAW_DIGITS:
                raise DataError(f"the key {list(key)} is repeated")
            draws = draws.filter(
                substring("draw", 1, digits).isin(
                    [bucket.prefix for bucket in undecided]
                )
            )
            if max(bucket.size for bucket in undecided) <= 16**DIGITS_PER_PASS:
                digits = DRAW_DIGITS
            else:
                digits = min(digits + DIGITS_PER_PASS, DRAW_DIGITS)
                draws = store(draws.hint("rebalance"), f"{folder}/{digits}")
            counts = _count_by_prefix(draws, digits)
            buckets = [
                _narrow_bucket(bucket, counts) if bucket.offset else bucket
                for bucket in buckets
            ]
    return [bucket.prefix for bucket in buckets]


def _count_by_prefix(draws: DataFrame, digits: int) -> list[tuple[str, int]]:
    return sorted(
        map(tuple, draws.groupBy(substring("draw", 1, digits)).sum("count").collect())
    )


def _narrow_bucket(bucket: _HashBucket, counts: list[tuple[str, int]]) -> _HashBucket:
    """The finer bucket that holds the first draw behind the cut."""
    inside = [
        (prefix, size) for prefix, size in counts if prefix.startswith(bucket.prefix)
    ]
    starts = [0, *accumulate(size for _, size in inside)]
    index = bisect_right(starts, bucket.offset) - 1
    if index == len(inside):
        return _HashBucket(_ABOVE_ALL_DRAWS, 0, 0)
    return _HashBucket(*inside[index], bucket.offset - starts[index])
