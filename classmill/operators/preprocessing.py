"""Clean, scale and split a labelled table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, expr

from classmill.errors import DataError
from classmill.frames import run_concurrently
from classmill.functions.moments import stddev_pop_sql, mean_sql
from classmill.functions.sql import array_sql, quoted
from classmill.functions.values import any_infinite, any_missing
from classmill.model import Scaler
from classmill.operators.features import feature_columns, separate_features_label
from classmill.operators.profiling import TableProfile, profile_aggregates
from classmill.operators.scaling import (
    Moments,
    fit_scaler,
    scaler_from_moments,
    standardize,
)
from classmill.operators.shuffling import SEED, stored_draw
from classmill.operators.splitting import (
    TEST_SIZE,
    Split,
    find_split,
    find_stored_split,
    require_unique_key,
)

SPLIT_COLUMN = "_side"


@dataclass(frozen=True)
class PreparedDataset:
    """The complete, unscaled rows of a labelled table, with their fitted scaler and train/test split.

    Models standardise their own input, so pass them `train` and `test` directly.
    """

    rows: DataFrame
    key: tuple[str, ...]
    label: str
    scaler: Scaler
    split: Split

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(~self.split.is_test)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(self.split.is_test)

    def standardized(self) -> DataFrame:
        """Return all rows with standardised features and a `split` column of 'train' or 'test'."""
        return standardize(self.rows, self.scaler).withColumn(
            "split", self.split.side()
        )

    def datasets(self) -> dict[str, DataFrame]:
        """Return the standardised `features` and the `labels`, each with the key and `SPLIT_COLUMN`."""
        scaled = standardize(self.rows, self.scaler).select(
            *map(quoted, (*self.key, *self.scaler.features, self.label)),
            self.split.side().alias(SPLIT_COLUMN),
        )
        return dict(
            zip(
                ("features", "labels"),
                separate_features_label(scaled, (*self.key, SPLIT_COLUMN), self.label),
            )
        )


class Summary(NamedTuple):
    """Statistics needed to preprocess a labelled table: its profile and the moments of its complete rows."""

    profile: TableProfile
    moments: list[Moments]

    @staticmethod
    def aggregates(
        df: DataFrame, key: Sequence[str], label: str, complete_column: str
    ) -> list[Column]:
        """Build the aggregates that `from_figures` reads. `complete_column` holds the result of `is_complete`.

        Means and standard deviations are cast to strings so that non-finite values can be serialised to JSON.
        """
        features = feature_columns(df, key, label)
        values = [
            f"IF({complete_column}, double({quoted(name)}), NULL)" for name in features
        ]
        return [
            *profile_aggregates(df, [*features, label]),
            count_if(complete_column).alias("n_complete"),
            expr(
                array_sql(f"string(nvl({mean_sql(value)}, 0D))" for value in values)
            ).alias("means"),
            expr(
                array_sql(
                    f"string(nvl({stddev_pop_sql(value)}, 0D))" for value in values
                )
            ).alias("deviations"),
        ]

    @classmethod
    def from_figures(
        cls, stats: Mapping[str, Any], features: Sequence[str], label: str
    ) -> "Summary":
        moments = [
            Moments(stats["n_complete"], float(mean), float(stddev))
            for mean, stddev in zip(stats["means"], stats["deviations"])
        ]
        return cls(
            TableProfile(
                stats["n_rows"], dict(zip((*features, label), stats["n_missing"]))
            ),
            moments,
        )


def preprocess(
    df: DataFrame,
    key: Sequence[str],
    label: str,
    trust_key: bool = False,
    **options: Any,
) -> PreparedDataset:
    """Drop the incomplete rows of a labelled table, then call `scale_and_split` with `options`.

    Validating the key requires a shuffle. Set `trust_key` to skip it if the key is known to be unique and non-null.
    """
    if not trust_key:
        require_unique_key(df, key)
    return scale_and_split(
        df.filter(is_complete(df, key, label)), key, label, **options
    )


def is_complete(df: DataFrame, key: Sequence[str], label: str) -> Column:
    """Return a predicate for rows with no missing label or feature."""
    return ~any_missing(df, [*feature_columns(df, key, label), label])


def scale_and_split(
    rows: DataFrame,
    key: Sequence[str],
    label: str,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
    scale_on: Literal["all", "train"] = "all",
    moments: Sequence[Moments] | None = None,
) -> PreparedDataset:
    """Fit the scaler and compute the train/test split of complete rows, without shuffling the rows.

    The key must be unique, and every column other than the key and label is a feature. With
    `scale_on="train"` the scaler is fitted on training rows only. An infinite feature or an empty
    training set raises `DataError`. Passing precomputed `moments` and rows from `with_hash_prefix`
    saves two scans.
    """
    if scale_on not in ("all", "train"):
        raise ValueError(f"scale_on must be 'all' or 'train', not {scale_on!r}")
    features = feature_columns(rows.drop(stored_draw(seed)), key, label)
    if moments and stored_draw(seed) in rows.columns:
        compute_split = partial(
            find_stored_split, rows, key, moments[0].n, test_size, seed
        )
    else:
        compute_split = partial(find_split, rows, key, test_size, seed)

    def fit_global_scaler() -> Scaler:
        if not moments:
            return fit_scaler(rows, features)
        return scaler_from_moments(
            features,
            [stats.require_finite(name) for stats, name in zip(moments, features)],
        )

    if scale_on == "all":
        scaler, split = run_concurrently(
            rows.sparkSession, fit_global_scaler, compute_split
        )
    else:
        _, split = run_concurrently(
            rows.sparkSession, partial(_require_finite, rows, features), compute_split
        )
        scaler = fit_scaler(rows.filter(~split.is_test), features)
    return PreparedDataset(rows, tuple(key), label, scaler, split.require_train_rows())


def _require_finite(rows: DataFrame, features: Sequence[str]) -> None:
    if n_infinite := rows.filter(any_infinite(features)).count():
        raise DataError(f"{n_infinite} rows have infinite features")
