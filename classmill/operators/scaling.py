"""Standardisation with the population standard deviation.

MLlib's `StandardScaler` uses the sample variance (n - 1), which gives different results on small groups.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, lit, posexplode

from classmill.errors import DataError
from classmill.frames import collect_at_most
from classmill.functions.moments import stddev_pop_sql, mean_sql
from classmill.functions.sql import double_sql, quoted
from classmill.model import Scaler
from classmill.operators.features import feature_vector

MAX_MOMENTS = 1_000_000


@dataclass(frozen=True)
class Moments:
    """Count, mean and population standard deviation. `a + b` merges the statistics of two sets of values."""

    n: int = 0
    mean: float = 0.0
    deviation: float = 0.0

    @property
    def scale(self) -> float:
        """The standard deviation, or 1 for a constant feature so that it standardises to 0."""
        return self.deviation or 1.0

    def require_finite(self, feature: str) -> "Moments":
        if not (math.isfinite(self.mean) and math.isfinite(self.deviation)):
            raise DataError(
                f"the feature {feature!r} has values that are infinite, NaN or too large"
            )
        return self

    def __add__(self, other: "Moments") -> "Moments":
        if not (self.n and other.n):
            return self if self.n else other
        n = self.n + other.n
        weight = other.n / n
        delta = other.mean - self.mean
        variance = (
            (1 - weight) * self.deviation**2
            + weight * other.deviation**2
            + weight * (1 - weight) * delta**2
        )
        return Moments(n, self.mean + weight * delta, math.sqrt(variance))


def moments_by_part(
    df: DataFrame, features: Sequence[str], group_by: Column
) -> dict[object, list[Moments]]:
    """Compute each feature's moments for a small number of groups. Missing groups get empty moments.

    Drop missing values first: NaN and infinite features raise `DataError`.
    """
    values = df.select(
        group_by.alias("part"),
        posexplode(feature_vector(features)).alias("position", "x"),
    )
    statistics = values.groupBy("part", "position").agg(
        count("x"),
        expr(f"coalesce({mean_sql('x')}, 0D)"),
        expr(f"coalesce({stddev_pop_sql('x')}, 0D)"),
    )
    moments_by_group = defaultdict(lambda: [Moments()] * len(features))
    for group, position, n, mean, stddev in collect_at_most(
        statistics, MAX_MOMENTS, "feature statistics"
    ):
        moments_by_group[group][position] = Moments(n, mean, stddev).require_finite(
            features[position]
        )
    return moments_by_group


def feature_moments(df: DataFrame, features: Sequence[str]) -> list[Moments]:
    return moments_by_part(df, features, lit(True))[True]


def scaler_from_moments(features: Sequence[str], moments: Sequence[Moments]) -> Scaler:
    return Scaler(
        tuple(features), tuple(m.mean for m in moments), tuple(m.scale for m in moments)
    )


def fit_scaler(df: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit a scaler in a single scan. It gives each non-constant feature zero mean and unit variance."""
    return scaler_from_moments(features, feature_moments(df, features))


def standardize(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Replace each feature with (x - mean) / scale."""
    return df.withColumns(
        {name: expr(z_score_sql(name, mean, scale)) for name, mean, scale in scaler}
    )


def z_score_sql(feature: str, mean: float, scale: float) -> str:
    return f"(double({quoted(feature)}) - {double_sql(mean)}) * {double_sql(1 / scale)}"
