"""Aggregate expressions for fitting a scaler.

Summing identical values accumulates floating-point error, so constant features are detected by
comparing their minimum and maximum. This never treats a small but real variance as zero.
"""


def mean_sql(value: str) -> str:
    """Compute the mean. Integer parts sum exactly, so averaging them separately keeps precision at large offsets."""
    return f"IF(min({value}) = max({value}), min({value}), avg(rint({value})) + avg({value} - rint({value})))"


def stddev_pop_sql(value: str) -> str:
    """Compute the population standard deviation: exactly 0 for a constant, null if there are no values."""
    return f"IF(min({value}) = max({value}), 0D, stddev_pop({value}))"


def scale_sql(value: str) -> str:
    """Compute the standardisation divisor: the standard deviation, or 1 if that is 0."""
    return f"IF({stddev_pop_sql(value)} = 0, 1D, {stddev_pop_sql(value)})"
