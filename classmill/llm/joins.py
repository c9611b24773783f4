"""Prepare lookup tables for joins against large text tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from classmill import storage

MAX_BROADCAST_KEYS = 400_000


def materialize_lookup(keys: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize and count a narrow lookup table, and add a broadcast hint if it is small enough.

    Broadcasting avoids shuffling the texts. Above `MAX_BROADCAST_KEYS` rows the join shuffles, and
    adaptive execution splits its skewed partitions.
    """
    stored = storage.store(keys, path)
    return broadcast(stored) if stored.count() <= MAX_BROADCAST_KEYS else stored
