"""Extract UTC calendar fields from a timestamp, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from classmill.functions.sql import quoted

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_day(timestamp_col: str) -> Column:
    micros = f"unix_micros({quoted(timestamp_col)})"
    return expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {MICROS_PER_DAY})) div {MICROS_PER_DAY}))"
    )


def utc_hour(timestamp_col: str) -> Column:
    return expr(
        f"int(pmod(unix_micros({quoted(timestamp_col)}), {MICROS_PER_DAY}) div {MICROS_PER_HOUR})"
    )
