"""Arithmetic on UTC timestamps stored as ``timestamp_ntz``, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit

MICROS_PER_MINUTE = 60 * 10**6


def to_micros(column: str) -> Column:
    """Convert a timestamp to microseconds since 0001-01-01, so the result is never negative."""
    return expr(
        f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'0001-01-01 00:00:00', {column})"
    )


def time_bucket(column: str, bucket_minutes: int) -> Column:
    """Return the index of the time bucket of width ``bucket_minutes`` that contains the timestamp."""
    return call_function(
        "div", to_micros(column), lit(bucket_minutes * MICROS_PER_MINUTE)
    )
