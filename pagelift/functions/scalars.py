"""Strict casts from strings to scalar types. Values that do not match the expected format become null.

Spark's built-in casts are too lenient for a migration: they trim whitespace and accept ``1.5d``, ``yes`` or ``2026-1``.
All conversions here are independent of the session time zone.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    regexp_extract,
    substring,
    translate,
    when,
)

from pagelift.functions.binding import takes_names

_JSON_INTEGER = r"-?(?:0|[1-9]\d*+)"
JSON_NUMBER = rf"{_JSON_INTEGER}(?:\.\d++)?(?:[eE][+-]?\d++)?"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP = (
    rf"\A({_DATE}T\d\d:\d\d:\d\d(?:\.\d{{1,6}})?)(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)


def to_bigint(text: Column) -> Column:
    """Parse digits with an optional minus sign as a 64-bit integer."""
    return _cast_if_matches(text, r"-?\d++", "bigint")


def to_double(text: Column) -> Column:
    """Parse a JSON number as a double."""
    return _cast_if_matches(text, JSON_NUMBER, "double")


def to_plain_bigint(text: Column) -> Column:
    """Parse a 64-bit JSON integer. Rejects codes such as ``007``, which would lose their leading zeros."""
    return _cast_if_matches(text, _JSON_INTEGER, "bigint")


def to_exact_double(text: Column) -> Column:
    """Parse a JSON number that is small enough for a double to represent its integer part exactly."""
    number = to_double(text)
    return when(F.abs(number) < 2**53, number)


def to_boolean(text: Column) -> Column:
    """Parse exactly ``true`` or ``false`` as a boolean."""
    return _cast_if_matches(text, "true|false", "boolean")


def to_date(text: Column) -> Column:
    """Parse a valid date in ``YYYY-MM-DD`` format."""
    return _cast_if_matches(text, _DATE, "date")


@takes_names
def to_utc(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS`` to UTC, allowing up to six fractional digits and an optional ``Z`` or offset."""
    local_timestamp = regexp_extract(text, _TIMESTAMP, 1).try_cast("timestamp_ntz")
    suffix = substring(text, -6, 6)
    offset = when(
        suffix.rlike(r"[+-]\d\d:\d\d"), suffix.try_cast("interval hour to minute")
    )
    return local_timestamp - coalesce(offset, expr("INTERVAL '0:00' HOUR TO MINUTE"))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


CONVERTERS = {
    "string": lambda text: text,
    "bigint": to_bigint,
    "double": to_double,
    "boolean": to_boolean,
    "date": to_date,
    "timestamp_ntz": to_utc,
}


def _cast_if_matches(text: Column, pattern: str, sql_type: str) -> Column:
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(sql_type))
