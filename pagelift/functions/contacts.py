"""Normalize contact details so that differently formatted values compare equal."""

from pyspark.sql import Column
from pyspark.sql.functions import length, regexp_replace, trim, when

from pagelift.functions.scalars import lower_ascii

MIN_PHONE_DIGITS = 7


def normalize_email(email: Column) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters. Return null if the address has no ``@``."""
    return when(email.contains("@"), lower_ascii(trim(email)))


def normalize_phone(phone: Column) -> Column:
    """Strip non-digit characters. Return null for placeholders with fewer than ``MIN_PHONE_DIGITS`` digits."""
    digits = regexp_replace(phone, "[^0-9]", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)
