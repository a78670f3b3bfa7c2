"""Column expressions for cleaning and parsing free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    trim,
)

DIOPTRE_TYPE = "decimal(7,3)"


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null, the convention for all values ingested into the store."""
    return nullif(text, lit(""))


def normalize_text(text: Column | str) -> Column:
    """Lowercase and trim text so that spelling variants compare equal."""
    return lower(trim(text))


def extract_first_number(text: Column | str, max_digits: int) -> Column:
    """Extract the first sequence of ASCII digits as a bigint, or null if it is absent or exceeds ``max_digits``."""
    digits = regexp_extract(text, f"^[^0-9]*([0-9]{{1,{max_digits}}})(?![0-9])", 1)
    return null_if_empty(digits).cast("bigint")


def key_text(*columns: str) -> Column:
    """Concatenate the key columns into a ``|``-delimited string."""
    return concat_ws("|", *[col(column).cast("string") for column in columns])


def is_usable_phone(phone: Column) -> Column:
    """Whether a phone has a digit from 1 to 9, which fillers such as ``000-000-0000`` lack."""
    return phone.rlike("[1-9]")


def is_usable_email(email: Column) -> Column:
    """Check whether an email address contains ``@``."""
    return email.contains("@")


def extract_optical_reading(details: Column | str, label: str) -> Column:
    """Extract the dioptre value after a label, such as ``SPH`` in ``SPH -4.25 CYL -0.25``, or null if absent."""
    reading = regexp_extract(
        details, rf"(?i){label} *([+-]?[0-9]{{1,2}}\.[0-9]{{2}})", 1
    )
    return null_if_empty(reading).cast(DIOPTRE_TYPE)
