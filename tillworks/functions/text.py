"""Name formatting and text normalization helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name() -> Column:
    """Concatenate a customer's first and last name, skipping nulls."""
    return F.concat_ws(" ", "customer_fname", "customer_lname")


def upper_trimmed(text: Column | str) -> Column:
    return F.upper(F.trim(text))


def lower_trimmed(text: Column | str) -> Column:
    return F.lower(F.trim(text))


def words(text: Column) -> Column:
    """Tokenize text into case-folded sequences of Unicode letters and digits."""
    return F.regexp_extract_all(F.upper(F.lower(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
