"""Strict field parsing for delimited text.

Spark's casts are more permissive than the export format: they accept `12d` as a double and `2023`
as a date. These types are therefore validated against a regex before casting. Integers need no
regex, because padding is the only invalid input their cast accepts.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_PATTERNS = {
    "double": r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN)\z",
    "date": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?: |\z)",
}


def parse_field(text: Column, sql_type: str) -> Column:
    """Cast a field to its declared type, returning null for invalid values.

    A date may be followed by a space and a time of day, which is ignored.
    """
    if sql_type == "string":
        return text
    is_valid = (
        text.rlike(_PATTERNS[sql_type])
        if sql_type in _PATTERNS
        else text == F.trim(text)
    )
    return F.when(is_valid, text.try_cast(sql_type))


def count_fields(line: Column, separator: str) -> Column:
    """Count the fields in a line, ignoring separators inside quoted fields."""
    quoted_regex = rf'(?<![^{re.escape(separator)}])"[^"\\]*+(?:\\.[^"\\]*+)*+"'
    unquoted = F.when(
        line.contains('"'), F.regexp_replace(line, quoted_regex, "")
    ).otherwise(line)
    return (
        F.octet_length(unquoted)
        - F.octet_length(F.replace(unquoted, F.lit(separator)))
        + 1
    )
