"""Joins for data with duplicate and skewed keys.

No broadcast hints are used. Spark broadcasts a side when its size is below the session's
threshold and shuffles it otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, *columns: Column | str, name: str) -> DataFrame:
    """Group by `columns` and return each group's row count in the column `name`.

    Joining the pre-aggregated rows and multiplying by the count gives the same sums as joining all
    duplicates, but n duplicates on one side and m on the other cost n + m rows instead of n * m.
    """
    return df.groupBy(*columns).agg(F.count("*").alias(name))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table with few rows per key, on same-named columns.

    `where` is an additional join condition.

    Adaptive query execution splits a skewed partition across tasks, but only if both sides of the
    join come directly from a shuffle. A table just aggregated by the join key would reuse its
    partitioning, leaving the hot key in one task. Its key is therefore rewritten as
    `greatest(key, key)`, a new expression with the same value, which forces a separate shuffle.
    """
    keys = [on] if isinstance(on, str) else list(on)
    rekeyed_df = lookup_df.selectExpr(
        *(f"greatest({key}, {key}) AS _{key}" for key in keys),
        *(column for column in lookup_df.columns if column not in keys),
    )
    keys_match = F.expr(" AND ".join(f"{key} = _{key}" for key in keys))
    condition = keys_match if where is None else keys_match & where
    return df.join(rekeyed_df, condition, how).drop(*(f"_{key}" for key in keys))


def as_of_join(
    df: DataFrame, history: DataFrame, key: str, date_col: str, value_col: str
) -> DataFrame:
    """Add the `value_col` in effect for each row's key and date, or null before the first value.

    `history` has at most one row per key and date, so however often a value changes, a row is
    compared with at most one validity period per calendar day, and matches at most one overall.
    """
    next_change = F.lead(date_col).over(Window.partitionBy(key).orderBy(date_col))
    periods = history.select(
        key, value_col, F.col(date_col).alias("_from"), next_change.alias("_until")
    )
    is_effective = F.expr(
        f"_from <= {date_col} AND (_until IS NULL OR {date_col} < _until)"
    )
    return lookup_join(df, periods, key, "left", is_effective).drop("_from", "_until")
