"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def literal_rows(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals in the plan, without starting a Python worker."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def count_rows_by_key(key: str, **dfs: DataFrame) -> DataFrame:
    """Count rows per key in one aggregation, with a count column named after each input.

    Missing keys count as 0. An input with a `rows` column is treated as pre-aggregated, and that
    column is summed instead.
    """
    counts = (
        df.select(
            key, (F.col("rows") if "rows" in df.columns else F.lit(1)).alias(name)
        )
        for name, df in dfs.items()
    )
    return (
        union_all(counts)
        .groupBy(key)
        .agg(*(F.zeroifnull(F.sum(n)).alias(n) for n in dfs))
    )
