"""Tables range-partitioned by id, so that a merge rewrites only the affected partitions.

Each partition is named after its inclusive lower bound, so any id can be located from the directory
listing without reading data. Bounds are chosen at quantiles, which balances partitions for any id
distribution, and partitions are split when they grow too large.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup_join
from tillworks.sources.lake import Lake

ID_RANGE_COLUMN = "ids_from"
ROWS_PER_RANGE = 4_000_000
MIN_RANGES = 16

_MIN_ID = -(2**63)


def store_by_id(
    lake: Lake, table: str, rows: DataFrame, key: str, stamp: Any = None
) -> DataFrame:
    """Overwrite a table, range-partitioned by `key`. `rows` is scanned three times."""
    partitioned = rows.withColumn(
        ID_RANGE_COLUMN, _range_start(key, _compute_range_bounds(rows, key, MIN_RANGES))
    )
    return lake.replace(table, partitioned, [ID_RANGE_COLUMN], stamp).drop(
        ID_RANGE_COLUMN
    )


def partition_by_id_range(lake: Lake, table: str, key: str) -> None:
    """Range-partition a table that was loaded unpartitioned. Required once per load."""
    lake.recover(table)
    partition_cols = lake.partition_columns(table)
    if not partition_cols:
        rows = lake.read(table)
        partitioned = rows.withColumn(
            ID_RANGE_COLUMN,
            _range_start(key, _compute_range_bounds(rows, key, MIN_RANGES)),
        )
        lake.rewrite(table, partitioned, partition_by=[ID_RANGE_COLUMN])
    elif partition_cols != [ID_RANGE_COLUMN]:
        raise ValueError(
            f"cannot merge into {table}, which is partitioned by {partition_cols}"
        )


def read_rows_by_id(lake: Lake, table: str, ids: DataFrame) -> DataFrame:
    """Read the rows whose key is in the single column of `ids`, scanning only their partitions."""
    existing = lake.read_partitions(
        table, _find_ranges_for_ids(ids, lake.partition_numbers(table))
    )
    return lookup_join(
        existing.drop(ID_RANGE_COLUMN), ids.distinct(), ids.columns, "left_semi"
    )


def replace_ids(lake: Lake, table: str, ids: DataFrame, rows: DataFrame) -> None:
    """Delete all rows matching the distinct `ids` and insert `rows`, whose keys must be in `ids`.

    The operation is atomic and idempotent.
    """
    (key,), bounds = ids.columns, lake.partition_numbers(table)
    affected_ranges = _find_ranges_for_ids(ids, bounds)
    if not affected_ranges:
        return
    existing = lake.read_partitions(table, affected_ranges).drop(ID_RANGE_COLUMN)
    rows = rows.select(existing.columns)
    if existing.union(rows).count() > 2 * ROWS_PER_RANGE * len(affected_ranges):
        affected_ranges = sorted(
            {*affected_ranges, *_compute_range_bounds(existing.union(rows), key, 1)}
        )
    merged = lookup_join(existing, ids, key, "left_anti").union(rows)
    partitioned = merged.withColumn(
        ID_RANGE_COLUMN, _range_start(key, [*bounds, *affected_ranges])
    )
    lake.rewrite(table, partitioned, [(start,) for start in affected_ranges])


def _compute_range_bounds(rows: DataFrame, key: str, min_ranges: int) -> list[int]:
    num_ranges = max(math.ceil(rows.count() / ROWS_PER_RANGE), min_ranges)
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    return (
        rows.agg(F.percentile_approx(key, quantiles, 10 * num_ranges)).first()[0] or []
    )


def _find_ranges_for_ids(ids: DataFrame, bounds: Sequence[int]) -> list[int]:
    return [
        start
        for (start,) in ids.select(_range_start(*ids.columns, bounds))
        .distinct()
        .collect()
    ]


def _range_start(key: str, bounds: Sequence[int]) -> Column:
    """Find the largest lower bound less than or equal to the key, using binary search."""
    bounds = sorted({_MIN_ID, *bounds})
    bounds_col = F.from_json(F.lit(str(bounds)), "array<bigint>")
    steps = F.lit([2**power for power in reversed(range(len(bounds).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_col, index + step) <= F.col(key), index + step
        ).otherwise(index)

    return bounds_col[F.aggregate(steps, F.lit(0), advance)]
