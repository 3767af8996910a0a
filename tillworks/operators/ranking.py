"""Ranks and running totals that avoid shuffling a whole table or group into one partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.scratch import materialize


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies a filter of this form before the shuffle, so each task shuffles at most
    `n` rows of a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], measures: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add global running totals of integer measures, including the current row.

    Returns the DataFrame and each measure's grand total. Summing the constant 1 gives a rank.
    `order_by` must have no ties.

    The table is range-partitioned into partitions of similar size, which are summed in parallel.
    Only the per-partition subtotals are collected to the driver, to compute the partition offsets.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    subtotals = (
        partitioned.groupBy("_range")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .collect()
    )
    num_partitions = 1 + max((row["_range"] for row in subtotals), default=0)
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    running_totals, grand_totals = {}, {}
    for name, measure in measures.items():
        partition_totals = {row["_range"]: row[name] or 0 for row in subtotals}
        *offsets, grand_totals[name] = accumulate(
            (partition_totals.get(index, 0) for index in range(num_partitions)),
            initial=0,
        )
        offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[F.col("_range")]
        running_totals[name] = offset + F.sum(measure).over(window)
    return partitioned.withColumns(running_totals).drop("_range"), grand_totals


def exact_quantiles(
    df: DataFrame, measures: Mapping[str, Column], num_buckets: int
) -> dict[str, list[float]]:
    """Return the exact quantiles that split each measure into `num_buckets` equal-sized buckets.

    Quantile k is the smallest value with at least k / `num_buckets` of the rows at or below it.
    Empty input gives empty lists. Measures must not be null. Values are pre-aggregated into counts,
    so even a heavily skewed value becomes a single row.
    """
    values = df.select(
        F.posexplode(F.array(*(value.cast("double") for value in measures.values())))
    ).toDF("measure", "value")
    counts = values.groupBy("measure", "value").count()
    cumulative, totals = with_running_totals(
        counts, ["measure", "value"], {"through": F.col("count")}
    )
    row_count = totals["through"] // len(measures)

    # The running total spans all measures, so subtract `row_count` for each preceding measure.
    cumulative_count = F.col("through") - F.col("measure").cast("bigint") * row_count
    quantile_exprs = [
        F.min(F.when(cumulative_count * num_buckets >= k * row_count, F.col("value")))
        for k in range(1, num_buckets)
    ]
    quantiles = dict(
        cumulative.groupBy("measure").agg(F.array(*quantile_exprs)).collect()
    )
    return {name: quantiles.get(index, []) for index, name in enumerate(measures)}
