"""Helpers for writing a stream's micro-batches to lake tables idempotently."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillworks.functions.dates import (
    epoch_micros,
    to_micros,
    bucket_from_micros,
    time_bucket,
)
from tillworks.sources.lake import BATCH_COLUMN, Lake

WEEK = timedelta(days=7)
ZERO_DURATION = timedelta()


def foreach_batch(
    stream: DataFrame,
    lake: Lake,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Call `process_batch` with each micro-batch and its ID, checkpointing to the lake."""
    checkpoint = lake.path(f"_streams/{name}/checkpoint")
    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_batch
    )


def foreach_materialized_batch(
    stream: DataFrame,
    lake: Lake,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Like `foreach_batch`, but materialize each batch to storage and read it back first.

    Stateful operators then run once, however often `process_batch` reads the batch. This also moves
    it out of the stream's own session, which has no AQE and so cannot split skewed join keys.
    """

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        materialized_df = lake.buffer(f"_streams/{name}_batch", batch_df)
        if batch_id == 0 or not materialized_df.isEmpty():
            process_batch(materialized_df, batch_id)

    return foreach_batch(stream, lake, name, materialize_and_process)


def add_to_totals(
    lake: Lake, table: str, increments: DataFrame, measure: str, batch_id: int
) -> None:
    """Add a batch's `measure` to a small aggregate table keyed by all its other columns.

    The table is stamped with the batch ID, so a retried batch is not counted twice.
    """
    lake.recover(table)
    if not lake.has(table):
        lake.replace(table, increments, stamp=batch_id)
    elif lake.stamp(table) != batch_id:
        keys = [column for column in increments.columns if column != measure]
        totals = lake.read(table).unionByName(increments).groupBy(keys)
        lake.rewrite(table, totals.agg(F.sum(measure).alias(measure)), stamp=batch_id)


def with_week(df: DataFrame, time_col: str) -> DataFrame:
    """Add a numeric `week` column. Spark can prune partitions by it, but not by the timestamp."""
    return df.withColumn("week", time_bucket(time_col, WEEK))


def explode_weeks(
    start_col: str,
    end_col: str,
    before: timedelta = ZERO_DURATION,
    after: timedelta = ZERO_DURATION,
) -> Column:
    """Explode into one row per `week` from `start_col - before` to `end_col + after`."""
    bounds = (
        epoch_micros(start_col) - to_micros(before),
        epoch_micros(end_col) + to_micros(after),
    )
    return F.explode(
        F.sequence(*(bucket_from_micros(bound, WEEK) for bound in bounds))
    ).alias("week")


def collect_distinct_values(df: DataFrame, column: str) -> list[int]:
    """Collect a column's distinct days or weeks. The date range bounds the size of the result."""
    return [value for (value,) in df.select(column).distinct().collect()]


def deduplicate_updates(
    batch_df: DataFrame, lake: Lake, log_table: str, batch_id: int
) -> DataFrame:
    """Return the distinct updates that no earlier batch appended to `log_table`.

    The log is partitioned by a period that duplicates share, and only the batch's own partitions
    are read. Duplicates are collapsed before the shuffle, so even many of them cause no skew.
    """
    if not lake.has(log_table):
        return batch_df.distinct()
    logged_updates = lake.read_partitions(
        log_table,
        collect_distinct_values(batch_df, lake.partition_columns(log_table)[0]),
    )
    previous_updates = logged_updates.filter(F.col(BATCH_COLUMN) < batch_id)
    return batch_df.distinct().join(previous_updates, "update_id", "left_anti")


def rewrite_week_partitions(
    lake: Lake,
    table: str,
    weeks: Sequence[int],
    filter_existing: Callable[[DataFrame], DataFrame],
    new_df: DataFrame,
    stamp: Any = None,
) -> None:
    """Overwrite the given week partitions with the rows `filter_existing` keeps plus `new_df`."""
    if not lake.has(table):
        lake.replace(table, new_df, ["week"], stamp)
    else:
        merged_df = filter_existing(lake.read_partitions(table, weeks)).unionByName(
            new_df
        )
        lake.rewrite(table, merged_df, [(week,) for week in weeks], stamp)
