"""Skew-resistant operators over each key's time-ordered events.

A plain window puts all events for a key into one task. These operators split the events into time
buckets, process the buckets in parallel, and combine only the bucket boundaries. The rows per key
in a task are therefore bounded by the event rate, not by the length of the history.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.dates import time_bucket
from tillworks.operators.joins import lookup_join

TIME_BUCKET_SIZE = timedelta(hours=1)


def with_previous(
    events: DataFrame, key: str, order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add `value` from the key's previous event (lag) as `name`; null for the first event.

    `order` must start with a `timestamp_ntz` column and have no ties within a key.
    """
    return _with_adjacent_value(
        events, key, order[0], [F.asc(column) for column in order], value, name
    )


def with_next(
    events: DataFrame, key: str, order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Like `with_previous`, but take `value` from the key's next event (lead)."""
    return _with_adjacent_value(
        events, key, order[0], [F.desc(column) for column in order], value, name
    )


def _with_adjacent_value(
    events: DataFrame,
    key: str,
    time_col: str,
    order: Sequence[Column],
    value: Column,
    name: str,
) -> DataFrame:
    """Lag `value` within each time bucket, then across bucket boundaries.

    A bucket's first event follows the previous bucket's last event, so the second window groups
    only those events by key. Interior events already have their value and stay split by bucket.
    """
    bucket_window = Window.partitionBy(key, "_slot").orderBy(*order)
    bucketed = events.withColumn(
        "_slot", time_bucket(time_col, TIME_BUCKET_SIZE)
    ).withColumns(
        {
            name: F.lag(value).over(bucket_window),
            "_first": F.lag("_slot").over(bucket_window).isNull(),
            "_last": F.lead("_slot").over(bucket_window).isNull(),
        }
    )
    interior_bucket = F.when(~F.col("_first") & ~F.col("_last"), F.col("_slot"))
    boundary_window = Window.partitionBy(key, interior_bucket).orderBy(*order)
    lagged = F.when(F.col("_first"), F.lag(value).over(boundary_window)).otherwise(
        F.col(name)
    )
    return bucketed.withColumn(name, lagged).drop("_slot", "_first", "_last")


def with_session_start(
    events: DataFrame, key: str, time_col: str, gap: timedelta, name: str
) -> DataFrame:
    """Sessionize events and add the session start time as `name`. `events` is read twice.

    A session continues while a key's consecutive events are at most `gap` apart. All events in a
    time bucket of that width share a session, so only the non-empty buckets need sessionizing.
    """
    bucketed = events.withColumn("_slot", time_bucket(time_col, gap))
    buckets = bucketed.groupBy(key, "_slot").agg(
        F.min(time_col).alias("_from"), F.max(time_col).alias("_to")
    )
    window = Window.partitionBy(key).orderBy("_slot")
    is_same_session = F.col("_from") - F.lag("_to").over(window) <= F.lit(gap)
    starts = buckets.withColumn(
        name, F.when(is_same_session, None).otherwise(F.col("_from"))
    )
    sessions = starts.select(key, "_slot", F.max(name).over(window).alias(name))
    return lookup_join(bucketed, sessions, [key, "_slot"]).drop("_slot")
