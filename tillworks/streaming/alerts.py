"""Alerts from the live order feed: large cancellations, unpaid orders and bursts of orders.

Updates are processed however late they arrive, so a watermark cannot finalize a deadline or a
session. The two time-based alerts keep a log of relevant updates, partitioned by week. Each batch
recomputes only the affected orders or customers, and reads and writes only the nearby partitions.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillworks.entities import CANCELED, ORDERS, PAID, PLACED
from tillworks.functions.dates import (
    epoch_micros,
    from_epoch_micros,
    to_micros,
    time_bucket,
)
from tillworks.functions.text import upper_trimmed
from tillworks.operators.changes import is_delete, is_insert
from tillworks.operators.joins import lookup_join
from tillworks.operators.sequences import with_session_start
from tillworks.plans.reports import LARGE_ORDER_TOTAL, rounded_order_totals
from tillworks.shop import Shop
from tillworks.sources.lake import Lake
from tillworks.streaming.sinks import (
    WEEK,
    collect_distinct_values,
    foreach_materialized_batch,
    explode_weeks,
    rewrite_week_partitions,
    deduplicate_updates,
    with_week,
)

LARGE_ORDERS_TABLE = "live/large_order_totals"
CANCELLATIONS_TABLE = "live/large_cancellations"
PAYMENT_LOG_TABLE = "live/payment_log"
UNPAID_TABLE = "live/unpaid_orders"
INSERT_LOG_TABLE = "live/insert_log"
SESSIONS_TABLE = "live/order_sessions"
BURSTS_TABLE = "live/order_bursts"


def large_cancellations(
    order_updates: DataFrame, shop: Shop, lake: Lake, above: float = LARGE_ORDER_TOTAL
) -> DataStreamWriter:
    """Append one alert for each update that cancels an order worth more than `above`.

    Order totals are computed once, when this is called, and only the large orders are stored. The
    stream is stateless: redelivered updates are deduplicated against the same week's stored alerts.
    """
    totals = rounded_order_totals(shop).filter(F.col("order_total") > above)
    large_orders = lake.replace(LARGE_ORDERS_TABLE, totals)
    is_cancellation = (
        ~is_delete() & ORDERS.is_valid() & (F.col("order_status") == CANCELED)
    )
    columns = ["update_id", "order_id", "order_customer_id", "changed_at"]
    cancellations = with_week(
        order_updates.filter(is_cancellation).select(columns), "changed_at"
    )

    def append_alerts(batch_df: DataFrame, batch_id: int) -> None:
        new_updates = deduplicate_updates(batch_df, lake, CANCELLATIONS_TABLE, batch_id)
        lake.append_batch(
            CANCELLATIONS_TABLE,
            lookup_join(new_updates, large_orders, "order_id"),
            batch_id,
            ["week"],
        )

    return foreach_materialized_batch(
        cancellations, lake, "large_cancellations", append_alerts
    )


def unpaid_orders(
    order_updates: DataFrame, lake: Lake, grace: timedelta = timedelta(hours=24)
) -> DataStreamWriter:
    """Maintain a table of new orders that were neither paid nor canceled within `grace`.

    Deadlines use event time: a deadline has passed once any update is later than it. The maximum
    event time is stored in the table's stamp. A late-arriving payment retracts its order's alert.
    """
    status = upper_trimmed("order_status")
    is_placement = is_insert() & (status == PLACED)
    is_settlement = ~is_delete() & status.isin(PAID, CANCELED)
    is_relevant = F.col("order_id").isNotNull() & (is_placement | is_settlement)

    def update_unpaid_orders(batch_df: DataFrame, batch_id: int) -> None:
        lake.recover(UNPAID_TABLE)
        events = with_week(batch_df.filter("matters").drop("matters"), "changed_at")
        lake.append_batch(PAYMENT_LOG_TABLE, events, batch_id, ["week"])
        prev_max_event_time = lake.stamp(UNPAID_TABLE)
        event_times = (
            prev_max_event_time,
            batch_df.agg(F.max(epoch_micros("changed_at"))).first()[0],
        )
        max_event_time = max(
            (time for time in event_times if time is not None), default=None
        )

        affected_keys = events.select(
            "order_id", explode_weeks("changed_at", "changed_at", before=grace)
        )
        if prev_max_event_time is not None:
            affected_keys = affected_keys.union(
                _get_newly_due_orders(lake, prev_max_event_time, max_event_time, grace)
            )
        affected_keys = lake.buffer(
            "_streams/unpaid_orders_scope", affected_keys.distinct()
        )
        weeks = collect_distinct_values(affected_keys, "week")
        settlement_weeks = {
            week + offset
            for week in weeks
            for offset in range(math.ceil(grace / WEEK) + 1)
        }
        log = lake.read_partitions(PAYMENT_LOG_TABLE, settlement_weeks)
        log = lookup_join(
            log, affected_keys.select("order_id").distinct(), "order_id", "left_semi"
        )
        overdue = _find_unpaid_placements(log, grace).filter(
            F.col("deadline") < from_epoch_micros(max_event_time or 0)
        )
        rewrite_week_partitions(
            lake,
            UNPAID_TABLE,
            weeks,
            lambda existing_df: lookup_join(
                existing_df, affected_keys, affected_keys.columns, "left_anti"
            ),
            lookup_join(
                with_week(overdue, "placed_at"),
                affected_keys,
                affected_keys.columns,
                "left_semi",
            ),
            stamp=max_event_time,
        )

    flagged_updates = order_updates.select(
        "update_id",
        "order_id",
        "changed_at",
        is_placement.alias("placement"),
        is_relevant.alias("matters"),
    )
    return foreach_materialized_batch(
        flagged_updates, lake, "unpaid_orders", update_unpaid_orders
    )


def _get_newly_due_orders(
    lake: Lake, prev_max_event_time: int, max_event_time: int, grace: timedelta
) -> DataFrame:
    """Return the order ID and week of logged placements whose deadline passed in this batch."""
    start_micros = prev_max_event_time - to_micros(grace)
    end_micros = max_event_time - to_micros(grace)
    weeks = range(start_micros // to_micros(WEEK), end_micros // to_micros(WEEK) + 1)
    is_newly_due = F.col("placement") & epoch_micros("changed_at").between(
        start_micros, end_micros - 1
    )
    log = lake.read_partitions(PAYMENT_LOG_TABLE, weeks)
    return log.filter(is_newly_due).select("order_id", "week")


def _find_unpaid_placements(log: DataFrame, grace: timedelta) -> DataFrame:
    """Return the placements with no settlement between their placement time and their deadline.

    Time is bucketed into slots of length `grace`. A grace period spans the end of one slot and the
    start of the next, so only the last settlement in the former and the first in the latter matter.
    This turns the range join into an equi-join with at most one match per placement.
    """
    bucketed_log = log.withColumn("slot", time_bucket("changed_at", grace))
    settlement_bounds = (
        bucketed_log.filter(~F.col("placement"))
        .selectExpr(
            "order_id",
            "stack(2, slot, changed_at, NULL, slot - 1, NULL, changed_at) AS (slot, same, next)",
        )
        .groupBy("order_id", "slot")
        .agg(F.max("same").alias("last_in_slot"), F.min("next").alias("first_in_next"))
    )
    placements = (
        bucketed_log.filter("placement")
        .select("update_id", "order_id", "slot", F.col("changed_at").alias("placed_at"))
        .distinct()
        .withColumn("deadline", F.col("placed_at") + F.lit(grace))
    )
    return (
        lookup_join(placements, settlement_bounds, ["order_id", "slot"], "left")
        .filter("(last_in_slot >= placed_at OR first_in_next <= deadline) IS NOT TRUE")
        .select("update_id", "order_id", "placed_at", "deadline")
    )


def order_bursts(
    order_updates: DataFrame,
    lake: Lake,
    gap: timedelta = timedelta(minutes=30),
    min_orders: int = 3,
) -> DataStreamWriter:
    """Maintain a table of customer sessions with `min_orders` or more orders, each within `gap`.

    A late order can extend a session or merge two. All sessions, including short ones, are thus
    stored in every week partition they overlap: they determine how much of the log must be read.
    """
    inserts = (
        order_updates.filter(is_insert())
        .select(
            F.col("order_customer_id").alias("customer_id"), "order_id", "changed_at"
        )
        .dropna()
    )

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        lake.recover(SESSIONS_TABLE, BURSTS_TABLE)
        lake.append_batch(
            INSERT_LOG_TABLE, with_week(batch_df, "changed_at"), batch_id, ["week"]
        )
        affected_ranges = lake.buffer(
            "_streams/order_bursts_scope",
            _get_affected_session_ranges(batch_df, lake, gap),
        )
        weeks = collect_distinct_values(affected_ranges, "week")

        def join_affected_ranges(df: DataFrame, time_col: str, how: str) -> DataFrame:
            in_range = F.expr(f"since IS NULL OR {time_col} BETWEEN since AND until")
            return lookup_join(
                df, affected_ranges, ["customer_id", "week"], how, in_range
            )

        def filter_unaffected(existing_df: DataFrame) -> DataFrame:
            return join_affected_ranges(existing_df, "last_at", "left_anti")

        events = join_affected_ranges(
            lake.read_partitions(INSERT_LOG_TABLE, weeks), "changed_at", "left_semi"
        )
        sessions = (
            with_session_start(events, "customer_id", "changed_at", gap, "first_at")
            .groupBy("customer_id", "first_at")
            .agg(
                F.max("changed_at").alias("last_at"),
                F.count_distinct("order_id").alias("order_count"),
            )
        )
        sessions_by_week = sessions.select("*", explode_weeks("first_at", "last_at"))
        rewrite_week_partitions(
            lake, SESSIONS_TABLE, weeks, filter_unaffected, sessions_by_week
        )
        updated_sessions = join_affected_ranges(
            lake.read_partitions(SESSIONS_TABLE, weeks), "last_at", "left_semi"
        )
        is_final_week = F.col("week") == time_bucket("last_at", WEEK)
        bursts = updated_sessions.filter(
            is_final_week & (F.col("order_count") >= min_orders)
        )
        rewrite_week_partitions(lake, BURSTS_TABLE, weeks, filter_unaffected, bursts)

    return foreach_materialized_batch(inserts, lake, "order_bursts", update_sessions)


def _get_affected_session_ranges(
    inserts: DataFrame, lake: Lake, gap: timedelta
) -> DataFrame:
    """Return the time ranges, per customer and `week`, in which new inserts can change sessions.

    Weeks within `gap` of an insert are included in full. If a session in such a week extends into
    other weeks, those are included from the session's start (`since`) to its end (`until`).
    """
    join_keys = ["customer_id", "week"]
    nearby_weeks = inserts.select(
        "customer_id", explode_weeks("changed_at", "changed_at", gap, gap)
    ).distinct()
    whole_weeks = nearby_weeks.withColumns(
        dict.fromkeys(["since", "until"], F.lit(None).cast("timestamp_ntz"))
    )
    if not lake.has(SESSIONS_TABLE):
        return whole_weeks
    existing_sessions = lake.read_partitions(
        SESSIONS_TABLE, collect_distinct_values(nearby_weeks, "week")
    )
    affected_sessions = existing_sessions.join(
        nearby_weeks, join_keys, "left_semi"
    ).select("customer_id", "first_at", "last_at")
    session_ranges = affected_sessions.distinct().toDF("customer_id", "since", "until")
    partial_weeks = session_ranges.select("*", explode_weeks("since", "until")).join(
        nearby_weeks, join_keys, "left_anti"
    )
    return whole_weeks.unionByName(partial_weeks)
