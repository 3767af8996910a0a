"""Reports that are updated incrementally with each micro-batch."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillworks.entities import ORDER_ITEMS
from tillworks.functions.dates import hour_start, time_bucket
from tillworks.functions.text import upper_trimmed
from tillworks.operators.changes import is_delete
from tillworks.operators.joins import count_by
from tillworks.plans import reports
from tillworks.shop import Shop
from tillworks.sources.lake import Lake
from tillworks.streaming.sinks import (
    add_to_totals,
    foreach_batch,
    foreach_materialized_batch,
    deduplicate_updates,
)

ORDER_MONTHS_TABLE = "live/order_months"
ITEMS_TABLE = "live/items_per_month_category"
HOURLY_COUNTS_TABLE = "live/hourly_status_counts"
LATE_UPDATES_TABLE = "live/late_order_updates"
SEEN_UPDATES_TABLE = "live/seen_order_updates"


def items_per_month_category(
    items: DataFrame, shop: Shop, lake: Lake
) -> DataStreamWriter:
    """Aggregate units per month and category from a stream of raw items and static shop tables.

    Units are additive, so each micro-batch runs through the batch report and is added to the stored
    totals. The stream is stateless and never drops late items. The order-to-month lookup is
    materialized once, when this is called, so a small batch only has to scan it.
    """
    order_months = lake.replace(ORDER_MONTHS_TABLE, reports.order_months(shop))

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        monthly_sales = reports.monthly_category_sales(
            shop.replacing(order_items=batch_df), order_months
        )
        add_to_totals(
            lake,
            ITEMS_TABLE,
            reports.items_per_month_category(monthly_sales),
            "Q_ITEM",
            batch_id,
        )

    return foreach_batch(
        ORDER_ITEMS.valid_rows(items), lake, "items_per_month_category", update_totals
    )


def hourly_status_counts(
    order_updates: DataFrame, lake: Lake, late_after: timedelta = timedelta(hours=24)
) -> DataStreamWriter:
    """Count deduplicated updates by hour and status, and route late updates to a side table.

    Lateness is determined from an update's own timestamps, so counts do not depend on batching or
    arrival order. There is no watermark: all update IDs are stored, partitioned by day received.
    Duplicates share the original's day, so a batch reads only the partitions for its own days.
    """
    updates = order_updates.filter(F.col("order_id").isNotNull() & ~is_delete())
    is_late = F.col("received_at") - F.col("changed_at") > F.lit(late_after)

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        new_updates = deduplicate_updates(batch_df, lake, SEEN_UPDATES_TABLE, batch_id)
        new_updates = lake.buffer("_streams/hourly_status_counts_new", new_updates)
        lake.append_batch(
            SEEN_UPDATES_TABLE,
            new_updates.select("update_id", "day"),
            batch_id,
            ["day"],
        )
        lake.append_batch(
            LATE_UPDATES_TABLE, new_updates.filter(is_late).drop("day"), batch_id
        )
        increments = count_by(
            new_updates.filter(~is_late),
            hour_start("changed_at").alias("hour_start"),
            upper_trimmed("order_status").alias("order_status"),
            name="update_count",
        )
        add_to_totals(lake, HOURLY_COUNTS_TABLE, increments, "update_count", batch_id)

    updates_with_day = updates.withColumn(
        "day", time_bucket("received_at", timedelta(days=1))
    )
    return foreach_materialized_batch(
        updates_with_day, lake, "hourly_status_counts", update_counts
    )
