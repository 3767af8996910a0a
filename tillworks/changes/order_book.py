"""End-of-day snapshots of order count and value by status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.changes import feeds
from tillworks.entities import ORDERS
from tillworks.functions.dates import date_array
from tillworks.functions.money import Money
from tillworks.functions.text import upper_trimmed
from tillworks.operators.changes import is_delete, latest_changes
from tillworks.operators.frames import union_all
from tillworks.operators.joins import lookup_join
from tillworks.plans import sales
from tillworks.shop import Shop


def daily_order_book(shop: Shop, order_updates: DataFrame) -> DataFrame:
    """Compute the count and value of distinct orders by status for each date in the change feed.

    To avoid exploding orders to one row per day, each status interval adds to a running total on
    its start date and subtracts on its end date. Only those totals are exploded across the dates.
    """
    change_dates = (
        order_updates.select(F.col("changed_at").cast("date")).distinct().collect()
    )
    intervals = lookup_join(
        _build_status_intervals(shop, order_updates),
        sales.order_totals(shop),
        "order_id",
        "left",
    )
    # NaN and infinity cannot be subtracted back out of a sum, so they get separate running totals.
    is_finite = "amount.inexact < double('inf')"
    deltas = intervals.selectExpr(
        "order_status",
        "amount",
        f"IF(NOT {is_finite}, amount.inexact, 0D) AS beyond_numbers",
        "stack(2, since, 1, until, -1) AS (day, sign)",
    ).filter("sign = 1 OR day IS NOT NULL")

    keys = ["order_status", "beyond_numbers"]
    net_amount = Money.col("amount").only_if(is_finite).times("sign").sum()
    daily = deltas.groupBy(*keys, "day").agg(
        F.sum("sign").alias("orders"), net_amount.alias("amount")
    )
    running_window = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("day"))
    running_totals = daily.select(
        *keys,
        "day",
        F.lead("day").over(running_window).alias("until"),
        F.sum("orders").over(running_window).alias("orders"),
        Money.col("amount").sum_over(running_window).alias("amount"),
    )
    snapshot_dates = F.filter(
        date_array([day for (day,) in change_dates]),
        lambda day: ~F.coalesce(
            (day < F.col("day")) | (day >= F.col("until")), F.lit(False)
        ),
    )
    return (
        running_totals.filter(F.col("orders") > 0)
        .withColumn("as_of_date", F.explode(snapshot_dates))
        .groupBy("as_of_date", "order_status")
        .agg(
            F.sum("orders").alias("order_count"),
            (Money.col("amount").sum().to_double() + F.sum("beyond_numbers")).alias(
                "order_value"
            ),
        )
    )


def _build_status_intervals(shop: Shop, order_updates: DataFrame) -> DataFrame:
    """Return each order's status intervals as [`since`, `until`); a null bound is open-ended."""
    status = upper_trimmed("order_status").alias("order_status")
    changes = feeds.filter_valid_changes(order_updates, ORDERS)
    daily_changes = latest_changes(
        changes.withColumn("since", F.col("changed_at").cast("date")),
        "order_id",
        "since",
    )
    end_date = F.lead("since").over(Window.partitionBy("order_id").orderBy("since"))
    intervals = daily_changes.withColumn("until", end_date).filter(~is_delete())
    first_changes = changes.groupBy("order_id").agg(
        F.min("changed_at").cast("date").alias("until")
    )
    initial_intervals = lookup_join(
        shop.orders.select("order_id", status).distinct(),
        first_changes,
        "order_id",
        "left",
    )
    return union_all(
        [intervals.select("order_id", status, "since", "until"), initial_intervals]
    )
