"""Predict order cancellation risk."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.entities import CANCELED
from tillworks.models.classification import fit_classifier
from tillworks.operators.joins import lookup_join
from tillworks.plans import sales
from tillworks.scratch import materialize
from tillworks.shop import Shop

# Smoothing prior: at this many orders, the customer and shop cancellation rates have equal weight.
PRIOR_ORDERS = 15


def cancellation_risk(shop: Shop, cutoff: date) -> DataFrame:
    """Train on orders before `cutoff` and predict a `risk` for each order on or after it.

    Features are the order amount, the item count, and the cancellation rate of the customer's other
    orders before the cutoff. Statuses on or after the cutoff never affect a prediction.
    """
    orders = materialize(_orders_with_contents(shop, cutoff))
    is_past = F.col("is_past")
    is_canceled = F.col("canceled_by_cutoff")
    train_orders = orders.filter(is_past)
    order_count, canceled_count = train_orders.agg(
        F.count("*"), F.count_if(is_canceled)
    ).first()
    shop_rate = (canceled_count + 1) / (order_count + 2)

    customer_stats = train_orders.groupBy("customer_id").agg(
        F.count("*").alias("past_orders"),
        F.count_if(is_canceled).alias("past_canceled"),
    )
    enriched_orders = lookup_join(orders, customer_stats, "customer_id", "left")
    # Exclude each training order from its own customer's statistics to avoid target leakage.
    other_order_count = F.zeroifnull("past_orders") - is_past.cast("int")
    other_canceled_count = F.zeroifnull("past_canceled") - (is_past & is_canceled).cast(
        "int"
    )
    customer_rate = (other_canceled_count + PRIOR_ORDERS * shop_rate) / (
        other_order_count + PRIOR_ORDERS
    )
    features = [
        F.log(customer_rate / (1 - customer_rate)),
        F.log1p(F.when(F.col("amount") < float("inf"), F.col("amount")).otherwise(0)),
        F.log1p(F.zeroifnull("item_rows")),
        F.col("item_rows").isNull().cast("int"),
    ]
    risk = fit_classifier(
        enriched_orders.filter(is_past), features, "canceled_by_cutoff"
    )
    return enriched_orders.filter(~is_past).select(
        "order_id", "is_canceled", risk.alias("risk")
    )


def _orders_with_contents(shop: Shop, cutoff: date) -> DataFrame:
    """Return one row per order id, joined with its item count and amount.

    An order with duplicate rows uses the earliest date and is canceled if any row is canceled.
    """
    is_past = F.col("order_date") < cutoff
    is_canceled = F.col("order_status").eqNullSafe(CANCELED)
    orders = shop.orders.groupBy("order_id").agg(
        F.bool_or(is_past).alias("is_past"),
        F.min("order_customer_id").alias("customer_id"),
        F.bool_or(is_canceled).alias("is_canceled"),
        F.bool_or(is_canceled & is_past).alias("canceled_by_cutoff"),
    )
    item_totals = (
        sales.items(shop)
        .groupBy("order_id")
        .agg(F.count("*").alias("item_rows"), F.sum("subtotal").alias("amount"))
    )
    return orders.join(item_totals, "order_id", "left")
