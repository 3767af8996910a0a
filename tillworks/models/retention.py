"""Retention model: the probability that a customer orders again in the next quarter."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.models.classification import fit_classifier
from tillworks.scratch import materialize
from tillworks.shop import Shop

HORIZON_MONTHS = 3
# Training snapshots are taken this many months before the cutoff, covering the latest quarter and
# the same season of the previous year.
TRAINING_LAGS = (3, 12)
# Half-lives, in days, for the activity features (exponentially decayed counts of order days).
HALF_LIVES = (30, 120)


def predict_repeat_purchases(shop: Shop, cutoff: date) -> DataFrame:
    """Predict the repeat purchase `probability` of each customer with an order before `cutoff`.

    `ordered_again` is the actual outcome in the three months from the cutoff. To avoid leakage,
    orders on or after the cutoff are used for neither training nor features.
    """
    order_days = shop.orders.selectExpr(
        "order_customer_id AS customer_id", "order_date"
    ).distinct()
    snapshots = materialize(
        build_snapshots(order_days, cutoff, (0, *TRAINING_LAGS), HORIZON_MONTHS)
    )
    is_current = F.col("lag") == 0
    probability = fit_classifier(
        snapshots.filter(~is_current), retention_features(), "ordered_again"
    )
    return snapshots.filter(is_current).select(
        "customer_id", "ordered_again", probability.alias("probability")
    )


def build_snapshots(
    order_days: DataFrame,
    cutoff: date,
    lags: Sequence[int],
    horizon_months: int,
    *extra_aggs: Column,
) -> DataFrame:
    """Build point-in-time features and labels per customer, as of `lag` months before the cutoff.

    `order_days` has one row per `customer_id` and `order_date`. `extra_aggs` may reference the
    `as_of` and `in_horizon` columns.
    """
    as_of = F.add_months(F.lit(cutoff), -F.col("lag"))
    day = F.col("order_date")
    age = F.when(day < as_of, F.datediff(as_of, day))
    in_horizon = (day >= as_of) & (
        day < F.add_months(F.lit(cutoff), horizon_months - F.col("lag"))
    )
    return (
        order_days.withColumn("lag", F.explode(F.lit(list(lags))))
        .withColumns({"as_of": as_of, "in_horizon": in_horizon})
        .groupBy("customer_id", "lag")
        .agg(
            F.count(age).alias("order_days"),
            F.min(age).alias("recency"),
            F.max(age).alias("tenure"),
            *(
                F.sum(F.pow(0.5, age / days)).alias(f"activity_{days}")
                for days in HALF_LIVES
            ),
            F.bool_or("in_horizon").alias("ordered_again"),
            *extra_aggs,
        )
        .filter(F.col("order_days") > 0)
    )


def retention_features() -> list[Column]:
    """Build features from order rate while active, orders missed since, and order history."""
    order_rate = F.col("order_days") / (
        F.col("tenure") - F.col("recency") + 30 * HORIZON_MONTHS
    )
    missed_orders = order_rate * F.col("recency")
    return [
        F.log(order_rate),
        F.log1p(missed_orders),
        F.least(missed_orders, F.lit(10)),
        F.log("order_days"),
        F.log("recency"),
        *(F.log1p(f"activity_{days}") for days in HALF_LIVES),
    ]
