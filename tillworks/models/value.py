"""Customer spend forecasts for the next six months.

    spend = P(any order) * E[order days | any order] * spend per order day * seasonal factor

The probability comes from the retention model. Order rate and spend per order day are estimated per
customer, and shrunk towards the population average when history is short. The seasonal factor is
the ratio of actual to predicted total spend in an earlier six-month period.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import Money
from tillworks.models import retention
from tillworks.models.classification import fit_classifier
from tillworks.operators.joins import lookup_join
from tillworks.plans import sales
from tillworks.scratch import materialize
from tillworks.shop import Shop

HORIZON_MONTHS = 6
# Training snapshots are taken this many months before the cutoff.
TRAINING_LAGS = (6, 12)
# Weight of the population prior, as a pseudo-count of order days.
PRIOR_ORDER_DAYS = 3


def forecast_spend(shop: Shop, cutoff: date) -> DataFrame:
    """Forecast six-month `predicted_spend` for each customer with order lines before `cutoff`.

    Also returns `actual_spend` for that period and, as a baseline, `recent_spend` for the previous
    six months. Order lines on or after the cutoff are never used for prediction.
    """
    snapshots = materialize(_build_spend_snapshots(shop, cutoff))
    train_df = snapshots.filter(F.col("lag") > 0)
    current_df = snapshots.filter(F.col("lag") == 0)
    order_days = F.col("order_days")
    active_span = F.col("tenure") - F.col("recency")
    mean_gap, mean_spend = current_df.agg(
        F.try_divide(F.sum(active_span), F.sum(order_days - 1)),
        F.avg(F.col("past_spend") / order_days),
    ).first()

    order_rate = (order_days - 1 + PRIOR_ORDER_DAYS) / (
        active_span + PRIOR_ORDER_DAYS * (mean_gap or 365)
    )
    prior_spend = PRIOR_ORDER_DAYS * (mean_spend or 0)
    spend_per_order_day = (F.col("past_spend") + prior_spend) / (
        order_days + PRIOR_ORDER_DAYS
    )
    expected_days = order_rate * HORIZON_MONTHS * 365 / 12
    expected_days_if_active = expected_days / -F.expm1(-expected_days)
    probability = fit_classifier(
        train_df, retention.retention_features(), "ordered_again"
    )
    unadjusted = probability * expected_days_if_active * spend_per_order_day

    ratio = F.try_divide(F.sum("later_spend"), F.sum(unadjusted)).alias("ratio")
    factors = dict(train_df.groupBy("lag").agg(ratio).dropna().collect())
    predicted = unadjusted * (factors[max(factors)] if factors else 1.0)
    return current_df.select(
        "customer_id",
        "recent_spend",
        "actual_spend",
        predicted.alias("predicted_spend"),
    )


def forecast_quality(forecast: DataFrame) -> dict[str, float | None]:
    """Sum actual and predicted spend, and the absolute errors of the forecast and the baseline."""
    actual = F.col("actual_spend")
    totals = forecast.agg(
        F.sum(actual).alias("actual_spend"),
        F.sum("predicted_spend").alias("predicted_spend"),
        F.sum(F.abs(F.col("predicted_spend") - actual)).alias("absolute_error"),
        F.sum(F.abs(F.col("recent_spend") - actual)).alias(
            "recent_spend_absolute_error"
        ),
    )
    return totals.first().asDict()


def _build_spend_snapshots(shop: Shop, cutoff: date) -> DataFrame:
    """Build retention snapshots from days with order lines. Training uses exact amounts only."""
    daily_spend = (
        lookup_join(shop.orders, sales.order_totals(shop), "order_id")
        .groupBy(F.col("order_customer_id").alias("customer_id"), "order_date")
        .agg(Money.col("amount").sum().alias("amount"))
    )

    def sum_spend_if(condition: str) -> Money:
        return Money.col("amount").only_if(condition).sum()

    is_recent = (
        f"order_date < as_of AND order_date >= add_months(as_of, -{HORIZON_MONTHS})"
    )
    return retention.build_snapshots(
        daily_spend,
        cutoff,
        (0, *TRAINING_LAGS),
        HORIZON_MONTHS,
        sum_spend_if(is_recent).to_double().alias("recent_spend"),
        sum_spend_if("in_horizon").to_double().alias("actual_spend"),
        F.expr(f"{sum_spend_if('order_date < as_of').cents} / 100 AS past_spend"),
        F.expr(f"{sum_spend_if('in_horizon').cents} / 100 AS later_spend"),
    )
