"""Approximate aggregations that use fixed-size sketches to avoid shuffling every ID."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import month_label, month_start
from tillworks.functions.money import Money
from tillworks.operators.joins import lookup_join
from tillworks.plans import sales
from tillworks.scratch import materialize
from tillworks.shop import Shop

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
TICKET_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Number of buckets used to merge the per-partition sketches in parallel.
SKETCH_BUCKETS = 1024


def _customer_sketch(column: str) -> Column:
    return F.hll_sketch_agg(column, SKETCH_PRECISION).alias("sketch")


def _union_sketch_estimate() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch"))


def build_buyer_sketches(shop: Shop) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of buyers per category and month.

    Each order's items are aggregated to a set of categories, whose size is bounded by the small
    number of categories.
    """
    order_categories = (
        lookup_join(
            sales.items(shop), sales.catalogue(shop, "category_id"), "product_id"
        )
        .groupBy("order_id")
        .agg(F.collect_set("category_id").alias("categories"))
    )
    orders = sales.order_counts(
        shop, month=month_start("order_date"), customer_id=F.col("order_customer_id")
    )
    return (
        lookup_join(orders, order_categories, "order_id")
        .withColumn("category_id", F.explode("categories"))
        .groupBy("category_id", "month")
        .agg(_customer_sketch("customer_id"))
    )


def estimate_buyers_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate each category's distinct buyers per month, year and overall from its sketches."""
    periods = F.array(
        month_label("month"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        sketches.withColumn("period_label", F.explode(periods))
        .groupBy("category_id", "period_label")
        .agg(_union_sketch_estimate().alias("buyers"))
    )


def estimate_active_customers(shop: Shop, window_days: int = 30) -> DataFrame:
    """Estimate distinct buyers over the trailing `window_days` days, up to and including each day."""
    daily_sketches = shop.orders.groupBy("order_date").agg(
        _customer_sketch("order_customer_id")
    )
    window_end_dates = F.sequence(
        "order_date", F.date_add("order_date", window_days - 1)
    )
    return (
        daily_sketches.select(F.explode(window_end_dates).alias("as_of_date"), "sketch")
        .groupBy("as_of_date")
        .agg(_union_sketch_estimate().alias("active_customers"))
    )


def estimate_ticket_quantiles(shop: Shop) -> DataFrame:
    """Estimate the monthly median and upper percentiles of order value, without interpolation."""
    quantiles = F.percentile_approx(
        "ticket", list(TICKET_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        sales.tickets(shop)
        .withColumn("ticket", Money.col("ticket").to_double())
        .groupBy(month_start("order_date").alias("month"))
        .agg(F.count("*").alias("tickets"), quantiles.alias("quantiles"))
        .select(
            month_label("month").alias("order_month"),
            "tickets",
            *(
                F.col("quantiles")[i].alias(name)
                for i, name in enumerate(TICKET_QUANTILES)
            ),
        )
    )


def estimate_best_sellers(shop: Shop, min_share: float = 0.002) -> DataFrame:
    """Find all products with at least `min_share` of order items, and none below half that share.

    Builds a frequent-items sketch per bucket of input partitions, then sums the top-k counts across
    buckets. A sketch overcounts by at most 0.14 * `min_share`, and top-k truncation undercounts by
    at most 0.27 * `min_share`, so a threshold of 0.7 * `min_share` separates the two groups.
    """
    max_items_tracked = math.ceil(20 / min_share)
    top_k = math.ceil(8 / min_share)
    bucket_top_k = materialize(
        sales.items(shop)
        .withColumn("portion", F.spark_partition_id() % SKETCH_BUCKETS)
        .groupBy("portion")
        .agg(
            F.expr(f"approx_top_k(product_id, {top_k}, {max_items_tracked})").alias(
                "leaders"
            ),
            F.count("*").alias("rows"),
        )
    )
    total_rows = bucket_top_k.agg(F.sum("rows")).first()[0] or 0
    return (
        bucket_top_k.select(F.inline("leaders"))
        .groupBy(F.col("item").alias("product_id"))
        .agg(F.sum("count").alias("item_rows"))
        .filter(F.col("item_rows") >= 0.7 * min_share * total_rows)
        .withColumn("total_rows", F.lit(total_rows).cast("bigint"))
    )
