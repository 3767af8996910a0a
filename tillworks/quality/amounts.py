"""Revenue reconciliation and subtotal validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.entities import ORDER_ITEMS
from tillworks.functions.money import MICROS_PER_CENT, MICROS_PER_UNIT, Money, micros
from tillworks.operators.joins import count_by, lookup_join
from tillworks.scratch import materialize
from tillworks.shop import Shop


def revenue_reconciliation(raw: Shop) -> DataFrame:
    """Reconcile raw order item amounts with the revenue in the category reports.

    Each item is classified as invalid, missing an order, product or category, counted once, or
    multiplied by join fan-out on duplicate ids. `reported_amount` is the amount that the items
    contribute to the reports.
    """
    clean = raw.cleaned()
    items = raw.order_items.select(
        F.col("order_item_order_id").alias("order_id"),
        F.col("order_item_product_id").alias("product_id"),
        F.col("order_item_subtotal").alias("subtotal"),
        ORDER_ITEMS.is_valid().alias("is_valid"),
    )
    order_counts = count_by(clean.orders, "order_id", name="order_rows")
    joined_df = lookup_join(items, order_counts, "order_id", "left")
    joined_df = lookup_join(
        joined_df, _count_product_listings(clean), "product_id", "left"
    )
    joined_df = joined_df.withColumn("weight", F.col("order_rows") * F.col("listings"))

    outcome = (
        F.when(~F.col("is_valid"), "invalid_item")
        .when(F.col("order_rows").isNull(), "no_order")
        .when(F.col("listings").isNull(), "no_product")
        .when(F.col("weight") == 0, "no_category")
        .when(F.col("weight") == 1, "counted_once")
        .otherwise("multiplied")
    )
    raw_amount = Money.from_double("subtotal")
    reported_amount = raw_amount.times("weight").only_if("is_valid AND weight > 0")
    return joined_df.groupBy(outcome.alias("outcome")).agg(
        F.count("*").alias("item_rows"),
        raw_amount.sum().to_double().alias("raw_amount"),
        reported_amount.sum().to_double().alias("reported_amount"),
    )


def _count_product_listings(clean: Shop) -> DataFrame:
    """Count the product-category join matches per product id, including ids with zero matches."""
    products = clean.products.selectExpr(
        "product_id", "product_category_id AS category_id"
    )
    category_counts = count_by(clean.categories, "category_id", name="category_rows")
    return materialize(
        lookup_join(products, category_counts, "category_id", "left")
        .groupBy("product_id")
        .agg(F.coalesce(F.sum("category_rows"), F.lit(0)).alias("listings"))
    )


def subtotal_mismatches(shop: Shop) -> DataFrame:
    """Find order items whose subtotal differs from quantity times price by more than a cent.

    Uses exact arithmetic, falling back to floating point for amounts that would overflow. Items
    with a NaN or infinite amount are excluded.
    """
    price_col = "order_item_product_price"
    subtotal_col = "order_item_subtotal"
    quantity = F.col("order_item_quantity")
    expected_micros = F.expr(micros(price_col)).cast("decimal(19,0)") * quantity
    difference_micros = F.expr(micros(subtotal_col)) - expected_micros
    expected = F.coalesce(
        _micros_to_units(expected_micros), F.col(price_col) * quantity
    )
    difference = F.coalesce(
        _micros_to_units(difference_micros), F.col(subtotal_col) - expected
    )
    is_mismatch = F.coalesce(
        F.abs(difference_micros) > MICROS_PER_CENT, F.abs(difference) > 0.01
    )
    return shop.order_items.filter(
        (F.greatest(price_col, subtotal_col) < float("inf")) & is_mismatch
    ).select(
        "order_item_id",
        "order_item_order_id",
        subtotal_col,
        expected.alias("expected_subtotal"),
        difference.alias("difference"),
    )


def _micros_to_units(decimal_micros: Column) -> Column:
    return (decimal_micros / MICROS_PER_UNIT).cast("double")
