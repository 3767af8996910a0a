"""Joins between items, orders and the catalogue, shared by all sales metrics.

A *line* is an item row joined to a matching order row; a *catalogued line* is also joined to a
matching product row and category row. Inner join semantics apply: unmatched rows are dropped and
duplicate keys fan out. The lines themselves are never produced: duplicates are pre-aggregated
into counts before each join, and measures are weighted by those counts.

Every function takes a clean `Shop`. Results include `units` and an exact, unrounded `amount`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import month_start
from tillworks.functions.money import Money
from tillworks.operators.joins import count_by, lookup_join
from tillworks.scratch import materialize
from tillworks.shop import Shop


def items(shop: Shop) -> DataFrame:
    """Return order items with short aliases: order_id, product_id, quantity, subtotal, price."""
    return shop.order_items.selectExpr(
        "order_item_order_id AS order_id",
        "order_item_product_id AS product_id",
        "order_item_quantity AS quantity",
        "order_item_subtotal AS subtotal",
        "order_item_product_price AS price",
    )


def filter_orders_before(shop: Shop, cutoff_date: date) -> Shop:
    """Return the shop with only the orders dated before `cutoff_date`."""
    return shop.replacing(orders=shop.orders.filter(F.col("order_date") < cutoff_date))


def product_categories(shop: Shop) -> DataFrame:
    """Return distinct (`product_id`, `category_id`) pairs, whether or not the category exists."""
    return shop.products.selectExpr(
        "product_id", "product_category_id AS category_id"
    ).distinct()


def catalogue(shop: Shop, *category_columns: str) -> DataFrame:
    """Return one row per combination of product id and `category_columns`.

    `listings` counts the joined product and category rows in each group. Categories are a small,
    manually maintained table, so their duplicates need no pre-aggregation.

    The result is materialized; otherwise Spark would overestimate its size and shuffle all items.
    """
    joined = shop.products.join(
        shop.categories, F.expr("product_category_id = category_id")
    )
    return materialize(
        count_by(joined, "product_id", *category_columns, name="listings")
    )


def order_counts(shop: Shop, **order_attributes: Column) -> DataFrame:
    """Count the `order_rows` per order id and `order_attributes`, such as the order month."""
    group_cols = (column.alias(name) for name, column in order_attributes.items())
    return count_by(shop.orders, "order_id", *group_cols, name="order_rows")


def ordered_items(shop: Shop, **order_attributes: Column) -> DataFrame:
    """Join items to their `order_attributes`; each row represents `order_rows` lines."""
    return lookup_join(items(shop), order_counts(shop, **order_attributes), "order_id")


def order_totals(shop: Shop) -> DataFrame:
    """Aggregate all items' sales per order id, whether or not the order or the products exist."""
    return items(shop).groupBy("order_id").agg(*_item_sums("1L"))


def product_sales(shop: Shop, **order_attributes: Column) -> DataFrame:
    """Aggregate line sales per product id and `order_attributes`."""
    lines = ordered_items(shop, **order_attributes)
    return lines.groupBy("product_id", *order_attributes).agg(*_item_sums("order_rows"))


def category_sales(shop: Shop, orders: DataFrame, *category_columns: str) -> DataFrame:
    """Aggregate catalogued line sales per category id, `category_columns` and order attributes.

    `orders` comes from `order_counts`. Categories are joined after the aggregation, so their
    columns are not shuffled with the items.
    """
    order_attributes = orders.drop("order_id", "order_rows").columns
    totals = (
        _categorized_items(shop, orders)
        .groupBy(*order_attributes, "category_id")
        .agg(*_item_sums("product_rows * order_rows"))
    )
    return _join_categories(shop, totals, *category_columns)


def daily_sales(shop: Shop) -> DataFrame:
    """Aggregate line sales per `order_date`."""
    orders_with_totals = lookup_join(shop.orders, order_totals(shop), "order_id")
    return orders_with_totals.groupBy("order_date").agg(*_order_sums("1L"))


def customer_sales(shop: Shop) -> DataFrame:
    """Aggregate line sales per `customer_id`, with distinct `order_count` and `last_order_date`."""
    orders = shop.orders.groupBy(
        "order_id", F.col("order_customer_id").alias("customer_id")
    ).agg(F.count("*").alias("order_rows"), F.max("order_date").alias("order_date"))
    return (
        lookup_join(orders, order_totals(shop), "order_id")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.max("order_date").alias("last_order_date"),
            *_order_sums("order_rows"),
        )
    )


def tickets(shop: Shop) -> DataFrame:
    """Sum catalogued lines per order id and date into `ticket` (order value), rounded to cents."""
    catalogued_items = lookup_join(items(shop), catalogue(shop), "product_id")
    totals = catalogued_items.groupBy("order_id").agg(*_item_sums("listings"))
    orders = order_counts(shop, order_date=F.col("order_date"))
    ticket = Money.col("amount").times("order_rows").rounded()
    return totals.join(orders, "order_id").select(
        "order_id", "order_date", ticket.alias("ticket")
    )


def daily_tickets(shop: Shop) -> DataFrame:
    """Return the number of `tickets` and their total `amount` per `order_date`.

    Averages over longer periods are computed from these totals, never from daily averages.
    """
    return (
        tickets(shop)
        .groupBy("order_date")
        .agg(F.count("*").alias("tickets"), Money.col("ticket").sum().alias("amount"))
    )


def monthly_sales_and_daily_tickets(
    shop: Shop, *category_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Compute `category_sales` per `month` and `daily_tickets` in a single pass over the items.

    Both need the items joined to products and orders. Each joined item is therefore expanded into
    two grouping sets of the same aggregation: one by month and category, and one by date and order.
    """
    orders = order_counts(shop, order_date=F.col("order_date"))
    categories = count_by(shop.categories, "category_id", name="category_rows")
    grouping_sets_expr = """stack(2,
        month, category_id, NULL, product_rows * order_rows,
        order_date, NULL, order_id, product_rows * order_rows * category_rows
    ) AS (day, category_id, order_id, lines)"""
    totals = materialize(
        lookup_join(_categorized_items(shop, orders), categories, "category_id")
        .withColumn("month", month_start("order_date"))
        .selectExpr(grouping_sets_expr, "quantity", "subtotal")
        .groupBy("day", "category_id", "order_id")
        .agg(*_item_sums("lines"))
        .groupBy("day", "category_id")
        .agg(
            F.count("order_id").alias("tickets"),
            Money.col("amount").rounded().sum().alias("ticket_amount"),
            *_order_sums("1L"),
        )
    )
    monthly = totals.filter("tickets = 0")
    daily = totals.filter("tickets > 0")
    monthly = monthly.selectExpr("day AS month", "category_id", "units", "amount")
    return (
        _join_categories(shop, monthly, *category_columns),
        daily.selectExpr("day AS order_date", "tickets", "ticket_amount AS amount"),
    )


def mean_ticket() -> Column:
    """Return the aggregate expression for the average order value over `daily_tickets` rows."""
    return Money.col("amount").sum().mean_to_double("sum(tickets)")


def _categorized_items(shop: Shop, orders: DataFrame) -> DataFrame:
    """Join items to their `order_counts` and to each `category_id` with its `product_rows`."""
    category_id = F.col("product_category_id").alias("category_id")
    products = count_by(shop.products, "product_id", category_id, name="product_rows")
    return lookup_join(
        lookup_join(items(shop), products, "product_id"), orders, "order_id"
    )


def _join_categories(
    shop: Shop, totals: DataFrame, *category_columns: str
) -> DataFrame:
    """Add `category_columns` to sales per category id, weighting by the category row count."""
    categories = count_by(
        shop.categories, "category_id", *category_columns, name="category_rows"
    )
    return totals.join(categories, "category_id").select(
        *totals.drop("units", "amount").columns,
        *category_columns,
        F.expr("units * category_rows AS units"),
        Money.col("amount").times("category_rows").alias("amount"),
    )


def _item_sums(weight: str) -> list[Column]:
    """Return the weighted `units` and `amount` aggregates over `items` rows."""
    return [
        F.expr(f"sum(quantity * {weight}) AS units"),
        Money.from_double("subtotal").times(weight).sum().alias("amount"),
    ]


def _order_sums(weight: str) -> list[Column]:
    """Return the weighted `units` and `amount` aggregates over `order_totals` rows."""
    return [
        F.expr(f"sum(units * {weight}) AS units"),
        Money.col("amount").times(weight).sum().alias("amount"),
    ]
