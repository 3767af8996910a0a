"""Business report queries for the gold layer.

Consumers of the published tables depend on the column names, including their case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.entities import CANCELED
from tillworks.functions.dates import month_label, month_start
from tillworks.functions.money import Money
from tillworks.functions.text import full_name
from tillworks.operators.joins import count_by, lookup_join
from tillworks.plans import sales
from tillworks.shop import Shop

LARGE_ORDER_TOTAL = 1000


def orders_per_account(shop: Shop) -> DataFrame:
    """Count `order_rows` per `customer_id` and `full_name`. Duplicate customer rows fan out."""
    customers = count_by(
        shop.customer, "customer_id", full_name().alias("full_name"), name="copies"
    )
    orders = count_by(
        shop.orders, F.col("order_customer_id").alias("customer_id"), name="orders"
    )
    return lookup_join(customers, orders, "customer_id").selectExpr(
        "customer_id", "full_name", "copies * orders AS order_rows"
    )


def orders_per_customer(shop: Shop) -> DataFrame:
    """Count order rows per customer name. Customers with the same name are grouped together."""
    by_name = orders_per_account(shop).groupBy(F.col("full_name").alias("FULL_NAME"))
    return by_name.agg(F.sum("order_rows").alias("Q_ORDER"))


def order_months(shop: Shop) -> DataFrame:
    """Count order rows per order id and month, as input to the category reports."""
    return sales.order_counts(shop, month=month_start("order_date"))


def monthly_category_sales(shop: Shop, months: DataFrame | None = None) -> DataFrame:
    """Aggregate sales per `month` and category, as the basis of both category reports.

    Pass `months` to reuse a precomputed `order_months` result.
    """
    months = order_months(shop) if months is None else months
    return sales.category_sales(shop, months, "category_name")


def items_per_month_category(monthly_sales: DataFrame) -> DataFrame:
    """Sum the units per month and category, grouping names case-insensitively."""
    return monthly_sales.groupBy(
        month_label("month").alias("PERIOD"),
        F.upper("category_name").alias("CATEGORY_NAME"),
    ).agg(F.sum("units").alias("Q_ITEM"))


def revenue_per_quarter_category(monthly_sales: DataFrame) -> DataFrame:
    """Sum the revenue per calendar quarter and category, rounding only the totals."""
    return monthly_sales.groupBy(
        F.year("month").alias("YEAR"),
        F.quarter("month").alias("TRIMESTER"),
        F.upper("category_name").alias("CATEGORY_NAME"),
    ).agg(Money.col("amount").sum().to_double().alias("TOTAL"))


def order_sales(shop: Shop) -> DataFrame:
    """Return each order's value (ticket), with its date parts as zero-padded strings."""
    return sales.tickets(shop).select(
        "order_date",
        *_date_parts(YEAR="yyyy", MONTH="MM", DAY="dd"),
        F.col("order_id").alias("ORDER_ID"),
        Money.col("ticket").to_double().alias("SUBTOTAL"),
    )


def average_ticket_per_day(daily_tickets: DataFrame) -> DataFrame:
    day_cols = _date_parts(year="yyyy", month="MM", day="dd")
    return daily_tickets.groupBy(*day_cols).agg(
        sales.mean_ticket().alias("subtotal_avg")
    )


def average_ticket_per_month(daily_tickets: DataFrame) -> DataFrame:
    month_cols = _date_parts(YEAR="yyyy", MONTH="MM")
    return daily_tickets.groupBy(*month_cols).agg(
        sales.mean_ticket().alias("TOTAL_AVG")
    )


def average_ticket_per_year(daily_tickets: DataFrame) -> DataFrame:
    year_cols = _date_parts(YEAR="yyyy")
    return daily_tickets.groupBy(*year_cols).agg(sales.mean_ticket().alias("TOTAL_AVG"))


def rounded_order_totals(shop: Shop) -> DataFrame:
    """Return the `order_total` of each `order_id` over all its items, rounded to cents."""
    total = Money.col("amount").to_double()
    return sales.order_totals(shop).select("order_id", total.alias("order_total"))


def large_orders(
    shop: Shop, status: str = CANCELED, threshold: float = LARGE_ORDER_TOTAL
) -> DataFrame:
    """Return the order rows with exactly this status whose rounded total exceeds `threshold`."""
    large_totals = rounded_order_totals(shop).filter(F.col("order_total") > threshold)
    orders = shop.orders.filter(F.col("order_status") == status)
    return lookup_join(orders, large_totals, "order_id").selectExpr(
        "order_id AS ORDER_ID",
        "order_total AS TOTAL",
        "order_date AS ORDER_DATE",
        "order_customer_id AS CUSTOMER_ID",
        "order_status AS ORDER_STATUS",
    )


def _date_parts(**patterns: str) -> list[Column]:
    return [
        F.date_format("order_date", pattern).alias(name)
        for name, pattern in patterns.items()
    ]
