"""A denormalized sales table, so that consumers do not have to join six tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import month_label
from tillworks.functions.text import full_name
from tillworks.scratch import materialize
from tillworks.shop import Shop
from tillworks.sources.lake import Lake

TABLE = "gold/sales_detail"


def sales_detail(shop: Shop) -> DataFrame:
    """Join each catalogued line to its customer and department, clustered by month.

    Wide columns are added as late as possible. Items are joined to products while they have only
    numeric columns, and to the small category and department lookups after the last shuffle. All
    join inputs come from plain shuffles, so Spark can split skewed partitions.
    """
    customers = shop.customer.select("customer_id", full_name().alias("full_name"))
    orders = shop.orders.join(
        customers, F.col("order_customer_id") == F.col("customer_id"), "left"
    )
    lines = (
        shop.order_items.join(
            shop.products, F.col("order_item_product_id") == F.col("product_id")
        )
        .join(orders, F.col("order_item_order_id") == F.col("order_id"))
        # Keep correlated columns adjacent to improve shuffle compression.
        .select(
            "order_id",
            "order_customer_id",
            "order_date",
            month_label("order_date").alias("order_month"),
            "order_status",
            "full_name",
            "order_item_id",
            "order_item_quantity",
            "order_item_subtotal",
            "product_id",
            "product_category_id",
            "product_name",
        )
        .hint("rebalance", "order_month")
    )
    return lines.join(_category_names(shop), "product_category_id").select(
        "order_item_id",
        "order_id",
        "order_date",
        "order_month",
        "order_status",
        "order_customer_id",
        "full_name",
        "product_id",
        "product_name",
        "category_name",
        "department_name",
        "order_item_quantity",
        "order_item_subtotal",
    )


def _category_names(shop: Shop) -> DataFrame:
    """Materialize the category and department names so Spark knows it can broadcast them."""
    categories = shop.categories.join(
        shop.departments,
        F.col("category_department_id") == F.col("department_id"),
        "left",
    )
    category_id = F.col("category_id").alias("product_category_id")
    return materialize(
        categories.select(category_id, "category_name", "department_name")
    )


def store(shop: Shop, lake: Lake) -> DataFrame:
    """Overwrite the sales detail table, partitioned by month to allow partition pruning."""
    return lake.replace(
        TABLE, sales_detail(shop), partition_by=["order_month"], clustered=True
    )
