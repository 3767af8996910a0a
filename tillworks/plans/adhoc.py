"""Ad hoc SQL queries over the clean tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillworks.entities import ENTITIES, Entity
from tillworks.shop import Shop

# Example query. Both tables are pre-aggregated per order before the join, and amounts that cannot
# be cast to decimal, such as NaN, are summed as doubles.
SALES_BY_YEAR_AND_STATUS = """
WITH totals AS (
    SELECT order_item_order_id AS order_id,
           sum(order_item_quantity) AS units,
           sum(try_cast(order_item_subtotal AS DECIMAL(19, 6))) AS amount,
           sum(order_item_subtotal) FILTER (WHERE order_item_subtotal >= 1e13) AS inexact
    FROM order_items
    GROUP BY ALL
),
statuses AS (
    -- An order that stands in several rows counts that many times.
    SELECT order_id, year(order_date) AS order_year, order_status, count(*) AS order_rows
    FROM orders
    GROUP BY ALL
)
SELECT order_year,
       order_status,
       count(*) AS order_count,
       sum(units * order_rows) AS units,
       coalesce(CAST(round(sum(amount * order_rows), 2) AS DOUBLE), 0)
           + coalesce(sum(inexact * order_rows), 0) AS revenue
FROM statuses JOIN totals USING (order_id)
GROUP BY order_year, order_status
"""

# SQL version of the published report of units per month and category, for use as a template.
ITEMS_PER_MONTH_CATEGORY = """
WITH months AS (
    SELECT order_id, trunc(order_date, 'month') AS month, count(*) AS order_rows
    FROM orders
    GROUP BY ALL
),
listings AS (
    SELECT product_id, product_category_id AS category_id, count(*) AS product_rows
    FROM products
    GROUP BY ALL
),
sold AS (
    SELECT month, category_id, sum(order_item_quantity * product_rows * order_rows) AS units
    FROM order_items
    JOIN listings ON product_id = order_item_product_id
    JOIN months ON order_id = order_item_order_id
    GROUP BY ALL
)
SELECT date_format(month, 'yyyyMM') AS PERIOD,
       upper(category_name) AS CATEGORY_NAME,
       sum(units) AS Q_ITEM
FROM sold JOIN categories USING (category_id)
GROUP BY ALL
ORDER BY PERIOD
"""


def register_views(shop: Shop, entities: Sequence[Entity] = ENTITIES) -> None:
    """Create or replace a temporary view for each table, named after its entity."""
    for entity in entities:
        shop.table(entity).createOrReplaceTempView(entity.name)


def run_query(
    spark: SparkSession,
    shop: Shop,
    statement: str,
    entities: Sequence[Entity] = ENTITIES,
) -> DataFrame:
    """Run a Spark SQL statement over the shop's tables."""
    register_views(shop, entities)
    return spark.sql(statement)
