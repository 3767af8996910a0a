"""Star schema for reporting tools, built so that joins never drop or duplicate a sale.

Dimension sources and orders are deduplicated by id, keeping the row that sorts first. Each
dimension has an unknown member for unmatched facts. Surrogate keys are derived from the natural
key alone, so they are stable across reloads without a key mapping table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.frames import count_rows_by_key, literal_rows, union_all
from tillworks.operators.joins import lookup_join
from tillworks.scratch import materialize
from tillworks.session import run_concurrently
from tillworks.shop import Shop
from tillworks.sources.lake import Lake
from tillworks.sources.warehouse import Warehouse

UNKNOWN_KEY = -1
FACT_TABLE = "gold/fact_sales"
DIMENSION_TABLES = {
    "date_key": "gold/dim_date",
    "customer_key": "gold/dim_customer",
    "product_key": "gold/dim_product",
}


class ReferentialIntegrityError(RuntimeError):
    """Raised when a fact row does not match exactly one row in a dimension."""


def surrogate_key(id_column: str) -> Column:
    """Use the id as the surrogate key, decrementing negative ids to reserve `UNKNOWN_KEY`."""
    natural_key = F.col(id_column)
    shifted_key = F.coalesce(F.try_subtract(natural_key, F.lit(1)), F.lit(2**63 - 1))
    return F.when(natural_key < 0, shifted_key).otherwise(natural_key)


def load(shop: Shop, warehouse: Warehouse) -> None:
    """Overwrite the dimension and fact tables, validate referential integrity, then publish."""
    lake = warehouse.lake
    orders = materialize(_deduplicate_by_id(shop.orders))
    dimensions = {
        "date_key": _build_dim_date(orders),
        "customer_key": _customers(shop),
        "product_key": _build_dim_product(shop),
    }

    def write_dimension(key: str) -> DataFrame:
        unknown_member = literal_rows(lake.spark, [{key: UNKNOWN_KEY}], f"{key} int")
        return warehouse.store(
            DIMENSION_TABLES[key], union_all([dimensions[key], unknown_member])
        )

    _, customers, products = run_concurrently(lake.spark, write_dimension, dimensions)
    warehouse.store(FACT_TABLE, _build_fact_sales(shop, orders, customers, products))
    validate_referential_integrity(lake)
    tables = [FACT_TABLE, *DIMENSION_TABLES.values()]
    run_concurrently(
        lake.spark, lambda table: warehouse.publish(table, lake.read(table)), tables
    )


def validate_referential_integrity(lake: Lake) -> None:
    """Raise unless every stored fact row matches exactly one row in each dimension."""

    def validate_dimension(key: str) -> None:
        facts = lake.read(FACT_TABLE)
        dimension = lake.read(DIMENSION_TABLES[key])
        counts = count_rows_by_key(key, facts=facts, members=dimension)
        if invalid_count := counts.filter("members != 1").count():
            raise ReferentialIntegrityError(
                f"{invalid_count} values of {key} have no member, or several"
            )

    run_concurrently(lake.spark, validate_dimension, DIMENSION_TABLES)


def read_denormalized_facts(lake: Lake) -> DataFrame:
    """Return the fact table joined to the main attributes of its three dimensions."""
    attributes = {
        "date_key": ["calendar_date"],
        "customer_key": ["customer_id", "customer_city", "customer_state"],
        "product_key": [
            "product_id",
            "product_name",
            "category_name",
            "department_name",
        ],
    }
    facts = lake.read(FACT_TABLE)
    for key, columns in attributes.items():
        facts = lookup_join(
            facts, lake.read(DIMENSION_TABLES[key]).select(key, *columns), key
        )
    return facts


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep the first row per non-null id, ordering by the other columns ascending, nulls last."""
    key, *value_columns = df.columns
    sort_key = F.struct(
        *(expr for name in value_columns for expr in (F.isnull(name), F.col(name)))
    )
    min_rows = (
        df.filter(F.isnotnull(key)).groupBy(key).agg(F.min(sort_key).alias("least"))
    )
    return min_rows.select(key, *(f"least.{name}" for name in value_columns))


def _date_key(date_col: str) -> Column:
    return (
        F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.day(date_col)
    ).alias("date_key")


def _build_dim_date(orders: DataFrame) -> DataFrame:
    years = orders.select(F.year("order_date").alias("year")).distinct()
    dates = F.expr("sequence(make_date(year, 1, 1), make_date(year, 12, 31))")
    return years.select(F.explode(dates).alias("calendar_date")).select(
        _date_key("calendar_date"),
        "calendar_date",
        F.year("calendar_date").alias("calendar_year"),
        F.quarter("calendar_date").alias("calendar_quarter"),
        F.month("calendar_date").alias("calendar_month"),
        (F.weekday("calendar_date") + 1).alias("iso_weekday"),
    )


def _customers(shop: Shop) -> DataFrame:
    """Build the customer dimension, keeping email, password and street out of reporting tools."""
    customers = _deduplicate_by_id(shop.customer).drop(
        "custome_email", "customer_password", "customer_street"
    )
    return customers.select(surrogate_key("customer_id").alias("customer_key"), "*")


def _build_dim_product(shop: Shop) -> DataFrame:
    products = _deduplicate_by_id(shop.products).withColumnRenamed(
        "product_category_id", "category_id"
    )
    categories = _deduplicate_by_id(shop.categories).toDF(
        "category_id", "department_id", "category_name"
    )
    categories = lookup_join(
        categories, _deduplicate_by_id(shop.departments), "department_id", "left"
    )
    return lookup_join(products, categories, "category_id", "left").select(
        surrogate_key("product_id").alias("product_key"),
        *("product_id", "product_name", "product_price"),
        *("category_id", "category_name", "department_name"),
    )


def _build_fact_sales(
    shop: Shop, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    customer_keys = customers.selectExpr(
        "customer_id AS order_customer_id", "customer_key"
    )
    order_keys = lookup_join(orders, customer_keys, "order_customer_id", "left").select(
        F.col("order_id").alias("order_item_order_id"),
        _date_key("order_date"),
        "customer_key",
    )
    product_keys = products.selectExpr(
        "product_id AS order_item_product_id", "product_key"
    )
    facts = lookup_join(shop.order_items, order_keys, "order_item_order_id", "left")
    facts = lookup_join(facts, product_keys, "order_item_product_id", "left")
    return facts.fillna(UNKNOWN_KEY, list(DIMENSION_TABLES))
