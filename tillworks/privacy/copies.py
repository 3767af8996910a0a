"""Masked and sampled customer data for users who should not, or need not, have full access."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.entities import CUSTOMER, ORDER_ITEMS, ORDERS, Entity
from tillworks.functions.pseudonyms import hmac_sha256
from tillworks.functions.text import lower_trimmed
from tillworks.operators.frames import count_rows_by_key
from tillworks.operators.joins import count_by, lookup_join
from tillworks.shop import Shop
from tillworks.sources.lake import Lake

MASKED_TABLE = "masked/customer"


def mask_customers(shop: Shop, secret: str) -> DataFrame:
    """Drop names, passwords and streets, tokenize emails and truncate zip codes.

    Emails are trimmed, lowercased and tokenized deterministically, so analysts can still count
    and join on them. Tokens cannot be computed or reversed without the secret.
    """
    customers = shop.customer
    normalized_email = F.nullif(lower_trimmed("custome_email"), F.lit(""))
    return customers.select(
        "customer_id",
        hmac_sha256(customers.sparkSession, normalized_email, secret).alias(
            "email_token"
        ),
        "customer_city",
        "customer_state",
        F.substring("customer_zipcode", 1, 3).alias("zip_prefix"),
    )


def extract_table_name(entity: Entity) -> str:
    return f"extract/{entity.name}"


def extract_customers(
    raw: Shop, lake: Lake, fraction: float = 0.1, seed: int = 0
) -> Shop:
    """Write a random sample of customers, with all their orders and items, under `extract/`.

    Sampling is hash-based, so a seed selects the same ids regardless of row order or duplicates,
    and orders can be filtered with the same predicate before the join.
    """

    def is_sampled(id_column: str) -> Column:
        normalized_hash = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column), 11) / 2**53
        )
        return F.col(id_column).isNotNull() & (normalized_hash < fraction)

    def write_extract(entity: Entity, df: DataFrame) -> DataFrame:
        return lake.replace(extract_table_name(entity), df)

    customers = write_extract(CUSTOMER, raw.customer.filter(is_sampled("customer_id")))
    candidate_orders = raw.orders.filter(is_sampled("order_customer_id"))
    orders = write_extract(
        ORDERS,
        _filter_child_rows(
            candidate_orders, "order_customer_id", customers, "customer_id"
        ),
    )
    items = _filter_child_rows(
        raw.order_items, "order_item_order_id", orders, "order_id"
    )
    return Shop.of(
        customer=customers, orders=orders, order_items=write_extract(ORDER_ITEMS, items)
    )


def _filter_child_rows(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    parent_ids = parent_df.select(F.col(parent_key).alias(foreign_key)).distinct()
    return lookup_join(child_df, parent_ids, foreign_key, "left_semi")


def rows_per_customer(shop: Shop) -> DataFrame:
    """Count the customer, order and order item rows for each customer id."""
    orders = shop.orders.selectExpr(
        "order_customer_id AS customer_id", "order_id AS order_item_order_id"
    )
    item_counts = count_by(shop.order_items, "order_item_order_id", name="rows")
    return count_rows_by_key(
        "customer_id",
        customer_rows=shop.customer,
        order_rows=orders,
        item_rows=lookup_join(orders.distinct(), item_counts, "order_item_order_id"),
    )
