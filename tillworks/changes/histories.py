"""Address, order status and list price histories derived from the change feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import epoch_micros
from tillworks.functions.money import MICROS_PER_UNIT, micros
from tillworks.functions.text import upper_trimmed
from tillworks.operators.changes import is_delete, latest_changes
from tillworks.operators.joins import as_of_join
from tillworks.operators.sequences import with_next, with_previous
from tillworks.plans import sales
from tillworks.shop import Shop

ADDRESS_HISTORY_TABLE = "silver/customer_address_history"
PRICE_HISTORY_TABLE = "silver/product_price_history"
ADDRESS_COLUMNS = (
    "customer_street",
    "customer_city",
    "customer_state",
    "customer_zipcode",
)


def build_address_history(customer_updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 address history with one row per customer and validity period.

    A period begins with a new account or a changed address, and ends with the next such change or
    with a delete. Updates with the same timestamp are resolved by highest `update_id`.
    """
    updates = customer_updates.filter(F.col("customer_id").isNotNull()).select(
        "customer_id",
        "changed_at",
        "update_id",
        F.when(~is_delete(), F.struct(*ADDRESS_COLUMNS)).alias("address"),
    )
    return (
        _build_validity_periods(updates, "customer_id", "address")
        .select("*", "address.*")
        .drop("address")
    )


def build_price_history(price_updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 list price history with one row per product and validity period."""
    return _build_validity_periods(
        _get_valid_list_prices(price_updates), "product_id", "list_price"
    )


def _get_valid_list_prices(price_updates: DataFrame) -> DataFrame:
    """Drop updates without a product id or a positive price; the previous price stays in effect."""
    return price_updates.filter(
        "product_id IS NOT NULL AND product_price > 0"
    ).selectExpr("product_id", "changed_at", "update_id", "product_price AS list_price")


def _build_validity_periods(
    updates: DataFrame, key: str, value_column: str
) -> DataFrame:
    """Collapse consecutive equal values per key into periods. A null value only closes a period."""
    versions = latest_changes(updates, key, "changed_at")
    lagged = with_previous(versions, key, ["changed_at"], F.col(value_column), "before")
    value_changes = lagged.filter(~F.col(value_column).eqNullSafe(F.col("before")))
    periods = with_next(
        value_changes, key, ["changed_at"], F.col("changed_at"), "valid_to"
    )
    return periods.filter(F.col(value_column).isNotNull()).selectExpr(
        key,
        "changed_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        value_column,
    )


def compute_status_transitions(order_updates: DataFrame) -> DataFrame:
    """Compute the count and duration of transitions between each pair of order statuses.

    Duration runs from the first update with one status to the first update with the next.
    """
    sort_keys = ["changed_at", "update_id"]
    updates = (
        order_updates.filter(~is_delete())
        .select("order_id", *sort_keys, upper_trimmed("order_status").alias("status"))
        .dropna()
        .distinct()
    )
    lagged = with_previous(
        updates, "order_id", sort_keys, F.col("status"), "status_before"
    )
    status_changes = lagged.filter(~F.col("status").eqNullSafe(F.col("status_before")))
    transitions = with_previous(
        status_changes, "order_id", sort_keys, F.col("changed_at"), "since"
    )

    duration_seconds = (epoch_micros("changed_at") - epoch_micros("since")) / 1e6
    per_order = (
        transitions.filter(F.col("since").isNotNull())
        .groupBy(
            F.col("status_before").alias("from_status"),
            F.col("status").alias("to_status"),
            "order_id",
        )
        .agg(
            F.count("*").alias("transitions"),
            F.sum(duration_seconds).alias("seconds"),
            F.max(duration_seconds).alias("max_seconds"),
        )
    )
    return per_order.groupBy("from_status", "to_status").agg(
        F.sum("transitions").alias("transitions"),
        F.count("*").alias("order_count"),
        (F.sum("seconds") / F.sum("transitions")).alias("mean_seconds"),
        F.max("max_seconds").alias("max_seconds"),
    )


def list_price_audit(shop: Shop, price_updates: DataFrame) -> DataFrame:
    """Compare each product's charged prices with its end-of-day list price on the sale date.

    `price_gap` is the exact sum of quantity * (price - list price), so discounts make it negative.
    """
    prices = _get_valid_list_prices(price_updates).withColumn(
        "day", F.col("changed_at").cast("date")
    )
    daily_sales = (
        sales.ordered_items(shop, day=F.col("order_date"))
        .groupBy("product_id", "day", "price")
        .agg(
            F.sum("order_rows").alias("lines"),
            F.sum(F.col("quantity") * F.col("order_rows")).alias("units"),
        )
    )
    closing_prices = latest_changes(prices, "product_id", "day")
    priced_sales = as_of_join(
        daily_sales, closing_prices, "product_id", "day", "list_price"
    )

    def count_lines_where(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("lines")).otherwise(0))

    gap_per_unit = F.expr(micros("price")) - F.expr(micros("list_price"))
    exact_gap = gap_per_unit.cast("decimal(19,0)") * F.col("units")
    inexact_gap = F.when(exact_gap.isNull(), F.expr("(price - list_price) * units"))
    rounded_gap = F.round(F.sum(exact_gap) / MICROS_PER_UNIT, 2).cast("double")
    return priced_sales.groupBy("product_id").agg(
        F.sum("lines").alias("line_count"),
        count_lines_where("list_price IS NULL").alias("unlisted_lines"),
        count_lines_where("price < list_price").alias("below_list"),
        count_lines_where("price > list_price").alias("above_list"),
        (F.zeroifnull(rounded_gap) + F.zeroifnull(F.sum(inexact_gap))).alias(
            "price_gap"
        ),
    )
