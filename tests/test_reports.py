"""Tests for the silver layer rules and the reports, on inputs small enough to verify by hand."""

from datetime import date
from math import nan

import pytest

from tests.support import (
    DAY,
    assert_same_rows,
    customer,
    item,
    order,
    product,
    collect_rows,
)
from tillworks.entities import CATEGORIES, CUSTOMER, ORDERS
from tillworks.plans import adhoc, detail, reports, silver
from tillworks.sources.warehouse import Warehouse


@pytest.fixture
def shop(dataset):
    """Return a factory for a cleaned shop with one order, product and category by default."""
    default_tables = {
        "shop_orders": [order()],
        "shop_products": [product()],
        "shop_categories": [(1, 1, "Rugs")],
    }
    return lambda **tables: dataset(**(default_tables | tables)).clean


def test_amount_validation_keeps_only_positive_and_nan_values(shop):
    items = [item(subtotal=amount) for amount in (None, 0.0, -0.0, -1.0, 5.0, 5.0, nan)]
    assert_same_rows(shop(shop_order_items=items).order_items, items[4:])


def test_validation_allows_empty_strings_and_nulls_in_optional_columns(shop):
    customers = [customer(first=""), customer(last=None), customer(email=None)]
    orders = [order(status=None), order(day=None)]
    clean = shop(shop_customers=customers, shop_orders=orders)
    assert_same_rows(clean.customer, customers[:2])
    assert_same_rows(clean.orders, orders[:1])


def test_cleaning_policy_drops_invalid_categories_and_redacts_columns(dataset, lake):
    raw = dataset(
        shop_categories=[(1, 1, "Rugs"), (2, 1, None)],
        shop_customers=[customer(), customer(email=None)],
    ).raw
    pii_cols = ["custome_email", "customer_password", "customer_street"]
    policy = silver.CleaningPolicy(strict=True, redact=pii_cols)
    clean = silver.load(raw, Warehouse(lake), [CATEGORIES, CUSTOMER], policy)
    assert collect_rows(clean.categories) == [(1, 1, "Rugs")]
    assert clean.customer.select("customer_fname", *pii_cols).first() == (
        "Ada",
        "***",
        "***",
        None,
    )


@pytest.mark.parametrize("orders", [[], [order(2), order(None), order(None)]])
def test_invalid_load_fails_before_any_table_is_overwritten(dataset, lake, orders):
    def load(**tables):
        policy = silver.CleaningPolicy(max_rejected=0.5)
        silver.load(dataset(**tables).raw, Warehouse(lake), [CUSTOMER, ORDERS], policy)

    load(shop_customers=[customer(1)], shop_orders=[order(1), order(None)])
    with pytest.raises(silver.TooManyRejectedRowsError, match="orders"):
        load(shop_customers=[customer(2)], shop_orders=orders)
    assert collect_rows(silver.stored(lake).customer) == [customer(1)]
    assert collect_rows(silver.stored(lake).orders) == [order(1)]


def test_redacting_unknown_column_raises():
    with pytest.raises(ValueError, match="customer_email"):
        silver.CleaningPolicy(redact=["customer_email"])


def test_large_order_threshold_applies_to_rounded_total(shop):
    totals = [1000.0, 1000.004, 1000.005, nan, 2000.0]
    clean = shop(
        shop_order_items=[
            item(order=n, product=99, subtotal=t) for n, t in enumerate(totals)
        ],
        shop_orders=[
            *(order(n, status="CANCELED") for n in range(4)),
            order(4, status="canceled"),
        ],
    )
    assert_same_rows(
        reports.large_orders(clean),
        [(2, 1000.01, DAY, 1, "CANCELED"), (3, nan, DAY, 1, "CANCELED")],
    )


def test_duplicate_join_keys_fan_out_before_order_value_is_rounded(shop):
    next_day = date(2024, 3, 6)
    clean = shop(
        shop_order_items=[item(subtotal=0.004)],
        shop_orders=[order(), order(), order(day=next_day)],
        shop_products=[product()] * 3,
        shop_categories=[(1, 1, "Rugs"), (1, 1, "Mats")],
    )
    assert_same_rows(
        reports.order_sales(clean),
        [(DAY, "2024", "03", "05", 1, 0.05), (next_day, "2024", "03", "06", 1, 0.02)],
    )


def test_detail_table_keeps_unknown_customers_and_is_partitioned_by_month(
    spark, shop, lake
):
    clean = shop(
        shop_orders=[order(1), order(2, day=date(2023, 1, 1))],
        shop_order_items=[item(1), item(2)],
    )
    assert detail.store(clean, lake).count() == 2
    march = spark.read.parquet(f"{lake.path(detail.TABLE)}/order_month=202403")
    assert collect_rows(march.select("order_id", "full_name", "department_name")) == [
        (1, None, None)
    ]


def test_adhoc_query_reads_latest_data_and_is_case_insensitive(spark, shop):
    query = "SELECT count(ORDER_ID) -- only valid orders\nFROM Orders"
    for count in (1, 2):
        clean = shop(shop_orders=[order()] * count + [order(day=None)])
        assert collect_rows(adhoc.run_query(spark, clean, query)) == [(count,)]
