"""Tests for merging change feeds in batches, out of order, on replay and across restarts."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    customer,
    item,
    order,
    product,
    collect_rows,
    update,
)
from tillworks import scratch, specs
from tillworks.changes import feeds, incremental, jobs
from tillworks.entities import CUSTOMER, ORDERS
from tillworks.operators.merge import ID_RANGE_COLUMN
from tillworks.plans import silver
from tillworks.sources.dataset import Dataset
from tillworks.sources.warehouse import Warehouse

EXPECTED_REFRESHED_ROWS = [(2024, 1, "RUGS", 1.0), (2024, 4, "RUGS", 3.0 + 4.0)]
STATEMENTS = {
    "orders": "silver_orders",
    "customer": "silver_customer",
    "pregunta_1": "gold_orders_per_customer",
    "pregunta_2": "gold_items_per_month_category",
    "pregunta_3_1": "gold_avg_ticket_day",
    "pregunta_3_2": "gold_avg_ticket_month",
    "pregunta_3_3": "gold_avg_ticket_year",
    "pregunta_4": "gold_large_canceled_orders",
    "pregunta_5": "gold_revenue_per_quarter_category",
}


def test_feed_merge_is_order_independent_and_idempotent(spark, messy_dir, lake):
    data = Dataset(spark, messy_dir)
    silver.load(data.raw, Warehouse(lake), [ORDERS])
    for batch_id in (2, 0, 1, 0):
        batch_df = data.order_updates.filter(F.col("update_id") % 3 == batch_id)
        merged_df = feeds.merge_feed(lake, batch_df, ORDERS)
    assert_matches_sql(merged_df, messy_dir, specs.statement("orders_upsert"))
    assert lake.partition_columns(incremental.ORDERS_TABLE) == [ID_RANGE_COLUMN]


def test_reload_resets_change_ledger(spark, dataset, lake):
    for minute, status in [(9, "PAID"), (1, "HELD")]:
        feed = [update(minute, minute, "U", order(status=status))]
        data_dir = dataset(shop_orders=[order()], order_updates=feed).folder
        assert collect_rows(jobs.orders_upsert(spark, data_dir, lake)) == [
            order(status=status)
        ]


def test_single_change_rewrites_only_affected_table_and_ledger_files(
    spark, dataset, lake
):
    def list_data_files():
        tables = (silver.table_name(CUSTOMER), feeds.ledger_table_name(CUSTOMER))
        return {file for table in tables for file in lake.read(table).inputFiles()}

    customers = [customer(n) for n in range(64)]
    feed = [update(row[0], 0, "U", row) for row in customers]
    jobs.customers_upsert(
        spark, dataset(shop_customers=customers, customer_updates=feed).folder, lake
    )
    files_before = list_data_files()
    delete_df = dataset(
        customer_updates=[update(99, 1, "D", customer(63))]
    ).customer_updates
    assert_same_rows(feeds.merge_feed(lake, delete_df, CUSTOMER), customers[:-1])
    assert (len(files_before), len(files_before - list_data_files())) == (32, 2)
