"""Job entry points for processing the change feeds in a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.changes import feeds, histories, incremental, order_book
from tillworks.entities import CUSTOMER, ORDERS
from tillworks.plans import controls, gold, silver
from tillworks.scratch import materialize
from tillworks.session import run_concurrently
from tillworks.sources.dataset import Dataset
from tillworks.sources.lake import Lake
from tillworks.sources.warehouse import Warehouse


def orders_upsert(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load valid orders into silver, then merge the feed's inserts, updates and deletes."""
    data = Dataset(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    incremental.store_entity(lake, ORDERS, data.clean.orders)
    return feeds.merge_feed(lake, data.order_updates, ORDERS)


def customers_upsert(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load valid customers into silver, then merge the feed's inserts, updates and deletes."""
    data = Dataset(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    incremental.store_entity(lake, CUSTOMER, data.clean.customer)
    return feeds.merge_feed(lake, data.customer_updates, CUSTOMER)


def gold_revenue_incremental(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the quarterly revenue report, then refresh only the quarters affected by the feed."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.configured(spark, lake)
    report = gold.REVENUE_PER_QUARTER_CATEGORY
    incremental.run_initial_load(data.clean, warehouse.lake, [report])
    incremental.refresh(warehouse, data.order_updates, wanted=[report])
    return report.read(warehouse.lake)


def incremental_refresh(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write all reports, apply the order and customer feeds, and count added and removed rows."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.configured(spark, lake)
    lake, reports = warehouse.lake, {report.name: report for report in gold.REPORTS}
    incremental.run_initial_load(data.clean, lake)
    snapshots = run_concurrently(
        spark, lambda report: materialize(report.stored(lake)), gold.REPORTS
    )
    incremental.refresh(warehouse, data.order_updates, data.customer_updates)

    before = {e.name: data.clean.table(e) for e in (ORDERS, CUSTOMER)} | dict(
        zip(reports, snapshots)
    )
    after = {e.name: silver.stored(lake).table(e) for e in (ORDERS, CUSTOMER)}
    after |= {name: report.stored(lake) for name, report in reports.items()}
    return controls.change_figures(
        before, after, {n: r.measure for n, r in reports.items()}
    )


def daily_order_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day order count and value by status."""
    data = Dataset(spark, data_dir)
    return order_book.daily_order_book(data.clean, data.order_updates)


def customer_address_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of customer addresses."""
    history = histories.build_address_history(Dataset(spark, data_dir).customer_updates)
    return (lake or Lake.scratch(spark)).replace(
        histories.ADDRESS_HISTORY_TABLE, history
    )


def product_price_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of product list prices."""
    history = histories.build_price_history(Dataset(spark, data_dir).price_updates)
    return (lake or Lake.scratch(spark)).replace(histories.PRICE_HISTORY_TABLE, history)


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and duration of order status transitions."""
    return histories.compute_status_transitions(Dataset(spark, data_dir).order_updates)


def list_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price charged on each sale with the list price in effect on the sale date."""
    data = Dataset(spark, data_dir)
    return histories.list_price_audit(data.clean, data.price_updates)
