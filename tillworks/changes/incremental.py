"""Propagate the order and customer feeds to silver, the reports and the database in one run.

Period-based reports are derived from two exact summary tables stored in the lake. A refresh
recomputes only the months that gain or lose an order, using the items of those months' orders,
and then overwrites only the report partitions whose values changed. The large canceled orders
report is recomputed for changed orders only. The order count per customer name has no period
and does not read order items, so it is fully rebuilt.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.changes import feeds
from tillworks.entities import CUSTOMER, ORDER_ITEMS, ORDERS, Entity
from tillworks.functions.dates import in_months, month_start
from tillworks.operators.changes import is_delete
from tillworks.operators.frames import union_all
from tillworks.operators.merge import (
    partition_by_id_range,
    replace_ids,
    read_rows_by_id,
    store_by_id,
)
from tillworks.plans import gold, silver
from tillworks.plans.gold import Report, Summary
from tillworks.scratch import materialize
from tillworks.session import run_concurrently
from tillworks.shop import Shop
from tillworks.sources.lake import Lake, build_partition_filter
from tillworks.sources.warehouse import Warehouse

ORDERS_TABLE = silver.table_name(ORDERS)
ITEMS_TABLE = silver.table_name(ORDER_ITEMS)

# Id column used to range-partition each silver table.
_RANGE_KEYS = {
    ORDERS: "order_id",
    CUSTOMER: "customer_id",
    ORDER_ITEMS: "order_item_order_id",
}
# Table name and date column for each summary.
_SUMMARIES = {
    gold.REVENUE_PER_QUARTER_CATEGORY.summary: ("summary/category_sales", "month"),
    gold.AVERAGE_TICKET_PER_DAY.summary: ("summary/daily_tickets", "order_date"),
}
# Period columns used to partition each report.
_PERIOD_COLUMNS = {
    gold.ITEMS_PER_MONTH_CATEGORY: ["PERIOD"],
    gold.AVERAGE_TICKET_PER_DAY: ["year", "month"],
    gold.AVERAGE_TICKET_PER_MONTH: ["YEAR", "MONTH"],
    gold.AVERAGE_TICKET_PER_YEAR: ["YEAR"],
    gold.REVENUE_PER_QUARTER_CATEGORY: ["YEAR", "TRIMESTER"],
}


def store_entity(lake: Lake, entity: Entity, df: DataFrame) -> None:
    """Overwrite a silver table, partitioning it by id range if it is used in merges."""
    if entity in _RANGE_KEYS:
        store_by_id(lake, silver.table_name(entity), df, _RANGE_KEYS[entity])
    else:
        lake.replace(silver.table_name(entity), df)


def run_initial_load(
    shop: Shop, lake: Lake, wanted: Sequence[Report] = gold.REPORTS
) -> None:
    """Write the reports and their silver source tables from cleaned data, ready for `refresh`.

    A lake from the regular batch load also works; its first refresh partitions the tables.
    """
    run_concurrently(
        lake.spark, lambda e: store_entity(lake, e, shop.table(e)), gold.inputs(wanted)
    )
    _prepare_summaries(lake, wanted)

    def write_report(report: Report) -> None:
        if report in _PERIOD_COLUMNS:
            summary = lake.read(_SUMMARIES[report.summary][0])
            lake.replace(report.table, report.finish(summary), _PERIOD_COLUMNS[report])
        else:
            lake.replace(report.table, report.compute(silver.stored(lake)))

    run_concurrently(lake.spark, write_report, wanted)


def refresh(
    warehouse: Warehouse,
    order_updates: DataFrame | None = None,
    customer_updates: DataFrame | None = None,
    wanted: Sequence[Report] = gold.REPORTS,
) -> None:
    """Merge feed batches, refresh the reports and publish the potentially affected tables.

    Batches may overlap and arrive out of order. If interrupted, retry with the same batches. Orders
    are merged after the summaries are refreshed, because the merge loses their previous months.
    A stored report not in `wanted` may therefore remain stale until the next full load.
    """
    lake, merged, tasks = warehouse.lake, [], []
    if order_updates is not None:
        changes = feeds.record_latest_changes(lake, order_updates, ORDERS)
        _refresh_summaries(lake, changes, wanted)
        merged.append(ORDERS)
        tasks.append(partial(feeds.commit, lake, changes, ORDERS))
        tasks += [
            partial(_refresh_report_periods, lake, report)
            for report in wanted
            if report in _PERIOD_COLUMNS
        ]
        if gold.LARGE_CANCELED_ORDERS in wanted:
            tasks.append(partial(_refresh_large_orders, lake, changes))
    if customer_updates is not None:
        merged.append(CUSTOMER)
        tasks.append(partial(feeds.merge_feed, lake, customer_updates, CUSTOMER))
    run_concurrently(lake.spark, lambda task: task(), tasks)

    shop = silver.stored(lake)
    affected_reports = [
        report for report in wanted if set(report.summary.reads) & set(merged)
    ]
    if gold.ORDERS_PER_CUSTOMER in affected_reports:
        lake.replace(
            gold.ORDERS_PER_CUSTOMER.table, gold.ORDERS_PER_CUSTOMER.compute(shop)
        )
    if warehouse.database:
        tables = {silver.table_name(entity): shop.table(entity) for entity in merged}
        tables |= {report.table: report.stored(lake) for report in affected_reports}
        run_concurrently(
            lake.spark, lambda table: warehouse.publish(table, tables[table]), tables
        )


def _refresh_summaries(
    lake: Lake, changes: DataFrame, wanted: Sequence[Report]
) -> None:
    for entity in (ORDERS, ORDER_ITEMS):
        partition_by_id_range(lake, silver.table_name(entity), _RANGE_KEYS[entity])
    summaries = _prepare_summaries(lake, wanted)
    months = _get_affected_months(lake, changes) if summaries else []
    if months:
        month_filter = in_months("order_date", months)
        orders = feeds.apply_changes(
            silver.stored(lake).orders.filter(month_filter), changes, ORDERS
        )
        updated = gold.summarize(
            _load_shop_for_orders(lake, materialize(orders.filter(month_filter))),
            summaries,
        )
        run_concurrently(
            lake.spark,
            lambda s: _overwrite_summary_months(lake, s, updated[s], months),
            summaries,
        )


def _prepare_summaries(lake: Lake, wanted: Sequence[Report]) -> list[Summary]:
    """Return the summaries the reports need, building any that are missing or predate a full load.

    A silver reload is detected by its load ids, and a regular gold load by unpartitioned reports.
    """
    stored = [report for report in wanted if lake.has(report.table)]
    reloaded = {
        report.summary for report in stored if not lake.partition_columns(report.table)
    }

    required = [s for s in _SUMMARIES if any(report.summary == s for report in wanted)]
    tables = {summary: _SUMMARIES[summary][0] for summary in required}
    load_ids = {
        s: [lake.load_id(silver.table_name(entity)) for entity in s.reads]
        for s in required
    }
    lake.recover(*tables.values())
    stale = [
        s for s in required if lake.stamp(tables[s]) != load_ids[s] or s in reloaded
    ]
    updated = gold.summarize(silver.stored(lake), stale)
    run_concurrently(
        lake.spark,
        lambda s: lake.replace(tables[s], updated[s], stamp=load_ids[s]),
        stale,
    )
    return required


def _get_affected_months(lake: Lake, changes: DataFrame) -> list[date]:
    """Return months that gain or lose order rows; status or customer changes don't affect sales."""
    old = read_rows_by_id(lake, ORDERS_TABLE, changes.select("order_id"))
    new = changes.filter(~is_delete())
    deltas = union_all(
        [old.withColumn("gain", F.lit(-1)), new.withColumn("gain", F.lit(1))]
    )
    net_deltas = deltas.groupBy("order_id", "order_date").agg(
        F.sum("gain").alias("gain")
    )
    months = (
        net_deltas.filter(F.col("gain") != 0)
        .select(month_start("order_date"))
        .distinct()
    )
    return [month for (month,) in months.collect()]


def _load_shop_for_orders(lake: Lake, orders: DataFrame) -> Shop:
    """Load the silver tables, restricted to the given orders and their items."""
    items = read_rows_by_id(
        lake, ITEMS_TABLE, orders.selectExpr("order_id AS order_item_order_id")
    )
    return silver.stored(lake).replacing(orders=orders, order_items=items)


def _overwrite_summary_months(
    lake: Lake, summary: Summary, updated: DataFrame, months: list[date]
) -> None:
    table, date_column = _SUMMARIES[summary]
    unchanged = lake.read(table).filter(~in_months(date_column, months))
    lake.rewrite(table, unchanged.unionByName(updated).hint("rebalance"))


def _refresh_report_periods(lake: Lake, report: Report) -> None:
    """Overwrite the period partitions in which a stored report differs from its summary."""
    lake.recover(report.table)
    partition_columns = _PERIOD_COLUMNS[report]
    stored = lake.read(report.table)
    updated = report.finish(lake.read(_SUMMARIES[report.summary][0]))
    diff = (
        updated.union(stored)
        .groupBy(updated.columns)
        .count()
        .filter(F.col("count") == 1)
    )
    if not lake.partition_columns(report.table):
        lake.rewrite(report.table, updated, partition_by=partition_columns)
    elif periods := [
        tuple(row) for row in diff.select(partition_columns).distinct().collect()
    ]:
        lake.rewrite(
            report.table,
            updated.filter(build_partition_filter(partition_columns, periods)),
            periods,
        )


def _refresh_large_orders(lake: Lake, changes: DataFrame) -> None:
    report = gold.LARGE_CANCELED_ORDERS
    upserts = changes.filter(~is_delete())
    updated = materialize(
        report.compute(_load_shop_for_orders(lake, upserts.select(ORDERS.columns)))
    )
    partition_by_id_range(lake, report.table, "ORDER_ID")
    replace_ids(
        lake, report.table, changes.select(F.col("order_id").alias("ORDER_ID")), updated
    )
