"""Batch pipeline jobs that run over a dataset directory.

Each job writes to `lake`, or to a new scratch lake if none is given, and returns what it stored.
Silver and gold tables are also published to the database configured in the environment, if any.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from tillworks.entities import (
    CATEGORIES,
    CUSTOMER,
    DEPARTMENTS,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Entity,
)
from tillworks.plans import (
    adhoc,
    bronze,
    controls,
    detail,
    gold,
    refresh,
    reports,
    silver,
    star,
)
from tillworks.scratch import materialize
from tillworks.sources.database import Database
from tillworks.sources.dataset import Dataset
from tillworks.sources.lake import Lake
from tillworks.sources.warehouse import Warehouse


def bronze_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load all six source files into bronze and return each table's row and null counts."""
    return controls.bronze_figures(_load_bronze_tables(spark, data_dir, lake, ENTITIES))


def bronze_categories(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the category file into its bronze table."""
    return _load_bronze_table(spark, data_dir, lake, CATEGORIES)


def bronze_customer(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the customer file into its bronze table."""
    return _load_bronze_table(spark, data_dir, lake, CUSTOMER)


def bronze_departments(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the department file into its bronze table."""
    return _load_bronze_table(spark, data_dir, lake, DEPARTMENTS)


def bronze_order_items(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the order item file into its bronze table."""
    return _load_bronze_table(spark, data_dir, lake, ORDER_ITEMS)


def bronze_orders(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the order file into its bronze table."""
    return _load_bronze_table(spark, data_dir, lake, ORDERS)


def bronze_products(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the product file into its bronze table."""
    return _load_bronze_table(spark, data_dir, lake, PRODUCTS)


def silver_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Validate and load all six silver tables, and return input, valid and stored row counts."""
    raw_shop = Dataset(spark, data_dir).raw
    warehouse = Warehouse.configured(spark, lake)
    silver.load(raw_shop, warehouse)
    return controls.silver_figures(raw_shop, warehouse.lake)


def silver_categories(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load all categories into the lake and return those with an id, a department and a name."""
    return CATEGORIES.valid_rows(_load_silver_table(spark, data_dir, lake, CATEGORIES))


def silver_customer(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load customers with an id, a first name, an email and a password into silver."""
    return _load_silver_table(spark, data_dir, lake, CUSTOMER)


def silver_departments(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load departments with an id and a name into silver."""
    return _load_silver_table(spark, data_dir, lake, DEPARTMENTS)


def silver_order_items(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load items with all three ids and a positive quantity, subtotal and price into silver."""
    return _load_silver_table(spark, data_dir, lake, ORDER_ITEMS)


def silver_orders(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load orders with an id, a date and a customer into silver."""
    return _load_silver_table(spark, data_dir, lake, ORDERS)


def silver_products(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load products with an id, a category, a name and a positive price into silver."""
    return _load_silver_table(spark, data_dir, lake, PRODUCTS)


def gold_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build all seven reports in one run and return their row counts and control totals."""
    return controls.gold_figures(_load_gold(spark, data_dir, lake, gold.REPORTS))


def gold_orders_per_customer(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Report the order count per customer name, highest first."""
    return _load_report(spark, data_dir, lake, gold.ORDERS_PER_CUSTOMER)


def gold_items_per_month_category(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Report the units sold per month and category."""
    return _load_report(spark, data_dir, lake, gold.ITEMS_PER_MONTH_CATEGORY)


def gold_order_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's total over its catalogued items, as used for average order values."""
    return reports.order_sales(Dataset(spark, data_dir).clean)


def gold_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order id's total over all its valid items, as used to identify large orders."""
    return reports.rounded_order_totals(Dataset(spark, data_dir).clean)


def gold_avg_ticket_day(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Report the average order value per day."""
    return _load_report(spark, data_dir, lake, gold.AVERAGE_TICKET_PER_DAY)


def gold_avg_ticket_month(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Report the average order value per month."""
    return _load_report(spark, data_dir, lake, gold.AVERAGE_TICKET_PER_MONTH)


def gold_avg_ticket_year(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Report the average order value per year."""
    return _load_report(spark, data_dir, lake, gold.AVERAGE_TICKET_PER_YEAR)


def gold_large_canceled_orders(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Report the canceled orders with a total above 1000."""
    return _load_report(spark, data_dir, lake, gold.LARGE_CANCELED_ORDERS)


def gold_revenue_per_quarter_category(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Report the revenue per quarter and category."""
    return _load_report(spark, data_dir, lake, gold.REVENUE_PER_QUARTER_CATEGORY)


def full_refresh(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Run the full pipeline from the source files and return metrics for all 19 lake tables."""
    warehouse = Warehouse.configured(spark, lake)
    refresh.run(Dataset(spark, data_dir).source_files(), warehouse)
    return controls.lake_figures(warehouse.lake)


def database_publish(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Verify a target database: publish silver and gold twice, then read all 13 tables back.

    The second publish must overwrite the first, not append to it. If no database is passed or
    configured in the environment, a local session uses an embedded one.
    """
    configured_db = database or Database.from_environment()
    with (
        nullcontext(configured_db) if configured_db else Database.embedded(spark)
    ) as target:
        warehouse = Warehouse(lake or Lake.scratch(spark), target)
        silver.load(Dataset(spark, data_dir).raw, warehouse)
        gold.load(warehouse)
        refresh.publish(warehouse.lake, target)
        return materialize(controls.database_figures(warehouse.lake, target))


def sql_report_over_views(
    spark: SparkSession,
    data_dir: str,
    statement: str = adhoc.SALES_BY_YEAR_AND_STATUS,
    entities: Sequence[Entity] = (ORDERS, ORDER_ITEMS),
) -> DataFrame:
    """Run a SQL statement over the clean tables; defaults to sales by year and status."""
    return adhoc.run_query(spark, Dataset(spark, data_dir).clean, statement, entities)


def sql_items_per_month_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the units per month and category in SQL, without storing the result."""
    entities = gold.inputs([gold.ITEMS_PER_MONTH_CATEGORY])
    return sql_report_over_views(
        spark, data_dir, adhoc.ITEMS_PER_MONTH_CATEGORY, entities
    )


def sales_detail_table(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Store every sold item with its order, customer, product, category and department."""
    return detail.store(Dataset(spark, data_dir).clean, lake or Lake.scratch(spark))


def star_schema_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build sales facts with date, customer and product dimensions; return them denormalized."""
    warehouse = Warehouse.configured(spark, lake)
    star.load(Dataset(spark, data_dir).clean, warehouse)
    return star.read_denormalized_facts(warehouse.lake).drop("order_item_product_price")


def _load_bronze_tables(
    spark: SparkSession, data_dir: str, lake: Lake | None, entities: Sequence[Entity]
) -> Lake:
    warehouse = Warehouse.configured(spark, lake)
    bronze.load(Dataset(spark, data_dir).source_files(entities), warehouse, entities)
    return warehouse.lake


def _load_bronze_table(
    spark: SparkSession, data_dir: str, lake: Lake | None, entity: Entity
) -> DataFrame:
    return bronze.stored(_load_bronze_tables(spark, data_dir, lake, [entity])).table(
        entity
    )


def _load_silver_table(
    spark: SparkSession, data_dir: str, lake: Lake | None, entity: Entity
) -> DataFrame:
    raw_shop = Dataset(spark, data_dir).raw
    return silver.load(raw_shop, Warehouse.configured(spark, lake), [entity]).table(
        entity
    )


def _load_gold(
    spark: SparkSession, data_dir: str, lake: Lake | None, wanted: Sequence[gold.Report]
) -> Lake:
    """Refresh the upstream silver tables in the lake, then build the requested reports."""
    warehouse = Warehouse.configured(spark, lake)
    silver.load(
        Dataset(spark, data_dir).raw, Warehouse(warehouse.lake), gold.inputs(wanted)
    )
    gold.load(warehouse, wanted)
    return warehouse.lake


def _load_report(
    spark: SparkSession, data_dir: str, lake: Lake | None, report: gold.Report
) -> DataFrame:
    return report.read(_load_gold(spark, data_dir, lake, [report]))
