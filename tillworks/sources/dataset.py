"""A shop's raw tables, change feeds and exported lines, stored as Parquet in one directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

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
from tillworks.operators.frames import union_all
from tillworks.scratch import new_scratch_path
from tillworks.session import apply_defaults
from tillworks.shop import Shop
from tillworks.sources.delimited import SourceFiles

RAW_TABLES = {
    CATEGORIES: "shop_categories",
    CUSTOMER: "shop_customers",
    DEPARTMENTS: "shop_departments",
    ORDER_ITEMS: "shop_order_items",
    ORDERS: "shop_orders",
    PRODUCTS: "shop_products",
}

# Maps each table of exported lines to the entities whose files it contains.
EXPORT_TABLES = {
    "export_lines": (CUSTOMER, ORDER_ITEMS, ORDERS, PRODUCTS),
    "export_lookup_lines": (CATEGORIES, DEPARTMENTS),
}

FEED_TABLES = ("order_updates", "customer_updates", "price_updates")
_CHANGE_SCHEMA = "update_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz"

SCHEMAS = {
    **{table: entity.schema for entity, table in RAW_TABLES.items()},
    **dict.fromkeys(
        EXPORT_TABLES, "line_id bigint, file_name string, line_text string"
    ),
    "order_updates": f"{_CHANGE_SCHEMA}, change_type string, {ORDERS.schema}",
    "customer_updates": f"{_CHANGE_SCHEMA}, change_type string, {CUSTOMER.schema}",
    "price_updates": f"{_CHANGE_SCHEMA}, product_id bigint, product_price double",
}


class Dataset:
    """Reads `<folder>/<table>.parquet` (a file or directory) with the declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_defaults(spark)
        self.folder = folder
        self.raw = Shop(lambda entity: self.table(RAW_TABLES[entity]))
        self.clean = self.raw.cleaned()

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def source_files(self, entities: Sequence[Entity] = ENTITIES) -> SourceFiles:
        """Write the entities' exported lines to text files in the shared scratch directory."""
        dfs = []
        for table, table_entities in EXPORT_TABLES.items():
            file_names = [
                entity.file_name for entity in table_entities if entity in entities
            ]
            if file_names:
                dfs.append(
                    self.table(table).filter(F.col("file_name").isin(file_names))
                )
        return SourceFiles.unpack(
            union_all(dfs), entities, new_scratch_path(self.spark, "source")
        )

    @property
    def order_updates(self) -> DataFrame:
        return self.table("order_updates")

    @property
    def customer_updates(self) -> DataFrame:
        return self.table("customer_updates")

    @property
    def price_updates(self) -> DataFrame:
        return self.table("price_updates")
