"""Streaming ingestion of source lines and of the order change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillworks.changes import feeds
from tillworks.entities import ORDERS, Entity
from tillworks.operators.changes import is_delete
from tillworks.operators.merge import store_by_id
from tillworks.plans import bronze, silver
from tillworks.session import run_concurrently
from tillworks.sources.delimited import parse_lines
from tillworks.sources.lake import Lake
from tillworks.streaming.sinks import foreach_batch, foreach_materialized_batch

CURRENT_ORDERS_TABLE = "live/current_orders"
CURRENT_ORDERS_COLUMNS = (*ORDERS.columns, "changed_at", "update_id")


def lines_to_silver(
    lines: DataFrame, lake: Lake, entities: Sequence[Entity]
) -> DataStreamWriter:
    """Append each (file_name, line_text) to its entity's bronze table and, if valid, to silver."""

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        def append_entity(entity: Entity) -> None:
            parsed_df = parse_lines(
                batch_df.filter(F.col("file_name") == entity.file_name), entity
            )
            lake.append_batch(bronze.table_name(entity), parsed_df, batch_id)
            bronze_df = lake.read_partitions(bronze.table_name(entity), [batch_id])
            lake.append_batch(
                silver.table_name(entity), entity.clean_rows(bronze_df), batch_id
            )

        run_concurrently(lake.spark, append_entity, entities)

    return foreach_batch(lines, lake, "lines_to_silver", ingest_batch)


def current_orders(order_updates: DataFrame, lake: Lake) -> DataStreamWriter:
    """Maintain one row for each non-deleted order, with the values from its latest change.

    The streaming state holds each order's latest change, including deletes, and never expires, so
    an older change is ignored however late it arrives. Only the orders in each batch are merged.
    """

    def merge_batch(changes: DataFrame, _: int) -> None:
        if lake.has(CURRENT_ORDERS_TABLE):
            feeds.merge_changes(lake, CURRENT_ORDERS_TABLE, changes, ORDERS)
        else:
            non_deleted_orders = changes.filter(~is_delete()).select(
                *CURRENT_ORDERS_COLUMNS
            )
            store_by_id(lake, CURRENT_ORDERS_TABLE, non_deleted_orders, "order_id")

    latest_changes = feeds.get_latest_changes(order_updates, ORDERS)
    return foreach_materialized_batch(
        latest_changes, lake, "current_orders", merge_batch
    ).outputMode("update")
