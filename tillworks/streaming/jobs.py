"""Streaming jobs that replay a dataset directory into an empty lake and return the result."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillworks.entities import ORDER_ITEMS
from tillworks.functions.dates import epoch_micros
from tillworks.plans import silver
from tillworks.sources.dataset import EXPORT_TABLES, Dataset
from tillworks.sources.lake import Lake
from tillworks.streaming import alerts, ingest, reports
from tillworks.streaming.replay import replay

# Takes a streaming DataFrame and a `lake` keyword argument.
StreamBuilder = Callable[..., DataStreamWriter]


def stream_export_to_silver(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Ingest the lines of the four large files as they arrive, and return the silver items."""
    lines = Dataset(spark, data_dir).table("export_lines")
    build_stream = partial(
        ingest.lines_to_silver, entities=EXPORT_TABLES["export_lines"]
    )
    return _replay_to_table(
        lines, F.col("line_id"), build_stream, lake, silver.table_name(ORDER_ITEMS)
    )


def stream_items_per_month_category(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Incrementally aggregate units per month and category as order items arrive."""
    data = Dataset(spark, data_dir)
    build_stream = partial(reports.items_per_month_category, shop=data.clean)
    return _replay_to_table(
        data.raw.order_items,
        F.col("order_item_id"),
        build_stream,
        lake,
        reports.ITEMS_TABLE,
    )


def stream_current_orders(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Maintain a table of each order's current state from the change feed."""
    data = Dataset(spark, data_dir)
    return _replay_order_feed(
        data, ingest.current_orders, lake, ingest.CURRENT_ORDERS_TABLE
    )


def stream_hourly_status_counts(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Count deduplicated order updates per hour and status, routing late ones to a side table."""
    data = Dataset(spark, data_dir)
    return _replay_order_feed(
        data, reports.hourly_status_counts, lake, reports.HOURLY_COUNTS_TABLE
    )


def stream_large_cancellations(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Raise an alert whenever an order worth more than 1000 is canceled."""
    data = Dataset(spark, data_dir)
    build_stream = partial(alerts.large_cancellations, shop=data.clean)
    return _replay_order_feed(data, build_stream, lake, alerts.CANCELLATIONS_TABLE)


def stream_unpaid_orders(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """List the new orders that were neither paid nor canceled within a day."""
    data = Dataset(spark, data_dir)
    return _replay_order_feed(data, alerts.unpaid_orders, lake, alerts.UNPAID_TABLE)


def stream_order_bursts(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Detect customers who place three or more orders in quick succession."""
    data = Dataset(spark, data_dir)
    return _replay_order_feed(data, alerts.order_bursts, lake, alerts.BURSTS_TABLE)


def _replay_order_feed(
    data: Dataset, build_stream: StreamBuilder, lake: Lake | None, table: str
) -> DataFrame:
    """Replay the order feed in the order in which it was received."""
    return _replay_to_table(
        data.order_updates, epoch_micros("received_at"), build_stream, lake, table
    )


def _replay_to_table(
    rows: DataFrame,
    position: Column,
    build_stream: StreamBuilder,
    lake: Lake | None,
    table: str,
) -> DataFrame:
    """Replay the rows through a stream, and return its output table without partition columns."""
    lake = lake or Lake.scratch(rows.sparkSession)
    if lake.has(table):
        raise ValueError(
            f"the lake already has {table}; a replay would count its rows again"
        )
    replay(rows, position, partial(build_stream, lake=lake))
    return lake.read(table).drop(*lake.partition_columns(table))
