"""Registry of named streams that read files as they arrive in a landing directory."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter

from tillworks.entities import ENTITIES
from tillworks.plans import silver
from tillworks.sources.dataset import EXPORT_TABLES, SCHEMAS
from tillworks.sources.delimited import read_line_stream
from tillworks.sources.lake import Lake
from tillworks.streaming import alerts, ingest, reports

# The stream that reads the raw export files.
FILE_STREAM = "files_to_silver"

# Parquet streams: name -> (table that defines the input schema, stream builder).
TABLE_STREAMS = {
    "lines_to_silver": (
        "export_lines",
        lambda lines, lake: ingest.lines_to_silver(
            lines, lake, EXPORT_TABLES["export_lines"]
        ),
    ),
    "items_per_month_category": (
        "shop_order_items",
        lambda items, lake: reports.items_per_month_category(
            items, silver.stored(lake), lake
        ),
    ),
    "large_cancellations": (
        "order_updates",
        lambda feed, lake: alerts.large_cancellations(feed, silver.stored(lake), lake),
    ),
    "current_orders": ("order_updates", ingest.current_orders),
    "hourly_status_counts": ("order_updates", reports.hourly_status_counts),
    "unpaid_orders": ("order_updates", alerts.unpaid_orders),
    "order_bursts": ("order_updates", alerts.order_bursts),
}

STREAMS = (FILE_STREAM, *TABLE_STREAMS)

# A backlog is processed in batches of about this size, which also caps a hot key's data per batch.
BATCH_BYTES = 4 * 2**30


def build_landing_stream(name: str, landing_dir: str, lake: Lake) -> DataStreamWriter:
    """Build a stream over a landing directory. Static tables come from the lake's silver layer."""
    reader = lake.spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)
    if name == FILE_STREAM:
        return ingest.lines_to_silver(
            read_line_stream(reader, landing_dir), lake, ENTITIES
        )
    table, build_stream = TABLE_STREAMS[name]
    return build_stream(reader.schema(SCHEMAS[table]).parquet(landing_dir), lake)
