"""Delivery health metrics for the change feeds."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import epoch_micros, to_micros
from tillworks.operators.frames import union_all
from tillworks.operators.joins import count_by

DELAY_LIMITS = {"over_an_hour": timedelta(hours=1), "over_a_day": timedelta(days=1)}


def delivery_health(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count changes, duplicate deliveries and late arrivals per feed and received date.

    The delays indicate the watermark or state retention a stream needs before finalizing a window.
    """
    deliveries = union_all(
        feed.select(
            F.lit(name).alias("feed"),
            F.col("received_at").cast("date").alias("received_date"),
            "update_id",
            (epoch_micros("received_at") - epoch_micros("changed_at")).alias("delay"),
        )
        for name, feed in feeds.items()
    )
    delay = F.col("delay")
    return (
        count_by(deliveries, *deliveries.columns, name="copies")
        .groupBy("feed", "received_date")
        .agg(
            F.count("*").alias("changes"),
            F.sum(F.col("copies") - 1).alias("repeated_deliveries"),
            *(
                F.count_if(delay > to_micros(limit)).alias(metric)
                for metric, limit in DELAY_LIMITS.items()
            ),
            (F.max(delay) / 1e6).alias("max_delay_seconds"),
        )
    )
