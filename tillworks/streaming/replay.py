"""Replay stored rows through a stream to backfill its tables before it goes live."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillworks.scratch import new_scratch_path
from tillworks.sources.files import HadoopFileSystem

DEFAULT_NUM_DELIVERIES = 3


def replay(
    df: DataFrame,
    order_col: Column,
    build_stream: Callable[[DataFrame], DataStreamWriter],
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Replay `df` through a stream in similarly sized deliveries, ordered by a numeric column.

    Each delivery is moved into a landing directory and processed with an `availableNow` trigger.
    Every run after the first therefore resumes from the stream's checkpoint.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, "replay")
    staging_dir = f"{scratch_dir}/waiting"
    landing_dir = f"{scratch_dir}/landing"
    deliveries_df = df.withColumn(
        "delivery", _assign_delivery_number(df, order_col, num_deliveries)
    )
    deliveries_df.write.partitionBy("delivery").parquet(staging_dir)
    # An empty file forces a first batch, so the stream creates its tables even with no input rows.
    df.limit(0).write.parquet(f"{landing_dir}/start")

    fs = HadoopFileSystem(spark, scratch_dir)
    writer = build_stream(
        spark.readStream.schema(df.schema).parquet(f"{landing_dir}/*")
    )
    for delivery_number in range(num_deliveries):
        if fs.exists(f"{staging_dir}/delivery={delivery_number}"):
            fs.move(
                f"{staging_dir}/delivery={delivery_number}",
                f"{landing_dir}/{delivery_number}",
            )
        writer.trigger(availableNow=True).start().awaitTermination()


def _assign_delivery_number(
    df: DataFrame, order_col: Column, num_deliveries: int
) -> Column:
    probabilities = [i / num_deliveries for i in range(1, num_deliveries)]
    quantiles = df.select(order_col.alias("position")).approxQuantile(
        "position", probabilities, 0.01
    )
    return sum(
        (F.when(order_col > quantile, 1).otherwise(0) for quantile in quantiles),
        F.lit(0),
    )
