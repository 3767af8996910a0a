"""Change data capture (CDC) feeds and snapshot comparison.

A feed has `update_id`, `changed_at` and usually `change_type`, followed by the entity's columns.
Rows with the same `update_id` are duplicates of the same change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERT = "I"
DELETE = "D"


def is_insert() -> Column:
    return F.col("change_type") == INSERT


def is_delete() -> Column:
    return F.col("change_type") == DELETE


def latest_changes(feed: DataFrame, *keys: str) -> DataFrame:
    """Return the latest change per key by `changed_at`, breaking ties by highest `update_id`.

    Using an aggregation lets each task reduce a hot key to one row before the shuffle, and also
    supports streaming DataFrames.
    """
    value_cols = [column for column in feed.columns if column not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct("changed_at", "update_id"))
    return feed.groupBy(*keys).agg(latest.alias("_latest")).select(*keys, "_latest.*")


def compare_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """List the keys whose rows differ between two snapshots, compared as multisets.

    Returns the key, `difference` (added, removed or changed), `old_rows` and `new_rows`.
    """
    combined = old_df.withColumn("_is_old", F.lit(True)).unionByName(
        new_df.withColumn("_is_old", F.lit(False))
    )
    row_counts = combined.groupBy(*old_df.columns).agg(
        F.count_if("_is_old").alias("_old"), F.count_if(~F.col("_is_old")).alias("_new")
    )
    key_counts = row_counts.groupBy(key).agg(
        F.sum("_old").alias("old_rows"),
        F.sum("_new").alias("new_rows"),
        F.bool_or(F.col("_old") != F.col("_new")).alias("_differs"),
    )
    difference = (
        F.when(F.col("old_rows") == 0, "added")
        .when(F.col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    return key_counts.filter("_differs").select(
        key, difference.alias("difference"), "old_rows", "new_rows"
    )
