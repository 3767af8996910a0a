"""Data quality jobs that run on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.entities import ORDER_ITEMS
from tillworks.quality import amounts, feeds, keys, lines, profile, rules, volume
from tillworks.sources.dataset import EXPORT_TABLES, FEED_TABLES, Dataset
from tillworks.sources.lake import Lake

DEDUPLICATED_ITEMS_TABLE = "silver/order_items_deduplicated"


def malformed_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines in the four large files that parsing would silently corrupt, with the reason."""
    export_lines = Dataset(spark, data_dir).table("export_lines")
    return lines.find_malformed_lines(export_lines, EXPORT_TABLES["export_lines"])


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows rejected by each validation check."""
    return rules.count_violations(Dataset(spark, data_dir).raw)


def quarantine_order_items(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load order items into silver, and quarantine invalid rows with their failure reasons."""
    raw = Dataset(spark, data_dir).raw
    return rules.load_with_quarantine(raw, ORDER_ITEMS, lake or Lake.scratch(spark))


def quarantine_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load all six tables into silver, quarantine invalid rows, and count them by reason."""
    return rules.load_all_with_quarantine(
        Dataset(spark, data_dir).raw, lake or Lake.scratch(spark)
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing or rejected parent ids referenced by valid rows."""
    return keys.orphans(Dataset(spark, data_dir).raw)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate ids that inflate reports, distinguishing exact duplicates from conflicts."""
    return keys.find_duplicate_ids(Dataset(spark, data_dir).raw)


def dedupe_order_items(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Deduplicate and write the valid order items, flagging ids with conflicting rows."""
    deduplicated_df = keys.deduplicate(
        Dataset(spark, data_dir).clean.order_items, ORDER_ITEMS
    )
    return (lake or Lake.scratch(spark)).replace(
        DEDUPLICATED_ITEMS_TABLE, deduplicated_df
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down raw amounts by outcome: rejected, unmatched, counted once or multiplied."""
    return amounts.revenue_reconciliation(Dataset(spark, data_dir).raw)


def subtotal_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid order items whose subtotal does not match quantity times price."""
    return amounts.subtotal_mismatches(Dataset(spark, data_dir).clean)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the six raw tables."""
    return profile.column_profile(Dataset(spark, data_dir).raw)


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose order count is more than twice or less than half the rolling median."""
    return volume.detect_volume_anomalies(Dataset(spark, data_dir).clean)


def namesake_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customer names under which orders from multiple accounts are aggregated."""
    return keys.find_name_collisions(Dataset(spark, data_dir).clean)


def feed_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each change feed's daily changes, duplicate deliveries and late arrivals."""
    dataset = Dataset(spark, data_dir)
    return feeds.delivery_health({name: dataset.table(name) for name in FEED_TABLES})
