"""Checks for duplicate ids and orphaned foreign keys, which pass validation but distort reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.entities import ENTITIES, FOREIGN_KEYS, Entity, ForeignKey
from tillworks.operators.frames import union_all
from tillworks.operators.joins import count_by, lookup_join
from tillworks.plans import reports
from tillworks.scratch import materialize
from tillworks.session import run_concurrently
from tillworks.shop import Shop


def orphans(raw: Shop) -> DataFrame:
    """List the foreign key values in valid rows that match no valid parent row.

    `cause` is "rejected" if an invalid parent row has the id, and "missing" if no parent row does.
    """
    return union_all(_find_orphans(raw, foreign_key) for foreign_key in FOREIGN_KEYS)


def _find_orphans(raw: Shop, foreign_key: ForeignKey) -> DataFrame:
    """Find orphans with a union and one aggregation, which reduces hot keys before the shuffle."""
    child_df = foreign_key.child.valid_rows(raw.table(foreign_key.child)).select(
        F.col(foreign_key.column).alias("parent_id"), F.lit(True).alias("is_child")
    )
    parent_df = raw.table(foreign_key.parent).select(
        F.col(foreign_key.parent.id_column).alias("parent_id"),
        foreign_key.parent.is_valid().alias("accepted"),
    )
    return (
        union_all([child_df, parent_df])
        .groupBy("parent_id")
        .agg(
            F.count("is_child").alias("child_rows"),
            F.bool_or("accepted").alias("accepted"),
        )
        .filter("child_rows > 0 AND accepted IS NOT TRUE")
        .select(
            F.lit(foreign_key.column).alias("child_column"),
            "parent_id",
            F.when(F.col("accepted").isNull(), "missing")
            .otherwise("rejected")
            .alias("cause"),
            "child_rows",
        )
    )


def find_duplicate_ids(raw: Shop) -> DataFrame:
    """List ids that occur in multiple rows. `distinct_rows` is 1 for exact duplicates."""
    spark = raw.orders.sparkSession
    return union_all(
        run_concurrently(
            spark, lambda e: _find_entity_duplicate_ids(raw.table(e), e), ENTITIES
        )
    )


def _find_entity_duplicate_ids(df: DataFrame, entity: Entity) -> DataFrame:
    duplicates_df = lookup_join(
        df, _non_unique_ids(df, entity), entity.id_column, "left_semi"
    )
    return (
        count_by(duplicates_df, *entity.columns, name="copies")
        .groupBy(F.col(entity.id_column).alias("key_value"))
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .select(F.lit(entity.name).alias("table_name"), "*")
    )


def deduplicate(df: DataFrame, entity: Entity) -> DataFrame:
    """Drop exact duplicates, recording each row's occurrences in `copies`. Ids must be non-null.

    Distinct rows that share an id are all kept and flagged with `has_conflict`, since there is no
    way to determine which is correct.
    """
    duplicate_ids = _non_unique_ids(df, entity)
    unique_df = lookup_join(df, duplicate_ids, entity.id_column, "left_anti")
    duplicates_df = lookup_join(df, duplicate_ids, entity.id_column)
    versions = count_by(duplicates_df, *entity.columns, "id_rows", name="copies")
    return versions.selectExpr(
        *entity.columns, "copies", "copies < id_rows AS has_conflict"
    ).union(unique_df.selectExpr(*entity.columns, "1L", "false"))


def _non_unique_ids(df: DataFrame, entity: Entity) -> DataFrame:
    """Find the few duplicate ids from the id column alone, avoiding most full-row comparisons."""
    return materialize(
        count_by(df, entity.id_column, name="id_rows").filter("id_rows > 1")
    )


def find_name_collisions(shop: Shop) -> DataFrame:
    """List names for which the orders-per-customer report aggregates multiple accounts.

    `order_rows` is the name's total in that report. `top_account_rows` is the portion from
    `top_customer_id`, the account with the most order rows.
    """
    accounts = reports.orders_per_account(shop)
    sort_key = F.struct(-F.col("order_rows"), "customer_id")
    return (
        accounts.groupBy("full_name")
        .agg(
            F.count("*").alias("accounts"),
            F.sum("order_rows").alias("order_rows"),
            F.min_by("customer_id", sort_key).alias("top_customer_id"),
            F.max("order_rows").alias("top_account_rows"),
        )
        .filter(F.col("accounts") > 1)
    )
