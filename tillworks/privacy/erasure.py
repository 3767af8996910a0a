"""Erase closed accounts from the lake while retaining their orders.

Tables are discovered by schema, because a hardcoded list could miss a new job's output. Order rows
are unlinked from the customer; all other rows that reference the customer are deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.changes import feeds
from tillworks.entities import CUSTOMER, ORDERS
from tillworks.operators.changes import is_delete, latest_changes
from tillworks.operators.frames import count_rows_by_key
from tillworks.operators.joins import lookup_join
from tillworks.plans import bronze, gold, silver, star
from tillworks.scratch import materialize
from tillworks.session import run_concurrently
from tillworks.sources.lake import Lake

CUSTOMERS_TABLE = bronze.table_name(CUSTOMER)
ORDERS_TABLE = bronze.table_name(ORDERS)
FEED_TABLE = "bronze/customer_updates"
RECEIPT_TABLE = "audit/erased_customers"

# Columns that reference a customer, mapped to their replacement value when a row is unlinked.
LINK_COLUMNS = {
    "order_customer_id": None,
    "customer_id": None,
    "customer_key": star.UNKNOWN_KEY,
}
ORDER_COLUMNS = {"order_id", "order_item_order_id"}
# These retain only ids: the receipt for auditing, the ledger so stale changes cannot undo a delete.
_EXEMPT_TABLES = (RECEIPT_TABLE, feeds.ledger_table_name(CUSTOMER))


class IncompleteErasureError(RuntimeError):
    """Raised when a closed account remains in the lake after erasure."""


def find_closed_accounts(customer_updates: DataFrame) -> DataFrame:
    """Return the customer ids whose latest change is a delete. Reopened accounts are excluded."""
    changes = customer_updates.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "changed_at", "update_id", "change_type"
    )
    return (
        latest_changes(changes, "customer_id").filter(is_delete()).select("customer_id")
    )


def find_linked_tables(lake: Lake) -> dict[str, str]:
    """Map each non-exempt table that references customers to its referencing column."""
    linked_tables = {}
    for table in lake.tables():
        columns = {column.lower(): column for column in lake.read(table).columns}
        link_columns = [columns[name] for name in LINK_COLUMNS if name in columns]
        if link_columns and table not in _EXEMPT_TABLES:
            linked_tables[table] = link_columns[0]
    return linked_tables


def erase_closed_accounts(lake: Lake) -> DataFrame:
    """Erase the accounts closed in the stored change feed, and verify the erasure.

    Covers every table returned by `find_linked_tables`. The orders-per-customer report is keyed by
    name and has no ids, so it is rebuilt. Rewriting a table also replaces any staged copy left by
    an interrupted write.

    The feed is the only record of closed accounts, so it is erased last: an interrupted run finds
    the same accounts on retry.

    Returns the stored audit receipt, which counts the bronze rows deleted or unlinked per id.
    """
    linked_tables = find_linked_tables(lake)
    lake.recover(RECEIPT_TABLE, *linked_tables)
    closed_accounts = materialize(find_closed_accounts(lake.read(FEED_TABLE)))
    receipt = _add_to_receipt(lake, _count_account_references(lake, closed_accounts))

    def erase_from_table(table: str) -> None:
        link_column = linked_tables[table]
        key_expr = (
            star.surrogate_key("customer_id")
            if link_column == "customer_key"
            else F.col("customer_id")
        )
        keys_to_erase = closed_accounts.select(key_expr.alias(link_column))
        rewritten_df = lake.rewrite(
            table, _delete_or_unlink(lake.read(table), keys_to_erase)
        )
        if not lookup_join(
            rewritten_df, keys_to_erase, link_column, "left_semi"
        ).isEmpty():
            raise IncompleteErasureError(f"closed accounts are still in {table}")

    run_concurrently(
        lake.spark,
        erase_from_table,
        [table for table in linked_tables if table != FEED_TABLE],
    )
    if lake.has(gold.ORDERS_PER_CUSTOMER.table):
        report_df = gold.ORDERS_PER_CUSTOMER.compute(silver.stored(lake))
        lake.rewrite(gold.ORDERS_PER_CUSTOMER.table, report_df)
    erase_from_table(FEED_TABLE)
    return receipt


def _delete_or_unlink(df: DataFrame, keys_to_erase: DataFrame) -> DataFrame:
    """Delete rows matching the single-column `keys_to_erase`, or unlink them in order tables."""
    (link_column,) = keys_to_erase.columns
    if ORDER_COLUMNS.isdisjoint(column.lower() for column in df.columns):
        return lookup_join(df, keys_to_erase, link_column, "left_anti")
    replacements = {link_column: LINK_COLUMNS[link_column.lower()], "full_name": None}
    unlinked_columns = {
        name: F.when(F.col("is_closed"), replacement).otherwise(F.col(name))
        for name, replacement in replacements.items()
        if name in df.columns
    }
    flagged_df = lookup_join(
        df, keys_to_erase.withColumn("is_closed", F.lit(True)), link_column, "left"
    )
    return flagged_df.withColumns(unlinked_columns).drop("is_closed")


def _add_to_receipt(lake: Lake, reference_counts: DataFrame) -> DataFrame:
    """Upsert counts into the receipt, keeping the maximum per id so a retry cannot lower them."""
    if not lake.has(RECEIPT_TABLE):
        return lake.replace(RECEIPT_TABLE, reference_counts)
    max_counts = (
        F.max(name).alias(name) for name in reference_counts.drop("customer_id").columns
    )
    combined_df = lake.read(RECEIPT_TABLE).unionByName(reference_counts)
    return lake.rewrite(
        RECEIPT_TABLE, combined_df.groupBy("customer_id").agg(*max_counts)
    )


def _count_account_references(lake: Lake, closed_accounts: DataFrame) -> DataFrame:
    """Count the bronze rows that reference each closed account, omitting accounts with none."""
    counts = count_rows_by_key(
        "customer_id",
        customer_rows=lake.read(CUSTOMERS_TABLE),
        update_rows=lake.read(FEED_TABLE),
        order_rows=lake.read(ORDERS_TABLE).withColumnRenamed(
            "order_customer_id", "customer_id"
        ),
    )
    return counts.join(closed_accounts, "customer_id", "left_semi")
