"""Merge an entity's change data capture (CDC) feed into its silver table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.entities import Entity
from tillworks.operators.changes import is_delete, latest_changes
from tillworks.operators.joins import lookup_join
from tillworks.operators.merge import (
    partition_by_id_range,
    replace_ids,
    read_rows_by_id,
    store_by_id,
)
from tillworks.plans import silver
from tillworks.scratch import materialize
from tillworks.session import run_concurrently
from tillworks.sources.lake import Lake

_CHANGE_ORDER = ("changed_at", "update_id")


def ledger_table_name(entity: Entity) -> str:
    return f"silver/{entity.name}_latest_changes"


def filter_valid_changes(feed: DataFrame, entity: Entity) -> DataFrame:
    """Keep changes that have a non-null id and are either deletes or valid upserts."""
    return feed.filter(
        F.col(entity.id_column).isNotNull() & (is_delete() | entity.is_valid())
    )


def get_latest_changes(feed: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest valid change for each id."""
    return latest_changes(filter_valid_changes(feed, entity), entity.id_column)


def apply_changes(df: DataFrame, changes: DataFrame, entity: Entity) -> DataFrame:
    """Apply the output of `get_latest_changes`, replacing or deleting all rows of each id in it."""
    unchanged = lookup_join(
        df, changes.select(entity.id_column), entity.id_column, "left_anti"
    )
    return unchanged.unionByName(changes.filter(~is_delete()).select(df.columns))


def merge_changes(lake: Lake, table: str, changes: DataFrame, entity: Entity) -> None:
    """Like `apply_changes`, but rewrite only the affected id-range partitions of a stored table."""
    partition_by_id_range(lake, table, entity.id_column)
    replace_ids(
        lake, table, changes.select(entity.id_column), changes.filter(~is_delete())
    )


def merge_feed(lake: Lake, feed: DataFrame, entity: Entity) -> DataFrame:
    """Merge a full feed or a batch of it into the entity's silver table and return the table.

    Batches may overlap and arrive out of order. If interrupted, retry with the same batch. Reports
    are not updated; use `incremental.refresh` to propagate changes to them as well.
    """
    commit(lake, record_latest_changes(lake, feed, entity), entity)
    return silver.stored(lake).table(entity)


def record_latest_changes(lake: Lake, feed: DataFrame, entity: Entity) -> DataFrame:
    """Materialize a batch's latest valid change per id, unless an earlier batch supersedes it.

    A ledger tracks the latest change per id, including deletes, so that a late-arriving change
    cannot overwrite a newer one. It stores no entity attributes. It is tied to one load of the
    silver table and is reset when that table is replaced.
    """
    key = entity.id_column
    incoming = get_latest_changes(feed, entity)
    if _has_current_ledger(lake, entity):
        ledger_entries = read_rows_by_id(
            lake, ledger_table_name(entity), feed.select(key)
        )
        ledger_entries = ledger_entries.select(
            key, F.struct(*_CHANGE_ORDER).alias("known")
        )
        is_stale = F.struct(*_CHANGE_ORDER) < F.col("known")
        incoming = lookup_join(incoming, ledger_entries, key, "left_anti", is_stale)
    return materialize(incoming)


def commit(lake: Lake, changes: DataFrame, entity: Entity) -> None:
    """Merge the output of `record_latest_changes` into the silver table and update its ledger."""
    key = entity.id_column
    table = silver.table_name(entity)
    ledger = ledger_table_name(entity)
    entries = changes.select(key, *_CHANGE_ORDER)
    if _has_current_ledger(lake, entity):
        write_ledger = partial(replace_ids, lake, ledger, entries.select(key), entries)
    else:
        write_ledger = partial(
            store_by_id, lake, ledger, entries, key, stamp=lake.load_id(table)
        )
    merge_into_silver = partial(merge_changes, lake, table, changes, entity)
    run_concurrently(
        lake.spark, lambda write: write(), [write_ledger, merge_into_silver]
    )


def _has_current_ledger(lake: Lake, entity: Entity) -> bool:
    lake.recover(ledger_table_name(entity))
    return lake.stamp(ledger_table_name(entity)) == lake.load_id(
        silver.table_name(entity)
    )
