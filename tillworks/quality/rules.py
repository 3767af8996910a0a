"""Count validation failures and quarantine rejected rows."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.entities import ENTITIES, Entity
from tillworks.operators.frames import union_all
from tillworks.operators.joins import count_by
from tillworks.plans import silver
from tillworks.session import run_concurrently
from tillworks.shop import Shop
from tillworks.sources.lake import Lake


def count_violations(raw: Shop) -> DataFrame:
    """For each check, count all failing rows and the rows that fail only that check."""
    return union_all(
        _count_entity_violations(raw.table(entity), entity) for entity in ENTITIES
    )


def _count_entity_violations(df: DataFrame, entity: Entity) -> DataFrame:
    failure_flags = {check: ~check.passes() for check in entity.checks}
    fails_one_check = (
        reduce(operator.add, (failed.cast("int") for failed in failure_flags.values()))
        == 1
    )
    check_metrics = [
        F.struct(
            F.lit(entity.name).alias("table_name"),
            F.lit(check.column).alias("column_name"),
            F.lit(check.rule).alias("rule_name"),
            F.count("*").alias("total_rows"),
            F.count_if(failed).alias("failed_rows"),
            F.count_if(failed & fails_one_check).alias("sole_failures"),
        )
        for check, failed in failure_flags.items()
    ]
    return df.agg(F.array(*check_metrics).alias("checks")).select(F.inline("checks"))


def failed_columns(entity: Entity) -> Column:
    """Return the comma-separated names of the columns that fail validation, in schema order."""
    return F.concat_ws(
        ",", *(F.when(~check.passes(), check.column) for check in entity.checks)
    )


def quarantine_table_name(entity: Entity) -> str:
    return f"quarantine/{entity.name}"


def load_with_quarantine(raw: Shop, entity: Entity, lake: Lake) -> DataFrame:
    """Overwrite an entity's silver and quarantine tables, and return the quarantined rows."""
    raw_df = raw.table(entity)
    rejected_df = raw_df.filter(~entity.is_valid()).withColumn(
        "failed_columns", failed_columns(entity)
    )
    tables = {
        silver.table_name(entity): entity.clean_rows(raw_df),
        quarantine_table_name(entity): rejected_df,
    }
    run_concurrently(
        lake.spark, lambda table: lake.replace(table, tables[table]), tables
    )
    return lake.read(quarantine_table_name(entity))


def load_all_with_quarantine(raw: Shop, lake: Lake) -> DataFrame:
    """Load every entity, quarantine invalid rows, and count them by table and failed columns."""

    def load_entity(entity: Entity) -> DataFrame:
        rejected_df = load_with_quarantine(raw, entity, lake)
        return rejected_df.select(
            F.lit(entity.name).alias("table_name"), "failed_columns"
        )

    failure_reasons = union_all(run_concurrently(lake.spark, load_entity, ENTITIES))
    return count_by(failure_reasons, *failure_reasons.columns, name="rejected_rows")
