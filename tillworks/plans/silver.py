"""The silver layer: rows that pass their entity's validation rules, with values unchanged."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.entities import ENTITIES, Entity
from tillworks.session import run_concurrently
from tillworks.shop import Shop
from tillworks.sources.lake import Lake
from tillworks.sources.warehouse import Warehouse

REDACTED = "***"
TEXT_COLUMNS = [
    f.name for entity in ENTITIES for f in entity.fields if f.sql_type == "string"
]


class TooManyRejectedRowsError(RuntimeError):
    """Raised when so many rows are invalid that the input batch is probably malformed."""


@dataclass(frozen=True)
class CleaningPolicy:
    """Optional cleaning rules applied on top of the default validation.

    `strict` also drops invalid categories from the lake, which excludes their sales from the
    reports. Non-null values of the string columns in `redact`, such as passwords, are masked.
    If `max_rejected` is set, the load fails when a table is empty or its fraction of invalid rows
    is higher: a file with the wrong delimiter would otherwise silently empty the silver tables.
    """

    strict: bool = False
    redact: Sequence[str] = ()
    max_rejected: float | None = None

    def __post_init__(self) -> None:
        unknown_columns = sorted(set(self.redact) - set(TEXT_COLUMNS))
        if unknown_columns:
            raise ValueError(
                f"no such text column to redact: {', '.join(unknown_columns)}"
            )

    def inspect(self, entity: Entity, raw_df: DataFrame) -> None:
        """Raise on empty input or a rejection rate above `max_rejected`, which must be set."""
        rejected, total = raw_df.agg(
            F.count_if(~entity.is_valid()), F.count("*")
        ).first()
        if total == 0 or rejected > self.max_rejected * total:
            raise TooManyRejectedRowsError(
                f"{entity.name}: {rejected} of {total} rows are invalid"
            )

    def apply(self, entity: Entity, raw_df: DataFrame) -> DataFrame:
        clean_df = (
            entity.valid_rows(raw_df) if self.strict else entity.clean_rows(raw_df)
        )
        return self.redacted(clean_df)

    def redacted(self, df: DataFrame) -> DataFrame:
        for column in self.redact:
            if column in df.columns:
                df = df.withColumn(column, F.when(F.isnotnull(column), REDACTED))
        return df


DEFAULT_POLICY = CleaningPolicy()


def table_name(entity: Entity) -> str:
    return f"silver/{entity.name}"


def stored(lake: Lake) -> Shop:
    """Return a `Shop` backed by the lake's silver tables."""
    return Shop(lambda entity: lake.read(table_name(entity)).select(entity.columns))


def load(
    raw_shop: Shop,
    warehouse: Warehouse,
    entities: Sequence[Entity] = ENTITIES,
    policy: CleaningPolicy = DEFAULT_POLICY,
) -> Shop:
    """Overwrite the entities' silver tables in the lake and the database, without a shuffle.

    The database is loaded from the lake table, and receives only valid rows even where the lake
    retains invalid ones. If the policy rejects the batch, no table is modified.
    """
    if policy.max_rejected is not None:
        run_concurrently(
            warehouse.spark, lambda e: policy.inspect(e, raw_shop.table(e)), entities
        )

    def load_entity(entity: Entity) -> None:
        stored_df = warehouse.store(
            table_name(entity), policy.apply(entity, raw_shop.table(entity))
        )
        if warehouse.database:
            warehouse.publish(table_name(entity), entity.published_rows(stored_df))

    run_concurrently(warehouse.spark, load_entity, entities)
    return stored(warehouse.lake)
