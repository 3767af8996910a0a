"""The bronze layer: every source line as a typed row, without validation or filtering."""

from __future__ import annotations

from collections.abc import Sequence

from tillworks.entities import ENTITIES, Entity
from tillworks.session import run_concurrently
from tillworks.shop import Shop
from tillworks.sources.delimited import SourceFiles
from tillworks.sources.lake import Lake
from tillworks.sources.warehouse import Warehouse


def table_name(entity: Entity) -> str:
    return f"bronze/{entity.name}"


def stored(lake: Lake) -> Shop:
    """Return a `Shop` backed by the lake's bronze tables."""
    return Shop(lambda entity: lake.read(table_name(entity)).select(entity.columns))


def load(
    source: SourceFiles, warehouse: Warehouse, entities: Sequence[Entity] = ENTITIES
) -> Shop:
    """Overwrite the entities' bronze tables with the contents of their source files."""
    run_concurrently(
        warehouse.spark,
        lambda entity: warehouse.store(table_name(entity), source.read(entity)),
        entities,
    )
    return stored(warehouse.lake)
