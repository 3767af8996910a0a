"""Storage-independent access to a shop's six tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from tillworks.entities import (
    CATEGORIES,
    CUSTOMER,
    DEPARTMENTS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Entity,
)


class Shop:
    """Loads each table lazily, so a job depends only on the tables that it reads."""

    def __init__(self, load_table: Callable[[Entity], DataFrame]):
        self.table = cache(load_table)

    @classmethod
    def of(cls, **tables: DataFrame) -> Shop:
        """Create a shop from DataFrames keyed by entity name."""
        return cls(lambda entity: tables[entity.name])

    def cleaned(self) -> Shop:
        """Return a shop with the silver-layer cleaning rules applied to each table."""
        return Shop(lambda entity: entity.clean_rows(self.table(entity)))

    def replacing(self, **tables: DataFrame) -> Shop:
        """Return a shop with the named tables replaced by the given DataFrames."""
        return Shop(
            lambda entity: (
                tables[entity.name] if entity.name in tables else self.table(entity)
            )
        )

    @property
    def categories(self) -> DataFrame:
        return self.table(CATEGORIES)

    @property
    def customer(self) -> DataFrame:
        return self.table(CUSTOMER)

    @property
    def departments(self) -> DataFrame:
        return self.table(DEPARTMENTS)

    @property
    def order_items(self) -> DataFrame:
        return self.table(ORDER_ITEMS)

    @property
    def orders(self) -> DataFrame:
        return self.table(ORDERS)

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCTS)
