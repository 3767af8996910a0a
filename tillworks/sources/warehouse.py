"""Output destinations for the pipeline's layers."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillworks.sources.database import Database
from tillworks.sources.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Warehouse:
    """A lake and an optional database that receives a copy of the silver and gold tables.

    `run_id` identifies one load of a source extract, for example by its date. A load restarted with
    the same ID skips the lake tables it already completed. Without an ID, all tables are rebuilt.
    """

    lake: Lake
    database: Database | None = None
    run_id: str | None = None

    @classmethod
    def configured(cls, spark: SparkSession, lake: Lake | None = None) -> Warehouse:
        """Create a warehouse from `lake` (or a scratch lake) and the JDBC environment variables."""
        return cls(lake or Lake.scratch(spark), Database.from_environment())

    @property
    def spark(self) -> SparkSession:
        return self.lake.spark

    def has_finished(self, table: str) -> bool:
        """Return whether a previous attempt of this run committed the table."""
        if self.run_id is None:
            return False
        self.lake.recover(table)
        return self.lake.stamp(table) == self.run_id

    def store(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a lake table unless this run already wrote it, and return the stored table."""
        if self.has_finished(table):
            log.info("kept %s from an earlier start", table)
            return self.lake.read(table)
        stored_df = self.lake.replace(table, df, stamp=self.run_id)
        log.info("stored %s", table)
        return stored_df

    def publish(self, table: str, df: DataFrame) -> None:
        """Overwrite the database copy of a lake table, if a database is configured."""
        if self.database:
            self.database.replace(get_database_table_name(table), df)


def get_database_table_name(table: str) -> str:
    """Return the schema-qualified table name: `silver/orders` becomes `silver.orders`."""
    return table.replace("/", ".")
