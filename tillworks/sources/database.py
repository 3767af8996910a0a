"""Publishing tables to a relational database over JDBC."""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.session import is_single_process

log = logging.getLogger(__name__)

URL_VARIABLE = "TILLWORKS_JDBC_URL"
USER_VARIABLE = "TILLWORKS_JDBC_USER"
PASSWORD_VARIABLE = "TILLWORKS_JDBC_PASSWORD"
CONNECTOR_VARIABLE = "TILLWORKS_JDBC_CONNECTOR"
CONNECTIONS_VARIABLE = "TILLWORKS_JDBC_CONNECTIONS"
DOUBLES_VARIABLE = "TILLWORKS_JDBC_DOUBLES"

PUBLISH_ATTEMPTS = 3
ROWS_PER_INSERT_BATCH = 10_000
ROWS_PER_CONNECTION = 100_000

# Keep Derby's log file out of the working directory, and use a page size suited to bulk loads.
_DERBY_PROPERTIES = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.storage.pageSize": "32768",
}


class PublishError(RuntimeError):
    """Raised when a published table's row count does not match the source."""


@dataclass(frozen=True)
class Database:
    """A JDBC database. The URL and credentials stay in memory and are excluded from `repr`.

    `options` are passed to Spark's JDBC source, for example `truncate` to preserve indexes.
    `connector` may name a vendor's bulk connector that accepts the same options. Each table is
    written by up to `connections_per_table` concurrent tasks. Set `doubles` to "text" if the
    database rejects NaN and infinity: every double column is then published as text, regardless
    of its values, and `read` casts it back.
    """

    url: str = field(repr=False)
    user: str | None = field(default=None, repr=False)
    password: str | None = field(default=None, repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "jdbc"
    connections_per_table: int = 8
    doubles: str = "number"

    def __post_init__(self) -> None:
        if self.doubles not in ("number", "text") or self.connections_per_table < 1:
            raise ValueError(
                "doubles must be number or text, and a table needs a connection"
            )

    @classmethod
    def from_environment(cls) -> Database | None:
        """Return the database configured by environment variables, or None if no URL is set."""
        url = os.environ.get(URL_VARIABLE)
        if not url:
            return None
        return cls(
            url,
            os.environ.get(USER_VARIABLE),
            os.environ.get(PASSWORD_VARIABLE),
            connector=os.environ.get(CONNECTOR_VARIABLE, cls.connector),
            connections_per_table=int(
                os.environ.get(CONNECTIONS_VARIABLE, cls.connections_per_table)
            ),
            doubles=os.environ.get(DOUBLES_VARIABLE, cls.doubles),
        )

    @classmethod
    @contextmanager
    def embedded(cls, spark: SparkSession) -> Iterator[Database]:
        """Yield a temporary in-memory Derby database that is JVM-local and opens no port."""
        if not is_single_process(spark):
            raise RuntimeError(
                f"executors cannot reach an embedded database; name a shared one in {URL_VARIABLE}"
            )
        for name, value in _DERBY_PROPERTIES.items():
            spark._jvm.java.lang.System.setProperty(name, value)
        url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
        try:
            # Multiple connections do not speed up Derby loads, and they cause row-level locking.
            yield cls(f"{url};create=true", connections_per_table=1, doubles="text")
        finally:
            # Derby reports a successful drop as an exception.
            with suppress(Py4JJavaError):
                spark._jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite a table. Pass a materialized DataFrame, as it is read more than once.

        Each task inserts in its own transaction, so losing an executor just after it commits
        produces duplicate rows. A row count check detects this and retries the write. Database
        errors propagate unchanged.
        """
        expected_count = df.count()
        if self.doubles == "text":
            double_cols = (name for name, sql_type in df.dtypes if sql_type == "double")
            df = df.withColumns(
                {name: F.col(name).cast("string") for name in double_cols}
            )
        options = {
            "numPartitions": self.connections_per_table,
            "batchsize": ROWS_PER_INSERT_BATCH,
            **self._connection(),
        }
        for _ in range(PUBLISH_ATTEMPTS):
            df.write.format(self.connector).mode("overwrite").save(
                dbtable=table, **options
            )
            (actual_count,) = self._ask(
                df.sparkSession, f"SELECT COUNT(*) AS n FROM {table}"
            )
            if actual_count == expected_count:
                log.info("published %s: %d rows", table, actual_count)
                return
            log.warning(
                "%s holds %d rows instead of %d", table, actual_count, expected_count
            )
        raise PublishError(
            f"{table} holds {actual_count} rows instead of {expected_count}"
        )

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Read a published table, range-partitioned on its first bigint column if it has one."""
        reader = spark.read.format("jdbc").options(dbtable=table, **self._connection())
        bigint_cols = [
            column.name for column in schema if column.dataType.typeName() == "long"
        ]
        if bigint_cols:
            dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
            key = dialect.quoteIdentifier(bigint_cols[0])
            count, low, high = self._ask(
                spark,
                f"SELECT COUNT(*) AS n, MIN({key}) AS low, MAX({key}) AS high FROM {table}",
            )
            if low is not None:
                reader = reader.options(
                    partitionColumn=bigint_cols[0],
                    lowerBound=low,
                    upperBound=high,
                    numPartitions=min(
                        self.connections_per_table, count // ROWS_PER_CONNECTION + 1
                    ),
                )
        return reader.load().select(*(F.col(c.name).cast(c.dataType) for c in schema))

    def _ask(self, spark: SparkSession, query: str) -> tuple:
        """Run a single-row query in the database and return the row as a tuple."""
        result_df = spark.read.format("jdbc").load(query=query, **self._connection())
        return tuple(result_df.first())

    def _connection(self) -> dict[str, str]:
        options = {
            "url": self.url,
            "user": self.user,
            "password": self.password,
            **self.options,
        }
        return {name: value for name, value in options.items() if value is not None}
