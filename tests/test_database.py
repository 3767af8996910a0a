"""Tests for JDBC publishing, using an embedded database private to the test JVM."""

from dataclasses import replace
from math import inf, nan
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.support import DAY, assert_same_rows, create_df, collect_rows
from tillworks.entities import CATEGORIES
from tillworks.plans import silver
from tillworks.sources.database import (
    CONNECTIONS_VARIABLE,
    DOUBLES_VARIABLE,
    PASSWORD_VARIABLE,
    URL_VARIABLE,
    USER_VARIABLE,
    Database,
    PublishError,
)
from tillworks.sources.warehouse import Warehouse

TABLE = "silver.things"


@pytest.mark.parametrize("amount", [0.1 + 0.2, nan, inf])
def test_values_round_trip_unchanged(spark, database, amount):
    rows = [
        (2**62, "ß'\"|" * 20_000, amount, DAY),
        (-1, " ", 1e-7, None),
        (None, None, None, DAY),
    ]
    df = create_df(spark, "id bigint, text string, amount double, day date", rows)
    database.replace(TABLE, df)
    assert_same_rows(database.read(spark, TABLE, df.schema), rows)


def test_publish_overwrites_data_and_schema(spark, database):
    database.replace(TABLE, spark.range(5))
    names_df = create_df(spark, "name string", [("a",)])
    database.replace(TABLE, names_df)
    assert_same_rows(database.read(spark, TABLE, names_df.schema), [("a",)])


def test_large_table_round_trips_over_parallel_connections(spark, database):
    df = spark.range(0, 100, 1, 4).selectExpr("nullif(id, 7) * 1000000000000 AS Id")
    parallel_db = replace(database, connections_per_table=3)
    parallel_db.replace(TABLE, df)
    with patch("tillworks.sources.database.ROWS_PER_CONNECTION", 10):
        result_df = parallel_db.read(spark, TABLE, df.schema)
    assert result_df.rdd.getNumPartitions() == 3
    assert_same_rows(result_df, collect_rows(df))


def test_publish_retries_on_row_count_mismatch(spark, database):
    with patch.object(Database, "_ask", side_effect=[(7,), (5,)]) as mock_count_query:
        database.replace(TABLE, spark.range(5))
    assert mock_count_query.call_count == 2

    with patch.object(Database, "_ask", return_value=(7,)), pytest.raises(PublishError):
        database.replace(TABLE, spark.range(5))


def test_publishes_only_valid_categories_and_keeps_all_in_lake(
    spark, dataset, lake, database
):
    rows = [(1, 1, "Rugs"), (2, None, "Lamps")]
    silver_tables = silver.load(
        dataset(shop_categories=rows).raw, Warehouse(lake, database), [CATEGORIES]
    )
    assert_same_rows(silver_tables.categories, rows)
    assert_same_rows(
        database.read(spark, "silver.categories", silver_tables.categories.schema),
        rows[:1],
    )


def test_publish_failure_aborts_load(dataset, lake, database):
    missing_db = Database(database.url.removesuffix(";create=true"))
    with pytest.raises(Py4JJavaError, match="not found"):
        silver.load(dataset().raw, Warehouse(lake, missing_db))


def test_embedded_database_is_dropped_on_context_exit(spark):
    df = spark.range(1)
    with Database.embedded(spark) as database:
        database.replace(TABLE, df)
    with pytest.raises((Py4JJavaError, PySparkException), match="does not exist"):
        database.read(spark, TABLE, df.schema)


@pytest.mark.parametrize(
    ("doubles", "published_type"), [("number", "double"), ("text", "string")]
)
def test_environment_configures_column_types_and_parallelism(
    spark, database, monkeypatch, doubles, published_type
):
    monkeypatch.setenv(URL_VARIABLE, database.url)
    monkeypatch.setenv(DOUBLES_VARIABLE, doubles)
    monkeypatch.setenv(CONNECTIONS_VARIABLE, "2")
    monkeypatch.setattr("tillworks.sources.database.ROWS_PER_CONNECTION", 1)
    configured_db = Database.from_environment()
    for amount in (0.5, nan) if doubles == "text" else (0.5,):
        df = create_df(
            spark, "id bigint, amount double", [(n, amount) for n in range(9)]
        )
        configured_db.replace(TABLE, df)
        assert spark.read.jdbc(database.url, TABLE).dtypes[1][1] == published_type
        result_df = configured_db.read(spark, TABLE, df.schema)
        assert result_df.rdd.getNumPartitions() == 2
        assert_same_rows(result_df, collect_rows(df))


def test_credentials_are_read_from_environment_and_omitted_from_repr(monkeypatch):
    assert Database.from_environment() is None
    # The URL and credentials are dummy test values.
    monkeypatch.setenv(URL_VARIABLE, "jdbc:none://made-up.example")
    monkeypatch.setenv(USER_VARIABLE, "made-up-user")
    monkeypatch.setenv(PASSWORD_VARIABLE, "made-up-password")
    database = Database.from_environment()
    assert (database.user, database.password) == ("made-up-user", "made-up-password")
    assert "made-up" not in repr(database)
