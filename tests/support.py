"""Test helpers for building small datasets and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillworks import specs
from tillworks.sources.dataset import SCHEMAS
from tillworks.sources.files import HadoopFileSystem
from tillworks.sources.lake import Lake

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

DAY = date(2024, 3, 5)
START = datetime(2025, 1, 1)


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    fields = [column.split() for column in schema.split(", ")]
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[sql_type]) for name, sql_type in fields]
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def write_table(path: Path, schema: str, rows: Iterable[tuple]) -> None:
    pq.write_table(create_arrow_table(schema, rows), path)


def write_dataset(folder: Path, **tables: Iterable[tuple]) -> str:
    assert tables.keys() <= SCHEMAS.keys()
    for name, schema in SCHEMAS.items():
        write_table(folder / f"{name}.parquet", schema, tables.get(name, ()))
    return str(folder)


def item(order=1, product=1, subtotal=10.0, quantity=1, price=10.0, item_id=1) -> tuple:
    return (item_id, order, product, quantity, subtotal, price)


def order(order_id=1, day=DAY, customer=1, status="DELIVERED") -> tuple:
    return (order_id, day, customer, status)


def product(
    product_id=1, category_id=1, name="lamp", description=None, price=10.0
) -> tuple:
    return (product_id, category_id, name, description, price, None)


# All test customer names, addresses and passwords are synthetic.
def customer(
    customer_id=1,
    first="Ada",
    last="Quill",
    email="ada@shop.example",
    street=None,
    zipcode=None,
) -> tuple:
    return (
        customer_id,
        first,
        last,
        email,
        "made-up",
        street,
        "Elmtown",
        "ZZ",
        zipcode,
    )


def update(
    update_id: int, minutes: float, operation: str, row: tuple, delay=timedelta()
) -> tuple:
    """Build a change event for an entity row, timestamped `minutes` after `START`."""
    changed_at = START + timedelta(minutes=minutes)
    return (update_id, changed_at, changed_at + delay, operation, *row)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return pa.table(connection.sql(statement))


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Return the rows of a DuckDB query, which may reference the library's SQL specs as CTEs."""
    return _to_tuples(run_sql(data_dir, specs.prepend_ctes(query)))


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match as multisets. NaN equals NaN, and floats are compared with a tolerance."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> int:
    """Assert that the schema and rows match a DuckDB query result, and return the row count."""
    expected = run_sql(data_dir, statement)
    columns = [(name, ARROW_TYPES[sql_type]) for name, sql_type in df.dtypes]
    expected_columns = [(field.name, field.type) for field in expected.schema]
    assert columns == expected_columns, f"got {columns}, expected {expected_columns}"
    assert_same_rows(df, _to_tuples(expected))
    return expected.num_rows


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopping_at_write(number: int) -> Iterator[None]:
    """Fail manifest and intent writes within the context, starting at write `number` (1-based)."""
    original_write_text = HadoopFileSystem.write_text
    write_counter = count(1)

    def write_or_crash(fs: HadoopFileSystem, path: str, text: str) -> None:
        if next(write_counter) >= number:
            raise SimulatedCrash(path)
        original_write_text(fs, path, text)

    with patch.object(HadoopFileSystem, "write_text", write_or_crash):
        yield


@contextmanager
def crashing_after_save(table: str) -> Iterator[None]:
    """Simulate a crash after data is written to `table` but before the write is committed."""
    original_save = Lake._save

    def save_and_crash(
        lake: Lake, df: DataFrame, folder: str, *args, **options
    ) -> None:
        original_save(lake, df, folder, *args, **options)
        if folder.startswith(lake.path(table)):
            raise SimulatedCrash(folder)

    with patch.object(Lake, "_save", save_and_crash):
        yield


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> list[str]:
    """Build a sort key with floats last, so rounding errors rarely affect row order."""
    floats = [f"{value + 0.0:.9e}" for value in row if isinstance(value, float)]
    return ["" if isinstance(value, float) else repr(value) for value in row] + floats


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return got == wanted
