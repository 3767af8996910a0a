"""Corpus table loading and DataFrame helpers shared across operators."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.session import apply_defaults

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return apply_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def words(text: Column) -> Column:
    """Tokenize text on ASCII whitespace, returning an empty array for null input."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns except those in `names`, matched case-insensitively."""
    excluded_names = {name.lower() for name in names}
    remaining_names = (
        name for name in df.columns if name.lower() not in excluded_names
    )
    return [df["`" + name.replace("`", "``") + "`"] for name in remaining_names]


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct expression into columns, evaluating it once per row.

    Spark would duplicate a plain expression in every filter and projection that uses its fields.
    """
    return F.inline(F.array(struct))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names."""
    field_names = df.select(expand_struct(struct)).columns
    return df.select(*columns_except(df, field_names), expand_struct(struct))


def deduplicate_by_id(df: DataFrame, id_col: str, order_col: str) -> DataFrame:
    """Drop null IDs and deduplicate by `id_col`, keeping the row with the greatest `order_col`.

    If there are no duplicates, only the IDs are shuffled.
    """
    df = df.filter(F.col(id_col).isNotNull())
    if df.groupBy(id_col).count().filter(F.col("count") > 1).count() == 0:
        return df
    row_struct = F.struct("*")
    max_row = F.max_by(
        row_struct, F.struct(order_col, F.xxhash64(F.to_json(row_struct)))
    )
    return df.groupBy(id_col).agg(max_row.alias("row")).select("row.*")


def sum_column(df: DataFrame, column: Column | str) -> int:
    """Return the sum of a column, or 0 for an empty DataFrame."""
    return df.agg(F.sum(column)).first()[0] or 0


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_num_buckets(spark: SparkSession, total_size: int, bucket_size: int) -> int:
    """Return the bucket count needed to fit each bucket in a task and avoid idle partitions."""
    return max(math.ceil(total_size / bucket_size), get_shuffle_partitions(spark))


def hash_bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to a zero-based bucket ID that is deterministic across task retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets))
