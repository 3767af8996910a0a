"""Compaction of the small files that frequent loads leave in a lake table."""

from __future__ import annotations

from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillworks.operators.frames import literal_rows
from tillworks.sources.lake import FILE_COLUMN, Lake, build_partition_filter

TARGET_FILE_BYTES = 128 * 2**20


class CompactionError(RuntimeError):
    """Raised when the compacted rows do not match the original rows."""


def file_sizes(lake: Lake, table: str) -> DataFrame:
    """Return the number of non-empty `files` and their total `bytes` for each partition."""
    lake.recover(table)
    partition_cols = lake.partition_columns(table)
    files = lake.read(table).select(
        *partition_cols, "_metadata.file_path", "_metadata.file_size"
    )
    aggregates = [
        F.count("*").alias("files"),
        F.zeroifnull(F.sum("file_size")).alias("bytes"),
    ]
    return files.distinct().groupBy(partition_cols).agg(*aggregates)


def compact(lake: Lake, table: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact partitions whose average file size is under half the target; return `file_sizes`.

    The data is verified as unchanged before any file is replaced. Small files shrink when merged,
    so a partition may need a second pass. If interrupted, call this again.
    """
    is_fragmented = F.col("files") > 1 + 2 * F.col("bytes") / target_bytes
    while fragmented := file_sizes(lake, table).filter(is_fragmented).collect():
        _merge_files(lake, table, fragmented, target_bytes)
    return file_sizes(lake, table)


def _merge_files(
    lake: Lake, table: str, file_stats: list[Row], target_bytes: int
) -> None:
    """Compact the given partitions. The broadcast plan is small, with one row per partition."""
    partition_cols = lake.partition_columns(table)
    table_df = lake.read(table)
    partitions = [
        [_format_partition_value(row[c]) for c in partition_cols] for row in file_stats
    ]
    file_counts = [max(1, round(row["bytes"] / target_bytes)) for row in file_stats]
    plan = [
        {"_values": key, "_first": offset, "_count": count}
        for key, offset, count in zip(
            partitions, accumulate(file_counts, initial=0), file_counts
        )
    ]
    plan = literal_rows(
        lake.spark, plan, "_values array<string>, _first int, _count int"
    )

    df = table_df.filter(build_partition_filter(partition_cols, partitions))
    salt = F.xxhash64(F.monotonically_increasing_id())
    key = F.array(*(F.col(c).cast("string") for c in partition_cols))
    salted_df = df.withColumns({"_lot": salt, "_values": key}).join(
        F.broadcast(plan), "_values"
    )
    file_id = (
        (F.col("_first") + F.pmod("_lot", "_count")).cast("int").alias(FILE_COLUMN)
    )
    lake.rewrite(
        table,
        salted_df.select(*table_df.columns, file_id),
        partitions if partition_cols else None,
        files=sum(file_counts),
        check=partial(_verify_checksums, df),
    )


def _format_partition_value(value: object) -> str | None:
    """Format a partition value the way Spark writes it."""
    return (
        None
        if value is None
        else str(value).lower() if isinstance(value, bool) else str(value)
    )


def _verify_checksums(old: DataFrame, new: DataFrame) -> None:
    checksum: list[Column] = [
        F.count("*"),
        F.sum(F.xxhash64(*old.columns).cast("decimal(38,0)")),
    ]
    if old.agg(*checksum).first() != new.agg(*checksum).first():
        raise CompactionError(
            "the staged rows differ from the stored ones; nothing was replaced"
        )
