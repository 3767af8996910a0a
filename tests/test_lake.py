"""Test full overwrites, partial updates and write atomicity of lake tables."""

from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    create_df,
    collect_rows,
    stopping_at_write,
)
from tillworks.operators import merge
from tillworks.sources import compaction
from tillworks.sources.lake import FILE_COLUMN, IncompleteTableError, Lake

TABLE = "silver/things"
SCHEMA = "part int, id bigint"
ROWS = [(1, 10), (1, 11), (2, 20), (3, 30)]


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_replace_overwrites_data_and_schema(spark, tmp_path, file_format):
    lake = Lake(spark, str(tmp_path / "a lake"), file_format)
    lake.replace(TABLE, create_df(spark, SCHEMA, ROWS), partition_by=["part"])
    lake.replace(TABLE, create_df(spark, "name string", [("a",), (None,)]))
    assert lake.read(TABLE).dtypes == [("name", "string")]
    assert_same_rows(spark.read.load(lake.path(TABLE), file_format), [("a",), (None,)])


@pytest.mark.parametrize("rows", [[], [("007", 1)]])
def test_partition_columns_preserve_type_and_position(spark, lake, rows):
    lake.replace(
        TABLE, create_df(spark, "code string, id int", rows), partition_by=["code"]
    )
    assert lake.read(TABLE).dtypes == [("code", "string"), ("id", "int")]
    assert collect_rows(lake.read(TABLE)) == rows


def list_data_files(lake) -> set[str]:
    return {str(file) for file in Path(urlparse(lake.root).path).rglob("*.parquet")}


def list_input_files(df) -> set[str]:
    return {urlparse(file).path for file in df.inputFiles()}


def create_failing_df(spark):
    return spark.range(5).selectExpr("IF(id < 4, id, raise_error('lost')) AS id")


def test_failed_initial_write_is_not_readable(spark, lake):
    with pytest.raises((PySparkException, Py4JJavaError)):
        lake.replace(TABLE, create_failing_df(spark))
    assert not lake.has(TABLE)
    with pytest.raises(IncompleteTableError):
        lake.read(TABLE)


def test_failed_overwrite_preserves_data_and_retry_leaves_no_orphan_files(spark, lake):
    lake.replace(TABLE, create_df(spark, SCHEMA, ROWS))
    with pytest.raises((PySparkException, Py4JJavaError)):
        lake.replace(TABLE, create_failing_df(spark).coalesce(1))
    assert_same_rows(lake.read(TABLE), ROWS)
    assert_same_rows(spark.read.parquet(lake.path(TABLE)), ROWS)

    stored_df = lake.replace(TABLE, spark.range(2))
    assert_same_rows(stored_df, [(0,), (1,)])
    assert list_data_files(lake) == list_input_files(stored_df)


def test_readers_see_consistent_snapshot_during_overwrite(spark, lake):
    stored_df = lake.replace(TABLE, create_df(spark, SCHEMA, ROWS))
    save = Lake._save
    counts = []

    def save_and_record_counts(*args):
        counts.append(lake.read(TABLE).count())
        save(*args)
        counts.append(lake.read(TABLE).count())

    with patch.object(Lake, "_save", save_and_record_counts):
        lake.replace(TABLE, stored_df.filter("id > 10"))
    assert counts == [4, 4, 3, 3]


def test_merge_rewrites_only_affected_id_ranges(spark, lake):
    rows = [(n % 3, n**5) for n in range(-50, 150)]
    old_files = list_input_files(
        merge.store_by_id(lake, TABLE, create_df(spark, SCHEMA, rows), "id")
    )
    ids_df = create_df(spark, "id bigint", [(32,), (-(2**63),)])
    merge.replace_ids(lake, TABLE, ids_df, create_df(spark, SCHEMA, [(9, -(2**63))]))

    merged_df = lake.read(TABLE).drop(merge.ID_RANGE_COLUMN)
    assert_same_rows(merged_df, [(9, -(2**63)), *(row for row in rows if row[1] != 32)])
    assert (
        len(old_files) == merge.MIN_RANGES
        and len(old_files - list_input_files(merged_df)) == 2
    )
    assert list_data_files(lake) == list_input_files(merged_df)
    matched_df = merge.read_rows_by_id(lake, TABLE, ids_df)
    assert (
        collect_rows(matched_df) == [(9, -(2**63))]
        and len(matched_df.inputFiles()) == 2
    )


def test_merge_splits_oversized_id_range(spark, lake, monkeypatch):
    monkeypatch.setattr(merge, "ROWS_PER_RANGE", 10)
    merge.store_by_id(lake, TABLE, spark.range(0), "id")
    merge.replace_ids(lake, TABLE, spark.range(50), spark.range(50))
    assert len(lake.partition_numbers(TABLE)) == 5
    merge.replace_ids(lake, TABLE, spark.range(5, 45), spark.range(20, 21))
    assert_same_rows(
        lake.read(TABLE).select("id"), zip([*range(5), 20, *range(45, 50)])
    )


@pytest.mark.parametrize("write", [1, 2, 3])
@pytest.mark.parametrize("partitions", [None, [(2,), (3,)]])
def test_interrupted_rewrite_is_atomic(spark, lake, partitions, write):
    stored_df = lake.replace(
        TABLE, create_df(spark, SCHEMA, ROWS), ["part"], stamp="old"
    )
    changed_df = stored_df.filter("part = 2" if partitions else "part < 3")
    with stopping_at_write(write), pytest.raises(SimulatedCrash):
        lake.rewrite(
            TABLE,
            changed_df.withColumn("id", F.expr("id + part - 1")),
            partitions,
            "new",
        )

    reopened = Lake(spark, lake.root)
    assert reopened.stamp(TABLE) == ("old" if write == 1 else "new")
    expected = ROWS if write == 1 else [(1, 10), (1, 11), (2, 21)]
    assert_same_rows(reopened.read(TABLE), expected)
    reopened.recover(TABLE)
    assert_same_rows(
        spark.read.parquet(lake.path(TABLE)).select("part", "id"), expected
    )
    assert list_input_files(
        reopened.rewrite(TABLE, reopened.read(TABLE))
    ) == list_data_files(lake)


@pytest.fixture
def scattered(spark, lake) -> list[tuple]:
    """Write a large partition in 24 files, a tiny one in 3 and another in 1; return the rows."""
    df = spark.range(12_004).selectExpr(
        "CAST(id > 0 AS INT) + CAST(id > 3 AS INT) AS part", "id"
    )
    numbered_df = df.withColumns(
        {FILE_COLUMN: F.expr("int(id % 24)"), "id": F.xxhash64("id")}
    )
    return collect_rows(lake.replace(TABLE, numbered_df, ["part"], files=24))


def test_compaction_merges_small_files_to_target_size_and_is_idempotent(
    lake, scattered
):
    already_compact_files = {
        file for file in lake.read(TABLE).inputFiles() if "part=0" in file
    }
    with stopping_at_write(2), pytest.raises(SimulatedCrash):
        compaction.compact(lake, TABLE, 35_000)
    assert_same_rows(lake.read(TABLE), scattered)

    sizes_df = compaction.compact(lake, TABLE, 35_000)
    assert_same_rows(sizes_df.select("part", "files"), [(0, 1), (1, 1), (2, 3)])
    assert_same_rows(lake.read(TABLE), scattered)
    compacted_files = set(lake.read(TABLE).inputFiles())
    compaction.compact(lake, TABLE, 35_000)
    assert already_compact_files < compacted_files == set(lake.read(TABLE).inputFiles())


def test_compaction_aborts_on_row_loss(lake, scattered):
    with patch("tillworks.sources.lake._clustered", lambda df, _: df.offset(1)):
        with pytest.raises(compaction.CompactionError):
            compaction.compact(lake, TABLE)
    assert_same_rows(lake.read(TABLE), scattered)


def test_compaction_supports_unpartitioned_tables(spark, lake):
    lake.replace(TABLE, spark.range(0, 9, 1, 3))
    assert (
        compaction.compact(lake, TABLE).first().files == len(list_data_files(lake)) == 1
    )
    assert_same_rows(lake.read(TABLE), zip(range(9)))


def test_append_batch_overwrites_replayed_batch(spark, lake):
    for batch_id, row_id in [(0, 5), (1, 6), (1, 7)]:
        lake.append_batch(TABLE, spark.range(row_id, row_id + 1), batch_id)
    assert_same_rows(lake.read(TABLE), [(5, 0), (7, 1)])


def test_append_batch_rejects_full_load_table(spark, lake):
    lake.replace(TABLE, spark.range(2))
    with pytest.raises(ValueError, match="batches"):
        lake.append_batch(TABLE, spark.range(5, 6), 0)
    assert_same_rows(lake.read(TABLE), [(0,), (1,)])


def test_append_batch_rejects_delta_format(spark, tmp_path):
    with pytest.raises(NotImplementedError):
        Lake(spark, str(tmp_path), "delta").append_batch(TABLE, spark.range(1), 0)
