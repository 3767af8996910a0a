"""Materialize intermediate tables to shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillworks.session import is_single_node, settings
from tillworks.sources.files import HadoopFileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SCOPE_PROPERTY = "tillworks.scratch.scope"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate data that all executors can access.

    It must be configured on a cluster. A local session falls back to a temporary directory that is
    deleted on process exit.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_single_node(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="tillworks-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    spark.conf.set(SHARED_FOLDER_SETTING, folder)
    return folder


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the current scratch directory."""
    return f"{_current_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write a block's intermediate tables to a new directory, and delete it on success.

    Lazy results may depend on those tables, so write or collect them inside the block. A scope
    applies to the current thread and any work it spawns, so concurrent jobs do not share it.
    """
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    prefix = f"{_current_folder(spark)}/run"
    with HadoopFileSystem(spark, prefix).working_folder(prefix) as folder:
        sc.setLocalProperty(_SCOPE_PROPERTY, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to a scratch Parquet table and reading it back.

    Unlike a checkpoint, a table gives Spark accurate size statistics, so a small intermediate
    result can be broadcast and joined to a large input without a shuffle. Dictionary encoding is
    disabled because it would make Spark underestimate the size.
    """
    return _store(rows, new_scratch_path(rows.sparkSession, "table"))


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step computation and delete its intermediate data.

    Shuffle files are deleted after each step, and intermediate tables once the result is written.
    """
    output_path = new_scratch_path(spark, "table")
    is_cleanup_configured = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None
    cleanup_conf = {} if is_cleanup_configured else {_SHUFFLE_CLEANUP_SETTING: "true"}
    with scratch_scope(spark), settings(spark, cleanup_conf):
        return _store(compute(), output_path)


def _current_folder(spark: SparkSession) -> str:
    scope_path = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    return scope_path or f"{get_shared_folder(spark)}/tillworks"


def _store(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.option("parquet.enable.dictionary", "false").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
