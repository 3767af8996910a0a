"""Tests for session defaults, concurrent job submission and the shared folder."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tillworks.scratch import (
    SHARED_FOLDER_SETTING,
    materialize_and_clean_up,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from tillworks.session import apply_defaults, run_concurrently, settings
from tillworks.sources.database import Database


def first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_user_settings_override_defaults(spark):
    conf_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    with settings(spark, {conf_key: "9"}):
        assert apply_defaults(spark).conf.get(conf_key) == "9"


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, range(-3, 40))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_file = first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark), ThreadPoolExecutor(1) as pool:
        other_thread_file = first_input_file(
            pool.submit(materialize, spark.range(3)).result()
        )
        scoped_file = first_input_file(
            run_concurrently(spark, materialize, [spark.range(3)] * 2)[0]
        )
        assert scoped_file.exists()
    assert scoped_file.is_relative_to(spark.conf.get(SHARED_FOLDER_SETTING))
    assert unscoped_file.exists() and other_thread_file.exists()
    assert not scoped_file.exists()


def test_cleanup_deletes_intermediates_and_keeps_result_until_scope_exits(spark):
    intermediate_files = []

    def compute():
        intermediate = materialize(spark.range(3))
        intermediate_files.append(first_input_file(intermediate))
        return intermediate.filter("id > 0")

    with scratch_scope(spark):
        result = materialize_and_clean_up(spark, compute)
        assert result.count() == 2
        assert not intermediate_files[0].exists()
    assert not first_input_file(result).exists()


def test_local_fallbacks_raise_on_cluster():
    cluster_spark = Mock()
    cluster_spark.sparkContext.master = "yarn"
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(cluster_spark)
    with pytest.raises(RuntimeError, match="embedded"), Database.embedded(
        cluster_spark
    ):
        pass
