from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.messy import generate_messy_tables
from tests.support import write_dataset
from tillworks.privacy.jobs import SECRET_VARIABLE
from tillworks.scratch import SHARED_FOLDER_SETTING
from tillworks.session import build_session
from tillworks.sources.database import URL_VARIABLE, Database
from tillworks.sources.dataset import Dataset
from tillworks.sources.lake import Lake

# The tests run thousands of tiny queries, which do not benefit from the optimizing JIT compiler,
# large memory pages or a separate class loader per stream.
TEST_SPARK_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            **TEST_SPARK_CONF,
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def no_outside_settings():
    """Unset environment variables that could point the tests at a real database or secret."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.delenv(URL_VARIABLE, raising=False)
        monkeypatch.delenv(SECRET_VARIABLE, raising=False)
        yield


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture
def dataset(spark, tmp_path_factory):
    """Return a factory that builds a Dataset from lists of rows. Omitted tables are empty."""
    return lambda **tables: Dataset(
        spark, write_dataset(tmp_path_factory.mktemp("data"), **tables)
    )


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def database(spark):
    with Database.embedded(spark) as db:
        yield db
