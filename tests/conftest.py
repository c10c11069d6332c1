import os
from pathlib import Path

import pytest

from rainfare.session import build_session
from rainfare.sources.storage import Location
from rainfare.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession that retries a failed task once, to simulate task retries on a cluster.

    The session time zone has daylight saving time and a half-hour offset to expose time zone dependencies.
    """
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "rainfare-tests",
        master="local[*,2]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, tmp_path)


@pytest.fixture
def warehouse(folder) -> Warehouse:
    return Warehouse(folder / "warehouse")
