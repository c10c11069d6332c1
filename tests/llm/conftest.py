import pytest

from tests.settings import temporary_settings


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Simulate large inputs by disabling partition coalescing and the broadcasting of lookup tables."""
    monkeypatch.setattr("rainfare.sources.scratch.MAX_BROADCAST_BYTES", -1)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        "spark.sql.shuffle.partitions": "4",
    }
    with temporary_settings(spark, settings):
        yield
