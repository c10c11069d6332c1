"""Tests for tables, scratch space, the catalog and session settings."""

from datetime import UTC, datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, expr

from rainfare.frames import create_local_df
from rainfare.schemas import BIGINT, TEXT, build_schema
from rainfare.session import ObjectStore
from rainfare.sources import scratch
from rainfare.sources.storage import to_arrow_s3_options
from rainfare.sources.table import Table
from tests.building import values
from tests.failing import fail_first_task_attempt

SCHEMA = build_schema(number=BIGINT, month=TEXT)


@pytest.fixture
def table(spark, folder) -> Table:
    table = Table(folder / "a table", SCHEMA, partition_by="month")
    table.append(create_local_df(spark, [(1, "2025-01"), (2, "2025-02")], SCHEMA))
    return table


def get_sorted_numbers(df) -> list[int]:
    return sorted(values(df, "number"))


def test_unwritten_table_reads_empty_with_schema_and_raises_without(folder):
    assert Table(folder / "declared", SCHEMA).read().count() == 0
    with pytest.raises(FileNotFoundError):
        Table(folder / "unknown").read()


def test_partition_overwrite_preserves_files_in_other_partitions(spark, table):
    january_files = table.read(["2025-01"]).inputFiles()
    table.replace_partitions(
        create_local_df(spark, [(3, "2025-02")], SCHEMA), ["2025-02"]
    )
    assert get_sorted_numbers(table.read()) == [1, 3]
    assert table.read(["2025-01"]).inputFiles() == january_files


def test_unreferenced_folders_are_unused_only_after_retention_period(spark, table):
    start_time = datetime.now(UTC)
    table.replace_partitions(
        create_local_df(spark, [(3, "2025-02")], SCHEMA), ["2025-02"]
    )
    uncommitted_draft = table.draft(table.read())
    assert table.unused_folders(idle=datetime.now(UTC) - start_time) == []
    expected = ["month=2025-02", uncommitted_draft.folders[0].partition("/")[0]]
    assert [
        folder.rpartition("/")[2] for folder in table.unused_folders(idle=timedelta(0))
    ] == expected


def test_reads_have_snapshot_isolation(table):
    snapshot_df = table.read()
    draft = table.draft(snapshot_df.withColumn("number", col("number") * 10))
    assert get_sorted_numbers(table.read()) == [1, 2]
    table.commit(draft, drop_all=True)
    assert (get_sorted_numbers(snapshot_df), get_sorted_numbers(table.read())) == (
        [1, 2],
        [10, 20],
    )


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "number", expr("if(number = 2, raise_error('lost'), 5L)")
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(failing_df)
    assert get_sorted_numbers(table.read()) == [1, 2]


def test_retried_tasks_write_rows_exactly_once(table):
    table.append(fail_first_task_attempt(table.read()))
    assert get_sorted_numbers(table.read()) == [1, 1, 2, 2]


def test_commit_is_rejected_after_concurrent_write(spark, table):
    stale_draft = table.draft(create_local_df(spark, [(3, "2025-03")], SCHEMA))
    table.append(create_local_df(spark, [(4, "2025-04")], SCHEMA))
    with pytest.raises(RuntimeError, match="another job"):
        table.commit(stale_draft)
    assert get_sorted_numbers(table.read()) == [1, 2, 4]


def test_compaction_preserves_rows_and_commit_metadata(spark, table):
    table.append(create_local_df(spark, [(3, "2025-02")], SCHEMA), marks={"batch": 7})
    table.merge_loads()
    assert get_sorted_numbers(table.read()) == [1, 2, 3]
    assert (len(table.version().folders), table.version().marks) == (2, {"batch": 7})


def test_scratch_space_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_removes_only_folders_created_within_it(spark):
    before = scratch.create_scratch_folder(spark, "before")
    with scratch.scratch_scope():
        inside = scratch.create_scratch_folder(spark, "inside")
    after = scratch.create_scratch_folder(spark, "after")
    assert (before.exists(), inside.exists(), after.exists()) == (True, False, True)


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(cluster_session)


def test_object_store_settings():
    # The endpoint and credentials are dummy values.
    store = ObjectStore("http://store.invalid:9000", "test-key", "test-secret")
    settings = {
        name.removeprefix("spark.hadoop.fs.s3a."): value
        for name, value in store.settings().items()
    }
    assert settings == {
        "endpoint": "http://store.invalid:9000",
        "access.key": "test-key",
        "secret.key": "test-secret",
        "path.style.access": "true",
        "connection.ssl.enabled": "false",
    }
    assert to_arrow_s3_options(settings) == {
        "scheme": "http",
        "endpoint_override": "http://store.invalid:9000",
        "access_key": "test-key",
        "secret_key": "test-secret",
    }
    assert "test-secret" not in repr(store)
    assert (
        "spark.hadoop.fs.s3a.access.key"
        not in ObjectStore("https://store.invalid").settings()
    )


def test_task_writes_one_file_per_partition_beyond_open_file_limit(spark, folder):
    table = Table(folder / "many", SCHEMA, partition_by="month")
    table.append(
        spark.range(0, 120, 1, 1).selectExpr(
            "id AS number", "concat(1990 + id % 40, '-01') AS month"
        )
    )
    assert sorted(values(table.read(), "number", "month")) == [
        (n, f"{1990 + n % 40}-01") for n in range(120)
    ]
    assert len(table.read().inputFiles()) == 40


def test_partitioned_write_preserves_session_config_and_cache(spark, folder):
    table = Table(folder / "undeclared", partition_by="month")
    cached_df = spark.range(3).selectExpr("id AS number", "'2025-01' AS month").cache()
    original_settings = spark.conf.getAll
    table.append(cached_df)
    assert spark.conf.getAll == original_settings
    assert cached_df.storageLevel.useMemory and get_sorted_numbers(table.read()) == [
        0,
        1,
        2,
    ]
    cached_df.unpersist()


def test_partitioned_write_supports_reused_session_with_application_config(
    spark, folder
):
    reused_session = SparkSession(
        spark.sparkContext,
        spark._jsparkSession.newSession(),
        {"spark.checkpoint.dir": folder.uri},
    )
    table = Table(folder / "reused", SCHEMA, partition_by="month")
    table.append(create_local_df(reused_session, [(1, "2025-01")], SCHEMA))
    assert get_sorted_numbers(table.read()) == [1]
