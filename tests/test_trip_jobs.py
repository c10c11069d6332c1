"""Tests for landing and loading trip files, including failures, retries and republished data."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from rainfare.jobs.trip_landing import LandingFailed, land_months
from rainfare.schemas import RAW_TRIPS
from rainfare.sources.storage import Location
from rainfare.sources.table import Table
from rainfare.sources.trip_files import (
    ArchivePublisher,
    FilePublisher,
    TripLanding,
    month_range,
)
from tests.building import (
    add_parquet_file,
    make_arrow_table,
    make_raw_trips_df,
    make_trip,
    values,
)
from tests.comparing import assert_same_rows
from tests.failing import inject_failure
from tests.measuring import measure_peak_writer_memory


@pytest.fixture
def landing(folder) -> TripLanding:
    return TripLanding(folder / "landing")


@pytest.fixture
def publisher(folder) -> FilePublisher:
    return FilePublisher(folder)


def publish(
    publisher: FilePublisher, month: str, rows: list[dict], schema=RAW_TRIPS
) -> None:
    arrow_table = make_arrow_table(rows, schema).drop_columns("source_month")
    pq.write_table(arrow_table, f"{publisher.location}/tripdata_{month}.parquet")


def test_month_range_spans_years_and_is_empty_when_reversed():
    assert month_range("2025-11", "2026-02") == [
        "2025-11",
        "2025-12",
        "2026-01",
        "2026-02",
    ]
    assert month_range("2026-02", "2025-11") == []


def test_failed_month_does_not_block_other_months(publisher, landing):
    publish(publisher, "2025-01", [make_trip()])
    # Simulate a corrupt download.
    Path(f"{publisher.location}/tripdata_2025-02.parquet").write_text(
        "<html>not found</html>"
    )
    publish(publisher, "2025-04", [make_trip(), make_trip()])
    report = land_months(publisher, landing, "2025-01", "2025-04")
    assert list(report.statuses.values()) == ["success", "failed", "failed", "success"]
    assert landing.read_month("2025-04").count() == 2
    with pytest.raises(LandingFailed, match="2025-02, 2025-03"):
        report.raise_for_failures()

    publish(publisher, "2025-02", [make_trip()])
    assert land_months(publisher, landing, "2025-01", "2025-04").counts == {
        "success": 1,
        "skipped": 2,
        "failed": 1,
    }


def test_corrupt_archive_month_does_not_block_other_months(spark, tmp_path, landing):
    add_parquet_file(
        tmp_path / "archive", [make_trip(), make_trip("2025-02-01 10:00")], RAW_TRIPS
    )
    failing_fare_expr = expr(
        "if(source_month = '2025-01', raise_error('damaged page'), fare_amount)"
    )
    archive = ArchivePublisher(
        spark.read.parquet(str(tmp_path / "archive")).withColumn(
            "fare_amount", failing_fare_expr
        )
    )
    report = land_months(archive, landing, "2025-01", "2025-03")
    assert list(report.statuses.values()) == ["failed", "success", "failed"]
    assert landing.read_month("2025-02").count() == 1


def test_months_are_landed_unchanged_at_expected_path(spark, landing):
    january_df = make_raw_trips_df(
        spark,
        [
            make_trip(),
            make_trip(),
            make_trip("2008-12-31 10:00", fare_amount=None, source_month="2025-01"),
        ],
    )
    archive = ArchivePublisher(
        january_df.union(make_raw_trips_df(spark, [make_trip("2025-03-01 10:00")]))
    )
    assert land_months(archive, landing, "2025-01", "2025-02").months("success") == [
        "2025-01"
    ]
    assert_same_rows(
        spark.read.parquet(
            f"{landing.location}/trips/2025/01/tripdata_2025-01.parquet"
        ),
        january_df,
    )


def test_externally_written_single_file_counts_as_landed(publisher, landing):
    file_path = Path(landing.location.uri, landing.pattern.path("2025-01"))
    file_path.parent.mkdir(parents=True)
    pq.write_table(make_arrow_table([make_trip()], RAW_TRIPS), file_path)
    assert land_months(publisher, landing, "2025-01", "2025-01").statuses == {
        "2025-01": "skipped"
    }
    assert landing.read_month("2025-01").count() == 1


def test_partially_written_month_is_landed_on_retry(publisher, landing):
    publish(publisher, "2025-01", [make_trip()])
    with inject_failure(Location, "create_text"):
        assert land_months(publisher, landing, "2025-01", "2025-01").months("failed")
    assert not landing.is_landed("2025-01")
    assert land_months(publisher, landing, "2025-01", "2025-01").months("success")
    assert landing.read_month("2025-01").count() == 1


def test_interrupted_forced_landing_keeps_previous_version_readable(publisher, landing):
    publish(publisher, "2025-01", [make_trip()])
    land_months(publisher, landing, "2025-01", "2025-01")
    publish(publisher, "2025-01", [make_trip(), make_trip()])
    with inject_failure(Location, "create_text"):
        land_months(publisher, landing, "2025-01", "2025-01", force=True)
    assert landing.read_month("2025-01").count() == 1
    for _ in range(2):
        land_months(publisher, landing, "2025-01", "2025-01", force=True)
        assert landing.read_month("2025-01").count() == 2


def test_forced_archive_landing_does_not_buffer_rows_in_memory(
    spark, tmp_path, landing
):
    land_months(
        ArchivePublisher(make_raw_trips_df(spark, [make_trip()])),
        landing,
        "2025-01",
        "2025-02",
    )
    add_parquet_file(
        tmp_path / "archive",
        [make_trip(), make_trip("2025-02-01 10:00")] * 50,
        RAW_TRIPS,
    )
    updated_archive = ArchivePublisher(spark.read.parquet(str(tmp_path / "archive")))

    def run_forced_landing():
        land_months(updated_archive, landing, "2025-01", "2025-02", force=True)

    assert (
        measure_peak_writer_memory(spark, tmp_path / "events", run_forced_landing) == 0
    )
    for month in ("2025-01", "2025-02"):
        assert values(landing.read_month(month), "source_month") == [month] * 50
