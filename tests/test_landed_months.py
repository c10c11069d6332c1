"""Tests that landing-area streams match the batch load across restarts, reissued months and older file generations."""

import pyarrow.parquet as pq
import pytest

from rainfare.jobs.trip_landing import land_months
from rainfare.schemas import RAW_TRIPS
from rainfare.sources.storage import Location
from rainfare.sources.table import Table
from rainfare.sources.trip_files import FilePublisher, TripLanding
from rainfare.streaming import landed_months
from rainfare.streaming.sinks import StreamRun
from tests.building import make_arrow_table, make_trip, values

DECEMBER_TRIPS = [make_trip("2024-12-31 23:40"), make_trip(source_month="2024-12")]
ORIGINAL_TRIPS = [
    make_trip(),
    make_trip(),
    make_trip("2008-01-01 10:00", source_month="2025-01"),
    make_trip(seconds=0),
]
REISSUED_TRIPS = [make_trip(), make_trip("2025-01-01 00:10", fare_amount=7.0)]


@pytest.fixture
def landing(folder) -> TripLanding:
    return TripLanding(folder / "a lake", "cabs/{year}{month}.parquet")


def land(landing: TripLanding, month: str, rows: list[dict], schema=RAW_TRIPS) -> str:
    source_dir = landing.location.parent
    pq.write_table(
        make_arrow_table(rows, schema).drop_columns("source_month"),
        f"{source_dir}/tripdata_{month}.parquet",
    )
    return land_months(
        FilePublisher(source_dir), landing, month, month, force=True
    ).statuses[month]


def test_running_stream_loads_discovered_files_only_after_receipt_is_written(
    folder, landing, warehouse, monkeypatch
):
    land(landing, "2024-12", DECEMBER_TRIPS)
    stream = landed_months.maintain_facts(
        landing, warehouse, StreamRun(folder / "progress", interval_seconds=1)
    )
    partitions_before_receipt = []
    original_create_text = Location.create_text

    def process_stream_before_receipt(location, text):
        if location.name.startswith("issue-"):
            stream.processAllAvailable()
            partitions_before_receipt.extend(warehouse.trips.partitions())
        original_create_text(location, text)

    monkeypatch.setattr(Location, "create_text", process_stream_before_receipt)
    try:
        land(landing, "2025-01", REISSUED_TRIPS)
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert partitions_before_receipt == ["2024-12"]
    assert (
        sorted(values(warehouse.trips.read(), "source_month"))
        == ["2024-12"] * 2 + ["2025-01"] * 2
    )
