"""Test that streaming output matches batch output across micro-batches, late data, failures and replays."""

import os
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from rainfare import schemas
from rainfare.plans.catalog import discover_queries, get_sql_definition
from rainfare.sources.inputs import stream_input
from rainfare.sources.table import Table
from rainfare.sources.weather_files import SnapshotFiles
from rainfare.streaming import collection, trips, weather
from rainfare.streaming.sinks import StreamRun
from tests.awkward_tables import make_edge_case_tables, write_tables
from tests.building import (
    add_parquet_file,
    body,
    parse_naive_datetime,
    parse_utc_datetime,
    response,
    make_snapshot,
    make_snapshots_df,
    values,
)
from tests.comparing import assert_same_rows, run_sql
from tests.failing import named, inject_failure

TRIPS = ["taxi_trips"]
SNAPSHOTS = ["weather_snapshots"]
ANSWERS = ["weather_responses"]

# Maps each query, whose SQL defines the expected result, to (stream function, input tables, target table).
TABLE_STREAMS = {
    "stream_weather_increment": (
        weather.load_snapshot_stream,
        SNAPSHOTS,
        "raw.dim_weather",
    ),
    "stream_weather_dedup": (
        weather.load_distinct_snapshots,
        SNAPSHOTS,
        "raw.dim_weather",
    ),
    "stream_weather_slots": (
        weather.maintain_weather_slots,
        SNAPSHOTS,
        "mart.live_weather_slots",
    ),
    "stream_current_weather": (
        weather.maintain_current_weather,
        SNAPSHOTS,
        "mart.current_weather",
    ),
    "stream_wet_spells": (weather.maintain_wet_spells, SNAPSHOTS, "mart.wet_spells"),
    "stream_zone_demand_windows": (
        trips.maintain_zone_windows,
        TRIPS,
        "mart.zone_demand_windows",
    ),
    "stream_trip_weather_hours": (
        trips.maintain_trip_weather_hours,
        TRIPS + SNAPSHOTS,
        "mart.trip_weather_hours",
    ),
}


@pytest.fixture(scope="module")
def tables_dir(tmp_path_factory) -> Path:
    """Write two files per table, with every duplicate group and wet spell spanning both files."""
    return write_tables(tmp_path_factory.mktemp("streamed"), make_edge_case_tables())


@pytest.fixture
def run(folder) -> StreamRun:
    return StreamRun(folder / "progress")


def read_single_file_batch_streams(spark, tables_dir, table_names):
    return [
        stream_input(spark, str(tables_dir), name, max_files_per_batch=1)
        for name in table_names
    ]


def run_with_batch_replay(start_stream) -> None:
    """Fail after the first table commit, before Spark checkpoints the batch, then restart and run to completion."""
    with inject_failure(Table, "commit", after=True), pytest.raises(
        StreamingQueryException
    ):
        start_stream().awaitTermination()
    restarted_query = start_stream()
    restarted_query.awaitTermination()
    assert [progress.batchId for progress in restarted_query.recentProgress] == [0, 1]


def assert_matches_query_result(actual_df, query: str, tables_dir) -> None:
    expected = run_sql(get_sql_definition(discover_queries()[query]), tables_dir)
    assert_same_rows(actual_df.select(expected.column_names), expected)


@pytest.mark.parametrize("query", TABLE_STREAMS)
def test_stream_matches_batch_result_after_replay(
    query, spark, tables_dir, warehouse, run
):
    start_stream, input_names, table_name = TABLE_STREAMS[query]
    table = warehouse.table(table_name)
    run_with_batch_replay(
        lambda: start_stream(
            *read_single_file_batch_streams(spark, tables_dir, input_names), table, run
        )
    )
    assert_matches_query_result(table.read(), query, tables_dir)


def test_each_logged_attempt_is_stored_exactly_once(spark, tables_dir, warehouse, run):
    [stream_df] = read_single_file_batch_streams(spark, tables_dir, ANSWERS)
    run_with_batch_replay(
        lambda: collection.load_response_stream(stream_df, warehouse, run)
    )
    successful_df = collection.collected_weather(warehouse).read()
    failed_df = collection.failed_answers(warehouse).read()
    assert_matches_query_result(successful_df, "stream_weather_continuous", tables_dir)
    assert_matches_query_result(
        warehouse.weather.read(), "weather_scheduled_run", tables_dir
    )
    assert (
        successful_df.count() + failed_df.count()
        == run_sql("SELECT DISTINCT * FROM weather_responses", tables_dir).num_rows
    )


def test_collection_continues_after_failed_cycle(spark, tmp_path, warehouse, run):
    response_rows = [response(status=500), response(attempt=2)]
    add_parquet_file(
        tmp_path / "weather_responses.parquet", response_rows, schemas.WEATHER_RESPONSES
    )
    stream_df = stream_input(spark, str(tmp_path), "weather_responses")
    failures = iter([True])
    with inject_failure(
        Table,
        "commit",
        lambda table: named("failed_answers")(table) and next(failures, False),
    ):
        collection.collect_continuously(
            stream_df, warehouse, run.checkpoint, interval_seconds=0, cycles=3
        )
    assert values(collection.collected_weather(warehouse).read(), "attempt") == [2]
    assert values(
        collection.failed_answers(warehouse).read(), "attempt", "outcome"
    ) == [(1, "http_error")]


def test_late_snapshot_merges_wet_spells_across_month_boundary(
    spark, tmp_path, warehouse, run
):
    table = warehouse.table("mart.wet_spells")

    def ingest_rain_snapshots(*poll_times):
        add_parquet_file(
            tmp_path / "weather_snapshots.parquet",
            [make_snapshot(ts, "Rain") for ts in poll_times],
            schemas.SNAPSHOTS,
        )
        weather.maintain_wet_spells(
            *read_single_file_batch_streams(spark, tmp_path, SNAPSHOTS), table, run
        ).awaitTermination()
        return sorted(values(table.read(), "spell_start", "nb_observations"))

    assert (
        len(
            ingest_rain_snapshots(
                "2025-01-31 23:00", "2025-02-01 02:00", "2025-06-01 00:00"
            )
        )
        == 3
    )
    june_files = table.read(["2025-06"]).inputFiles()
    assert ingest_rain_snapshots("2025-02-01 00:30") == [
        (parse_utc_datetime("2025-01-31 23:00"), 3),
        (parse_utc_datetime("2025-06-01"), 1),
    ]
    assert table.read(["2025-06"]).inputFiles() == june_files


def test_next_run_loads_late_file_in_old_partition(spark, folder, warehouse, run):
    files = SnapshotFiles(folder / "landing")
    late_snapshot = make_snapshot("2024-12-01 06:00")
    files.write(make_snapshots_df(spark, [make_snapshot()]))
    weather.load_snapshot_stream(
        files.stream(), warehouse.weather, run
    ).awaitTermination()
    files.write(make_snapshots_df(spark, [late_snapshot]))
    os.utime(
        f"{files.location}/{late_snapshot['object_path']}",
        (0, parse_naive_datetime("2024-12-01").timestamp()),
    )
    for _ in range(2):
        weather.load_snapshot_stream(
            files.stream(), warehouse.weather, run
        ).awaitTermination()
    assert values(warehouse.weather.read().orderBy("weather_id"), "pickup_hour") == [
        8,
        6,
    ]


def test_late_arriving_earlier_attempt_updates_cycle_observation(
    spark, tmp_path, warehouse, run
):
    def ingest_responses(*response_rows):
        add_parquet_file(
            tmp_path / "weather_responses.parquet",
            list(response_rows),
            schemas.WEATHER_RESPONSES,
        )
        collection.load_response_stream(
            *read_single_file_batch_streams(spark, tmp_path, ANSWERS), warehouse, run
        ).awaitTermination()
        return sorted(
            values(warehouse.weather.read(), "weather_id", "city", "temperature")
        )

    def make_attempt(attempt_number, fahrenheit):
        return response(text=body(fahrenheit), attempt=attempt_number, units="imperial")

    assert ingest_responses(make_attempt(2, 50)) == [(1, "Alder", 10)]
    assert ingest_responses(
        make_attempt(1, 68), make_attempt(3, 32), response(city="Birch")
    ) == [(1, "Alder", 20), (2, "Birch", 10.5)]


def test_small_state_stream_does_not_modify_shared_session_config(
    spark, tables_dir, warehouse, run
):
    modified_confs = []
    original_set = type(spark.conf).set

    def spy_set(conf, key, value):
        modified_confs.append(conf._jconf)
        original_set(conf, key, value)

    table = warehouse.table("mart.live_weather_slots")
    with patch.object(type(spark.conf), "set", spy_set):
        streaming_query = weather.maintain_weather_slots(
            *read_single_file_batch_streams(spark, tables_dir, SNAPSHOTS), table, run
        )
    streaming_query.awaitTermination()
    assert spark.conf._jconf not in modified_confs
    assert streaming_query.lastProgress.stateOperators[0].numShufflePartitions == 4
