"""Tests for landing weather data and maintaining the observation table."""

import json
from datetime import date, timedelta
from pathlib import Path

import pytest

from rainfare.jobs import weather_loads
from rainfare.jobs.weather_landing import (
    land_responses,
    read_landed_readings,
    land_and_load,
)
from rainfare.schemas import DIM_WEATHER
from rainfare.sources.storage import Location
from rainfare.sources.table import Table
from rainfare.sources.weather_files import SnapshotBundles, SnapshotFiles
from tests.building import (
    body,
    parse_naive_datetime,
    make_df,
    parse_utc_datetime,
    observations,
    response,
    responses,
    make_snapshot,
    make_snapshots_df,
    make_stored_observation,
    values,
)
from tests.comparing import assert_same_rows
from tests.failing import fail_first_task_attempt, inject_failure
from tests.settings import temporary_settings

MONDAY = date(2025, 1, 6)


@pytest.fixture
def table(spark, warehouse) -> Table:
    """Return an observation table with two duplicate Monday morning rows and one row from the previous October."""
    rows = [
        make_stored_observation(5),
        make_stored_observation(9),
        make_stored_observation(7, "2024-10-01 12:00"),
    ]
    weather_loads.restore_observations(
        make_df(spark, rows, DIM_WEATHER), warehouse.weather
    )
    return warehouse.weather


def test_landing_adds_metadata_to_first_successful_response_and_preserves_unknown_fields(
    spark, folder
):
    payload = body(rain={"1h": 0.5}, _city="stale")
    response_rows = [
        response(status=503),
        response(text=payload, attempt=2),
        response(text=body(99), attempt=3),
    ]
    land_responses(responses(spark, response_rows * 2), SnapshotBundles(folder))
    [part_file] = Path(folder.uri).glob("2025/01/06/*/part-*")
    assert json.loads(part_file.read_text()) == json.loads(payload) | {
        "_city": "Alder",
        "_units": "metric",
        "_ingested_at": "2025-01-06T08:00:00+00:00",
    }


def test_interrupted_landing_resumes_without_duplicates(spark, folder):
    landing = SnapshotBundles(folder)
    responses_df = responses(spark, [response(), response("2025-01-07 08:00")])
    with inject_failure(
        Location, "move_to", lambda day_dir: day_dir.name.endswith("07")
    ), pytest.raises(InterruptedError):
        land_responses(responses_df, landing)
    for _ in range(2):
        land_responses(responses_df, landing)
        assert sorted(values(read_landed_readings(landing), "day_folder")) == [
            "2025/01/06",
            "2025/01/07",
        ]


def test_retried_scheduled_run_loads_each_cycle_once_in_metric_units(
    spark, folder, warehouse
):
    landing = SnapshotBundles(folder / "landing")
    temperatures = {"metric": 20, "imperial": 68, "standard": 293.15}
    response_rows = [
        response(text=body(temp), city=units, units=units)
        for units, temp in temperatures.items()
    ]
    responses_df = responses(
        spark,
        [*response_rows, *response_rows, response(city="unknown", units="nautical")],
    )
    with inject_failure(Table, "commit"), pytest.raises(InterruptedError):
        land_and_load(responses_df, landing, warehouse.weather)
    for _ in range(2):
        land_and_load(responses_df, landing, warehouse.weather)
        assert sorted(
            values(
                warehouse.weather.read(),
                "city",
                "round(temperature, 9)",
                "round(wind_speed, 9)",
            )
        ) == [
            ("imperial", 20, 1.34112),
            ("metric", 20, 3),
            ("standard", 20, 3),
            ("unknown", None, None),
        ]
    assert (
        dict(values(read_landed_readings(landing), "city", "temperature")).items()
        > temperatures.items()
    )


def test_two_cycles_in_same_second_are_both_loaded(spark, folder, warehouse):
    landing = SnapshotBundles(folder / "landing")
    poll_times = ["2025-01-06 08:00:00", "2025-01-06 08:00:00.25"]
    for ts in poll_times:
        land_and_load(responses(spark, [response(ts)]), landing, warehouse.weather)
    assert values(
        warehouse.weather.read().orderBy("weather_id"), "recorded_at", "object_path"
    ) == [
        (
            parse_utc_datetime(poll_times[0]),
            "Alder/2025/01/06/weather_20250106_080000.json",
        ),
        (
            parse_utc_datetime(poll_times[1]),
            "Alder/2025/01/06/250000/weather_20250106_080000.json",
        ),
    ]


def test_daily_load_ingests_landed_responses(spark, folder, warehouse):
    landing = SnapshotBundles(folder / "landing")
    mistyped_payload = body(main={"temp": "7.5", "humidity": 42.75})
    land_responses(
        responses(
            spark, [response(), response(text=mistyped_payload, city="Côte/Sud")]
        ),
        landing,
    )
    for _ in range(2):
        weather_loads.load_days(
            landing.read_days([MONDAY]), warehouse.weather, MONDAY, MONDAY
        )
    assert sorted(
        values(
            warehouse.weather.read(), "city", "recorded_at", "temperature", "humidity"
        )
    ) == [
        ("Alder", parse_utc_datetime("2025-01-06 08:00"), 10.5, 70),
        ("Côte/Sud", parse_utc_datetime("2025-01-06 08:00"), 7.5, 42),
    ]


def test_snapshot_files_are_filtered_by_path_and_round_trip(spark, folder):
    files = SnapshotFiles(folder)
    monday_snapshots = [
        make_snapshot("2025-01-06 09:59:59"),
        make_snapshot("2025-01-06 10:00", city="B+C d", weather=[None], main=None),
    ]
    files.write(
        make_snapshots_df(
            spark,
            [*monday_snapshots, *monday_snapshots, make_snapshot("2025-01-07 10:00")],
        )
    )
    assert (
        Path(folder.uri, monday_snapshots[0]["object_path"]).read_text().count("\n")
        > 10
    )
    assert_same_rows(
        files.read_days([MONDAY])
        .drop("arrived_at")
        .selectExpr("to_json(struct(*)) AS row"),
        make_snapshots_df(spark, monday_snapshots)
        .drop("arrived_at")
        .selectExpr("to_json(struct(*)) AS row"),
    )
    assert values(files.read_hour(MONDAY, 10), "object_path") == [
        monday_snapshots[1]["object_path"]
    ]
    with pytest.raises(FileNotFoundError):
        files.read_hour(MONDAY, 11)
    with pytest.raises(FileNotFoundError):
        files.read_days([date(2025, 1, 8)])
    with pytest.raises(ValueError, match="0 to 23"):
        files.read_hour(MONDAY, 24)


def test_daily_reload_appends_only_late_files(spark, warehouse):
    table = warehouse.weather
    morning_snapshots = [make_snapshot(), make_snapshot()]
    weather_loads.load_days(
        make_snapshots_df(spark, [*morning_snapshots, make_snapshot("2025-01-07")]),
        table,
        MONDAY,
        MONDAY,
    )
    initial_ids = values(table.read(), "weather_id")
    for _ in range(2):
        weather_loads.load_days(
            make_snapshots_df(
                spark, [*morning_snapshots, make_snapshot("2025-01-06 01:00")]
            ),
            table,
            MONDAY,
            MONDAY,
        )
    ordered_rows = values(
        table.read().orderBy("weather_id"), "weather_id", "pickup_hour"
    )
    assert ordered_rows[:2] == [(weather_id, 8) for weather_id in sorted(initial_ids)]
    assert [hour for _, hour in ordered_rows[2:]] == [1]


def test_hourly_load_is_idempotent(spark, warehouse):
    snapshots_df = make_snapshots_df(
        spark,
        [
            make_snapshot(),
            make_snapshot("2025-01-06 08:30", _ingested_at=None),
            make_snapshot("2025-01-06 09:00"),
        ],
    )
    for _ in range(2):
        weather_loads.load_hours(
            snapshots_df,
            warehouse.weather,
            parse_naive_datetime("2025-01-06 08:00"),
            parse_naive_datetime("2025-01-06 08:00"),
        )
    assert warehouse.weather.read().count() == 2


def test_sequential_ids_follow_arrival_order_across_partitions_and_retries(
    spark, table
):
    snapshots = [
        make_snapshot(parse_naive_datetime("2025-02-01") + timedelta(hours=hour))
        for hour in range(200)
    ]
    snapshots_with_duplicates = [
        *snapshots[:50],
        *[snapshots[50]] * 100,
        *snapshots[51:],
    ]
    shuffled_df = fail_first_task_attempt(
        make_snapshots_df(spark, snapshots_with_duplicates)
    ).repartition(5)
    existing_files = set(table.read().inputFiles())
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        with inject_failure(Table, "commit"), pytest.raises(InterruptedError):
            weather_loads.load_snapshots(shuffled_df, table)
        for _ in range(2):
            weather_loads.load_snapshots(shuffled_df, table)
    new_rows = values(
        table.read().filter("weather_id > 9").orderBy("weather_id"),
        "weather_id",
        "object_path",
    )
    assert new_rows == list(
        enumerate((row["object_path"] for row in snapshots_with_duplicates), start=10)
    )
    assert existing_files < set(table.read().inputFiles())


def test_replace_and_upsert_allocate_one_id_per_row(spark, table):
    snapshots = [
        make_snapshot(parse_naive_datetime("2025-02-01") + timedelta(hours=hour))
        for hour in range(60)
    ]
    weather_loads.replace_observations(
        observations(spark, snapshots[:40]).repartition(4), table
    )
    weather_loads.upsert_observations(
        observations(spark, snapshots[30:]).repartition(4), table
    )
    ordered_rows = values(
        table.read().orderBy("weather_id"), "weather_id", "object_path"
    )
    assert ordered_rows == list(
        enumerate((row["object_path"] for row in snapshots), start=1)
    )
    assert weather_loads.last_id(table) == 60


def test_interrupted_replace_preserves_existing_rows(spark, table):
    with inject_failure(Table, "commit"), pytest.raises(InterruptedError):
        weather_loads.replace_observations(
            observations(spark, [make_snapshot()]), table
        )
    assert sorted(values(table.read(), "weather_id")) == [5, 7, 9]


def test_upsert_updates_all_columns_and_rewrites_only_affected_partitions(spark, table):
    october_files = table.read(["2024-10"]).inputFiles()
    updated_snapshot = make_snapshot(condition="Snow", temp=None, city="Birch")
    incoming_df = observations(
        spark,
        [
            make_snapshot(),
            updated_snapshot,
            updated_snapshot,
            make_snapshot("2025-03-01 10:00"),
        ],
    )
    weather_loads.upsert_observations(incoming_df, table)
    merged_df = table.read()
    actual_rows = values(
        merged_df.orderBy("weather_id"),
        "least(weather_id, 10)",
        "temperature",
        "weather_main",
        "humidity",
    )
    assert actual_rows == [
        (5, None, "Snow", 60),
        (7, -1.0, "Clear", None),
        (9, None, "Snow", 60),
        (10, 10.0, "Clear", 60),
    ]
    assert table.read(["2024-10"]).inputFiles() == october_files
    weather_loads.upsert_observations(incoming_df, table)
    assert_same_rows(table.read(), merged_df)


def test_ids_are_not_reused_after_in_place_compaction(spark, table):
    assert sorted(
        values(weather_loads.compact_observations(table.read(), table), "copies")
    ) == [1, 2]
    assert values(
        weather_loads.compact_observations(table.read(), table), "copies"
    ) == [1, 1]
    weather_loads.append_observations(
        observations(spark, [make_snapshot("2025-03-01")]), table
    )
    assert sorted(values(table.read(), "weather_id")) == [5, 7, 10]


def test_repair_is_idempotent(spark, table):
    weather_loads.load_days(
        make_snapshots_df(spark, [make_snapshot("2025-02-02 10:00")]), table
    )
    changes_df = weather_loads.repair_observations(table.read(), table)
    assert values(changes_df, "old_day_of_week", "day_of_week") == [(0, 1)]
    assert weather_loads.repair_observations(table.read(), table).isEmpty()
    assert table.read().count() == 4
