"""End-to-end CLI tests, from published source files to saved reports."""

import pyarrow.parquet as pq
import pytest

from rainfare import schemas
from rainfare.cli import main
from rainfare.sources.table import Table
from tests.awkward_tables import write_tables
from tests.building import (
    add_parquet_file,
    make_arrow_table,
    response,
    make_stored_observation,
    make_trip,
    values,
)


@pytest.fixture
def rainfare(spark, tmp_path, monkeypatch, capsys):
    """Provide a CLI runner that uses the test session, expands `@` to `tmp_path` and returns (exit code, output)."""
    monkeypatch.setattr("rainfare.cli.parser.build_session", lambda *_: spark)

    def run_cli(command: str, *extra_args: str) -> tuple[int, str]:
        exit_code = main(
            [
                *(arg.replace("@", f"{tmp_path}/") for arg in command.split()),
                *extra_args,
            ]
        )
        return exit_code, "".join(capsys.readouterr())

    return run_cli


@pytest.fixture
def landed(rainfare, tmp_path):
    pq.write_table(
        make_arrow_table(
            [make_trip(), make_trip(), make_trip(seconds=0)], schemas.RAW_TRIPS
        ),
        tmp_path / "cabs_2025-01.parquet",
    )
    add_parquet_file(
        tmp_path / "log",
        [response(), response("2025-01-06 09:00")],
        schemas.WEATHER_RESPONSES,
    )
    exit_code, output = rainfare(
        "land-trips --published @ --name-pattern cabs_{month}.parquet --landing @trips"
        " --first-month 2025-01 --last-month 2025-02"
    )
    assert exit_code == 1 and "success: 1, skipped: 0, failed: 1" in output
    assert rainfare("land-weather --responses @log --landing @weather")[0] == 0


def test_report_includes_collected_weather_after_summary_refresh(
    rainfare, landed, folder
):
    for command in [
        "load-in-place --landing @ --folder-pattern trips/trips/{year}/{month} --months 2025-01",
        "collect --responses @log --checkpoint @progress --cycles 1",
        "build-marts",
        "refresh-summary",
        "report --output @reports",
    ]:
        assert rainfare(f"{command} --warehouse @warehouse")[0] == 0
    assert values(
        Table(folder / "reports/tips_by_weather").read(), "weather_category", "nb_trips"
    ) == [("Rainy", 2)]


def test_truncated_output_shows_total_row_count(rainfare):
    assert (
        "100 of 250 rows"
        in rainfare(
            "sql --warehouse @warehouse --statement", "SELECT * FROM range(250)"
        )[1]
    )


def test_streaming_commands_load_from_landing_areas(rainfare, landed, warehouse):
    for index, command in enumerate(
        [
            "stream-trips --trip-table facts --landing @trips",
            "stream-weather --weather-table observations --landing @weather --layout bundles",
            "stream-trips --trip-table summary --landing @trips",
            "stream-trips --trip-table windows --landing @trips",
            "stream-trips --trip-table surges --landing @trips",
            "stream-hours --landing @trips --weather-landing @weather --layout bundles",
            "collect --responses @log --cycles 1",
        ]
    ):
        assert (
            rainfare(f"{command} --warehouse @warehouse --checkpoint @progress{index}")[
                0
            ]
            == 0
        )
    assert values(
        warehouse.summary.read(), "pickup_hour", "weather_category", "total_trips"
    ) == [(8, "Rainy", 2)]
    assert values(warehouse.table("mart.trip_weather_hours").read(), "nb_trips") == [2]
    assert warehouse.table("raw.collected_weather").read().count() == 2


def test_maintenance_commands_preserve_expected_rows(rainfare, tmp_path, warehouse):
    stored_weather = [
        make_stored_observation(1, day_of_week=1),
        make_stored_observation(2, day_of_week=1),
    ]
    write_tables(
        tmp_path,
        {
            "taxi_trips": [make_trip()],
            "stored_weather": stored_weather,
            "weather_responses": [response()],
        },
    )
    for command in [
        "rebuild --tables @",
        "load-checked --tables @",
        "import-weather --stored @stored_weather.parquet",
        "compact-weather",
        "repair-weather",
        "weather-run --responses @weather_responses.parquet --landing @weather",
        "merge-files --table raw.dim_weather",
        "refresh-summary",
    ]:
        assert rainfare(f"{command} --warehouse @warehouse")[0] == 0
    assert sorted(values(warehouse.weather.read(), "weather_main", "day_of_week")) == [
        ("Clear", 2),
        ("Rain", 2),
    ]
    assert values(warehouse.summary.read(), "weather_category", "total_trips") == [
        ("Rainy", 1)
    ]

    unused_folders = rainfare("unused-folders --idle-days 0 --warehouse @warehouse")[
        1
    ].split()
    active_files = [
        file
        for name in warehouse.table_names()
        for file in warehouse.table(name).read().inputFiles()
    ]
    assert unused_folders and not any(
        folder in file for folder in unused_folders for file in active_files
    )


def test_queries_are_listed_and_run_by_name(rainfare, data_dir):
    assert "trips_by_hour" in rainfare("list-queries")[1]
    assert (
        "is_peak"
        in rainfare("run --query trips_by_hour --tables", str(data_dir / "sf0.001"))[1]
    )
    assert rainfare("run --query no_such_query --tables @")[0] == 1


def test_rejects_out_of_range_hour(rainfare):
    with pytest.raises(SystemExit):
        rainfare("scan-weather --landing @ --day 2025-01-06 --hour 24")
