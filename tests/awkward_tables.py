"""A full set of input tables covering the rules' edge cases. All rows are synthetic."""

import json
import random
from datetime import timedelta
from pathlib import Path

from pyspark.sql.types import StructField, StructType

from rainfare import schemas
from rainfare.sources.inputs import INPUT_SCHEMAS
from tests.building import (
    add_parquet_file,
    body,
    parse_naive_datetime,
    parse_utc_datetime,
    response,
    make_snapshot,
    make_stored_observation,
    make_trip,
)

_LEGACY_INTEGER_COLUMNS = ("passenger_count", "ratecodeid", "payment_type")

LEGACY_TRIPS = StructType(
    [
        (
            StructField(field.name, schemas.BIGINT)
            if field.name in _LEGACY_INTEGER_COLUMNS
            else field
        )
        for field in schemas.RAW_TRIPS
        if field.name != "cbd_congestion_fee"
    ]
)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> Path:
    """Write each input table as two Parquet files. Tables missing from `tables` are written empty."""
    for name, schema in {**INPUT_SCHEMAS, "legacy_trips": LEGACY_TRIPS}.items():
        rows = tables.get(name, [])
        for file_rows in (rows[::2], rows[1::2]):
            add_parquet_file(output_dir / f"{name}.parquet", file_rows, schema)
    return output_dir


def make_edge_case_tables() -> dict[str, list[dict]]:
    trips = _trips()
    march_trips = [row for row in trips if row["source_month"] == "2025-03"]
    legacy_fields = {"passenger_count": 2, "ratecodeid": 1}
    landed_paths = [
        "trips/2025/01/tripdata_2025-01.parquet",
        "trips/2025/02/tripdata_2025-02.parquet ",
    ]
    return {
        "taxi_trips": trips,
        "reissued_trips": [
            *march_trips[3:],
            march_trips[-1],
            make_trip("2025-03-30 10:00"),
            make_trip("2025-02-02 10:00", 0),
        ],
        "legacy_trips": [
            make_trip("2024-12-31 23:55", **legacy_fields),
            make_trip("2024-11-01 01:00", payment_type=2**40, **legacy_fields),
        ],
        "landed_files": [
            {
                "object_path": p,
                "size_bytes": 0,
                "landed_at": parse_utc_datetime("2025-03-01"),
            }
            for p in landed_paths
        ],
        "weather_snapshots": _make_snapshots(),
        "weather_responses": _make_responses(),
        "stored_weather": _make_stored_weather(),
    }


def _trips() -> list[dict]:
    rng = random.Random(7)
    rows = []
    for month in ("2025-01", "2025-02", "2025-03", "2025-05", "2025-12", "2026-01"):
        for _ in range(70):
            fare = rng.choice([8.0, 20.0, 33.3])
            tip = fare * rng.choice([0, 0.125, 0.25, 0.3])
            rows.append(
                make_trip(
                    parse_naive_datetime(f"{month}-05")
                    + timedelta(minutes=rng.randrange(0, 3 * 1440, 30)),
                    rng.choice([60, 300, 301, 900, 1800, 3600]),
                    (
                        rng.choice([1, 1, 2, 3, None]),
                        rng.choice([1, 2, 2, 3, -4, None]),
                    ),
                    trip_distance=rng.choice([0.5, 2.0, 2.01, 5.0, 5.01, 25.0]),
                    payment_type=rng.choice([1, 1, 2, 6, 0, 7, None]),
                    fare_amount=fare,
                    tip_amount=round(tip, 2),
                    total_amount=round(
                        fare + round(tip, 2) + rng.choice([0, 0, 1, -1]), 2
                    ),
                )
            )
    nullable_columns = [
        name for name in schemas.RAW_TRIPS.names if name != "source_month"
    ]
    return [
        *rows,
        *[make_trip()] * 200,
        make_trip(source_month="2025-02"),
        *[make_trip(fare_amount=-10.0, total_amount=-12.0)] * 2,
        make_trip(route=(9, 9), fare_amount=-3.0),
        *(make_trip(**{name: None}) for name in nullable_columns for _ in range(2)),
        make_trip(**dict.fromkeys(nullable_columns)),
        *(
            make_trip(seconds=seconds)
            for seconds in (-60, 0, 0.9, 1, 59, 3_601, 17_999, 18_000)
        ),
        *(make_trip(tip_amount=tip) for tip in (-1.0, 10.0, 15.0)),
        make_trip(trip_distance=0.0),
        make_trip(trip_distance=9_000.0, fare_amount=1e9, total_amount=1e9),
        *(
            make_trip(store_and_fwd_flag=flag)
            for flag in ("", "N  ", " N", "𝔸", "Yes", "x" * 40_000)
        ),
        make_trip("2025-01-06 08:00:00.900", 0.2),
        make_trip("2025-01-31 23:50", 600),
        make_trip("2025-01-20 23:50", 601),
        make_trip("2025-03-09 01:50", 4_800),
        make_trip("2025-03-09 02:30"),
        make_trip("2025-11-02 01:30"),
        make_trip("2008-12-31 23:59:59.5", source_month="2025-01"),
        make_trip("2031-07-04 12:00", route=(999, 0), source_month="2025-03"),
        make_trip("2025-04-10 10:00", fare_amount=0.0),
        *(
            make_trip(pickup, 4_000, source_month="2025-06")
            for pickup in ("1582-10-10", "1969-12-31 23:50", "9999-12-31 20:00")
        ),
        *(
            make_trip(source_month=month, total_amount=40.0)
            for month in ("1999-12", "2000-01")
            for _ in range(12)
        ),
        *(
            make_trip(fare_amount=fare, total_amount=fare, extra=-fare)
            for fare in (0.125, -0.125, 0.004, 10.375)
        ),
        *[make_trip("2026-01-27 09:10", route=(2**31 - 1, -(2**31)), total_amount=None)]
        * 11,
    ]


def _make_snapshots() -> list[dict]:
    rng = random.Random(11)
    conditions = [
        "Clear",
        "CLEAR",
        "Clouds",
        "Rain",
        "rain",
        "Drizzle",
        "Snow",
        "Thunderstorm",
        " Rain",
        "Éclair",
    ]
    poll_times = [
        parse_naive_datetime("2025-01-05") + timedelta(minutes=minute)
        for minute in rng.sample(range(0, 4320, 20), 90)
    ]
    rows = [
        make_snapshot(
            polled_at,
            rng.choice(conditions),
            rng.choice([None, -3.25, 17.91]),
            city,
            rng.random(),
        )
        for polled_at in poll_times
        for city in rng.sample(["Alder", "ALDER", "Côte d'Øy"], 2)
    ]
    timestamps = [
        None,
        "",
        "n/a",
        "2025-05-06",
        "2025-05-06 10:00:00",
        "2025-05-06T10:00:00.1234567Z",
        "2025-02-30T10:00:00Z",
        "2025-05-06T24:00:00Z",
        "2025-05-06T10:00:00Z\n",
        "2025-03-09T02:30:00",
        "2025-05-06T23:30:00.5-05:00",
        "2025-05-06T01:00:00+05:30",
        "1969-12-31T23:59:59.5Z",
    ]
    edge_cases = [
        *({"_ingested_at": timestamp} for timestamp in timestamps),
        {"_ingested_at": None, "ingested_at": "2025-05-07T00:00:00Z"},
        *(
            {"_ingested_at": None, "dt": dt}
            for dt in (None, -1, 0, 253_402_300_800, 2**62)
        ),
        *(
            {"weather": conditions}
            for conditions in (None, [], [None, {"main": "Rain"}])
        ),
        {"weather": [{"main": "R" * 51, "description": "é" * 100 + "   "}]},
        {"weather": [{"main": "Rain", "description": "é" * 101}]},
        {"main": None, "wind": None},
        {"main": {"temp": 1.1, "humidity": 2**40}},
        {"timezone": None},
        {"_city": None},
    ]
    start = parse_naive_datetime("2025-05-06 09:40")
    rows += [
        make_snapshot(start + timedelta(minutes=n), city="a+b c%20") | overrides
        for n, overrides in enumerate(edge_cases)
    ]
    rows += [
        make_snapshot("2025-05-06 10:30", city=name)
        for name in ("_hidden", ".dot", "a[1]", "b{x,y}", "日本")
    ]
    spell_boundaries = [
        "2025-01-31 21:00",
        "2025-01-31 22:59:59.999999",
        "2025-02-01 00:59",
        "2025-02-01 02:59",
    ]
    return (
        rows
        + [
            make_snapshot(polled_at, "Rain", city="Birch")
            for polled_at in spell_boundaries
        ]
        + [rows[0]] * 100
    )


def _make_responses() -> list[dict]:
    payloads = [
        body(),
        "{}",
        json.dumps(json.loads(body()), indent=2),
        body("7.25"),
        body("--"),
        body(None, None),
        body(main={"temp": 4, "humidity": 42.75}),
        body(main=5, wind=[1]),
        body(weather={"main": "Snow"}, dt="17"),
        body(weather=[None, {"main": "Snow"}], dt=1.5),
        body(weather=[{"main": "SNOW"}, 5]),
        body(
            _city="stale",
            _ingested_at="2020-01-01T00:00:00Z",
            note='say "1", {2}\\',
            rain={"1h": 0.5, "on": True},
        ),
        '{"extra": 1, "extra": {"a": "x", "a": null}, "extra.a": null}',
        None,
        "",
        "null",
        '"warming up"',
        f"[{body()}]",
        body()[:-1],
        body() + " x",
        body() + body(),
        "{'main': {}}",
        "<html></html>",
    ]
    rows = [
        response(f"2025-11-02 {hour:02d}:30:00.25", payload)
        for hour, payload in enumerate(payloads)
    ]
    return [
        *rows,
        *[rows[0]] * 15,
        response("2025-12-01 00:00", None, status=None),
        response("2025-12-01 00:00", body(1), attempt=2),
        response("2025-12-01 00:00", body(2), attempt=3, status=399),
        response("2025-12-01 01:00", status=400),
        response("2025-12-01 00:00", body(50), city=" ALDER ", units="imperial"),
        response("2025-12-01 00:00", body(280), city='CÔTE "Ø"', units="standard"),
        response("2025-12-02 00:00", units="Metric"),
        response(
            "2025-12-03 00:00",
            '\r\n{"main"\t:\r{"temp": 1e-7, "humidity": -3.9}, "": {"": ""}}\n',
            city="",
        ),
    ]


def _make_stored_weather() -> list[dict]:
    return [
        make_stored_observation(3),
        make_stored_observation(9, ingested_at=parse_utc_datetime("2025-02-01")),
        make_stored_observation(10, None),
        make_stored_observation(12, None),
        make_stored_observation(20, "2025-01-31 21:00"),
        make_stored_observation(21, "2025-01-31 21:00", temperature=None),
        make_stored_observation(30, "2024-10-06 03:00", day_of_week=0),
        make_stored_observation(31, "2024-11-03 05:30", weather_main="Clouds"),
        make_stored_observation(
            40, None, pickup_hour=4, weather_main=None, weather_category=None
        ),
    ]
