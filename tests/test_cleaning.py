"""Tests for trip cleaning and snapshot flattening against hand-computed expected values."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from rainfare import schemas
from rainfare.operators.cleaning import clean_trips, conform_raw_trips, rejected_trips
from rainfare.operators.observations import (
    DAILY_RULES,
    HOURLY_RULES,
    filter_by_poll_time,
    to_observations,
)
from tests.building import (
    make_cleaned_trips_df,
    parse_naive_datetime,
    parse_utc_datetime,
    make_raw_trips_df,
    make_snapshot,
    make_snapshots_df,
    make_trip,
    values,
)


def test_derives_columns_for_valid_trip(spark):
    cleaned_df = clean_trips(
        make_raw_trips_df(spark, [make_trip()]), parse_naive_datetime("2026-03-01")
    )
    assert cleaned_df.columns == [*schemas.FACT_TRIPS.names, "source_month"]
    assert values(cleaned_df, *schemas.FACT_TRIPS.names[-7:]) == [
        (15.5, "0-2km", "Credit card", 20.0, 8, 2, parse_utc_datetime("2026-03-01"))
    ]


@pytest.mark.parametrize(
    ("column", "changed", "expected"),
    [
        (
            "distance_bucket",
            "trip_distance",
            {2.0: "0-2km", 2.01: "2-5km", 5.0: "2-5km", 5.01: ">5km"},
        ),
        (
            "payment_label",
            "payment_type",
            {2: "Cash", 6: "Voided trip", 0: None, 7: None, None: None},
        ),
        ("tip_percentage", "tip_amount", {15.0: 150.0, -1.0: -10.0, None: None}),
        ("tip_percentage", "fare_amount", {6.0: 33.33333206176758}),
        ("pickup_day_of_week", "at", {"2025-01-05 00:00": 1, "2025-01-11 23:59": 7}),
    ],
)
def test_derived_columns_handle_edge_cases(spark, column, changed, expected):
    cleaned_df = make_cleaned_trips_df(
        spark, [make_trip(**{changed: value}) for value in expected]
    )
    assert values(cleaned_df, column) == list(expected.values())


def test_duration_uses_wall_clock_times_truncated_to_seconds(spark):
    trips = [
        make_trip("2025-01-06 08:00:00.9", 0.2),
        make_trip("2025-03-09 01:50", 4_800),
        make_trip("1969-12-31 23:59:59.5", 1),
    ]
    assert values(make_cleaned_trips_df(spark, trips), "trip_duration_minutes") == [
        1 / 60,
        80.0,
        1 / 60,
    ]


def test_rejection_reason_is_first_failed_rule(spark):
    cases = [
        (
            "missing_pickup",
            make_trip(tpep_pickup_datetime=None, tpep_dropoff_datetime=None),
        ),
        ("missing_dropoff", make_trip(tpep_dropoff_datetime=None, fare_amount=0.0)),
        ("bad_fare", make_trip(fare_amount=None, trip_distance=0.0)),
        ("bad_distance", make_trip(seconds=0, trip_distance=-1.0)),
        ("too_short", make_trip(seconds=0.9)),
        ("too_long", make_trip(seconds=18_000)),
    ]
    raw_df = make_raw_trips_df(
        spark,
        [trip for _, trip in cases] + [make_trip(seconds=1), make_trip(seconds=17_999)],
    )
    assert values(rejected_trips(raw_df), "reason") == [reason for reason, _ in cases]
    assert clean_trips(raw_df).count() == 2


def test_missing_fee_column_defaults_to_zero_but_null_fee_is_preserved(spark):
    current_df = make_raw_trips_df(spark, [make_trip(cbd_congestion_fee=None)])
    legacy_df = current_df.drop("cbd_congestion_fee").withColumn(
        "payment_type", lit(2**40)
    )
    legacy_df = legacy_df.select(
        *(col(name).alias(name.upper()) for name in reversed(legacy_df.columns)),
        lit(1).alias("x"),
    )
    cleaned_df = clean_trips(conform_raw_trips(legacy_df, current_df))
    assert values(cleaned_df, "cbd_congestion_fee", "payment_type") == [
        (0.0, None),
        (None, 1),
    ]


def test_preserves_wall_clock_times_stored_as_utc(spark):
    raw_df = make_raw_trips_df(spark, [make_trip()]).withColumn(
        "tpep_pickup_datetime", lit(parse_utc_datetime("2025-01-06 08:00"))
    )
    assert values(clean_trips(raw_df), "tpep_pickup_datetime") == [
        parse_naive_datetime("2025-01-06 08:00")
    ]


def test_missing_required_column_raises(spark):
    with pytest.raises(ValueError, match="fare_amount"):
        clean_trips(make_raw_trips_df(spark, [make_trip()]).drop("fare_amount"))


def test_daily_and_hourly_rules_categorize_weather_differently(spark):
    conditions = ["Clear", "Drizzle", "Snow", "RAIN", "Clouds", " Rain", None]
    snapshots_df = make_snapshots_df(
        spark,
        [make_snapshot(condition=name) for name in conditions]
        + [make_snapshot(weather=[])],
    )
    daily, hourly = (
        values(to_observations(snapshots_df, rules), "weather_category")
        for rules in (DAILY_RULES, HOURLY_RULES)
    )
    assert daily == [
        "Clear",
        "Rainy",
        "Stormy",
        "Rainy",
        "Other",
        "Other",
        "Other",
        "Other",
    ]
    assert hourly == [
        "Clear",
        "Rainy",
        "Stormy",
        "Clear",
        "Clear",
        "Clear",
        "Clear",
        "Clear",
    ]


def test_daily_and_hourly_rules_timestamp_and_filter_snapshots_differently(spark):
    saturday = "2026-05-09 17:10:01.153818"
    snapshots_df = make_snapshots_df(
        spark,
        [
            make_snapshot(saturday, temp=17.91),
            make_snapshot(saturday, _ingested_at="n/a"),
            make_snapshot(saturday, temp=None),
        ],
    )
    columns = "recorded_at", "day_of_week", "temperature", "ingested_at"
    polled_at = parse_utc_datetime(saturday)
    observed_at = parse_utc_datetime("2026-05-09 17:03:21")
    loaded_at = parse_utc_datetime("2026-06-01")
    assert values(to_observations(snapshots_df), "day_of_week") == [7, 7, 7]
    assert values(to_observations(snapshots_df, DAILY_RULES), *columns) == [
        (polled_at, 6, 17.91, polled_at),
        (observed_at, 6, 10.0, observed_at),
        (polled_at, 6, None, polled_at),
    ]
    assert values(to_observations(snapshots_df, HOURLY_RULES, loaded_at), *columns) == [
        (polled_at, 7, float(np.float32(17.91)), loaded_at),
        (None, None, 10.0, loaded_at),
    ]


def test_missing_timestamp_column_is_treated_as_null(spark):
    snapshots_df = make_snapshots_df(spark, [make_snapshot("2025-01-06 08:10")]).drop(
        "_ingested_at", "ingested_at", "wind"
    )
    assert values(to_observations(snapshots_df), "recorded_at", "wind_speed") == [
        (parse_utc_datetime("2025-01-06 08:03:20"), None)
    ]


def test_poll_time_filter_selects_snapshots_by_file_name(spark):
    poll_times = [
        "2025-01-05 23:59:59",
        "2025-01-06 00:00",
        "2025-01-06 10:59:59",
        "2025-01-06 23:00",
        "2025-01-07",
    ]
    snapshots_df = make_snapshots_df(
        spark,
        [
            make_snapshot(ts, temp=float(i), _ingested_at=None)
            for i, ts in enumerate(poll_times)
        ],
    )
    day = date(2025, 1, 6)
    hour = parse_naive_datetime("2025-01-06 10:00")
    assert values(filter_by_poll_time(snapshots_df, day, day), "main.temp") == [1, 2, 3]
    assert values(filter_by_poll_time(snapshots_df, hour, hour), "main.temp") == [2]
    assert values(filter_by_poll_time(snapshots_df, None, hour), "main.temp") == [
        0,
        1,
        2,
    ]
