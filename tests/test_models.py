"""Tests for model accuracy on held-out trips, data leakage and recovery of synthetic patterns."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from rainfare import schemas
from rainfare.frames import create_local_df
from rainfare.functions.times import day_range
from rainfare.functions.trips import PICKUP
from rainfare.models import demand, tariff, zone_clusters
from rainfare.plans import common
from rainfare.plans.predictions import queries
from rainfare.plans.streams.queries import stream_demand_surge_alerts
from rainfare.schemas import BIGINT, INT, TIMESTAMP_NTZ, build_schema
from rainfare.sources.inputs import stream_input
from rainfare.sources.table import Table
from rainfare.streaming.sinks import StreamRun
from rainfare.streaming.surges import watch_for_surges
from tests.awkward_tables import write_tables
from tests.building import (
    add_parquet_file,
    make_cleaned_trips_df,
    parse_naive_datetime,
    observations,
    make_snapshot,
    make_trip,
    values,
)
from tests.comparing import assert_same_rows
from tests.failing import named, inject_failure


@pytest.fixture(scope="module")
def tables_dir(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def trips(spark, tables_dir) -> pd.DataFrame:
    columns = [
        PICKUP,
        "pickup_hour",
        "pu_location_id",
        "trip_distance",
        "trip_duration_minutes",
    ]
    return to_pandas(common.valid_trips(spark, tables_dir).select(columns))


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def make_metered_trips(count: int) -> list[dict]:
    """Generate synthetic trips with a base fare of 3, plus 2 per mile and 0.5 per minute."""
    rng, rows = random.Random(6), []
    for _ in range(count):
        miles = rng.uniform(1, 20)
        seconds = int(miles * rng.uniform(120, 170))
        fare = 3 + 2 * miles + 0.5 * seconds / 60
        tip = fare * rng.choice([0, 0.15, 0.25])
        amounts = {"fare_amount": fare, "tip_amount": tip, "total_amount": fare + tip}
        rows.append(make_trip(seconds=seconds, trip_distance=miles, **amounts))
    return rows


def test_recovers_tariff_only_when_fit_has_unique_solution(spark):
    collinear_trips = [
        make_trip("2025-02-01", 300 * n, trip_distance=0.7 * n, fare_amount=5.0 + n * n)
        for n in range(1, 9)
    ]
    constant_distance_trips = [
        make_trip("2025-03-01", 300 * n, trip_distance=0.7) for n in range(1, 9)
    ]
    two_trips = [
        make_trip("2025-04-01"),
        make_trip("2025-04-01", 400, trip_distance=3.0),
    ]
    rows = (
        make_metered_trips(50)
        + [make_trip(ratecodeid=2.0, fare_amount=70.0)]
        + collinear_trips
        + constant_distance_trips
        + two_trips
    )
    fits = sorted(values(tariff.monthly_tariffs(make_cleaned_trips_df(spark, rows))))
    assert fits[0][1:] == pytest.approx((50, 3, 2, 0.5, 0), abs=1e-5)
    assert [fit[1:] for fit in fits[1:]] == [
        (count, None, None, None, None) for count in (8, 8, 2)
    ]


def test_duration_model_beats_median_baseline(spark, tables_dir, trips):
    eligible_trips = trips[
        trips["trip_duration_minutes"].between(1, 60)
        & trips["trip_distance"].between(0.5, 25)
    ]
    is_training = eligible_trips[PICKUP] < queries.TRAINING_CUTOFF
    scored = to_pandas(queries.trip_duration_model(spark, tables_dir))
    model_mae = (scored["actual_minutes"] - scored["predicted_minutes"]).abs().mean()
    baseline_mae = (
        (
            scored["actual_minutes"]
            - eligible_trips["trip_duration_minutes"][is_training].median()
        )
        .abs()
        .mean()
    )
    assert len(scored) == (~is_training).sum()
    assert scored["predicted_minutes"].between(1, 60).all()
    assert model_mae < 0.45 * baseline_mae


def test_generous_tip_model_meets_auc_threshold_and_is_calibrated(spark, tables_dir):
    scored = to_pandas(queries.generous_tip_model(spark, tables_dir))
    num_positive = scored["generous"].sum()
    num_negative = (~scored["generous"]).sum()
    u_statistic = (
        scored["probability"].rank()[scored["generous"]].sum()
        - num_positive * (num_positive + 1) / 2
    )
    assert u_statistic / (num_positive * num_negative) > 0.75
    quintile_means = scored.groupby(pd.qcut(scored["probability"], 5), observed=True)[
        ["generous", "probability"]
    ].mean()
    assert np.allclose(
        quintile_means["generous"], quintile_means["probability"], atol=0.05
    )


@pytest.mark.parametrize(
    ("query", "prediction", "outcome"),
    [
        (
            queries.trip_duration_model,
            "predicted_minutes",
            {"seconds": 3_000, "fare_amount": 90.0},
        ),
        (
            queries.generous_tip_model,
            "probability",
            {"tip_amount": 0.0, "total_amount": 10.0},
        ),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, tmp_path, query, prediction, outcome
):
    def get_predictions(name, **overrides):
        holdout_trips = [
            make_trip("2025-11-01 00:00", route=route, **overrides)
            for route in [(1, 2), (None, 77)] * 10
        ]
        input_dir = write_tables(
            tmp_path / name, {"taxi_trips": make_metered_trips(40) + holdout_trips}
        )
        return sorted(values(query(spark, str(input_dir)), prediction))

    assert get_predictions("changed", **outcome) == pytest.approx(
        get_predictions("plain")
    )


def test_forecast_beats_zone_mean_baseline(spark, tables_dir, trips):
    history = trips[trips[PICKUP].between("2025-01-01", "2026-01-25", inclusive="left")]
    mean_rate = history.groupby("pu_location_id").size() / 9_336
    forecast = to_pandas(queries.zone_demand_forecast(spark, tables_dir))
    forecast["mean_rate"] = forecast["pu_location_id"].map(mean_rate)
    assert len(forecast) == 168 * len(mean_rate)
    assert (forecast["forecast_trips"] >= 0).all()
    for rows, max_error_ratio in (
        (forecast, 0.9),
        (forecast.groupby("hour_start").sum(), 0.5),
    ):
        squared_errors = (
            rows[["forecast_trips", "mean_rate"]].sub(rows["actual_trips"], axis=0) ** 2
        ).sum()
        assert (
            squared_errors["forecast_trips"]
            < max_error_ratio * squared_errors["mean_rate"]
        )


def test_forecast_repeats_weekly_pattern_and_ignores_holdout_week(spark):
    monday_trips = [
        make_trip(parse_naive_datetime("2025-01-06 08:15") + timedelta(weeks=week))
        for week in range(4)
    ] * 3
    holdout_trips = [make_trip("2025-02-04 09:00")] * 50 + [
        make_trip("2025-02-04 09:00", route=(7, 7))
    ]
    forecast_df = demand.forecast_week(
        make_cleaned_trips_df(spark, monday_trips + holdout_trips),
        date(2025, 1, 5),
        date(2025, 2, 1),
    )
    assert (
        forecast_df.where("forecast_trips >= 0").count() == forecast_df.count() == 168
    )
    assert sorted(values(forecast_df.where("actual_trips + forecast_trips > 0"))) == [
        (1, parse_naive_datetime("2025-02-03 08:00"), 0, pytest.approx(3)),
        (1, parse_naive_datetime("2025-02-04 09:00"), 50, 0),
    ]


def test_zone_clusters_converge_and_explain_profile_variance(spark, tables_dir, trips):
    counts = pd.crosstab(trips["pu_location_id"], trips["pickup_hour"])
    counts = counts[counts.sum(axis=1) >= 30]
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    zones = to_pandas(
        queries.zone_profile_clusters(spark, tables_dir).orderBy("pu_location_id")
    )
    assert zones["pu_location_id"].tolist() == counts.index.tolist()
    assert zones["peak_hour"].tolist() == counts.idxmax(axis=1).tolist()
    centroids = np.array(
        [profiles[zones["cluster_id"] == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.allclose(zones["centre_distance"], distances.min(axis=1))
    assert (zones["centre_distance"] ** 2).sum() < 0.75 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("rhythms", [1, 3, 4])
def test_cluster_count_matches_distinct_hourly_profiles(spark, rhythms):
    rows = [
        make_trip(f"2025-01-06 {min(zone, rhythms):02d}:00", route=(zone, 1))
        for zone in range(1, 20)
    ]
    clusters_df = zone_clusters.cluster_zones(
        make_cleaned_trips_df(spark, rows), min_trips=1
    )
    assert set(values(clusters_df, "cluster_id", "centre_distance")) == {
        (cluster_id, 0) for cluster_id in range(rhythms)
    }


def test_injected_anomalies_are_flagged_with_expected_signal(spark, tmp_path):
    normal_trips = make_metered_trips(1_500)
    flat_fare_trips = [
        row | {"ratecodeid": 2.0, "fare_amount": 60.0, "total_amount": 60.0}
        for row in normal_trips
    ]
    normal_trips += [row for row in flat_fare_trips if row["trip_distance"] > 12][:100]
    valid_fields = {
        "seconds": 720,
        "trip_distance": 5.0,
        "fare_amount": 19.0,
        "tip_amount": 0.0,
        "total_amount": 19.0,
    }
    anomaly_cases = [
        ("fare", {"fare_amount": 32.0, "total_amount": 32.0}),
        ("pace", {"seconds": 17_000, "fare_amount": 154.7, "total_amount": 154.7}),
        ("pace", {"seconds": 17_000}),
        ("pace", {"trip_distance": 5_000.0}),
        ("tip", {"tip_amount": 100.0, "total_amount": 119.0}),
        ("tip", {"tip_amount": -2.0, "total_amount": 17.0}),
        ("total", {"total_amount": 27.0}),
        ("total", {"total_amount": 27.0, "congestion_surcharge": None}),
    ]
    anomalous_trips = [
        make_trip(**valid_fields | overrides, vendorid=100 + index)
        for index, (_, overrides) in enumerate(anomaly_cases)
    ]
    incomplete_trip = make_trip(
        **valid_fields | {"tip_amount": None, "total_amount": None},
        ratecodeid=None,
        route=(None, None),
    )
    airport_trip = make_trip(
        **valid_fields | {"total_amount": 25.75}, airport_fee=6.75, vendorid=7
    )
    input_dir = write_tables(
        tmp_path,
        {
            "taxi_trips": [
                *normal_trips,
                *anomalous_trips,
                incomplete_trip,
                airport_trip,
            ]
        },
    )
    scored_df = queries.trip_anomaly_scores(spark, str(input_dir))
    assert (
        scored_df.where("anomaly_score >= 0").count()
        == len(normal_trips) + len(anomalous_trips) + 2
    )
    assert values(scored_df.where("vendor_id = 7"), "total_score") == [0]
    assert sorted(
        values(scored_df.where("is_anomaly"), "vendor_id - 100", "main_signal")
    ) == [(index, signal) for index, (signal, _) in enumerate(anomaly_cases)]


def test_demand_outlier_capping_is_scale_invariant(spark):
    """Monday demand varies by 10% around its baseline, with one spike at three times the baseline."""
    days = day_range(date(2025, 1, 6), date(2025, 3, 9))
    multipliers = [0.9, 1.1] * 4 + [3.0]
    rows = [
        (
            baseline,
            parse_naive_datetime("2025-01-06 08:00") + timedelta(weeks=week),
            8,
            round(baseline * multiplier),
        )
        for baseline in (1_000, 1_000_000)
        for week, multiplier in enumerate(multipliers)
    ]
    schema = build_schema(
        pu_location_id=INT, hour_start=TIMESTAMP_NTZ, hour_of_week=INT, nb_trips=BIGINT
    )
    capped_df = demand.cap_demand_outliers(
        create_local_df(spark, rows, schema), {"spring": days}, one_off_deviations=5
    )
    capped_multipliers = values(
        capped_df.orderBy("pu_location_id", "hour_start"), "nb_trips / pu_location_id"
    )
    assert capped_multipliers == pytest.approx([*multipliers[:-1], 1.5] * 2)


def test_surge_baseline_uses_prior_months_and_weather(spark, tmp_path, warehouse):
    """Historical mornings have 10 trips, or 40 in rain. In March, one rainy and one dry morning each have 40."""
    mornings = [
        parse_naive_datetime("2025-01-01 08:00") + timedelta(days=day)
        for day in range(61)
    ]
    weather = [
        make_snapshot(timestamp, "Rain" if day % 5 == 0 else "Clear", timezone=0)
        for day, timestamp in enumerate(mornings)
    ]
    history = [
        make_trip(timestamp)
        for day, timestamp in enumerate(mornings[:59])
        for _ in range(40 if day % 5 == 0 else 10)
    ]
    input_dir = str(
        write_tables(tmp_path, {"taxi_trips": history, "weather_snapshots": weather})
    )
    demand_table = warehouse.table("mart.zone_hourly_demand")
    alerts_table = warehouse.table("mart.surge_alerts")
    dry_morning, rainy_morning = mornings[59:]

    def process_batch(rows):
        add_parquet_file(tmp_path / "taxi_trips.parquet", rows, schemas.RAW_TRIPS)
        inputs = stream_input(spark, input_dir, "taxi_trips"), observations(
            spark, weather
        )
        watch_for_surges(
            *inputs, demand_table, alerts_table, StreamRun(tmp_path / "progress")
        ).awaitTermination()
        return alerts_table.read().drop("month")

    assert process_batch(
        [make_trip(dry_morning), make_trip(rainy_morning)] * 15
    ).isEmpty()
    with inject_failure(Table, "commit", named("surge_alerts")), pytest.raises(
        StreamingQueryException
    ):
        process_batch([make_trip(dry_morning), make_trip(rainy_morning)] * 20)
    alerts_df = process_batch([make_trip(dry_morning), make_trip(rainy_morning)] * 5)
    actual = values(
        alerts_df, "hour_start", "weather_category", "nb_trips", "expected_trips"
    )
    assert actual == [(dry_morning, "Clear", 40, pytest.approx(10, rel=0.25))]

    future_surge_trips = [
        make_trip(dry_morning + timedelta(weeks=week)) for week in range(1, 9)
    ] * 40
    add_parquet_file(
        tmp_path / "taxi_trips.parquet", future_surge_trips, schemas.RAW_TRIPS
    )
    assert_same_rows(
        stream_demand_surge_alerts(spark, input_dir).where("hour_start < '2025-03-03'"),
        alerts_df,
    )
