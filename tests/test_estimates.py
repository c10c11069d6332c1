"""Tests that sketch estimates stay within their stated error bounds of the exact results."""

import math
from collections import Counter

import numpy as np
import pytest

from rainfare.functions.trips import DROPOFF, PICKUP
from rainfare.operators import sketches
from rainfare.operators.routes import ROUTE_KEYS
from rainfare.plans import common
from rainfare.plans.estimates import queries
from tests.building import values


@pytest.fixture(scope="module")
def tables_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def trips(spark, tables_dir):
    return common.valid_trips(spark, tables_dir).toArrow().to_pandas()


def test_duration_quantile_rank_error_is_within_one_percent(spark, tables_dir, trips):
    durations_by_zone = dict(
        iter(trips.groupby(trips["pu_location_id"].fillna(-1))["trip_duration_minutes"])
    )
    estimates = values(queries.approx_duration_quantiles(spark, tables_dir))
    assert len(estimates) == 3 * len(durations_by_zone)
    for zone, percentile, count, minutes in estimates:
        durations = durations_by_zone[-1 if zone is None else zone]
        assert count == len(durations)
        assert (durations < minutes).sum() <= (percentile + 1) / 100 * count + 1
        assert (durations <= minutes).sum() >= (percentile - 1) / 100 * count - 1


def test_stratified_sample_draws_proportionally_from_each_hour(
    spark, tables_dir, trips
):
    sample = queries.stratified_trip_sample(spark, tables_dir).toArrow().to_pandas()
    hourly_counts = trips.groupby("pickup_hour").size()
    assert (
        sample.groupby("pickup_hour").size().to_dict()
        == np.ceil(hourly_counts / 100).to_dict()
    )
    assert sample.groupby("pickup_hour")["weight"].sum().to_dict() == pytest.approx(
        hourly_counts.to_dict()
    )
    columns = [PICKUP, "trip_distance", "trip_duration_minutes"]
    assert Counter(map(tuple, sample[columns].to_numpy())) <= Counter(
        map(tuple, trips[columns].to_numpy())
    )
    durations = trips[columns[-1]]
    estimated_mean = np.average(sample[columns[-1]], weights=sample["weight"])
    assert estimated_mean == pytest.approx(
        durations.mean(), abs=5 * durations.std() / math.sqrt(len(sample))
    )


def test_heavy_hitters_include_frequent_routes_and_exclude_rare_routes(
    spark, tables_dir, trips
):
    exact_counts = trips.groupby(ROUTE_KEYS).size()
    estimates = (
        queries.approx_heavy_routes(spark, tables_dir)
        .toArrow()
        .to_pandas()
        .set_index(ROUTE_KEYS)
    )
    assert (estimates["all_trips"] == exact_counts.sum()).all()
    required, allowed = (
        set(exact_counts[exact_counts >= share * exact_counts.sum()].index)
        for share in (0.002, 0.001)
    )
    assert set() < required <= set(estimates.index) <= allowed
    assert np.allclose(
        estimates["est_trips"],
        exact_counts[estimates.index],
        rtol=0,
        atol=0.001 * exact_counts.sum(),
    )


def test_finds_heavy_hitters_when_route_cardinality_exceeds_sketch_capacity(spark):
    route_counts = {(-7, -(2**31)): 100_000, (5, 6): 700, (6, 5): 250}
    routes_df = (
        spark.range(200_000, numPartitions=6)
        .selectExpr("CAST(id AS INT) + 10", "1")
        .toDF(*ROUTE_KEYS)
    )
    for (pickup, dropoff), count in route_counts.items():
        routes_df = routes_df.union(
            spark.range(count).selectExpr(
                f"CAST({pickup} AS INT)", f"CAST({dropoff} AS INT)"
            )
        )
    total = 200_000 + sum(route_counts.values())
    trips_df = routes_df.selectExpr(
        "*", *(f"TIMESTAMP_NTZ '2025-01-06' AS {name}" for name in (PICKUP, DROPOFF))
    )
    actual = sorted(values(sketches.find_heavy_hitter_routes(trips_df)))
    assert [(pickup, dropoff, count) for pickup, dropoff, _, count in actual] == [
        (-7, -(2**31), total),
        (5, 6, total),
    ]
    assert np.allclose(
        [row[2] for row in actual], [100_000, 700], rtol=0, atol=0.001 * total
    )
