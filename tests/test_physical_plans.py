"""Tests for physical plan properties that determine how the queries scale."""

import re

import pytest

from rainfare.jobs.weather_loads import append_observations, read_matching_poll_hours
from rainfare.plans import common
from rainfare.plans.catalog import discover_queries
from rainfare.sources.scratch import broadcast_if_small
from tests.building import observations, make_snapshot
from tests.settings import temporary_settings

QUERIES = discover_queries()


@pytest.fixture(autouse=True)
def no_table_counts_as_small(spark):
    """Disable automatic broadcast joins to mimic large inputs, where only a hint triggers a broadcast."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain_query(query) -> str:
        query(spark, str(data_dir / "sf0.001")).explain()
        return capsys.readouterr().out

    return explain_query


def test_cleaning_pushes_down_filters_and_prunes_columns(plan_of):
    plan = plan_of(QUERIES["trips_by_hour"])
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", plan).group(1)
    assert (
        "IsNotNull(tpep_pickup_datetime)" in pushed_filters
        and "GreaterThan(fare_amount,0.0)" in pushed_filters
    )
    assert re.search(r"ReadSchema: struct<(.*)>", plan).group(1).count(":") == 4


def test_nested_weather_fields_are_pruned_and_timestamps_parsed_once(plan_of):
    plan = plan_of(QUERIES["peak_hours_temperature"])
    assert "main:struct<temp:double>" in plan and "coord" not in plan
    assert plan.count("timestamp_seconds(") == 1
    plan = plan_of(QUERIES["weekday_shift_impact"])
    assert (
        "weather:array<struct<main:string>>" in plan
        and plan.count("weather_snapshots.parquet") == 1
    )


@pytest.mark.parametrize("rows", [common.valid_trips, common.observations])
def test_cleaning_and_flattening_do_not_shuffle(plan_of, rows):
    assert "Exchange" not in plan_of(rows)


def test_enrichment_shuffles_only_partial_weather_aggregates(plan_of):
    plan = plan_of(common.enriched_trips)
    assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    "name",
    [
        "duration_histogram",
        "duration_stats",
        "weather_impact",
        "tip_factor_strength",
        "revenue_cube",
        "zone_net_flow",
    ],
)
def test_trips_are_scanned_once(plan_of, name):
    assert plan_of(QUERIES[name]).count("taxi_trips.parquet") == 1


@pytest.mark.parametrize(
    "name",
    [
        "trip_weather_asof",
        "slot_pair_counts",
        "tip_weather_significance",
        "trips_in_progress",
        "city_daily_weather",
    ],
)
def test_plans_avoid_nested_loop_joins_and_python_udfs(plan_of, name):
    assert not re.search(
        "NestedLoop|Cartesian|Python|MapInArrow", plan_of(QUERIES[name])
    )


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(1_000_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_join_input_is_broadcast_only_within_size_limit(
    plan_of, max_bytes, join, monkeypatch
):
    monkeypatch.setattr("rainfare.sources.scratch.MAX_BROADCAST_BYTES", max_bytes)
    assert join in plan_of(
        lambda spark, _: spark.range(9).join(broadcast_if_small(spark.range(999)), "id")
    )


def test_late_arriving_file_lookup_scans_only_matching_poll_hours(
    spark, warehouse, plan_of
):
    snapshots = [make_snapshot(f"2025-{month:02d}-06 08:00") for month in (1, 2, 3)]
    append_observations(observations(spark, snapshots), warehouse.weather)
    matching_df = read_matching_poll_hours(
        observations(spark, snapshots[::2]), warehouse.weather
    )
    assert "PushedFilters: [In(poll_hour, [20250106_08,20250306_08])]" in plan_of(
        lambda *_: matching_df
    )
    assert not any("2025-02" in file for file in matching_df.inputFiles())
