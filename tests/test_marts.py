"""Tests for the marts, the jobs that build them and the standard report."""

import pyarrow.compute as pc
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from rainfare.frames import with_bigint_counts
from rainfare.jobs import reports
from rainfare.operators import marts, questions
from rainfare.sources.table import Table
from tests.building import (
    make_cleaned_trips_df,
    observations,
    make_snapshot,
    make_trip,
    values,
)


def build_summary(spark, trips, weather):
    totals_df = marts.slot_totals(make_cleaned_trips_df(spark, trips))
    return marts.build_hourly_summary(
        totals_df, marts.weather_slots(observations(spark, weather))
    )


def test_enrichment_uses_slot_means_and_per_column_maxima_across_dates(spark):
    weather = [
        make_snapshot("2025-06-02 08:59", "Drizzle", 10.0),
        make_snapshot("2025-01-13 08:00", "Mist", 20.0),
    ]
    trips_df = make_cleaned_trips_df(
        spark, [make_trip(), make_trip("2025-01-07 08:00")]
    )
    enriched_df = marts.enrich_trips(
        trips_df, marts.weather_slots(observations(spark, weather))
    )
    actual = values(
        enriched_df.orderBy("pickup_day_of_week"),
        "temperature",
        "weather_main",
        "weather_category",
    )
    assert actual == [(15.0, "Mist", "Rainy"), (None, None, None)]


def test_summary_sorts_unmatched_trips_last_within_each_hour(spark):
    trips = [
        make_trip("2025-01-08 08:00"),
        make_trip("2025-01-07 08:00"),
        make_trip(),
        make_trip("2025-01-06 07:00"),
    ]
    summary_df = build_summary(
        spark,
        trips,
        [make_snapshot(condition="Rain"), make_snapshot("2025-01-07 08:00")],
    )
    actual = values(marts.sort_summary(summary_df), "pickup_hour", "weather_category")
    assert actual == [(7, None), (8, "Clear"), (8, "Rainy"), (8, None)]


def test_high_value_thresholds_are_exclusive(spark):
    def make_zone_trips(zone_id, count=12, total=30.0, tip=2.0):
        return [
            make_trip(route=(zone_id, 1), total_amount=total, tip_amount=tip)
        ] * count

    boundary_trips = (
        make_zone_trips(1, count=10, total=40.0)
        + make_zone_trips(2, count=3000, total=0.1)
        + make_zone_trips(3, tip=1.5)
    )
    trips_df = make_cleaned_trips_df(
        spark,
        boundary_trips
        + make_zone_trips(None)
        + make_zone_trips(5)
        + make_zone_trips(6, count=13)
        + make_zone_trips(7, tip=None),
    )
    assert values(
        marts.rank_by_spending(marts.find_high_value_zones(trips_df)), "pu_location_id"
    ) == [6, 5, None]
    assert (
        marts.find_high_value_zones(
            trips_df, marts.HighValueThresholds(9, 299, 14)
        ).count()
        == 6
    )


def test_behaviour_by_weather_weights_hours_equally(spark):
    trips = [make_trip(seconds=600), *[make_trip("2025-01-06 09:00", 1200)] * 3]
    summary_df = build_summary(
        spark, trips, [make_snapshot(), make_snapshot("2025-01-06 09:00")]
    )
    assert values(
        questions.behaviour_by_weather(summary_df), "total_trips", "avg_duration"
    ) == [(4, 15.0)]


def test_report_rows_are_sorted_in_display_order(spark):
    distances = {
        "2025-01-06 23:00": 9.0,
        "2025-01-06 03:00": 1.0,
        "2025-01-06 10:00": 3.0,
    }
    trips_df = make_cleaned_trips_df(
        spark,
        [
            make_trip(pickup_time, trip_distance=distance)
            for pickup_time, distance in distances.items()
        ],
    )
    assert values(questions.trips_by_hour(trips_df)) == [
        (3, 1, True),
        (10, 1, False),
        (23, 1, False),
    ]
    assert values(questions.tips_by_distance(trips_df), "distance_bucket") == [
        "0-2km",
        "2-5km",
        ">5km",
    ]


def test_statistics_of_a_single_trip(spark):
    single_trip_df = make_cleaned_trips_df(spark, [make_trip(seconds=600)])
    bins = values(questions.duration_histogram(single_trip_df))
    assert (len(bins), bins[0][1], bins[-1][2]) == (60, 9.5, 10.5)
    assert [(bin_number, count) for bin_number, _, _, count in bins if count] == [
        (31, 1)
    ]
    assert values(questions.duration_stats(single_trip_df)) == [
        (1, 10.0, None, 10.0, 10.0, 10.0, 10.0, 10.0)
    ]
    assert values(questions.distance_tip_density(single_trip_df)) == [
        (0, 0, 2.0, 20.0, 1)
    ]


def test_correlation_is_null_for_constant_column(spark):
    trips_df = make_cleaned_trips_df(
        spark, [make_trip(trip_distance=0.7, tip_amount=n / 10) for n in range(50)]
    ).repartition(7)
    assert values(questions.distance_tip_correlation(trips_df)) == [(50, None)]


def test_pair_counts_beyond_bigint_stay_exact_and_raise_on_cast(
    spark, folder, monkeypatch
):
    large_count = 10**18 - 1
    totals_df = marts.slot_totals(
        make_cleaned_trips_df(spark, [make_trip()])
    ).withColumn("nb_trips", lit(large_count))
    monkeypatch.setattr(questions, "slot_totals", lambda _: totals_df)
    report_table = Table(folder / "weather_impact")
    report_table.replace(
        questions.weather_impact(totals_df, observations(spark, [make_snapshot()] * 11))
    )
    assert (
        values(report_table.read(), "nb_trips")
        == values(reports.report_totals([report_table]), "control_total")
        == [11 * large_count]
    )
    with pytest.raises(SparkRuntimeException, match="nb_trips is too large for bigint"):
        with_bigint_counts(report_table.read(), "nb_trips").collect()
