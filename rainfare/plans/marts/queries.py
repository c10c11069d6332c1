"""Queries that build and read the warehouse tables and data marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from rainfare.functions.trips import PICKUP
from rainfare.jobs import checked_loads
from rainfare.operators import marts
from rainfare.operators.marts import DEFAULT_THRESHOLDS, HighValueThresholds
from rainfare.operators.observations import to_local_time
from rainfare.plans.common import (
    LOAD_TIME,
    SUMMARY_REPORT_COLUMNS,
    enriched_trips,
    compute_hourly_summary,
    create_temp_warehouse,
    observations,
    read_raw_trips,
    slots,
    read_snapshots,
    valid_trips,
)
from rainfare.sources.inputs import read_input

PAYMENT_MIX_SQL = """
    SELECT pickup_day_of_week,
           payment_label,
           count(*) AS nb_trips,
           count(*) / sum(count(*)) OVER (PARTITION BY pickup_day_of_week) AS weekday_share,
           avg(total_amount) AS avg_total
    FROM fact_taxi_trips
    GROUP BY pickup_day_of_week, payment_label
"""


def warehouse_length_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load both base tables with string length validation and report quarantined rows per column."""
    warehouse = create_temp_warehouse(spark)
    trips_df = valid_trips(spark, tables_dir)
    weather_df = observations(spark, tables_dir)
    checked_loads.validate_and_load(trips_df, weather_df, warehouse, LOAD_TIME)
    # The other length-limited columns hold labels generated by this library, which always fit.
    free_text_columns = ["store_and_fwd_flag", "weather_main", "weather_description"]
    return checked_loads.build_length_report(warehouse).filter(
        col("column_name").isin(free_text_columns)
    )


def weather_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the typical weather for each (hour, weekday) slot."""
    return slots(spark, tables_dir)


def trip_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the mart of valid trips enriched with typical weather by pickup hour and weekday."""
    mart = create_temp_warehouse(spark).enriched
    mart.replace(enriched_trips(spark, tables_dir))
    return mart.read()


def trip_summary_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write trip counts and averages by pickup hour and weather category, and return the sorted mart."""
    mart = create_temp_warehouse(spark).summary
    mart.replace(compute_hourly_summary(spark, tables_dir))
    return marts.sort_summary(mart.read())


def high_value_zones(
    spark: SparkSession,
    tables_dir: str,
    thresholds: HighValueThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Write the pickup zones above the trip count, spending and tip thresholds, and return them ranked by spending."""
    mart = create_temp_warehouse(spark).high_value
    mart.replace(
        marts.find_high_value_zones(valid_trips(spark, tables_dir), thresholds)
    )
    return marts.rank_by_spending(mart.read())


def high_value_zone_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the trips that start in a high-value zone, joined with that zone's metrics."""
    trips_df = valid_trips(spark, tables_dir)
    return marts.filter_trips_by_zones(trips_df, marts.find_high_value_zones(trips_df))


def trip_summary_local_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the hourly summary with observations converted from UTC to the trips' local time."""
    local_slots_df = marts.weather_slots(to_local_time(observations(spark, tables_dir)))
    return marts.build_hourly_summary(
        marts.slot_totals(valid_trips(spark, tables_dir)), local_slots_df
    ).select(
        "pickup_hour",
        "weather_category",
        "total_trips",
        "avg_trip_duration_minutes",
        "avg_temperature",
    )
