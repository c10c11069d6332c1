"""Data quality queries for the trip files, the observation table and the weather collector."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rainfare.functions.trips import DROPOFF, PICKUP
from rainfare.jobs import weather_loads
from rainfare.operators import gap_fill, responses, trip_audits, weather_audits
from rainfare.plans.common import (
    create_temp_warehouse,
    observations,
    read_raw_trips,
    read_snapshots,
)
from rainfare.sources.inputs import read_input

_TRIP_KEYS = [PICKUP, DROPOFF, "pulocationid", "dolocationid"]


def trip_month_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the rows that pass cleaning and the anomalies that remain, per monthly file."""
    return trip_audits.summarize_monthly_quality(read_raw_trips(spark, tables_dir))


def trip_reversal_netting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize reversed fares per month. Cleaning drops the reversals but keeps the original fares."""
    return trip_audits.net_fare_reversals(read_raw_trips(spark, tables_dir))


def trip_reissue_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the rows that a reissue added or removed, or whose duplicate count changed."""
    reissued_df = read_input(spark, tables_dir, "reissued_trips")
    output_columns = [
        "source_month",
        *_TRIP_KEYS,
        "trip_distance",
        "fare_amount",
        "tip_amount",
    ]
    diff_df = trip_audits.diff_reissued_trips(
        read_raw_trips(spark, tables_dir), reissued_df
    )
    return diff_df.select(
        *output_columns, "change_kind", "copies_before", "copies_after"
    )


def fare_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile trip totals against itemized charges, reporting matches and discrepancies by month and vendor."""
    return trip_audits.reconcile_fares(read_raw_trips(spark, tables_dir))


def stored_weather_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the stored observations, write them and return the retained rows."""
    stored_df = read_input(spark, tables_dir, "stored_weather")
    deduplicated_df = weather_loads.compact_observations(
        stored_df, create_temp_warehouse(spark).weather
    )
    return deduplicated_df.select(
        "weather_id",
        "recorded_at",
        "temperature",
        "weather_category",
        "copies",
        "last_weather_id",
    )


def stored_weather_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the stored observations with consistent category and weekday rules, and return the changed rows."""
    stored_df = read_input(spark, tables_dir, "stored_weather")
    return weather_loads.repair_observations(
        stored_df, create_temp_warehouse(spark).weather
    )


def weather_rule_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the snapshots that the daily and hourly jobs categorize, filter or timestamp differently."""
    return weather_audits.compare_weather_rules(read_snapshots(spark, tables_dir))


def weather_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the ranges of consecutive hours with no observations for each city."""
    return weather_audits.find_coverage_gaps(observations(spark, tables_dir))


def weather_gap_fill(
    spark: SparkSession,
    tables_dir: str,
    first_day: date = date(2025, 1, 1),
    last_day: date = date(2026, 1, 31),
    max_gap_hours: int = gap_fill.MAX_GAP_HOURS,
) -> DataFrame:
    """Return hourly temperatures per city for a date range, filling gaps by interpolation or seasonal imputation."""
    return gap_fill.fill_temperature_gaps(
        read_snapshots(spark, tables_dir), first_day, last_day, max_gap_hours
    )


def weather_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize, per day, the late-arriving snapshot files that missed their scheduled hourly or daily load."""
    return weather_audits.summarize_late_arrivals(read_snapshots(spark, tables_dir))


def weather_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report missing and physically impossible readings and their effect on the mean, per city and measure."""
    return weather_audits.check_value_ranges(observations(spark, tables_dir))


def weather_collection_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize cycle outcomes (first-try success, success on retry, failure) and failure reasons per city and day."""
    return responses.summarize_collection_health(
        read_input(spark, tables_dir, "weather_responses")
    )


def weather_payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the fields and JSON types in API responses to detect schema drift before it breaks a load."""
    return responses.profile_payload_fields(
        read_input(spark, tables_dir, "weather_responses")
    )


def city_daily_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate daily temperature and wind per city, in metric units."""
    return responses.city_daily_weather(
        read_input(spark, tables_dir, "weather_responses")
    )
