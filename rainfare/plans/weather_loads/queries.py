"""Queries that land weather data and load the observation table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from rainfare.functions.weather import primary_condition
from rainfare.jobs import weather_loads
from rainfare.jobs.weather_landing import (
    land_responses,
    read_landed_readings,
    land_and_load,
)
from rainfare.operators import weather_audits
from rainfare.operators.observations import filter_by_poll_time
from rainfare.plans.common import (
    LOAD_TIME,
    create_temp_warehouse,
    observations,
    read_snapshots,
)
from rainfare.schemas import OBSERVATIONS
from rainfare.sources.inputs import read_input
from rainfare.sources.scratch import create_scratch_folder
from rainfare.sources.table import Table
from rainfare.sources.weather_files import SnapshotBundles, SnapshotFiles


def _create_stored_weather_table(spark: SparkSession, tables_dir: str) -> Table:
    table = create_temp_warehouse(spark).weather
    weather_loads.restore_observations(
        read_input(spark, tables_dir, "stored_weather"), table
    )
    return table


def weather_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land each collection cycle's first valid response as timestamped JSON and return the landed snapshots."""
    landing = SnapshotBundles(create_scratch_folder(spark, "landing"))
    land_responses(read_input(spark, tables_dir, "weather_responses"), landing)
    return read_landed_readings(landing).select(
        "city", "collected_at", "day_folder", "dt", "temperature", "weather_main"
    )


def weather_scheduled_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the scheduled weather pipeline end to end: land each successful cycle and load it in metric units."""
    landing = SnapshotBundles(create_scratch_folder(spark, "landing"))
    table = create_temp_warehouse(spark).weather
    land_and_load(read_input(spark, tables_dir, "weather_responses"), landing, table)
    weather_columns = [
        "temperature",
        "humidity",
        "wind_speed",
        "weather_main",
        "pickup_hour",
        "day_of_week",
    ]
    return table.read().select("city", "recorded_at", *weather_columns)


def weather_day_hour_scan(
    spark: SparkSession, tables_dir: str, day: date = date(2025, 5, 6), hour: int = 10
) -> DataFrame:
    """Restore and scan one day's snapshot files, flagging those also returned by a scan of the given hour."""
    snapshot_files = SnapshotFiles(create_scratch_folder(spark, "landing"))
    snapshot_files.write(
        filter_by_poll_time(read_snapshots(spark, tables_dir), day, day)
    )
    hour_files_df = snapshot_files.read_hour(day, hour, required=False).select(
        "object_path", lit(True).alias("in_hour")
    )
    return (
        snapshot_files.read_days([day], required=False)
        .join(hour_files_df, "object_path", "left")
        .select(
            "object_path",
            isnotnull("in_hour").alias("in_hour"),
            col("_city").alias("city"),
            col("_ingested_at").alias("stamp"),
            "dt",
            col("main.temp").alias("temperature"),
            primary_condition(col("weather"))["description"].alias(
                "weather_description"
            ),
        )
    )


def weather_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all days using the daily job's rules, which encode Sunday as 0, and return the table."""
    table = create_temp_warehouse(spark).weather
    weather_loads.load_days(read_snapshots(spark, tables_dir), table)
    return table.read().to(OBSERVATIONS)


def weather_hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all hours using the hourly job's stricter rules and return the table."""
    table = create_temp_warehouse(spark).weather
    weather_loads.load_hours(
        read_snapshots(spark, tables_dir), table, load_time=LOAD_TIME
    )
    return table.read().to(OBSERVATIONS)


def weather_table_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Atomically overwrite the stored observations with newly normalized snapshots and return the table."""
    table = _create_stored_weather_table(spark, tables_dir)
    weather_loads.replace_observations(observations(spark, tables_dir), table)
    return table.read().to(OBSERVATIONS)


def weather_append_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the snapshots to the stored observations, assigning consecutive IDs in arrival order."""
    table = _create_stored_weather_table(spark, tables_dir)
    weather_loads.load_snapshots(read_snapshots(spark, tables_dir), table)
    return table.read().select(
        "weather_id", "object_path", "recorded_at", "temperature", "weather_category"
    )


def weather_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the snapshots into the stored observations by timestamp and return each row's merge action."""
    table = _create_stored_weather_table(spark, tables_dir)
    is_existing = col("weather_id") <= weather_loads.last_id(table)
    weather_loads.upsert_observations(observations(spark, tables_dir), table)
    # Existing rows all had a null `object_path` before the merge, so a non-null value indicates an update.
    merge_action = (
        when(~is_existing, "inserted")
        .when(isnotnull("object_path"), "updated")
        .otherwise("kept")
    )
    return table.read().select(
        when(is_existing, col("weather_id")).alias("stored_id"),
        "recorded_at",
        merge_action.alias("merge_action"),
        "temperature",
        "wind_speed",
        "weather_category",
    )


def latest_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten most recently loaded observations as a post-load check."""
    return weather_audits.get_latest_observations(
        read_input(spark, tables_dir, "stored_weather")
    )
