"""Shared inputs and helpers for queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rainfare.operators import marts
from rainfare.operators.cleaning import clean_trips
from rainfare.operators.observations import to_observations
from rainfare.sources.inputs import read_input
from rainfare.sources.scratch import create_scratch_folder
from rainfare.sources.warehouse import Warehouse

# A fixed load timestamp keeps query results reproducible.
LOAD_TIME = datetime(2026, 3, 1, tzinfo=UTC)

# Trip-level results use the zone column names from the raw trip files.
RAW_ZONE_COLUMNS = {"pu_location_id": "pulocationid", "do_location_id": "dolocationid"}

SUMMARY_REPORT_COLUMNS = [
    "pickup_hour",
    "weather_category",
    "total_trips",
    "avg_trip_duration_minutes",
    "avg_tip_percentage",
    "avg_total_amount",
]


def read_raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all raw trip records from the monthly files."""
    return read_input(spark, tables_dir, "taxi_trips")


def valid_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the cleaned trips in the fact table's schema."""
    return clean_trips(read_raw_trips(spark, tables_dir), LOAD_TIME)


def read_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all weather snapshots, including duplicate deliveries."""
    return read_input(spark, tables_dir, "weather_snapshots")


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalize the snapshots into observations using the standard rules."""
    return to_observations(read_snapshots(spark, tables_dir))


def slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the typical weather for each (hour, weekday) slot."""
    return marts.weather_slots(observations(spark, tables_dir))


def enriched_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich valid trips with the typical weather for their (hour, weekday) slot."""
    return marts.enrich_trips(valid_trips(spark, tables_dir), slots(spark, tables_dir))


def compute_hourly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute trip counts and averages by pickup hour and weather category."""
    return marts.build_hourly_summary(
        marts.slot_totals(valid_trips(spark, tables_dir)), slots(spark, tables_dir)
    )


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse that exists for the lifetime of the application."""
    return Warehouse(create_scratch_folder(spark, "warehouse"))
