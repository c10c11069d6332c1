"""Loads that enforce the base tables' string length limits, for warehouses that feed a database with such limits.

If a value exceeds its limit, the entire row is quarantined. Values are never truncated.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rainfare.concurrency import run_all
from rainfare.functions.times import load_time_column
from rainfare.jobs.trip_loads import replace_months
from rainfare.jobs.weather_loads import (
    append_observations,
    filter_unloaded_rows,
    with_poll_columns,
)
from rainfare.operators.conform import conform_to_schema, exceeds_limits, length_report
from rainfare.schemas import (
    TIMESTAMP,
    OBSERVATION_ORIGIN,
    OBSERVATIONS,
    TRIP_TEXT_LIMITS,
    WEATHER_TEXT_LIMITS,
    build_schema,
)
from rainfare.sources.table import Table
from rainfare.sources.warehouse import Warehouse


def overlong_trips(warehouse: Warehouse) -> Table:
    return warehouse.table("raw.overlong_trips")


def overlong_weather(warehouse: Warehouse) -> Table:
    return warehouse.table("raw.overlong_weather")


def validate_and_load(
    trips: DataFrame,
    observations: DataFrame,
    warehouse: Warehouse,
    load_time: datetime | None = None,
) -> None:
    """Conform cleaned trips and observations to their schemas, then load or quarantine each row.

    A missing `ingested_at` defaults to the load time. Reloading the same months and files adds no rows.
    """
    origin_schema = build_schema(OBSERVATION_ORIGIN, arrived_at=TIMESTAMP)
    defaults = {
        "ingested_at": load_time_column(load_time),
        **dict.fromkeys(origin_schema.names),
    }
    trips = conform_to_schema(trips, warehouse.trips.schema, defaults)
    observations = conform_to_schema(
        observations, build_schema(OBSERVATIONS, origin_schema), defaults
    )
    is_overlong_trip = exceeds_limits(TRIP_TEXT_LIMITS)
    is_overlong_weather = exceeds_limits(WEATHER_TEXT_LIMITS)
    new_valid_observations = filter_unloaded_rows(
        observations.filter(~is_overlong_weather), warehouse.weather
    )
    run_all(
        warehouse.spark,
        lambda: replace_months(warehouse.trips, trips.filter(~is_overlong_trip), trips),
        lambda: replace_months(
            overlong_trips(warehouse), trips.filter(is_overlong_trip), trips
        ),
        lambda: append_observations(new_valid_observations, warehouse.weather),
        lambda: _quarantine_observations(
            observations.filter(is_overlong_weather), overlong_weather(warehouse)
        ),
    )


def _quarantine_observations(observations: DataFrame, table: Table) -> None:
    table.append(with_poll_columns(filter_unloaded_rows(observations, table)))


def build_length_report(warehouse: Warehouse) -> DataFrame:
    """Build a combined `length_report` for both base tables from their loaded and quarantined rows."""
    trip_report = length_report(
        warehouse.trips.read(), overlong_trips(warehouse).read(), TRIP_TEXT_LIMITS
    )
    weather_report = length_report(
        warehouse.weather.read(),
        overlong_weather(warehouse).read(),
        WEATHER_TEXT_LIMITS,
    )
    return trip_report.select(lit("fact_taxi_trips").alias("table_name"), "*").union(
        weather_report.select(lit("dim_weather"), "*")
    )
