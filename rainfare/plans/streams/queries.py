"""Queries that run a streaming job over all available input and return its sink table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, timestamp_seconds, unix_seconds
from rainfare.jobs.weather_loads import restore_observations
from rainfare.plans.common import (
    LOAD_TIME,
    SUMMARY_REPORT_COLUMNS,
    create_temp_warehouse,
    observations,
    read_raw_trips,
    slots,
    read_snapshots,
)
from rainfare.schemas import OBSERVATIONS
from rainfare.sources.inputs import read_input, stream_input
from rainfare.sources.scratch import create_scratch_folder
from rainfare.sources.weather_files import SnapshotBundles
from rainfare.streaming import collection, surges, trips, weather
from rainfare.streaming.sinks import StreamRun


def _create_stream_run(spark: SparkSession) -> StreamRun:
    return StreamRun(create_scratch_folder(spark, "progress"))


def _read_trip_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_input(spark, tables_dir, "taxi_trips")


def _read_snapshot_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_input(spark, tables_dir, "weather_snapshots")


def stream_weather_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the snapshots as JSON in two batches split by arrival time, loading incrementally after each."""
    landing = SnapshotBundles(create_scratch_folder(spark, "landing"))
    table = create_temp_warehouse(spark).weather
    stream_run = _create_stream_run(spark)
    snapshots_df = read_snapshots(spark, tables_dir)
    arrived_at = col("arrived_at")
    split_time = timestamp_seconds(
        lit(snapshots_df.agg(avg(unix_seconds(arrived_at))).first()[0])
    )
    for batch_df in (
        snapshots_df.filter(arrived_at <= split_time),
        snapshots_df.filter(arrived_at > split_time),
    ):
        landing.replay(batch_df)
        weather.load_snapshot_stream(
            landing.stream(), table, stream_run
        ).awaitTermination()
    return table.read().select("object_path", *OBSERVATIONS.names)


def stream_weather_continuous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load valid collector responses as observations, deduplicated by attempt, and quarantine invalid ones."""
    warehouse = create_temp_warehouse(spark)
    response_stream = stream_input(spark, tables_dir, "weather_responses")
    collection.collect_continuously(
        response_stream, warehouse, create_scratch_folder(spark, "progress"), cycles=1
    )
    weather_columns = [
        "temperature",
        "humidity",
        "wind_speed",
        "weather_category",
        "pickup_hour",
        "day_of_week",
    ]
    return (
        collection.collected_weather(warehouse)
        .read()
        .select("city", "recorded_at", "attempt", *weather_columns)
    )


def stream_weather_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the snapshot stream, deduplicating redelivered files."""
    table = create_temp_warehouse(spark).weather
    weather.load_distinct_snapshots(
        _read_snapshot_stream(spark, tables_dir), table, _create_stream_run(spark)
    ).awaitTermination()
    return table.read().select(
        "object_path", "city", "recorded_at", "temperature", "weather_category"
    )


def stream_weather_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the typical weather for each (hour, weekday) slot."""
    table = create_temp_warehouse(spark).table("mart.live_weather_slots")
    weather.maintain_weather_slots(
        _read_snapshot_stream(spark, tables_dir), table, _create_stream_run(spark)
    ).awaitTermination()
    return table.read()


def stream_current_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the latest observation per city, handling out-of-order arrivals."""
    table = create_temp_warehouse(spark).table("mart.current_weather")
    snapshot_stream = _read_snapshot_stream(spark, tables_dir)
    weather.maintain_current_weather(
        snapshot_stream, table, _create_stream_run(spark)
    ).awaitTermination()
    return table.read()


def stream_wet_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain wet spells (continuous periods of rain or storms) per city."""
    table = create_temp_warehouse(spark).table("mart.wet_spells")
    weather.maintain_wet_spells(
        _read_snapshot_stream(spark, tables_dir), table, _create_stream_run(spark)
    ).awaitTermination()
    return table.read().drop("month")


def stream_zone_demand_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain pickups and fares per zone over one-hour windows that slide every 30 minutes."""
    table = create_temp_warehouse(spark).table("mart.zone_demand_windows")
    trips.maintain_zone_windows(
        _read_trip_stream(spark, tables_dir), table, _create_stream_run(spark)
    ).awaitTermination()
    return table.read().drop("month")


def stream_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the hourly summary from the trip stream and the stored weather slots."""
    warehouse = create_temp_warehouse(spark)
    slots_table = warehouse.table("mart.weather_slots")
    slots_table.replace(slots(spark, tables_dir))
    trip_stream = _read_trip_stream(spark, tables_dir)
    trips.maintain_summary(
        trip_stream, slots_table, warehouse.summary, _create_stream_run(spark)
    ).awaitTermination()
    return warehouse.summary.read().select(SUMMARY_REPORT_COLUMNS)


def stream_trip_weather_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain combined metrics per local hour from the trip and weather streams."""
    table = create_temp_warehouse(spark).table("mart.trip_weather_hours")
    streams = _read_trip_stream(spark, tables_dir), _read_snapshot_stream(
        spark, tables_dir
    )
    trips.maintain_trip_weather_hours(
        *streams, table, _create_stream_run(spark)
    ).awaitTermination()
    return table.read()


def stream_demand_surge_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect hourly demand surges per zone in the trip stream, against a prior-months baseline by hour and weather."""
    warehouse = create_temp_warehouse(spark)
    trip_stream = _read_trip_stream(spark, tables_dir)
    counts_table = warehouse.table("mart.zone_hourly_demand")
    alerts_table = warehouse.table("mart.surge_alerts")
    surges.watch_for_surges(
        trip_stream,
        observations(spark, tables_dir),
        counts_table,
        alerts_table,
        _create_stream_run(spark),
    ).awaitTermination()
    return alerts_table.read().drop("month")
