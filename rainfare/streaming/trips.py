"""Streaming jobs over append-only raw trips. See `landed_months` for months that may be republished."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from rainfare.functions.times import hour_start
from rainfare.functions.trips import PICKUP
from rainfare.operators import marts
from rainfare.operators.cleaning import clean_trips, rejected_trips
from rainfare.operators.demand import sum_zone_windows, aggregate_zone_windows
from rainfare.operators.observations import to_local_time, to_observations
from rainfare.sources.table import CommitMarkers, Table
from rainfare.sources.warehouse import Warehouse
from rainfare.streaming.sinks import (
    StreamRun,
    merge_into,
    make_upsert_writer,
    write_exactly_once,
)


def load_trip_stream(
    raw: DataFrame,
    warehouse: Warehouse,
    run: StreamRun,
    load_time: datetime | None = None,
) -> StreamingQuery:
    """Append valid trips to the fact table and rejected rows to the quarantine table."""
    fact_table = warehouse.trips
    quarantine_table = warehouse.trip_quarantine
    writers = {
        fact_table: lambda batch_df, markers: fact_table.append(
            clean_trips(batch_df, load_time), markers
        ),
        quarantine_table: lambda batch_df, markers: quarantine_table.append(
            rejected_trips(batch_df), markers
        ),
    }
    return write_exactly_once(raw, run, writers)


def maintain_zone_windows(
    raw: DataFrame,
    table: Table,
    run: StreamRun,
    length_minutes: int = 60,
    slide_minutes: int = 30,
) -> StreamingQuery:
    """Merge `aggregate_zone_windows` results into a table partitioned by `month`, with no cutoff for late trips."""

    def write_batch(batch_df: DataFrame, markers: CommitMarkers) -> None:
        merge_into(
            table,
            aggregate_zone_windows(batch_df, length_minutes, slide_minutes),
            sum_zone_windows,
            markers,
        )

    return write_exactly_once(
        clean_trips(raw).select(PICKUP, "pu_location_id", "fare_amount"),
        run,
        {table: write_batch},
    )


def maintain_summary(
    raw: DataFrame, slots_table: Table, summary_table: Table, run: StreamRun
) -> StreamingQuery:
    """Overwrite the hourly summary after each micro-batch, using the latest weather in `slots_table`.

    The state holds only trip totals for the 168 hour-of-week slots, so weather corrections also apply to earlier trips.
    """

    def write_batch(totals_df: DataFrame, markers: CommitMarkers) -> None:
        summary_table.replace(
            marts.build_hourly_summary(totals_df, slots_table.read()), markers
        )

    return write_exactly_once(
        marts.slot_totals(clean_trips(raw)),
        run,
        {summary_table: write_batch},
        "complete",
        small_state=True,
    )


def maintain_trip_weather_hours(
    raw: DataFrame, snapshots: DataFrame, table: Table, run: StreamRun
) -> StreamingQuery:
    """Upsert trip and weather aggregates per local hour from a trip stream and a snapshot stream.

    A stream-stream join would have to buffer weeks of rows. Aggregating the union keeps only a few values
    of state per hour, regardless of which stream is ahead.
    """
    trips_df = clean_trips(raw).select(
        col(PICKUP).alias("local_time"), "trip_duration_minutes"
    )
    weather_df = to_local_time(to_observations(snapshots)).select(
        "local_time", "temperature", "wind_speed"
    )
    hourly_df = (
        trips_df.unionByName(weather_df, allowMissingColumns=True)
        .groupBy(hour_start(col("local_time")).alias("local_hour"))
        .agg(
            count("trip_duration_minutes").alias("nb_trips"),
            count_if(isnull("trip_duration_minutes")).alias("nb_observations"),
            avg("trip_duration_minutes").alias("avg_duration"),
            avg("temperature").alias("avg_temperature"),
            F.max("wind_speed").alias("max_wind_speed"),
        )
    )
    return write_exactly_once(
        hourly_df,
        run,
        {table: make_upsert_writer(table, ["local_hour"])},
        "update",
        small_state=True,
    )
