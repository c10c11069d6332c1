"""Streaming jobs over weather snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, struct
from pyspark.sql.streaming import StreamingQuery

from rainfare.jobs.weather_loads import append_observations, filter_unloaded_rows
from rainfare.operators import spells
from rainfare.operators.marts import SLOT_KEYS
from rainfare.operators.observations import to_observations
from rainfare.sources.table import CommitMarkers, Table
from rainfare.streaming.sinks import (
    StreamRun,
    merge_into,
    make_upsert_writer,
    write_exactly_once,
)


def load_snapshot_stream(
    snapshots: DataFrame, table: Table, run: StreamRun
) -> StreamingQuery:
    """Append one row per snapshot to the observation table, without deduplicating redeliveries."""

    def write_batch(batch_df: DataFrame, markers: CommitMarkers) -> None:
        append_observations(batch_df, table, marks=markers)

    return write_exactly_once(
        to_observations(snapshots), run, {table: write_batch}, store_batch=True
    )


def load_distinct_snapshots(
    snapshots: DataFrame, table: Table, run: StreamRun
) -> StreamingQuery:
    """Append snapshots deduplicated by `object_path`, no matter how late a duplicate arrives.

    Deduplication uses the paths already in the table, so keys never expire and no state accumulates on executors.
    """

    def write_batch(batch_df: DataFrame, markers: CommitMarkers) -> None:
        append_observations(
            filter_unloaded_rows(batch_df, table).dropDuplicates(["object_path"]),
            table,
            marks=markers,
        )

    return write_exactly_once(
        to_observations(snapshots), run, {table: write_batch}, store_batch=True
    )


def maintain_weather_slots(
    snapshots: DataFrame, table: Table, run: StreamRun
) -> StreamingQuery:
    """Upsert weather aggregates per hour of day and weekday."""
    slots_df = (
        to_observations(snapshots)
        .filter("recorded_at IS NOT NULL")
        .groupBy(SLOT_KEYS)
        .agg(
            count("*").alias("nb_observations"),
            F.max("recorded_at").alias("last_recorded_at"),
            avg("temperature").alias("temperature"),
            avg("wind_speed").alias("wind_speed"),
            F.max("weather_category").alias("weather_category"),
        )
    )
    return write_exactly_once(
        slots_df,
        run,
        {table: make_upsert_writer(table, SLOT_KEYS)},
        "update",
        small_state=True,
    )


def maintain_current_weather(
    snapshots: DataFrame, table: Table, run: StreamRun
) -> StreamingQuery:
    """Upsert each city's latest observation by event time, not arrival time. The greatest `object_path` breaks ties."""
    reading = struct(
        "recorded_at", "object_path", "temperature", "wind_speed", "weather_category"
    )
    latest_df = (
        to_observations(snapshots)
        .filter("city IS NOT NULL AND recorded_at IS NOT NULL")
        .groupBy("city")
        .agg(F.max(reading).alias("latest"))
        .select("city", "latest.*")
    )
    return write_exactly_once(
        latest_df, run, {table: make_upsert_writer(table, ["city"])}, "update"
    )


def maintain_wet_spells(
    snapshots: DataFrame, table: Table, run: StreamRun
) -> StreamingQuery:
    """Incrementally update a table of wet spells, partitioned by `month`. A late snapshot may merge two spells."""

    def write_batch(batch_df: DataFrame, markers: CommitMarkers) -> None:
        merge_into(
            table,
            spells.wet_spells(batch_df),
            spells.join_spells,
            markers,
            affected_by=lambda new_df: spells.find_mergeable_months(
                table.read(), new_df
            ),
        )

    readings_df = to_observations(snapshots).select(
        "city", "recorded_at", "wind_speed", "weather_category"
    )
    return write_exactly_once(readings_df, run, {table: write_batch})
