"""Streaming jobs over the trip landing area, where a month may be incomplete, republished, or use an older schema.

The stream carries file arrival events rather than trips. Each micro-batch reads the month's complete release, if any,
with that release's schema, and overwrites the month's previous output. This is idempotent, so restarts, replays and
republished months all produce the same tables as a batch load.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from rainfare.frames import distinct_periods, source_months
from rainfare.functions.times import hour_start
from rainfare.functions.trips import PICKUP
from rainfare.jobs.mart_builds import IncrementalSummary
from rainfare.jobs.trip_loads import load_landed_months, read_landed_months
from rainfare.operators.cleaning import clean_trips
from rainfare.operators.demand import sum_zone_windows, aggregate_zone_windows
from rainfare.operators.observations import to_local_time, to_observations
from rainfare.operators.totals import mean_from_totals, sums_and_counts
from rainfare.schemas import BIGINT, DOUBLE, INT, TEXT, TIMESTAMP_NTZ, build_schema
from rainfare.sources.table import CommitMarkers, Table
from rainfare.sources.trip_files import TripLanding
from rainfare.sources.warehouse import Warehouse
from rainfare.streaming.sinks import StreamRun, for_each_batch, write_exactly_once
from rainfare.streaming.surges import DEFAULT_RULE, SurgeRule, refresh_alerts

_PARTIAL_WINDOWS_SCHEMA = build_schema(
    window_start=TIMESTAMP_NTZ,
    pu_location_id=INT,
    nb_trips=BIGINT,
    fare_sum=DOUBLE,
    month=TEXT,
    source_month=TEXT,
)
_TRIP_HOURS_SCHEMA = build_schema(
    local_hour=TIMESTAMP_NTZ,
    sum_trip_duration_minutes=DOUBLE,
    count_trip_duration_minutes=BIGINT,
    source_month=TEXT,
)
_WEATHER_HOURS_SCHEMA = build_schema(
    local_hour=TIMESTAMP_NTZ,
    nb_observations=BIGINT,
    sum_temperature=DOUBLE,
    count_temperature=BIGINT,
    wind_speed=DOUBLE,
)


def watch_landed_months(
    landing: TripLanding, run: StreamRun, replace_months: Callable[[list[str]], None]
) -> StreamingQuery:
    """Start a query that calls `replace_months` with the months that may have changed, at least once per change."""

    def process_batch(arrivals_df: DataFrame, _: int) -> None:
        if months := _get_readable_months(landing, arrivals_df):
            replace_months(months)

    return for_each_batch(landing.stream_arrivals(), run, process_batch)


def maintain_facts(
    landing: TripLanding,
    warehouse: Warehouse,
    run: StreamRun,
    load_time: datetime | None = None,
) -> StreamingQuery:
    """Incrementally update the fact and quarantine tables."""
    return watch_landed_months(
        landing,
        run,
        lambda months: load_landed_months(landing, warehouse, months, load_time),
    )


def maintain_summary(
    landing: TripLanding, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Incrementally update the hourly summary, using the weather table as of each micro-batch."""
    summary = IncrementalSummary(warehouse)

    def replace_months(months: list[str]) -> None:
        summary.update_months(read_landed_months(landing, months), months)
        summary.update_weather(warehouse.weather.read())
        summary.publish()

    return watch_landed_months(landing, run, replace_months)


def maintain_zone_windows(
    landing: TripLanding,
    warehouse: Warehouse,
    run: StreamRun,
    length_minutes: int = 60,
    slide_minutes: int = 30,
) -> StreamingQuery:
    """Incrementally update sliding-window pickup counts and fare totals per zone."""
    windows_table = warehouse.table("mart.zone_demand_windows")
    return watch_landed_months(
        landing,
        run,
        lambda months: _recompute_windows(
            landing, months, windows_table, length_minutes, slide_minutes
        ),
    )


def watch_for_surges(
    landing: TripLanding,
    warehouse: Warehouse,
    run: StreamRun,
    rule: SurgeRule = DEFAULT_RULE,
) -> StreamingQuery:
    """Incrementally update hourly pickups and surge alerts per zone, using the weather table as of each micro-batch."""
    counts_table = warehouse.table("mart.zone_hourly_demand")
    alerts_table = warehouse.table("mart.surge_alerts")

    def replace_months(months: list[str]) -> None:
        partials_table = _recompute_windows(landing, months, counts_table, 60, 60)
        refresh_alerts(
            counts_table,
            partials_table.partitions(),
            warehouse.weather.read(),
            alerts_table,
            rule,
        )

    return watch_landed_months(landing, run, replace_months)


def maintain_trip_weather_hours(
    landing: TripLanding, snapshots: DataFrame, table: Table, run: StreamRun
) -> StreamingQuery:
    """Incrementally update trip and weather aggregates per local hour from landed months and a snapshot stream."""
    trip_hours_table = Table(
        table.location.parent / f"{table.name}_trips",
        _TRIP_HOURS_SCHEMA,
        "source_month",
    )
    weather_hours_table = Table(
        table.location.parent / f"{table.name}_weather", _WEATHER_HOURS_SCHEMA
    )

    def write_trips(batch_df: DataFrame, markers: CommitMarkers) -> None:
        if months := _get_readable_months(landing, batch_df):
            trips_df = clean_trips(read_landed_months(landing, months))
            trips_by_hour = trips_df.groupBy(
                hour_start(col(PICKUP)).alias("local_hour"), "source_month"
            )
            trip_hours_table.replace_partitions(
                trips_by_hour.agg(*sums_and_counts(["trip_duration_minutes"])),
                months,
                markers,
            )

    def write_weather(batch_df: DataFrame, markers: CommitMarkers) -> None:
        combined_df = weather_hours_table.read().unionByName(
            batch_df.filter("source_month IS NULL").drop("source_month")
        )
        sum_exprs = (
            F.sum(name).alias(name)
            for name in ("nb_observations", "sum_temperature", "count_temperature")
        )
        weather_hours_table.replace(
            combined_df.groupBy("local_hour").agg(
                *sum_exprs, F.max("wind_speed").alias("wind_speed")
            ),
            markers,
        )

    def write_hourly_aggregates(_: DataFrame, markers: CommitMarkers) -> None:
        combined_df = trip_hours_table.read().unionByName(
            weather_hours_table.read(), allowMissingColumns=True
        )
        hourly_df = combined_df.groupBy("local_hour").agg(
            expr("coalesce(sum(count_trip_duration_minutes), 0) AS nb_trips"),
            expr("coalesce(sum(nb_observations), 0) AS nb_observations"),
            mean_from_totals("trip_duration_minutes").alias("avg_duration"),
            mean_from_totals("temperature").alias("avg_temperature"),
            F.max("wind_speed").alias("max_wind_speed"),
        )
        table.replace(hourly_df, markers)

    readings_df = to_local_time(to_observations(snapshots)).select(
        hour_start(col("local_time")).alias("local_hour"),
        lit(1).alias("nb_observations"),
        col("temperature").alias("sum_temperature"),
        isnotnull("temperature").cast("int").alias("count_temperature"),
        "wind_speed",
    )
    events_df = landing.stream_arrivals().unionByName(
        readings_df, allowMissingColumns=True
    )
    writers = {
        trip_hours_table: write_trips,
        weather_hours_table: write_weather,
        table: write_hourly_aggregates,
    }
    return write_exactly_once(events_df, run, writers, store_batch=True)


def _get_readable_months(landing: TripLanding, arrivals_df: DataFrame) -> list[str]:
    """Return the readable months in `arrivals_df`. An incomplete month is skipped until its receipt file arrives."""
    return list(
        filter(
            landing.is_readable,
            source_months(arrivals_df.filter("source_month IS NOT NULL")),
        )
    )


def _recompute_windows(
    landing: TripLanding,
    months: list[str],
    windows_table: Table,
    length_minutes: int,
    slide_minutes: int,
) -> Table:
    """Overwrite the partial window aggregates for the given source months, and return the partials table.

    Totals are recomputed for every partition of `windows_table` that the old or new partials contribute to.
    """
    partials_table = Table(
        windows_table.location.parent / f"{windows_table.name}_shares",
        _PARTIAL_WINDOWS_SCHEMA,
        "source_month",
    )
    trips_df = clean_trips(read_landed_months(landing, months))
    partials_table.replace_partitions(
        aggregate_zone_windows(trips_df, length_minutes, slide_minutes, "source_month"),
        months,
    )
    changed_months, source_versions = windows_table.changes_in(partials_table)
    previous_df = partials_table.read(
        changed_months,
        partials_table.version(
            windows_table.version().sources.get(partials_table.name, 0)
        ),
    )
    affected_months = distinct_periods(
        previous_df.union(partials_table.read(changed_months)), "month"
    )
    totals_df = sum_zone_windows(
        partials_table.read().filter(col("month").isin(affected_months))
    )
    windows_table.replace_partitions(
        totals_df, affected_months, sources=source_versions
    )
    return partials_table
